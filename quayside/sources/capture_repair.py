"""Repairs of raw capture lines whose damage leaves no doubt about their content.

Single quotes where a line has no double ones, NaN for a missing number, several
objects on one line, numbers written as text, and times with the day first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .capture import DECLARED, checked_changes, members, text_of

NUMERIC = {"double", "long", "integer"}
JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
DAY_FIRST = r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d:\d\d)\z"
# A line in pieces: JSON texts, what stands between them, and a quote that is never closed.
PIECES = r'"(?:[^"\\]|\\.)*+"|[^"]++|"'


def mended_text(line: Column) -> Column:
    """The line as an array of pieces, with its quotes mended and NaN as null."""
    quoted = F.when(F.instr(line, '"') == 0, F.replace(line, F.lit("'"), F.lit('"'))).otherwise(line)
    return F.transform(F.regexp_extract_all(quoted, F.lit(f"(?s){PIECES}"), F.lit(0)),
                       lambda piece: F.when(piece.startswith('"'), piece).otherwise(F.replace(piece, F.lit("NaN"), F.lit("null"))))


def objects_in(pieces: Column) -> Column:
    """The members of each object, if the line is a row of JSON objects, else NULL.

    Each object is put in a box of its own where one ends and the next begins. Boxes
    of two kinds must both fit, as no text can close and open both."""
    def boxed(start: str, end: str) -> Column:
        border = "}" + end + "," + start.replace("\\", "\\\\") + "{"
        cut = F.transform(pieces, lambda piece: F.when(piece.startswith('"'), piece).otherwise(
            F.regexp_replace(piece, F.lit(r"\}[ \t\r\n]*\{"), F.lit(border))))
        return F.try_parse_json(F.concat(F.lit("[" + start), F.array_join(cut, ""), F.lit(end + "]")))

    named, listed = boxed('{"line":', "}"), boxed("[", "]")
    found = F.try_variant_get(named, "$", "array<struct<line:variant>>")
    return F.when(named.isNotNull() & listed.isNotNull(), F.transform(found, lambda box: members(box["line"])))


def as_number(value: Column) -> Column:
    """A text that is a JSON number as that number, any other value as it is."""
    text = text_of(value)
    return F.when(text.rlike(JSON_NUMBER), F.try_parse_json(text)).otherwise(value)


def as_time(value: Column) -> Column:
    """A time with the day first in the usual form, any other value as it is."""
    text = text_of(value)
    return F.when(text.rlike(DAY_FIRST), F.try_parse_json(F.regexp_replace(text, DAY_FIRST, '"$3-$2-$1T$4"'))).otherwise(value)


def mended_image(table: Column, image: Column) -> Column:
    """An image whose numbers and times have the types that its table declares."""
    def fields(kinds: set[str]) -> list[str]:
        return [name for name, kind in DECLARED.items() if kind in kinds]

    def mended(name: Column, value: Column) -> Column:
        field = F.concat(table, F.lit("."), name)
        return (F.when(field.isin(fields(NUMERIC)), as_number(value))
                .when(field.isin(fields({"timestamp_ntz"})), as_time(value)).otherwise(value))

    opened = members(image)
    return F.when(opened.isNotNull(), F.to_variant_object(F.transform_values(opened, mended))).otherwise(image)


def read_repaired(lines: DataFrame) -> DataFrame:
    """The changes on `lines` after repair, in the form of `read_capture`: a row for
    each object, or one that isn't sound for a line that is no row of objects."""
    opened = lines.withColumn("m", F.explode_outer(objects_in(mended_text(F.col("line")))))
    table = text_of(F.try_element_at("m", F.lit("table")))
    repairs = {"seq": as_number, "ts": as_time, "before": lambda image: mended_image(table, image),
               "after": lambda image: mended_image(table, image)}

    def mended(name: Column, value: Column) -> Column:
        result = F.when(F.lit(False), value)
        for member, repair in repairs.items():
            result = result.when(name == member, repair(value))
        return result.otherwise(value)

    return checked_changes(opened.withColumn("m", F.transform_values("m", mended)), lines.columns)
