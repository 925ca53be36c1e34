"""Scans over rows in order that stay parallel when one key holds most of them.

Rows are sorted by key and order and cut into blocks of about equal size, wherever
that falls: a busy key spans several blocks, and few rows of many keys share one.
A window runs within each key's part of a block. What it needs from the rows
before is taken from one summary row per key and block. Only a key that crosses
the border of a block needs it, so at most one row per block is handed on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder

EXACT = "decimal(28,10)"  # leaves room to add and subtract without losing digits


class OrderedBlocks:
    """`rows` cut into blocks along `keys` (never null, may be none) and `order`.

    The blocks are stored, because sampled cuts could differ if they were computed
    again: in a fresh folder or, for jobs that scan again and again, in `scratch`,
    which each scan overwrites."""

    def __init__(self, rows: DataFrame, keys: list[str], order: list[str], scratch: str | None = None):
        spark, path = rows.sparkSession, scratch or run_folder(rows.sparkSession, "ordered_blocks")
        cut = rows.repartitionByRange(*keys, *order).withColumn("block", F.spark_partition_id())
        cut.write.mode("overwrite").parquet(path)
        self.rows, self.keys, self.order = spark.read.schema(cut.schema).parquet(path), keys, order
        inside = Window.partitionBy(*keys, "block").orderBy(*order)
        self.inside = inside
        self.upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        self.before = inside.rowsBetween(Window.unboundedPreceding, -1)
        # Over the summaries: one row per key and block.
        self.blocks = (Window.partitionBy(*keys) if keys else Window).orderBy("block")
        self.earlier = self.blocks.rowsBetween(Window.unboundedPreceding, -1)

    def hand_on(self, scanned: DataFrame, summary: list[Column], carry: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """`scanned` with the columns that `carry` adds to the summaries of its
        blocks; they are NULL in the first block of a key."""
        summaries = scanned.groupBy(*self.keys, "block").agg(*summary)
        known = summaries.columns
        carried = carry(summaries).withColumn("_nth", F.row_number().over(self.blocks)).where("_nth > 1")
        new = [name for name in carried.columns if name not in (*known, "_nth")]
        # At most one key continues over each border between blocks.
        return scanned.join(F.broadcast(carried.select(*self.keys, "block", *new)), [*self.keys, "block"], "left")


def running_sums(rows: DataFrame, keys: list[str], order: list[str], sums: dict[str, Column],
                 scratch: str | None = None) -> DataFrame:
    """Adds exact running sums, the row itself included, by name."""
    blocks = OrderedBlocks(rows.select("*", *[expr.cast(EXACT).alias(f"_{name}") for name, expr in sums.items()]), keys, order, scratch)
    scanned = blocks.rows.select("*", *[F.sum(f"_{name}").over(blocks.upto).cast(EXACT).alias(name) for name in sums])
    handed = blocks.hand_on(scanned, [F.sum(f"_{name}").alias(f"_all_{name}") for name in sums], lambda s: s.select(
        "*", *[F.sum(f"_all_{name}").over(blocks.earlier).cast(EXACT).alias(f"_before_{name}") for name in sums]))
    return handed.select(*[name for name in rows.columns if name not in sums],
                         *[(F.col(name) + F.coalesce(f"_before_{name}", F.lit(0))).cast(EXACT).alias(name) for name in sums])


def running_max(rows: DataFrame, keys: list[str], order: list[str], value: Column, out: str, inclusive: bool = False) -> DataFrame:
    """Adds `out`: the largest non-null `value` of the rows before (or up to) each
    row. A struct that begins with the order columns gives the latest one."""
    blocks = OrderedBlocks(rows.withColumn("_value", value), keys, order)
    scanned = blocks.rows.withColumn("_inside", F.max("_value").over(blocks.upto if inclusive else blocks.before))
    handed = blocks.hand_on(scanned, [F.max("_value").alias("_most")],
                            lambda s: s.withColumn("_before", F.max("_most").over(blocks.earlier)))
    return handed.select(*rows.columns, F.greatest("_inside", "_before").alias(out))


def preceding_values(rows: DataFrame, keys: list[str], order: list[str], value: str, count: int, out: str) -> DataFrame:
    """Adds `out`: the `value` of up to `count` rows before each row, in order."""
    blocks = OrderedBlocks(rows, keys, order)
    scanned = blocks.rows.select("*", F.collect_list(value).over(blocks.inside.rowsBetween(-count, -1)).alias("_inside"),
                                 F.collect_list(value).over(blocks.inside.rowsBetween(1 - count, 0)).alias("_tail"))
    handed = blocks.hand_on(scanned, [F.max_by("_tail", F.struct(*order)).alias("_last")], lambda s: s.withColumn(
        "_before", F.flatten(F.collect_list("_last").over(blocks.blocks.rowsBetween(-count, -1)))))
    found = F.concat(F.coalesce("_before", F.array().cast(scanned.schema["_inside"].dataType)), "_inside")
    return handed.select(*rows.columns, F.slice(found, F.greatest(F.size(found) - count + 1, F.lit(1)), F.lit(count)).alias(out))


def sums_since_gap(rows: DataFrame, keys: list[str], order: list[str], value: str, gap_seconds: int, out: str) -> DataFrame:
    """Adds `out`: the exact sum of `value` since the key was last silent for more
    than `gap_seconds`. The first of the `order` columns is the time."""
    time = order[0]

    def silent(earlier: Column, later: Column) -> Column:
        return F.timestamp_diff("MICROSECOND", earlier, later) > gap_seconds * 1_000_000

    blocks = OrderedBlocks(rows.withColumn("_v", F.col(value).cast(EXACT)), keys, order)
    starts = blocks.rows.select("*", F.sum("_v").over(blocks.upto).cast(EXACT).alias("_sum"),
                                silent(F.lag(time).over(blocks.inside), F.col(time)).alias("_start"))
    # The sum before the latest start inside the block; sums so far are found by their place in the order.
    scanned = starts.withColumn("_base", F.max(F.when(F.col("_start"), F.struct(*order, (F.col("_sum") - F.col("_v")).alias("sum"))))
                                .over(blocks.upto)["sum"])

    def carry(s: DataFrame) -> DataFrame:
        fresh = F.col("_base_last").isNotNull() | F.coalesce(silent(F.lag("_until").over(blocks.blocks), F.col("_from")), F.lit(True))
        # What the last stretch of each block adds to a sum, and what had been added before it began.
        s = s.withColumn("_tail", F.col("_total") - F.coalesce("_base_last", F.lit(0))).withColumn("_fresh", fresh)
        s = s.withColumn("_added", F.sum("_tail").over(blocks.blocks).cast(EXACT))
        s = s.withColumn("_began", F.max(F.when(F.col("_fresh"), F.struct("block", (F.col("_added") - F.col("_tail")).alias("sum"))))
                         .over(blocks.blocks)["sum"])
        return s.select(*blocks.keys, "block", F.lag(F.col("_added") - F.col("_began")).over(blocks.blocks).alias("_open"),
                        F.lag("_until").over(blocks.blocks).alias("_last_time"), F.col("_from").alias("_first_time"))

    place = F.struct(*order)
    handed = blocks.hand_on(scanned, [F.min(time).alias("_from"), F.max(time).alias("_until"), F.sum("_v").cast(EXACT).alias("_total"),
                                      F.max_by("_base", place).alias("_base_last")], carry)
    continued = F.when(~silent(F.col("_last_time"), F.col("_first_time")), F.col("_open"))
    total = F.col("_sum") - F.when(F.col("_base").isNotNull(), F.col("_base")).otherwise(-F.coalesce(continued, F.lit(0)))
    return handed.select(*rows.columns, total.cast(EXACT).alias(out))


def joined_spans(spans: DataFrame, keys: list[str], start: str, end: str, out: str, scratch: str | None = None) -> DataFrame:
    """Adds `out`: the start of the run of overlapping or touching spans of the key
    that each span belongs to."""
    blocks = OrderedBlocks(spans, keys, [start, end], scratch)
    reached = blocks.rows.withColumn("_reached", F.max(end).over(blocks.before))
    opened = F.when(F.col("_reached").isNull() | (F.col(start) > F.col("_reached")), F.col(start))
    # Equal spans belong together, whichever of them opens the run.
    peers = blocks.inside.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = reached.withColumn("_opened", F.max(opened).over(peers))

    def carry(s: DataFrame) -> DataFrame:
        s = s.withColumn("_until", F.max("_end").over(blocks.earlier))
        s = s.withColumn("_own", F.when(F.col("_until").isNull() | (F.col("_last") > F.col("_until")), F.col("_last")))
        return s.withColumn("_run", F.max("_own").over(blocks.earlier))

    # A run that opens inside a block but within reach of an earlier one continues that.
    handed = blocks.hand_on(scanned, [F.max(end).alias("_end"), F.max("_opened").alias("_last")], carry)
    return handed.select(*spans.columns, F.when(F.col("_opened") <= F.col("_until"), F.col("_run")).otherwise(F.col("_opened")).alias(out))
