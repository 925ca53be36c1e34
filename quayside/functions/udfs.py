"""Vectorized user functions over Arrow batches.

These are the library's only Python functions on rows. They run on whole
Arrow batches inside the executors, never row by row.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DecimalType, StringType, StructType


@pandas_udf(StringType())
def digits_only(text: pd.Series) -> pd.Series:
    """Keep the characters 0-9 of each value; NULL stays NULL."""
    return text.str.replace(r"[^0-9]", "", regex=True)


def partial_sums(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """`total` and count `n` of the decimal column `value` per group of each Arrow
    batch. The parts of a group still have to be added up."""
    def add_up(batches):
        for batch in batches:
            sums = pa.Table.from_batches([batch]).group_by(keys).aggregate([(value, "sum"), (value, "count")])
            columns = [sums[name] for name in [*keys, f"{value}_sum", f"{value}_count"]]
            yield from pa.table(columns, names=[*keys, "total", "n"]).combine_chunks().to_batches()

    schema = StructType([rows.schema[key] for key in keys]).add("total", DecimalType(38, rows.schema[value].dataType.scale)).add("n", "long")
    return rows.mapInArrow(add_up, schema)
