"""Top-k per group and global ranks without funnelling a group into one task.

`top_k` splits every group into salt slices, keeps each slice's k best rows
with a window, then keeps the k best of the (at most k x slices) survivors.
The global top k of a group is always among its slices' top k, so the
result is exact while a hot group is spread over `slices` tasks.

`global_rank` numbers all rows in one order: rows are grouped into ordered
buckets of bounded size, numbered within each bucket, and each bucket adds
the row count of the buckets before it (a table with one row per bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SLICES = 16


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int,
          salt: Column, slices: int = DEFAULT_SLICES, rank_name: str = "rank") -> DataFrame:
    """The first k rows of each group in `order` (a total order), numbered
    1..k in `rank_name`."""
    sliced = df.withColumn("_slice", F.pmod(F.hash(salt), F.lit(slices)))
    local = Window.partitionBy(*group, "_slice").orderBy(*order)
    survivors = (sliced.withColumn("_r", F.row_number().over(local))
                 .where(F.col("_r") <= k).drop("_r", "_slice"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (survivors.withColumn(rank_name, F.row_number().over(final))
            .where(F.col(rank_name) <= k))


def global_rank(df: DataFrame, order: list[str], buckets: list[Column],
                rank_name: str = "rank") -> DataFrame:
    """1-based position of every row in the total order `order`.

    `buckets` must be a coarsening of the order (rows of a lower bucket come
    first), e.g. (phase, seq div 65536) for a unique seq: each bucket then
    holds a bounded number of rows and is numbered by its own window task,
    and each row adds the row count of all lower buckets, taken from a table
    with one row per bucket. Every step is deterministic, so re-executed
    tasks number rows identically."""
    names = [f"_b{i}" for i in range(len(buckets))]
    tagged = df.withColumns({n: b for n, b in zip(names, buckets)})
    local = Window.partitionBy(*names).orderBy(*order)
    numbered = tagged.withColumn("_local", F.row_number().over(local))
    counts = tagged.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: small, ordered once.
    before = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*names, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (numbered.join(offsets, names)
            .withColumn(rank_name, (F.col("_off") + F.col("_local")).cast("long"))
            .drop(*names, "_local", "_off"))
