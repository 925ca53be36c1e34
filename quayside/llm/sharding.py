"""Balanced label propagation: documents into shards of equal bytes, with
linked documents together.

Documents that share a `link` value are neighbours. Starting from a hash of
the row, each round counts every link's documents per shard and asks those
that have more neighbours in another shard to move there. A shard admits moves
only up to its free quota of bytes, those that join the most neighbours first.
Documents without neighbours then fill the shards to equal sizes, larger ones
first. Pairs of neighbours are never listed, and everything runs as DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.storage import Workspace, row_buckets
from quayside.session import read_table

SHARDS = 16
ROUNDS = 24
BUCKETS = 512
# Unlinked documents are placed in classes by size, as parts of a shard's quota.
SIZE_CLASSES = (1 / 4, 1 / 16, 1 / 64, 1 / 256, 1 / 1024, 0)


def _loads(nodes: DataFrame, shards: int) -> list[int]:
    """Bytes in each shard (one row per shard reaches the driver)."""
    found = {row["shard"]: row["bytes"] for row in nodes.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    return [int(found.get(shard, 0)) for shard in range(shards)]


def _move_towards_neighbours(work: Workspace, name: str, linked: DataFrame, fixed: list[int], quota: float,
                             rounds: int) -> DataFrame:
    """Rounds of admitted moves, until none is left or `rounds` have passed.
    `fixed` are bytes per shard that other documents hold."""
    shards = len(fixed)
    for turn in range(rounds):
        own = _loads(linked, shards)
        loads = [a + b for a, b in zip(fixed, own)]
        is_open = F.array(*[F.lit(load < 0.995 * quota) for load in loads])
        # The part of a shard's documents that it has no room for looks for another one, whole groups at a time.
        leaving = F.array(*[F.lit(min(1.0, max(0.0, load - quota) / part) if part else 0.0) for load, part in zip(loads, own)])
        # One entry per shard at most. The hash settles equal counts alike for all neighbours.
        counted = (linked.groupBy("link", "shard").agg(F.count("*").alias("n"))
                   .groupBy("link").agg(F.collect_list(F.struct(
                       "n", F.xxhash64("link", "shard").alias("tie"), "shard")).alias("votes"))
                   .withColumn("best", F.array_max(F.filter("votes", lambda v: F.element_at(is_open, v["shard"] + 1)))))
        some_open = F.array(*[F.lit(shard) for shard, load in enumerate(loads) if load < 0.995 * quota]).cast("array<int>")
        any_open = F.when(F.size(some_open) > 0, F.element_at(some_open, (F.pmod(
            F.xxhash64("link", F.lit(turn)), F.greatest(F.size(some_open), F.lit(1))) + 1).cast("int")))
        votes = work.store(counted.withColumn("other", any_open), f"{name}-votes-{turn}")
        joined = linked.join(votes, "link")
        here = F.filter("votes", lambda v: v["shard"] == F.col("shard"))[0]
        must = _draw("link", turn) < F.element_at(leaving, F.col("shard") + 1)
        wish = F.when(must, F.coalesce("best.shard", "other")).when(F.col("best") > here, F.col("best.shard"))
        gain = F.floor(F.log2(F.greatest(F.coalesce("best.n", F.lit(0)) - here["n"], F.lit(0)) + 1)).cast("int")
        asked = work.store(joined.select(*linked.columns, wish.alias("wish"), gain.alias("gain")), f"{name}-asked-{turn}")
        # At most one row per shard and power of two.
        demand = (asked.where("wish is not null").groupBy("wish", "gain").agg(F.sum("size").alias("bytes"))
                  .orderBy("wish", F.desc("gain")).collect())
        free = [quota - load for load in loads]
        admitted = []
        for row in demand:
            share = min(1.0, max(0.0, free[row["wish"]]) / row["bytes"])
            free[row["wish"]] -= share * row["bytes"]
            if share > 0:
                admitted += [F.lit(row["wish"] * 64 + row["gain"]), F.lit(share)]
        if not admitted:
            return linked
        # Large groups move in part, groups of a few documents as a whole.
        draw = F.when(F.col("members") > 64, _draw("row", turn)).otherwise(_draw("link", turn + 1000))
        moves = draw < F.coalesce(F.create_map(*admitted)[F.col("wish") * 64 + F.col("gain")], F.lit(0.0))
        linked = asked.select(*[c for c in linked.columns if c != "shard"],
                              F.when(moves, F.col("wish")).otherwise(F.col("shard")).alias("shard"))
    return linked


def _draw(column: str, turn: int):
    """A fixed number from 0 to 1 for each value of `column` and turn."""
    return F.pmod(F.xxhash64(column, F.lit(turn)), F.lit(1 << 30)) / float(1 << 30)


def _fill(pool: DataFrame, room: list[float], total: int) -> DataFrame:
    """Deals the rows of `pool` (`total` bytes) to the shards by their free
    room: rows in a row, cut where the running sum of bytes passes a shard's
    part."""
    scale, reached, ends = total / (sum(room) or 1), 0.0, []
    for free in room:
        reached += free * scale
        ends.append(reached)
    pool = row_buckets(pool, BUCKETS)
    sums = pool.groupBy("bucket").agg(F.sum("size").alias("bytes"))  # one row per bucket
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("bucket").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("bucket", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("start"))
    middle = F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    shard = F.size(F.filter(F.array(*[F.lit(end) for end in ends[:-1]]), lambda end: end <= middle))
    return (pool.join(F.broadcast(starts), "bucket").withColumn("shard", shard.cast("int"))
            .drop("bucket", "start"))


def balanced_shards(spark: SparkSession, nodes: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Adds `shard` and `slot` to every row of `nodes`.

    `nodes` has `size` (long, 1 or more) and `link` (any hashable type; null:
    no neighbours). Other columns pass through; those called shard or slot are
    replaced. `slot` numbers a shard's rows from 0 without gaps. A group of neighbours larger than a shard's quota fills
    several shards. Repeated rows are separate documents.
    """
    work = Workspace(spark, "shards")
    names, kept = [name for name in nodes.columns if name not in ("shard", "slot")], ["size", "link", "node"]
    nodes = nodes.select("size", "link", F.struct(*names).alias("node"))  # keeps other columns' names apart from those used here
    nodes = work.store(nodes.withColumn("row", F.monotonically_increasing_id()), "nodes")
    total = nodes.agg(F.sum("size")).first()[0] or 0
    quota = total / shards
    groups = work.store(nodes.where("link is not null").groupBy("link").agg(F.count("*").alias("members"), F.sum("size").alias("bytes"))
                        .where("members > 1"), "groups")
    start = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")
    nodes = work.store(nodes.join(groups, "link", "left").withColumn("shard", start), "start")
    # Groups that take a good part of a shard go first, the others around them.
    large = F.col("bytes") > quota / 20
    linked = work.store(_move_towards_neighbours(
        work, "large", work.store(nodes.where("members is not null").where(large), "large"), [0] * shards, quota, rounds),
        "large-placed")
    linked = linked.unionByName(_move_towards_neighbours(
        work, "small", work.store(nodes.where("members is not null").where(~large), "small"), _loads(linked, shards), quota, rounds))

    # What a shard still holds beyond its quota is dealt out with the unlinked documents.
    excess = F.array(*[F.lit(max(0.0, 1 - quota / load) if load else 0.0) for load in _loads(linked, shards)])
    back = _draw("row", -1) < F.element_at(excess, F.col("shard") + 1)
    settled = linked.where(~back)
    pool = nodes.where("members is null").unionByName(linked.where(back)).drop("shard")
    loads = _loads(settled, shards)
    placed = [settled.select(*kept, "row", "shard")]
    sizes = F.lit(0)
    for level, part in enumerate(SIZE_CLASSES):
        sizes = sizes + F.when(F.col("size") <= part * quota, 1).otherwise(0) if part else sizes
    pool = work.store(pool.withColumn("level", sizes), "pool")
    totals = {row["level"]: row["bytes"] for row in pool.groupBy("level").agg(F.sum("size").alias("bytes")).collect()}
    for level in sorted(totals):
        room = [max(0.0, quota - load) for load in loads]
        filled = work.store(_fill(pool.where(F.col("level") == level), room, totals[level])
                            .select(*kept, "row", "shard"), f"filled-{level}")
        loads = [a + b for a, b in zip(loads, _loads(filled, shards))]
        placed.append(filled)
    result = placed[0]
    for part in placed[1:]:
        result = result.unionByName(part)

    result = row_buckets(work.store(result, "placed"), BUCKETS)
    counts = result.groupBy("shard", "bucket").agg(F.count("*").alias("n"))  # one row per shard and bucket
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "bucket").orderBy("row")
    return (result.join(F.broadcast(starts), ["shard", "bucket"])
            .withColumn("slot", F.col("start") + F.row_number().over(within) - 1)
            .select(*[f"node.{name}" for name in names], "shard", "slot"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, equal texts together.

    A document's size is its text's UTF-8 bytes plus 1; a null text counts as
    an empty one. `grown_shard` is null: under the law `bytes`, a further
    shard means a new assignment.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    nodes = read_table(spark, base, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text, F.octet_length(text)).alias("link"))
    return balanced_shards(spark, nodes).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
