"""The reporting store as a whole: all feeds streamed into clean and error
tables, views refreshed from those tables and cards answered from the views.

The runs here take stored feeds, land them in ranges of arrival time and let
the six streaming jobs take in each range, as a live capture would.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType

from .. import entities as E
from ..operators import changelog as cl
from ..plans import dashboards as D
from ..plans.audits import latency_grade
from ..plans.refresh import StoredViews, refresh_views
from ..plans.views import DEFAULT_AS_OF
from ..session import run_folder
from ..sources.feeds import read_feed
from . import pipeline as sp
from .replay import arrival_chunks, deliver


def stream_feeds(spark: SparkSession, base: str, root: str, ranges: int = 2,
                 before_range: Callable[[int], None] | None = None, on_commit: dict | None = None) -> str:
    """Streams the six feeds in `base` into a store below `root`; returns the
    store's path. A change's arrival is the moment it is handed to the stream."""
    store = f"{root}/store"
    chunks = {e.name: arrival_chunks(read_feed(spark, base, e), "arrived_at", ranges) for e in E.ALL}
    for number in range(ranges):
        if before_range:
            before_range(number)
        for e in E.ALL:
            deliver(chunks[e.name][number].withColumn("arrived_at", F.localtimestamp()), f"{root}/source/{e.name}")
        for query in sp.start_all_entities(spark, f"{root}/source", store, f"{root}/checkpoints", on_commit):
            query.awaitTermination()
    return store


def card_cells(name: str, card: DataFrame) -> DataFrame:
    """One row per numeric cell of a card's result, labelled by its texts and dates."""
    texts = [F.coalesce(F.col(f.name).cast("string"), F.lit("")) for f in card.schema
             if isinstance(f.dataType, (StringType, DateType))]
    numbers = [f.name for f in card.schema if isinstance(f.dataType, NumericType)]
    return (card.select(F.concat_ws(" | ", *texts).alias("label"), *[F.col(n).cast("double").alias(n) for n in numbers])
            .unpivot("label", numbers, "measure", "value")
            .select(F.lit(name).alias("card"), "label", "measure", "value"))


def all_cards(spark: SparkSession, base: str, as_of, views, errors) -> dict[str, DataFrame]:
    """The fifteen dashboard cards, answered from `views` and, for the critical
    tables, from the error tables of the source `errors`."""
    dated = [D.dash_daily_orders, D.dash_daily_revenue, D.dash_top_categories, D.dash_late_delivery_rate,
             D.dash_cancellation_rate, D.dash_status_distribution, D.dq_daily_errors, D.dq_errors_by_table,
             D.dq_recent_messages, D.dq_success_rate]
    whole = [D.dash_customer_segments, D.dash_category_revenue, D.dash_weekday_pattern, D.dash_payment_share]
    cards = {card.__name__: card(spark, base, as_of, views=views) for card in dated}
    cards |= {card.__name__: card(spark, base, views=views) for card in whole}
    return cards | {"dq_critical_tables": D.dq_critical_tables(spark, base, as_of, src=errors)}


def live_reporting_run(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Streams all feeds, refreshes the views from the stored tables and
    returns every numeric cell of the fifteen cards."""
    root = run_folder(spark, "live_reporting")
    tables = sp.StreamStoreSource(spark, stream_feeds(spark, base, root))
    refresh_views(spark, base, f"{root}/views", as_of, src=tables)
    cards = all_cards(spark, base, as_of, StoredViews(spark, f"{root}/views"), tables)
    return reduce(DataFrame.unionByName, [card_cells(name, card) for name, card in cards.items()])


def compaction_report(spark: SparkSession, store: str, entity: E.Entity) -> DataFrame:
    """Compares an entity's table read through its snapshot with the one read
    from every batch ever stored."""
    keys = list(entity.pipeline_key)
    short = sp.stored_events(spark, store, entity)
    removed = (short.groupBy(*keys).agg(F.max_by("kind", F.struct("seq", "kind")).alias("kind"))
               .agg(F.count_if(F.col("kind") == cl.TOMBSTONE).alias("removed_keys")))
    tagged = cl.latest_state(short, entity).withColumn("side", F.lit(1)).unionByName(
        cl.latest_state(sp.all_stored_events(spark, store, entity), entity).withColumn("side", F.lit(-1)))
    counts = (tagged.groupBy(*entity.clean_columns)
              .agg(F.sum("side").alias("surplus"), F.count_if(F.col("side") == 1).alias("n"))
              .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("clean_rows"),
                   F.coalesce(F.sum(F.abs("surplus")), F.lit(0)).cast("long").alias("differing_rows")))
    # Both sides have one row.
    return counts.crossJoin(removed).select(
        F.lit(entity.name).alias("table_name"), "clean_rows", "removed_keys", "differing_rows")


def clean_table_compaction(spark: SparkSession, base: str) -> DataFrame:
    """Folds the batches stored so far into snapshots before the last range
    arrives; reports each table as read on top of its snapshot."""
    root, ranges = run_folder(spark, "compaction"), 3

    def fold(number: int) -> None:
        if number == ranges - 1:
            for e in E.ALL:
                sp.compact(spark, f"{root}/store", e)

    store = stream_feeds(spark, base, root, ranges, before_range=fold)
    return reduce(DataFrame.unionByName, [compaction_report(spark, store, e) for e in E.ALL])


def stream_visibility_latency(spark: SparkSession, base: str) -> DataFrame:
    """Time from a change's arrival until its batch is committed, per entity."""
    root = run_folder(spark, "visibility_latency")

    def recorder(entity: E.Entity):
        def record(batch_id: int, changes: DataFrame) -> None:
            (changes.groupBy("seq").agg(F.min("arrived_at").alias("arrived_at"))
             .withColumn("committed_at", F.localtimestamp())
             .write.mode("overwrite").parquet(f"{root}/latency/table_name={entity.name}/batch={batch_id}"))
        return record

    stream_feeds(spark, base, root, on_commit={e.name: recorder(e) for e in E.ALL})
    waited = F.timestamp_diff("MILLISECOND", F.min("arrived_at"), F.min("committed_at"))
    changes = (spark.read.schema("seq long, arrived_at timestamp_ntz, committed_at timestamp_ntz, table_name string, batch long")
               .parquet(f"{root}/latency").groupBy("table_name", "seq").agg(waited.alias("ms")))
    return (changes.groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY ms)").cast("long").alias("p50_ms"),
                 F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY ms)").cast("long").alias("p95_ms"))
            .withColumn("grade", latency_grade(F.col("p95_ms"))))
