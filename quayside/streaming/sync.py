"""One entity's tables from its feed: first the rows that existed before capture
began, loaded in bulk, then the live changes as a stream that starts behind them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import entities as E
from ..plans.replay import apply_order
from ..session import run_folder
from ..sources.feeds import read_feed
from .pipeline import SNAPSHOT_BATCH, EntityStore, start_entity_stream, stored_clean, write_batch
from .replay import arrival_chunks, deliver


def load_snapshot(spark: SparkSession, changes: DataFrame, entity: E.Entity, root: str) -> None:
    """Stores the snapshot rows of `changes` ahead of all stream batches, unless an
    earlier run has finished that. A load that was cut off starts anew."""
    store = EntityStore(root, entity)
    if SNAPSHOT_BATCH not in store.committed(spark):
        write_batch(changes.where(F.col("op") == "r"), SNAPSHOT_BATCH, store)


def sync_entity(spark: SparkSession, base: str, entity: E.Entity, root: str, ranges: int = 1) -> None:
    """Brings the clean, error and unrouted tables of an entity below `root` up to
    its stored feed, whose live changes are taken in as a stream in `ranges` of
    arrival time."""
    changes = read_feed(spark, base, entity)
    load_snapshot(spark, changes, entity, f"{root}/store")
    for live in arrival_chunks(changes.where(F.col("op") != "r"), "arrived_at", ranges):
        deliver(live, f"{root}/source/{entity.name}")
        start_entity_stream(spark, entity, f"{root}/source/{entity.name}", f"{root}/store",
                            f"{root}/checkpoints/{entity.name}").awaitTermination()


def _synced(spark: SparkSession, base: str, entity: E.Entity) -> DataFrame:
    root = run_folder(spark, f"sync_{entity.name}")
    sync_entity(spark, base, entity, root)
    return stored_clean(spark, f"{root}/store", entity)


def ods_orders_sync(spark: SparkSession, base: str) -> DataFrame:
    """Current valid orders, as the feed's stream has stored them."""
    return _synced(spark, base, E.ORDERS)


def ods_order_items_sync(spark: SparkSession, base: str) -> DataFrame:
    """Current valid items by order and product, as the feed's stream has stored them."""
    return _synced(spark, base, E.ORDER_ITEMS)


def ods_payments_sync(spark: SparkSession, base: str) -> DataFrame:
    """Current valid payments by order and type, as the feed's stream has stored them."""
    return _synced(spark, base, E.PAYMENTS)


def ods_reviews_sync(spark: SparkSession, base: str) -> DataFrame:
    """Current valid review of every order, as the feed's stream has stored them."""
    return _synced(spark, base, E.REVIEWS)


def ods_products_sync(spark: SparkSession, base: str) -> DataFrame:
    """Current valid products, as the feed's stream has stored them."""
    return _synced(spark, base, E.PRODUCTS)


def ods_customers_sync(spark: SparkSession, base: str) -> DataFrame:
    """Current valid customers, as the feed's stream has stored them."""
    return _synced(spark, base, E.CUSTOMERS)


def sync_all(spark: SparkSession, base: str, ranges: int = 1) -> str:
    """Brings the tables of all entities up to their feeds side by side; returns the store's path."""
    root = run_folder(spark, "snapshot_then_stream")
    with ThreadPoolExecutor(len(E.ALL)) as pool:
        list(pool.map(lambda e: sync_entity(spark, base, e, root, ranges), E.ALL))
    return f"{root}/store"


def snapshot_then_stream(spark: SparkSession, base: str) -> DataFrame:
    """Loads every entity's snapshot, streams the changes after it and returns the
    order in which all of them were applied."""
    sync_all(spark, base)
    return reduce(DataFrame.unionByName, [apply_order(read_feed(spark, base, e)).select(F.lit(e.name).alias("table_name"), "*") for e in E.ALL])
