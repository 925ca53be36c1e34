"""Stored results that a stream updates in place, and the daily metrics on them."""

from __future__ import annotations

import datetime as dt

from feedrows import change, feed, image
from pyspark.sql import functions as F

from quayside import entities as E
from quayside.plans import views
from quayside.session import names_in
from quayside.streaming.daily_metrics import DailyMetrics, order_events, payment_events
from quayside.streaming.keyed_store import KeyedStore, hashed, unseen


def counts_after(store, spark, batch_id, keys):
    rows = spark.createDataFrame([(key, 1) for key in keys], "key string, n long")
    store.update(batch_id, rows, lambda old: old.unionByName(rows).groupBy("key").agg(F.sum("n").alias("n")))
    return {row.key: row.n for row in store.read().collect()}


def test_repeated_batches_and_untouched_buckets(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), "key string, n long", F.substring("key", 1, 1))
    assert counts_after(store, spark, 0, ["ax", "bx", "bx"]) == {"ax": 1, "bx": 2}
    assert counts_after(store, spark, 1, ["bx", "by"]) == {"ax": 1, "bx": 3, "by": 1}
    assert store.versions() == {"a": 0, "b": 1}
    assert counts_after(store, spark, 1, ["bx", "by"]) == {"ax": 1, "bx": 3, "by": 1}
    again = KeyedStore(spark, str(tmp_path), "key string, n long", F.substring("key", 1, 1))
    assert counts_after(again, spark, 2, ["cx"]) == {"ax": 1, "bx": 3, "by": 1, "cx": 1}
    again.update(3, again.read(["a"]), lambda old: old.where("false"))  # a bucket can become empty
    assert {row.key for row in again.read().collect()} == {"bx", "by", "cx"}


def test_replaced_versions_go(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), "key string, n long", F.lit("all"))
    for batch in range(5):
        counts_after(store, spark, batch, ["x"])
    left = [batch for batch in range(5) if "bucket=all" in names_in(spark, f"{tmp_path}/rows/batch_id={batch}")]
    assert left == [3, 4]


def test_unseen_rows(spark, tmp_path):
    ids = KeyedStore(spark, str(tmp_path), "id long", hashed("id", buckets=4))
    batches = [[1, 2, 2], [2, 3], [1, 4]]
    fresh = [sorted(row.id for row in unseen(ids, number, spark.createDataFrame([(i,) for i in batch], "id long")).collect())
             for number, batch in enumerate(batches)]
    assert fresh == [[1, 2], [3], [4]]


def test_orders_that_move_take_their_figures_along(spark, tmp_path):
    """An order moves to another date twice and the middle change comes last."""
    def order(day, status="pending"):
        return image(E.ORDERS, order_id="o1", customer_id="c1", order_status=status, order_purchase_timestamp=dt.datetime(2024, 1, day))

    def paid(kind, value):
        return image(E.PAYMENTS, id=1, order_id="o1", payment_type=kind, payment_value=value)

    first, second, third = order(1), order(2), order(3, "delivered")
    steps = [
        ([change(1, "c", None, first)], []),
        ([], [change(1, "c", None, paid("voucher", 5.0)), change(2, "c", None, paid("boleto", 2.5))]),
        ([change(5, "u", second, third)], []),
        ([change(3, "u", first, second)], [change(1, "c", None, paid("voucher", 5.0))]),
        ([], [change(4, "u", paid("boleto", 2.5), paid("boleto", -1.0))]),
        ([change(9, "d", third, None)], []),
    ]
    metrics = DailyMetrics(spark, str(tmp_path / "metrics"))
    seen_orders, seen_payments = [], []
    for batch, (orders, payments) in enumerate(steps):
        seen_orders += orders
        seen_payments += payments
        for e, rows in ((E.ORDERS, seen_orders), (E.PAYMENTS, seen_payments)):
            feed(spark, e, rows).write.mode("overwrite").parquet(f"{tmp_path}/{batch}/{e.feed}.parquet")
        metrics.apply(batch, order_events(feed(spark, E.ORDERS, orders)).unionByName(
            payment_events(feed(spark, E.PAYMENTS, payments)), allowMissingColumns=True))
        want = views.mv_realtime_daily_metrics(spark, f"{tmp_path}/{batch}")
        assert sorted(metrics.current().select(*want.columns).collect()) == sorted(want.collect()), batch
