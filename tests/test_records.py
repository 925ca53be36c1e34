"""Order balances, row versions, traces and recommendations on small made-up changes."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from feedrows import T0, change, feed, image
from quayside import entities as E
from quayside.operators import changelog as cl
from quayside.plans import erasure, history


def order(order_id, **values):
    return image(E.ORDERS, **{"order_id": order_id, "customer_id": "c1", "order_status": "pending", "order_purchase_timestamp": T0, **values})


@pytest.mark.parametrize("busy", [history.BUSY, 2, 0])
def test_history_gives_the_table_after_every_change(spark, monkeypatch, busy):
    """A key that is deleted, comes back and moves to another key, with a copy and a
    change whose time lies before that of the one it replaces."""
    monkeypatch.setattr(history, "BUSY", busy)
    a, shipped = order("a"), order("a", order_status="shipped")
    changes = [change(1, "c", None, a), change(2, "u", a, shipped), change(2, "u", a, shipped), change(3, "d", shipped),
               change(4, "c", None, order("b"), ts=T0 - dt.timedelta(days=1)), change(5, "u", order("b"), order("c")),
               change(6, "c", None, a), change(7, "u", a, order("a", order_status="lost")), change(8, "c", None, order(None))]
    versions = history.row_versions(feed(spark, E.ORDERS, changes[::-1]), E.ORDERS).persist()
    assert sorted((row.seq, row.end_seq) for row in versions.collect() if row.end_seq) == [(1, 2), (2, 3), (4, 5), (6, 7)]
    for upto in range(9):
        want = cl.clean_table(feed(spark, E.ORDERS, [c for c in changes if c[0] <= upto]), E.ORDERS)
        got = history.table_after(versions, upto)
        assert got.columns == want.columns and sorted(got.collect()) == sorted(want.collect()), upto
    assert history.table_as_of(versions, T0 - dt.timedelta(days=2)).count() == 0
    assert [row.order_id for row in history.table_as_of(versions, T0 + dt.timedelta(minutes=5)).collect()] == ["c"]


def test_history_moves_whole_rows_once(spark):
    versions = history.row_versions(feed(spark, E.ORDERS, [change(1, "c", None, order("a"))]), E.ORDERS)
    assert versions._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_history_of_no_changes_is_empty(spark):
    versions = history.row_versions(feed(spark, E.ORDERS, []), E.ORDERS)
    assert versions.count() == 0 and history.table_as_of(versions, T0).count() == 0


def test_last_change_decides_who_is_deleted(spark):
    def customer(name, deleted=False):
        return image(E.CUSTOMERS, customer_id=name, is_deleted=deleted)

    changes = [change(1, "c", None, customer("back", True)), change(2, "u", customer("back", True), customer("back")),
               change(3, "d", customer("gone")), change(4, "u", customer("flagged"), customer("flagged", True)),
               change(5, "u", customer("unknown"), customer("unknown", None)), change(6, "d", customer(None))]
    found = erasure.deleted_customers(feed(spark, E.CUSTOMERS, changes)).collect()
    assert sorted(row.customer_id for row in found) == ["flagged", "gone"]
