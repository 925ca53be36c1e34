"""Raw capture lines: each kind of damage, and the tables they end up in."""

from __future__ import annotations

import datetime as dt
import json

from quayside import entities as E
from quayside.operators import changelog as cl
from quayside.streaming import capture
from quayside.streaming.pipeline import stored_clean, stored_errors, stored_unrouted

# All lines are made up.
ORDER = {"order_id": "o1", "customer_id": "c1", "order_status": "pending", "order_purchase_timestamp": "2024-01-14T20:02:34.883544",
         "is_deleted": False}


def line(after=ORDER, **members):
    change = {"table": "orders", "op": "c", "seq": 7, "ts": "2024-01-15T00:00:24", "tx_id": 1, "before": None, "after": after}
    return json.dumps({**change, **members})


def payment(**fields):
    row = {"id": 1, "order_id": "o1", "payment_type": "voucher", "payment_value": 5} | fields
    return line(row, table="payments")


SOUND = [
    (line(), "clean"), (f" \t{line()}\r\n", "clean"), (line() .replace("pending", "p\\u0065nding"), "clean"),
    (line({**ORDER, "note": {"new": [1]}}, source="x"), "clean"), (line({**ORDER, "order_status": "lost"}), "error"),
    (line({**ORDER, "order_status": None}), "unrouted"), (line({}), "error"), (line(None, op="d", before=ORDER), "deleted"),
    (line(None, op="d"), "deleted"), (payment(), "clean"), (payment(payment_value=5.5e0), "clean"), (payment(payment_value=-1), "error"),
    (payment(payment_installments=None), "clean"), (payment(payment_type=None), "unrouted"),
]
DAMAGED = [
    "", "  ", "started at 10:00", "null", "[]", "{}", line()[:-1], line()[:40], line() + line(), f"{line()}, {line()}", line() + "]",
    line() + "}", line() + " x", line().replace('"', "'"), payment(payment_value=float("nan")), payment(payment_value="5"),
    payment(id=1.0), payment(id=1e3), payment(payment_installments=2**31), line(seq="7"), line(seq=7.0), line(seq=None),
    line(ts="15/01/2024 00:00:24"), line(ts="2024-01-15 00:00:24"), line(ts="2024-13-15T00:00:24"), line(ts="2024-01-15T00:00:24.1234567"),
    line(table="sellers"), line(table=None), line(op="t"), line(op=None), line(None), line("text"), line([ORDER]),
    line({**ORDER, "is_deleted": "false"}), line({**ORDER, "order_id": 5}), line({**ORDER, "order_purchase_timestamp": "yesterday"}),
    line(before={"order_id": 1}), line(before=3), json.dumps({"table": "orders", "op": "c", "seq": 7, "ts": "2024-01-15T00:00:24"}),
]


def rows_of(lines):
    return [(number, dt.datetime(2024, 1, 15, 1), text) for number, text in enumerate(lines)]


def test_tables_equal_those_of_the_typed_changes(spark, sf001):
    """Sound lines carry changes of the feeds, so the feeds' own rows tell what the tables hold."""
    store = capture.take_in_table(spark, sf001)
    outcomes = capture.stored_outcomes(spark, store)
    lines = spark.read.parquet(f"{sf001}/change_lines.parquet")
    assert outcomes.count() == lines.count()
    for e in E.ALL:
        seqs = outcomes.where((outcomes.table_name == e.name)).select("seq").distinct()
        changes = cl.judged(spark.read.schema(e.envelope_schema).parquet(f"{sf001}/{e.feed}.parquet").join(seqs, "seq", "left_semi"), e)
        assert changes.select("seq").distinct().count() == seqs.count()
        for got, want in ((stored_clean(spark, store, e), cl.latest_state(cl.change_events(changes, e), e)),
                          (stored_errors(spark, store, e), cl.error_rows(changes, e)),
                          (stored_unrouted(spark, store, e), cl.unrouted_rows(changes, e))):
            assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect())), e.name
