"""A refresh computes the views whose tables changed and keeps the others."""

from __future__ import annotations

from feedrows import T0, change, feed, image
from quayside import entities as E
from quayside.plans.refresh import latest_manifest, read_view, refresh_views
from quayside.plans.views import BUSINESS_VIEWS
from quayside.streaming.pipeline import EntityStore, StreamStoreSource, write_batch


def test_a_payment_batch_rewrites_only_views_of_payments(spark, tmp_path):
    """Made-up orders, then a payment and a rejected one."""
    tables, store = f"{tmp_path}/tables", f"{tmp_path}/views"
    source = StreamStoreSource(spark, tables)

    def take_in(entity, batch, *rows):
        changes = [change(seq, "c", None, image(entity, **row)) for seq, row in enumerate(rows, 10 * batch + 1)]
        write_batch(feed(spark, entity, changes), batch, EntityStore(tables, entity))

    def paths(as_of):
        refresh_views(spark, "", store, as_of, src=source)
        return {row.view_name: row.path for row in latest_manifest(spark, store).collect()}

    order = {"order_id": "o1", "customer_id": "c1", "order_status": "pending", "order_purchase_timestamp": T0}
    take_in(E.ORDERS, 0, order)
    take_in(E.PAYMENTS, 0, {"id": 1, "order_id": "o1", "payment_type": "voucher", "payment_value": 5.0})
    first = paths("2024-01-11 00:00:00")
    assert len(first) == 17 and paths("2024-01-11 00:00:00") == first

    take_in(E.PAYMENTS, 1, {"id": 2, "order_id": "o1", "payment_type": "boleto", "payment_value": 7.0},
            {"id": 3, "order_id": "o1", "payment_type": "boleto", "payment_value": -1.0})
    second = paths("2024-01-11 00:00:00")
    assert {name for name in first if first[name] != second[name]} == {
        "mv_realtime_daily_metrics", "mv_customer_lifetime_analysis", "mv_business_patterns",
        "mv_payments_error_trends", "mv_payments_error_summary"}
    assert read_view(spark, store, "mv_payments_error_trends").count() == 1
    for name, view in BUSINESS_VIEWS.items():
        assert sorted(read_view(spark, store, name).collect()) == sorted(view(spark, "", source).collect()), name

    third = paths("2024-01-12 00:00:00")  # only the summaries look back from a given time
    assert {name for name in second if second[name] != third[name]} == {f"mv_{e.name}_error_summary" for e in E.ALL}
