"""Change scenarios and rule boundaries of the generic CDC pipeline."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside import entities as E
from quayside.operators import changelog as cl

from feedrows import T0, change, feed, image


def order(oid="o1", cid="c1", status="pending", ts=T0, **kw):
    return image(E.ORDERS, order_id=oid, customer_id=cid, order_status=status,
                 order_purchase_timestamp=ts, **kw)


def run(spark, entity, changes):
    raw = feed(spark, entity, changes)
    j = cl.judged(raw, entity)
    clean = cl.latest_state(cl.change_events(j, entity), entity)
    return clean.collect(), cl.error_rows(j, entity).collect(), cl.unrouted_rows(j, entity).collect()


def test_valid_insert_then_valid_update(spark):
    clean, errors, _ = run(spark, E.ORDERS, [
        change(1, "c", after=order()),
        change(2, "u", before=order(), after=order(status="processing"))])
    assert [(r.order_id, r.order_status) for r in clean] == [("o1", "processing")]
    assert errors == []


def test_valid_insert_then_invalid_update_removes_row(spark):
    clean, errors, _ = run(spark, E.ORDERS, [
        change(1, "c", after=order()),
        change(2, "u", before=order(), after=order(status="canceled"))])
    assert clean == []
    assert [e.error_message for e in errors] == ["Invalid order status"]


def test_invalid_insert_then_fix(spark):
    clean, errors, _ = run(spark, E.ORDERS, [
        change(1, "c", after=order(cid=None)),
        change(2, "u", before=order(cid=None), after=order())])
    assert [r.customer_id for r in clean] == ["c1"]
    assert [(e.error_message, e.raw_data) for e in errors] == [
        ("Invalid customer ID", '{"order_id":"o1"}')]


def test_delete_and_soft_delete(spark):
    clean, _, _ = run(spark, E.ORDERS, [
        change(1, "c", after=order("a")), change(2, "d", before=order("a")),
        change(3, "c", after=order("b")),
        change(4, "u", before=order("b"), after=order("b", is_deleted=True)),
        change(5, "c", after=order("n", is_deleted=None))])
    got = {r.order_id: r.is_deleted for r in clean}
    assert got == {"b": True, "n": None}


def test_delete_arriving_before_its_insert(spark):
    late = T0 + dt.timedelta(days=2)
    clean, _, _ = run(spark, E.ORDERS, [
        change(2, "d", before=order(), arrived=T0),
        change(1, "c", after=order(), arrived=late)])
    assert clean == []


def test_redelivered_batch_changes_nothing(spark):
    batch = [change(1, "c", after=order(cid=None)), change(2, "c", after=order("o2"))]
    once = run(spark, E.ORDERS, batch)
    twice = run(spark, E.ORDERS, batch + batch)
    assert sorted(once[0]) == sorted(twice[0]) and len(twice[1]) == 1


def item(iid, oid="o1", pid="p1", price=10.0, freight=1.0, **kw):
    return image(E.ORDER_ITEMS, id=iid, order_id=oid, product_id=pid, price=price,
                 freight_value=freight, **kw)


def test_item_key_change_and_merged_keys(spark):
    clean, errors, _ = run(spark, E.ORDER_ITEMS, [
        change(1, "c", after=item(1, pid="p1")),
        change(2, "u", before=item(1, pid="p1"), after=item(1, pid="p2")),
        change(3, "c", after=item(2, pid="p3", price=5.0)),
        change(4, "c", after=item(3, pid="p3", price=7.0)),
        change(5, "c", after=item(4, pid="p4", price=1.0)),
        change(6, "c", after=item(5, pid="p4", price=-0.01))])
    got = {(r.product_id, r.price) for r in clean}
    assert got == {("p2", 10.0), ("p3", 7.0), ("p4", 1.0)}
    assert [e.error_message for e in errors] == ["Invalid price"]


@pytest.mark.parametrize("oid,expected", [
    ("", "clean"), ("x" * 50, "clean"), ("x" * 51, "Invalid order ID"),
    (None, "Invalid order ID")])
def test_order_id_lengths(spark, oid, expected):
    clean, errors, _ = run(spark, E.ORDERS, [change(1, "c", after=order(oid, status="bad"
                                                                         if oid is None else "pending"))])
    if expected == "clean":
        assert len(clean) == 1
    else:
        assert [e.error_message for e in errors] == [expected]


def test_null_status_is_unrouted_unless_another_rule_fails(spark):
    clean, errors, unrouted = run(spark, E.ORDERS, [
        change(1, "c", after=order("a", status=None)),
        change(2, "c", after=order("b", status=None, ts=None))])
    assert clean == []
    assert [u.seq for u in unrouted] == [1]
    assert [e.error_message for e in errors] == ["Missing timestamp"]


@pytest.mark.parametrize("hours,delay,late", [(1, 0, True), (24, 1, True), (-36, -1, False),
                                              (0, 0, False)])
def test_delivery_delay(spark, hours, delay, late):
    est = dt.datetime(2024, 1, 20)
    clean, _, _ = run(spark, E.ORDERS, [change(1, "c", after=order(
        status="delivered", order_estimated_delivery_date=est,
        order_delivered_customer_date=est + dt.timedelta(hours=hours)))])
    assert clean[0].delivery_delay_days == delay
    assert clean[0].is_delivered is True


@pytest.mark.parametrize("value,category,message", [
    (0.01, "Low Value Payment", None), (100.0, "Low Value Payment", None),
    (100.01, "Medium Value Payment", None), (1000.0, "Medium Value Payment", None),
    (1000.01, "High Value Payment", None), (50000.0, "High Value Payment", None),
    (None, None, "Invalid payment value"), (0.0, None, "Invalid payment value"),
    (50000.01, None, "Payment value too high"), (float("nan"), None, "Payment value too high")])
def test_payment_bands(spark, value, category, message):
    after = image(E.PAYMENTS, id=1, order_id="o1", payment_type="voucher", payment_value=value)
    clean, errors, _ = run(spark, E.PAYMENTS, [change(1, "c", after=after)])
    if message is None:
        assert clean[0].payment_category == category
        assert clean[0].is_high_value == (value > 1000)
    else:
        assert [e.error_message for e in errors] == [message]


@pytest.mark.parametrize("name,group", [
    ("ELETRONICOS", "Electronics"), ("fashion_esporte", "Fashion"),
    ("casa_construcao", "Home"), ("transport", "Sports"), ("telefonia", "Other")])
def test_category_groups(spark, name, group):
    after = image(E.PRODUCTS, product_id="p", product_category_name=name)
    clean, _, _ = run(spark, E.PRODUCTS, [change(1, "r", after=after)])
    assert clean[0].category_group == group


@pytest.mark.parametrize("state,region", [("SP", "Southeast"), ("PR", "South"), ("MA", "Northeast"),
                                          ("DF", "Central-West"), ("ES", "North"), ("sp", "North")])
def test_regions(spark, state, region):
    after = image(E.CUSTOMERS, customer_id="c", customer_unique_id="u", customer_city="x",
                  customer_state=state)
    clean, _, _ = run(spark, E.CUSTOMERS, [change(1, "c", after=after)])
    assert clean[0].state_region == region


@pytest.mark.parametrize("score,category,positive", [(1, "Poor", False), (2, "Fair", False),
                                                      (3, "Good", True), (5, "Excellent", True)])
def test_review_categories(spark, score, category, positive):
    after = image(E.REVIEWS, review_id="r", order_id="o", review_score=score)
    clean, _, _ = run(spark, E.REVIEWS, [change(1, "c", after=after)])
    assert (clean[0].review_category, clean[0].is_positive_review) == (category, positive)


def test_stream_store_with_compaction_equals_batch(spark, tmp_path):
    from quayside.streaming import pipeline as sp
    root = str(tmp_path / "store")
    store = sp.EntityStore(root, E.ORDERS)
    batches = [
        [change(1, "c", after=order("a")), change(2, "c", after=order("b"))],
        [change(3, "u", before=order("a"), after=order("a", status="shipped")),
         change(4, "c", after=order("c", cid=None))],
        [change(5, "d", before=order("b")), change(6, "c", after=order("d", status=None))],
    ]
    everything = []
    for i, rows in enumerate(batches):
        sp.write_batch(feed(spark, E.ORDERS, rows), i, store)
        everything += rows
        if i == 1:
            assert sp.compact(spark, root, E.ORDERS) == 1
    sp.write_batch(feed(spark, E.ORDERS, batches[0]), 3, store)   # redelivered, late
    got = sorted(map(tuple, sp.stored_clean(spark, root, E.ORDERS).collect()))
    want = sorted(map(tuple, cl.clean_table(feed(spark, E.ORDERS, everything), E.ORDERS).collect()))
    assert got == want and {r[0] for r in got} == {"a"}
    assert sorted(r.seq for r in sp.stored_errors(spark, root, E.ORDERS).collect()) == [4]
    assert sorted(r.seq for r in sp.stored_unrouted(spark, root, E.ORDERS).collect()) == [6]


def test_json_feed_keeps_malformed_lines_aside(spark, tmp_path):
    from quayside.sources.feeds import CORRUPT, ISO_MICROS, read_json_feed
    rows = [change(1, "c", after=order("a")),
            change(2, "u", before=order("a"), after=order("a", status="shipped"))]
    path = str(tmp_path / "feed")
    feed(spark, E.ORDERS, rows).write.option("timestampNTZFormat", ISO_MICROS).json(path)
    # A deliberately cut-off line, made up for the test.
    with open(tmp_path / "feed" / "broken.json", "w") as fh:
        fh.write('{"seq": 3, "op": "c", "after": {"order_id": "b"\n')
    back = read_json_feed(spark, path, E.ORDERS).cache()
    good = back.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    assert sorted(map(tuple, good.collect())) == sorted(map(tuple, feed(spark, E.ORDERS, rows).collect()))
    assert [r[CORRUPT] for r in back.where(F.col(CORRUPT).isNotNull()).collect()] == [
        '{"seq": 3, "op": "c", "after": {"order_id": "b"']
    assert [(r.order_id, r.order_status) for r in cl.clean_table(good, E.ORDERS).collect()] == [
        ("a", "shipped")]
