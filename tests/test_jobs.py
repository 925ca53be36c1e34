"""File sinks, ranking helpers, the daily changelog, models and plan shapes."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from quayside import entities as E
from quayside.operators import changelog as cl
from quayside.operators.ranking import global_rank, top_k
from quayside.plans import exports, models, ods, replay, views
from quayside.sources.feeds import read_feed


def test_json_batches_roundtrip(spark, sf01):
    orders = ods.ods_orders_sync(spark, sf01)
    n = orders.count()
    summary = exports.json_batch_export(spark, sf01, max_rows=500).first()
    assert summary.total_rows == n
    assert summary.max_rows_in_file <= 500
    assert summary.files >= math.ceil(n / 500)


def test_multi_sink_fans_out_by_predicate(spark, sf01):
    payments = ods.ods_payments_sync(spark, sf01).collect()
    got = Counter(r.sink for r in exports.multi_sink(spark, sf01).collect())
    assert got["all_payments"] == len(payments)
    assert got["high_value"] == sum(1 for p in payments if p.is_high_value)
    assert got["vouchers"] == sum(1 for p in payments if p.payment_type == "voucher")
    assert got.get("deleted", 0) == sum(1 for p in payments if p.is_deleted is True)


def test_document_routing(spark, sf01):
    reviews = {r.order_id: r for r in ods.ods_reviews_sync(spark, sf01).collect()}
    docs = exports.document_routing(spark, sf01).collect()
    assert len(docs) == len(reviews)
    for d in docs:
        assert d.index_name == "reviews_" + reviews[d.doc_id].review_category.lower()


def test_top_k_matches_brute_force_on_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randint(1, 5)}", i, rng.randint(0, 50))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    got = {(r.g, r.rank): (r.v, r.id) for r in top_k(
        df, ["g"], [F.desc("v"), F.asc("id")], 3, salt=F.col("id"), slices=7).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        best = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        for i, r in enumerate(best):
            want[(g, i + 1)] = (r[2], r[1])
    assert got == want


def test_global_rank_is_dense_and_ordered(spark):
    rng = random.Random(4)
    seqs = rng.sample(range(10_000_000), 5000)
    df = spark.createDataFrame([(s, s % 3 == 0) for s in seqs], "seq long, snap boolean")
    df = df.withColumn("_phase", F.when(F.col("snap"), 0).otherwise(1))
    got = {r.seq: r.rank for r in global_rank(
        df, ["_phase", "seq"], [F.col("_phase"), F.floor(F.col("seq") / 1000)]).collect()}
    order = sorted(seqs, key=lambda s: (0 if s % 3 == 0 else 1, s))
    assert got == {s: i + 1 for i, s in enumerate(order)}


def test_changelog_output_matches_recomputation(spark, sf001):
    """Counts after each arrival date, recomputed from scratch, must equal the
    running sums of the emitted changes."""
    feed = read_feed(spark, sf001, E.ORDERS).withColumn("d", F.to_date("arrived_at"))
    dates = sorted(r.d for r in feed.select("d").distinct().collect())
    emitted = replay.changelog_output(spark, sf001).collect()
    state: dict[str, int] = {}
    by_date: dict = {}
    for r in emitted:
        by_date.setdefault(r.batch_date, []).append(r)
    for d in dates:
        for r in by_date.get(d, []):
            if r.kind in ("+I", "+U"):
                state[r.order_status] = r.order_count
            elif r.kind == "-D":
                state.pop(r.order_status)
        fresh = cl.clean_table(feed.where(F.col("d") <= d).drop("d"), E.ORDERS)
        want = {r.order_status: r["count"] for r in fresh.groupBy("order_status").count().collect()}
        assert state == want, d


def test_models_of_empty_feeds_have_no_rows(spark, tmp_path):
    for e in E.ALL:
        spark.createDataFrame([], e.envelope_schema).write.parquet(f"{tmp_path}/{e.feed}.parquet")
    for model in (models.late_delivery_model, models.review_score_model, models.customer_value_clusters):
        assert model(spark, str(tmp_path)).collect() == []


def test_models_produce_held_out_predictions(spark, sf01):
    late = models.late_delivery_model(spark, sf01).collect()
    assert late and all(0.0 <= r.p_late <= 1.0 for r in late)
    reviews = models.review_score_model(spark, sf01).collect()
    assert reviews and all(1 <= r.predicted_score <= 5 for r in reviews)
    clusters = models.customer_value_clusters(spark, sf01).collect()
    assert len({r.customer_id for r in clusters}) == len(clusters)
    assert {r.cluster for r in clusters} <= {0, 1, 2, 3}
    forecast = models.category_demand_forecast(spark, sf01).collect()
    groups = {r.category_group for r in forecast}
    assert len(forecast) == 7 * len(groups) and all(r.forecast_items >= 0 for r in forecast)


def test_models_score_every_order_and_review(spark, sf01):
    late = models.late_delivery_model(spark, sf01).collect()
    assert sorted(r.order_id for r in late) == sorted(r.order_id for r in models.live_clean(spark, sf01, models.E.ORDERS).select("order_id").collect())
    still_open = [r for r in late if r.late is None]
    assert still_open and all(r.held_out and r.p_late is not None for r in still_open)
    assert {r.held_out for r in late if r.late is not None} == {True, False}
    reviews = models.review_score_model(spark, sf01).collect()
    assert len(reviews) == models.review_texts(spark, sf01).count()
    assert {r.held_out for r in reviews} == {True, False}
    print("orders", len(late), sum(r.held_out and r.late is not None for r in late), "reviews", len(reviews), sum(r.held_out and r.review_score is not None for r in reviews))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_stay_in_the_jvm(spark, sf01):
    for df in [ods.ods_order_items_sync(spark, sf01), views.mv_realtime_daily_metrics(spark, sf01),
               views.mv_category_revenue_analysis(spark, sf01)]:
        text = plan_text(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in text


def test_feed_scan_reads_only_captured_fields(spark, sf01):
    text = ods.ods_reviews_sync(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "review_comment_message" not in text
    assert os.path.basename(sf01) in text


def test_table_profile_matches_direct_statistics(spark, sf001):
    from quayside.plans import audits
    got = {(r.table_name, r.column_name): r for r in audits.table_profile(spark, sf001).collect()}
    for e in E.ALL:
        df = ods.clean(spark, sf001, e)
        row = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns],
                     *[F.count(c).alias(f"n_{c}") for c in df.columns]).first()
        total = df.count()
        for c in df.columns:
            r = got[(e.name, c)]
            assert (r.rows, r.nulls, r.distinct_values) == (total, total - row[f"n_{c}"], row[c])


def test_catalog_bootstrap_is_idempotent(spark, sf001, tmp_path):
    from quayside.plans import catalog
    first = catalog.catalog_bootstrap(spark, sf001, str(tmp_path)).collect()
    again = catalog.catalog_bootstrap(spark, sf001, str(tmp_path)).collect()
    assert sorted(first) == sorted(again)
    tables = {(r.database, r.table) for r in first}
    assert len(tables) == 12
    orders_cols = [r.column for r in first if r.table == "ods_orders"]
    assert orders_cols == E.ORDERS.clean_columns
    n = spark.table("ods_clean.ods_orders").count()
    assert n == ods.ods_orders_sync(spark, sf001).count()


def test_existing_tables_are_left_alone(spark, tmp_path):
    from quayside.plans.catalog import ensure_table
    spark.createDataFrame([(1, "mine")], "id int, note string").write.saveAsTable("default.kept_orders")
    ensure_table(spark, "default.kept_orders", spark.range(3), str(tmp_path / "other"))
    assert [tuple(row) for row in spark.table("default.kept_orders").collect()] == [(1, "mine")]


def test_cards_read_stored_views_like_computed_ones(spark, sf001, tmp_path):
    from quayside.plans import dashboards as d
    from quayside.plans import refresh
    store = str(tmp_path / "views")
    refresh.refresh_views(spark, sf001, store)
    stored = refresh.StoredViews(spark, store)
    cards = [d.dash_daily_orders, d.dash_daily_revenue, d.dash_top_categories,
             d.dash_late_delivery_rate, d.dash_cancellation_rate, d.dash_status_distribution,
             d.dash_customer_segments, d.dash_category_revenue, d.dash_weekday_pattern,
             d.dash_payment_share, d.dq_daily_errors, d.dq_errors_by_table,
             d.dq_recent_messages, d.dq_success_rate]
    for card in cards:
        want = card(spark, sf001).collect()
        got = card(spark, sf001, views=stored).collect()
        assert got == want, card.__name__
