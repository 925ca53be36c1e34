"""Streaming jobs end with what the batch jobs compute."""

from __future__ import annotations

from collections import Counter

from quayside import entities as E
from quayside.plans import ods, views
from quayside.plans.csv_bootstrap import bulk_load_bootstrap
from quayside.sources.feeds import read_feed, source_state
from quayside.streaming import replay as runs
from quayside.streaming.joins import order_payment_join


def test_restart_recovery_equals_batch(spark, sf01):
    got = {r.table_name: (r.clean_rows, r.error_rows, r.unrouted_rows)
           for r in runs.stream_restart_recovery(spark, sf01).collect()}
    errors = Counter(r.table_name for r in ods.ods_error_tables(spark, sf01).collect())
    unrouted = Counter(r.table_name for r in ods.unrouted_changes(spark, sf01).collect())
    for e in E.ALL:
        clean = ods.clean(spark, sf01, e).count()
        assert got[e.name] == (clean, errors[e.name], unrouted[e.name]), e.name


def test_incremental_metrics_equal_batch_view(spark, sf01):
    inc = sorted(map(tuple, runs.incremental_daily_metrics(spark, sf01).collect()))
    full = sorted(map(tuple, views.mv_realtime_daily_metrics(spark, sf01).collect()))
    assert inc == full


def test_stream_join_equals_batch_join(spark, sf01):
    batch = order_payment_join(read_feed(spark, sf01, E.ORDERS), read_feed(spark, sf01, E.PAYMENTS))
    stream = runs.stream_equi_join(spark, sf01).select(*batch.columns)
    assert sorted(map(tuple, stream.collect())) == sorted(map(tuple, batch.collect()))


def test_rolling_sink_keeps_every_payload_once(spark, sf01):
    from quayside.sources.messages import read_messages
    want = Counter(r.payload for r in read_messages(spark, sf01).dropDuplicates(["msg_id"]).collect())
    got = Counter(r.value for r in runs.rolling_file_sink(spark, sf01).collect())
    assert got == want


def test_text_lines(spark, sf01):
    msgs = (read_feed(spark, sf01, E.REVIEWS).dropDuplicates(["seq"])
            .select("after.review_comment_message").collect())
    want = Counter()
    for (m,) in msgs:
        if m is not None:
            want.update((m + "\n").split("\n")[:-1])
    assert Counter(r.value for r in runs.text_file_scan(spark, sf01).collect()) == want


def test_bulk_load_counts(spark, sf01):
    got = {r.table_name: r.record_count for r in bulk_load_bootstrap(spark, sf01).collect()}
    for e in E.ALL:
        assert got[e.name] == source_state(read_feed(spark, sf01, e), e).count(), e.name
    assert got["sellers"] == spark.read.parquet(f"{sf01}/sellers.parquet").count()


def test_window_streams_equal_batch(spark, sf01):
    from quayside.plans import event_windows as ew
    for stream_fn, batch_fn in [(runs.tumbling_window, ew.tumbling_window),
                                (runs.sliding_window, ew.sliding_window),
                                (runs.session_window, ew.session_window),
                                (runs.dynamic_session_window, ew.dynamic_session_window),
                                (runs.keyed_running_sum, ew.keyed_running_sum)]:
        batch = batch_fn(spark, sf01)
        stream = stream_fn(spark, sf01).select(*batch.columns)
        assert sorted(map(tuple, stream.collect())) == sorted(map(tuple, batch.collect())), stream_fn.__name__


def test_error_spike_stream_equals_batch(spark, sf01):
    from quayside.plans import alerts
    batch = alerts.error_spike_alerts(spark, sf01)
    stream = runs.error_spike_alerts(spark, sf01).select(*batch.columns)
    assert sorted(map(tuple, stream.collect())) == sorted(map(tuple, batch.collect()))
