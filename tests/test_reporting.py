"""The reporting store run from streams equals the batch results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from quayside import entities as E
from quayside.plans import ods
from quayside.plans.views import DEFAULT_AS_OF, FeedSource
from quayside.streaming import reporting


def test_live_cards_equal_batch_cards(spark, sf001):
    got = reporting.live_reporting_run(spark, sf001)
    cards = reporting.all_cards(spark, sf001, DEFAULT_AS_OF, None, FeedSource(spark, sf001))
    want = reduce(DataFrame.unionByName, [reporting.card_cells(name, card) for name, card in cards.items()])
    got, want = (sorted(map(tuple, rows.collect()), key=repr) for rows in (got, want))
    assert len({row[0] for row in want}) >= 13
    assert got == want


def test_snapshots_change_no_table(spark, sf001):
    got = {row.table_name: row for row in reporting.clean_table_compaction(spark, sf001).collect()}
    for e in E.ALL:
        assert got[e.name].clean_rows == ods.clean(spark, sf001, e).count(), e.name
        assert got[e.name].differing_rows == 0
    assert sum(row.removed_keys for row in got.values()) > 0


def test_latency_covers_every_change(spark, sf001):
    rows = reporting.stream_visibility_latency(spark, sf001).collect()
    changes = {e.name: spark.read.parquet(f"{sf001}/{e.feed}.parquet").select("seq").distinct().count() for e in E.ALL}
    assert {row.table_name: row.changes for row in rows} == changes
    assert all(0 <= row.p50_ms <= row.p95_ms for row in rows)


def test_error_tables_are_stored_by_date(spark, sf001, tmp_path):
    rows = ods.ods_error_tables(spark, sf001, str(tmp_path)).count()
    assert rows == ods.all_errors(spark, sf001).count() > 0
    assert list(tmp_path.glob("orders/error_date=*"))
