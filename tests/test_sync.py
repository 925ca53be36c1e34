"""Tables built from a bulk-loaded snapshot and the stream behind it."""

from __future__ import annotations

import pytest

from quayside import entities as E
from quayside.plans import ods
from quayside.sources.feeds import read_feed
from quayside.streaming import pipeline as sp
from quayside.streaming import sync
from quayside.streaming.replay import crash_once


def rows(frame):
    return sorted(map(str, frame.collect()))


def test_tables_equal_the_batch_results_row_for_row(spark, sf01):
    store = sync.sync_all(spark, sf01, ranges=2)
    errors = ods.ods_error_tables(spark, sf01).persist()
    for e in E.ALL:
        assert rows(sp.stored_clean(spark, store, e)) == rows(ods.clean(spark, sf01, e)), e.name
        mine = errors.where(errors.table_name == e.name)
        assert rows(sp.stored_errors(spark, store, e).select(*mine.columns)) == rows(mine), e.name
        assert sp.EntityStore(store, e).committed(spark)[0] == sp.SNAPSHOT_BATCH


def test_a_load_that_was_cut_off_starts_anew(spark, sf001, tmp_path):
    e, root = E.PRODUCTS, str(tmp_path)
    changes = read_feed(spark, sf001, e)
    with pytest.raises(RuntimeError):
        sp.write_batch(changes.where("op = 'r'"), sp.SNAPSHOT_BATCH, sp.EntityStore(f"{root}/store", e), crash_once(sp.SNAPSHOT_BATCH, "events"))
    assert sp.stored_clean(spark, f"{root}/store", e).count() == 0
    sync.sync_entity(spark, sf001, e, root)
    sync.load_snapshot(spark, changes.where("false"), e, f"{root}/store")  # done already, so nothing is replaced
    assert rows(sp.stored_clean(spark, f"{root}/store", e)) == rows(ods.clean(spark, sf001, e))
    assert sp.compact(spark, f"{root}/store", e) == 0
    assert rows(sp.stored_clean(spark, f"{root}/store", e)) == rows(ods.clean(spark, sf001, e))
