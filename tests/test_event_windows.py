"""Event-time operators against brute-force replays in plain Python.

Each test collects the usable messages (a small table) and replays the
operator's definition row by row, then compares with the Spark job. One
built table puts most rows on a single hot key. Its rows fall into several
blocks, which the ordered scans must stitch together correctly.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from quayside.plans import event_windows as ew
from quayside.sources.messages import MESSAGE_SCHEMA, amount_messages


EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    """Made-up messages: one key holds most rows over ~3 days, others sparse,
    with equal event times, NULL keys, bad payloads and redelivered copies."""
    rng = random.Random(5)
    t0 = dt.datetime(2024, 1, 1)
    rows, msg_id = [], 0
    for i in range(700):
        msg_id += 1
        key = "hot" if i % 10 < 8 else f"k{rng.randint(1, 6)}"
        ts = t0 + dt.timedelta(minutes=rng.randint(0, 4300))
        amount = rng.choice(["12.5", "0.1", "7", "-3.25", "100.01"])
        qty = rng.choice(["1", "2", "45", "0", "2.5"])
        payload = f'{{"event": "e", "order_id": "o{i}", "amount": {amount}, "qty": {qty}}}'
        rows.append((msg_id, "shop.orders.json", key, payload, ts,
                     ts + dt.timedelta(seconds=rng.randint(0, 40000))))
    t = t0 + dt.timedelta(hours=5)
    for extra in ['{"amount": "5"}', '{"amount": 1', 'null', '{"amount": null}']:
        msg_id += 1
        rows.append((msg_id, "shop.orders.json", "hot", extra, t, t))
    msg_id += 1
    rows.append((msg_id, "shop.orders.json", None, '{"amount": 3}', t, t))
    rows.append((msg_id + 1, "shop.orders.json", "hot", '{"amount": 4}', t, t))
    rows.append((msg_id + 1, "shop.orders.json", "hot", '{"amount": 4}', t, t))
    path = str(tmp_path_factory.mktemp("hot"))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(4).write.parquet(
        os.path.join(path, "shop_messages.parquet"))
    return path


@pytest.fixture(scope="module", autouse=True)
def small_blocks(spark):
    """Keeps tables as small as these in several blocks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module", params=["hot", "sf0.01", "odd"])
def base(request, hot_dir, data_dir):
    return hot_dir if request.param == "hot" else os.path.join(data_dir, request.param)


def messages(spark, base):
    rows = amount_messages(spark, base).collect()
    by_key = defaultdict(list)
    for r in rows:
        by_key[r.msg_key].append(r)
    for k in by_key:
        by_key[k].sort(key=lambda r: (r.event_ts, r.msg_id))
    return rows, by_key


def close(a, b):
    return a is None and b is None or (a is not None and b is not None and abs(a - b) < 1e-6)


def test_keyed_running_sum(spark, base):
    _, by_key = messages(spark, base)
    want = {}
    for rows in by_key.values():
        total = Decimal(0)
        for r in rows:
            total += Decimal(repr(r.value))
            want[r.msg_id] = float(total)
    got = {r.msg_id: r.running_total for r in ew.keyed_running_sum(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(close(got[k], want[k]) for k in want)


def test_count_window(spark, base):
    _, by_key = messages(spark, base)
    want = {}
    for key, rows in by_key.items():
        for g in range(len(rows) // 3):
            part = rows[3 * g:3 * g + 3]
            want[(key, g + 1)] = (float(sum(Decimal(repr(r.value)) for r in part)), part[2].msg_id)
    got = {(r.msg_key, r.group_no): (r.total, r.last_msg_id)
           for r in ew.count_window(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(close(got[k][0], want[k][0]) and got[k][1] == want[k][1] for k in want)


def test_over_rows_max(spark, base):
    _, by_key = messages(spark, base)
    want = {}
    for rows in by_key.values():
        for i, r in enumerate(rows):
            want[r.msg_id] = max(x.value for x in rows[max(0, i - 2):i + 1])
    got = {r.msg_id: r.max_last3 for r in ew.over_rows_max(spark, base).collect()}
    assert got == want


def ttl_totals(by_key, ttl):
    out = {}
    for rows in by_key.values():
        total, prev = Decimal(0), None
        for r in rows:
            if prev is None or (r.event_ts - prev).total_seconds() > ttl:
                total = Decimal(0)
            total += Decimal(repr(r.value))
            prev = r.event_ts
            out[r.msg_id] = float(total)
    return out


def test_keyed_state_ttl(spark, base):
    _, by_key = messages(spark, base)
    want = ttl_totals(by_key, 3600)
    got = {r.msg_id: r.running_total for r in ew.keyed_state_ttl(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(close(got[k], want[k]) for k in want)


def test_event_time_timer(spark, base):
    _, by_key = messages(spark, base)
    totals = ttl_totals(by_key, 3600)
    want = {}
    for key, rows in by_key.items():
        for fire in {r.event_ts + dt.timedelta(minutes=1) for r in rows}:
            latest = [r for r in rows if r.event_ts <= fire][-1]
            want[(key, fire)] = totals[latest.msg_id]
    got = {(r.msg_key, r.fire_ts): r.total for r in ew.event_time_timer(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(close(got[k], want[k]) for k in want)


def merged_sessions(rows, span):
    out, cur = [], None
    for r in rows:
        end = r.event_ts + span(r)
        if cur is None or r.event_ts > cur["end"]:
            cur = {"start": r.event_ts, "end": end, "cnt": 0, "total": Decimal(0)}
            out.append(cur)
        cur["end"] = max(cur["end"], end)
        cur["cnt"] += 1
        cur["total"] += Decimal(repr(r.value))
    return out


def test_session_window(spark, base):
    _, by_key = messages(spark, base)
    want = {}
    for key, rows in by_key.items():
        for s in merged_sessions(rows, lambda r: dt.timedelta(minutes=30)):
            want[(key, s["start"])] = (s["end"], s["cnt"], float(s["total"]))
    got = {(r.msg_key, r.session_start): (r.session_end, r.cnt, r.total)
           for r in ew.session_window(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][:2] == want[k][:2] and close(got[k][2], want[k][2]) for k in want)


def test_dynamic_session_window(spark, base):
    _, by_key = messages(spark, base)
    want = {}
    for key, rows in by_key.items():
        usable = [r for r in rows if r.qty is not None and r.qty > 0]
        for s in merged_sessions(usable, lambda r: dt.timedelta(minutes=r.qty)):
            want[(key, s["start"])] = (s["end"], s["cnt"])
    got = {(r.msg_key, r.session_start): (r.session_end, r.cnt)
           for r in ew.dynamic_session_window(spark, base).collect()}
    assert got == want


def test_watermark_late_data(spark, base):
    rows, _ = messages(spark, base)
    rows = sorted(rows, key=lambda r: (r.published_at, r.msg_id))
    want, seen = {}, None
    for r in rows:
        wm = None if seen is None else seen - dt.timedelta(seconds=3)
        want[r.msg_id] = (wm, wm is not None and r.event_ts < wm)
        seen = r.event_ts if seen is None else max(seen, r.event_ts)
    got = {r.msg_id: (r.watermark, r.is_late) for r in ew.watermark_late_data(spark, base).collect()}
    assert got == want


def test_tumbling_and_sliding(spark, base):
    rows, _ = messages(spark, base)
    for fn, size, step in [(ew.tumbling_window, 60, 60), (ew.sliding_window, 60, 15)]:
        want = defaultdict(lambda: [0, Decimal(0)])
        for r in rows:
            minute = int((r.event_ts - EPOCH).total_seconds() // 60)
            first = (minute - size + step) // step * step
            for start in range(first, minute + 1, step):
                if start <= minute < start + size:
                    w = want[(r.msg_key, EPOCH + dt.timedelta(minutes=start))]
                    w[0] += 1
                    w[1] += Decimal(repr(r.value))
        got = {(r.msg_key, r.window_start): (r.cnt, r.total) for r in fn(spark, base).collect()}
        assert got.keys() == want.keys()
        assert all(got[k][0] == want[k][0] and close(got[k][1], float(want[k][1])) for k in want)


def test_vectorized_window_mean(spark, base):
    groups = defaultdict(list)
    for r in amount_messages(spark, base).collect():
        groups[r.msg_key, r.event_ts.replace(minute=0, second=0, microsecond=0)].append(Decimal(repr(r.value)))
    got = {(r.msg_key, r.window_start): (r.window_end - r.window_start, r.mean_amount)
           for r in ew.vectorized_window_mean(spark, base).collect()}
    want = {key: (dt.timedelta(hours=1), pytest.approx(float(sum(values) / len(values)))) for key, values in groups.items()}
    assert got == want


def test_a_busy_key_spans_several_blocks(spark, hot_dir):
    from quayside.operators.ordered_scan import OrderedBlocks
    rows = OrderedBlocks(amount_messages(spark, hot_dir), ["msg_key"], ew.ORDER).rows
    assert rows.where("msg_key = 'hot'").select("block").distinct().count() >= 4


def test_timer_needs_few_joins(spark, hot_dir):
    plan = ew.event_time_timer(spark, hot_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") <= 4
