"""Money helpers and ordered scans against plain Python on built rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from quayside.functions.money import half_up_div, r2_avg, r_ratio, to_cents
from quayside.operators.ordered_scan import running_max, running_sums


def test_half_up_division_matches_decimal(spark):
    rng = random.Random(1)
    pairs = [(rng.randint(-10_000, 10_000), rng.randint(1, 400)) for _ in range(3000)]
    pairs += [(5, 2), (-5, 2), (1, 2), (-1, 2), (0, 7), (3, 0)]
    df = spark.createDataFrame(pairs, "num long, den long")
    got = df.select("num", "den", half_up_div(F.col("num"), F.col("den")).alias("q")).collect()
    for r in got:
        if r.den == 0:
            assert r.q is None
        else:
            want = (Decimal(r.num) / Decimal(r.den)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
            assert r.q == int(want), (r.num, r.den)


def test_money_rounding_is_exact(spark):
    df = spark.createDataFrame([(1.005,), (0.285,), (109.98,), (2.675,)], "v double")
    cents = [r.c for r in df.select(to_cents(F.col("v")).alias("c")).collect()]
    assert cents == [101, 29, 10998, 268]
    one = spark.createDataFrame([(201, 2, 3, 8)], "s long, n long, a long, b long")
    r = one.select(r2_avg(F.col("s"), F.col("n")).alias("avg"),
                   r_ratio(F.col("a"), F.col("b"), 100, 1).alias("pct")).first()
    assert r.avg == 1.01 and r.pct == 37.5


def test_ordered_scans_match_brute_force(spark):
    rng = random.Random(2)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(1500):
        key = "hot" if rng.random() < 0.6 else f"k{rng.randint(1, 4)}"
        ts = t0 + dt.timedelta(minutes=rng.randint(0, 600))
        value = None if rng.random() < 0.1 else rng.randint(-50, 50)
        rows.append((key, ts, i, value))
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, id long, v long")
    order = ["ts", "id"]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several blocks in spite of the size
    out = running_max(df, ["k"], order, F.col("v"), "max_before")
    out = running_max(out, ["k"], order, F.col("v"), "max_upto", inclusive=True)
    out = running_sums(out, ["k"], order, {"total": F.coalesce(F.col("v"), F.lit(0))})
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = {r.id: (r.max_before, r.max_upto, int(r.total)) for r in out.collect()}
    want = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        best, total = None, 0
        for r in seq:
            before = best
            if r[3] is not None:
                best = r[3] if best is None else max(best, r[3])
                total += r[3]
            want[r[2]] = (before, best, total)
    assert got == want


def test_ratios_of_very_large_sums_are_exact(spark):
    rows = [(15_000_000_000_000_007, 40_000_000_000_000_001), (10 ** 16, 10 ** 16), (1, 8 * 10 ** 16), (-(10 ** 16) - 1, 1_000_003), (5, 0)]
    df = spark.createDataFrame(rows, "num long, den long")
    got = [r[0] for r in df.select(r_ratio(F.col("num"), F.col("den"), 100, 2)).collect()]

    def exact(num, den):
        mag = (abs(num) * 20_000 + den) // (2 * den)
        return (mag if num > 0 else -mag) / 100

    assert got == [exact(num, den) if den else None for num, den in rows]
