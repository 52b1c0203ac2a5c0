"""Case derivation, the interval join, ranking and state, checked against brute force on built rows.

All identifiers and times are invented for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from casetrail.operators import cases, intervals, ranking

CASE_SCHEMA = "device_id string, case_id string, start_ts bigint, end_ts bigint"
PACKET_SCHEMA = ("device_id string, type string, name string, format string, unit string, srate string, "
                 "ts bigint, val array<double>")


def random_cases(rng, devices=3, per_device=6):
    rows = []
    for d in range(devices):
        for c in range(per_device):
            start = rng.randrange(0, 4 * 3600_000)
            rows.append((f"dev{d}", f"c{c}", start, start + rng.randrange(0, 2 * 3600_000)))
        rows.append((f"dev{d}", None, 10, 20))
    rows.append(("dev0", "same", 100, 100))
    rows.append(("dev0", "SAME", 100, 5000))
    rows.append(("dev1", "long", 1_000, 6 * 3600_000))  # spans many buckets
    rows.append(("dev2", "year", -400 * 86_400_000, 400 * 86_400_000))
    return rows


def random_packets(rng, n=400):
    rows = []
    for _ in range(n):
        d = f"dev{rng.randrange(0, 4)}"
        ts = rng.randrange(-1000, 7 * 3600_000)
        val = rng.choice([None, [], [1.0], [1.0, None], [2.0, 3.0]])
        rows.append((d, "T", "N", rng.choice(["num", "wav", None]), None, "1", ts, val))
    rows += rows[:20]  # exact repeats
    rows.append(("dev0", "T", "N", "num", None, "1", 100, [7.0]))
    rows.append(("dev0", "T", "N", "num", None, "1", 5000, [8.0]))
    return rows


def key(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


def test_points_in_cases_equals_plain_range_join(spark):
    rng = random.Random(7)
    c = spark.createDataFrame(random_cases(rng), CASE_SCHEMA)
    p = spark.createDataFrame(random_packets(rng), PACKET_SCHEMA)
    plain = Counter(key(r) for r in intervals.points_in_cases_range_join(p, c).collect())
    for coarse, most, budget in ((3_600_000, 4, 200_000), (86_400_000, 96, 200_000), (3_600_000, 4, 0)):
        bucketed = intervals.points_in_cases(p, c, bucket_ms=600_000, coarse_ms=coarse, max_buckets=most,
                                             broadcast_rows=budget)
        assert Counter(key(r) for r in bucketed.collect()) == plain
    assert sum(plain.values()) > 50
    inside = Counter(key(r[3:]) for r in intervals.points_in_cases(p, c, 600_000, 3_600_000, 4).collect())
    outside = Counter(key(r) for r in intervals.points_outside_cases(p, c, 600_000, 3_600_000, 4).collect())
    shuffled = Counter(key(r) for r in intervals.points_outside_cases(p, c, 600_000, 3_600_000, 4, 0).collect())
    assert shuffled == outside
    every = Counter(key(r) for r in p.collect())
    assert set(inside) | set(outside) == set(every) and not (set(inside) & set(outside))
    assert sum(outside.values()) + sum(every[k] for k in set(inside)) == sum(every.values())


def test_overlapping_cases_equals_all_pairs(spark):
    rng = random.Random(11)
    rows = random_cases(rng)
    c = spark.createDataFrame(rows, CASE_SCHEMA)
    got = {tuple(r) for r in cases.overlapping_cases(c, bucket_ms=900_000).collect()}
    assert Counter(tuple(r) for r in cases.overlapping_cases(c, 600_000, 3_600_000, 4).collect()) == Counter(got)
    want = set()
    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[1] is not None and b[1] is not None and a[1] < b[1]:
                lo, hi = max(a[2], b[2]), min(a[3], b[3])
                if lo <= hi:
                    want.add((a[0], a[1], b[1], lo, hi))
    assert got == want and len(want) > 3


def test_case_rank_equals_window_rank(spark):
    rng = random.Random(3)
    rows = [(f"d{rng.randrange(3)}", f"c{i}", rng.randrange(0, 5) * 43_200_000 + rng.randrange(2), 0)
            for i in range(60)]
    summary = spark.createDataFrame(rows, CASE_SCHEMA)
    got = {(r.device_id, r.case_id): r.rk for r in ranking.case_rank(summary).collect()}
    window = Window.partitionBy("device_id").orderBy(F.col("start_ts").desc())
    want = {(r.device_id, r.case_id): r.rk for r in summary.withColumn("rk", F.rank().over(window)).collect()}
    assert got == want


def test_latest_case_single_and_ranked(spark):
    rows = [("d1", "b", 10, 20), ("d1", "a", 10, 30), ("d1", None, 10, 40), ("d1", "z", 5, 6),
            ("d2", None, 7, 8), ("gone", "x", 1, 2)]
    summary = spark.createDataFrame(rows, CASE_SCHEMA)
    single = {r.device_id: (r.case_id, r.start_ts, r.end_ts) for r in ranking.latest_case_single(summary).collect()}
    assert single == {"d1": ("b", 10, 20), "d2": (None, 7, 8), "gone": ("x", 1, 2)}
    device = spark.createDataFrame([("d1", "ICU/1 bed "), ("d2", "x")], "id string, name string")
    ranked = {(r.device_id, r.case_id, r.device_name) for r in ranking.latest_case_ranked(summary, device).collect()}
    assert ranked == {("d1", "b", "ICU/1 bed "), ("d1", "a", "ICU/1 bed "), ("d1", None, "ICU/1 bed "),
                      ("d2", None, "x")}


def test_case_intervals_and_variants(spark):
    readings = spark.createDataFrame(
        [("d", "ab12", 5), ("d", "ab12", 9), ("d", "AB12", 7), ("d", " ab12", 8), ("d", None, 1), ("d", None, 3)],
        "device_id string, case_id string, ts bigint")
    got = {(r.case_id, r.start_ts, r.end_ts) for r in cases.case_intervals(readings).collect()}
    assert got == {("ab12", 5, 9), ("AB12", 7, 7), (" ab12", 8, 8), (None, 1, 3)}
