"""Meter silence gaps and case duration statistics on built rows (invented meters and times)."""

from __future__ import annotations

import random

from casetrail.operators import cases, meters

TS_KV_SCHEMA = ("entity_id string, key int, ts bigint, bool_v boolean, str_v string, long_v bigint, "
                "dbl_v double, json_v string")


def test_meter_gaps_equal_consecutive_pairs(spark):
    rng = random.Random(5)
    rows = []
    for m in range(4):
        times = sorted(rng.randrange(0, 40 * meters.DAY_MS) for _ in range(rng.randrange(1, 25)))
        rows += [(f"m{m}", 30, t, None, None, 7, None, None) for t in times]
    rows += rows[:3]  # repeated readings
    rows.append(("other", 31, 5, None, None, None, 1.0, None))
    ts_kv = spark.createDataFrame(rows, TS_KV_SCHEMA)
    dictionary = spark.createDataFrame([("meter_serial_no", 30), ("flow", 31)], "key string, key_id int")
    span = 36 * 3600_000
    got = sorted(tuple(r) for r in meters.meter_reading_gaps(ts_kv, dictionary, span).collect())
    want = []
    for m in {r[0] for r in rows if r[1] == 30}:
        times = sorted(r[2] for r in rows if r[0] == m and r[1] == 30)
        want += [(m, a, b, b - a) for a, b in zip(times, times[1:]) if b - a > span]
    assert got == sorted(want) and want


def test_case_duration_stats(spark):
    day = 86_400_000
    c = spark.createDataFrame(
        [("d", "a", 0, 10), ("d", "b", 100, 130), ("d", "c", 200, 400), ("d", "e", day + 5, day + 5)],
        "device_id string, case_id string, start_ts bigint, end_ts bigint")
    got = {str(r.day): (r.n_cases, r.min_duration_ms, r.max_duration_ms, r.mean_duration_ms, r.median_duration_ms)
           for r in cases.case_duration_stats(c).collect()}
    assert got == {"1970-01-01": (3, 10, 200, 80.0, 30), "1970-01-02": (1, 0, 0, 0.0, 0)}


def brute_force_gaps(case_rows, packet_rows):
    """Gaps between consecutive cases of each device and the packets strictly inside, by plain loops."""
    out = []
    for dev in {c[0] for c in case_rows}:
        spans = sorted((c[2], c[3]) for c in case_rows if c[0] == dev)
        covered = None
        for start, end in spans:
            if covered is not None and start > covered:
                n = sum(1 for p in packet_rows if p[0] == dev and p[1] is not None and covered < p[1] < start)
                out.append((dev, covered, start, start - covered, n))
            covered = end if covered is None else max(covered, end)
    return sorted(out)


def test_case_gap_report_equals_brute_force(spark):
    from casetrail.operators import intervals

    day = 86_400_000
    # invented monitors: overlapping, touching and nested cases, a one-ms gap,
    # a gap of four months and a device with a single case
    case_rows = [
        ("d1", "a", 0, 100), ("d1", "b", 50, 120), ("d1", "c", 120, 130), ("d1", "d", 131, 140),
        ("d1", "e", 500, 900), ("d1", "f", 600, 700), ("d1", "g", 4 * 30 * day, 4 * 30 * day + 10),
        ("d2", "x", 10, 20), ("d2", None, 40, 60),
        ("d3", "solo", 0, 5),
    ]
    rng = random.Random(11)
    packet_rows = [(d, rng.randrange(-50, 1000)) for d in ("d1", "d2", "d3", "d4") for _ in range(150)]
    packet_rows += [("d1", t) for t in (100, 120, 130, 131, 140, 499, 500, 2 * day, 2 * day)]
    packet_rows += [("d2", None), ("d2", 30), ("d2", 30)]
    packets = spark.createDataFrame(packet_rows, "device_id string, ts bigint")
    cases_df = spark.createDataFrame(case_rows, "device_id string, case_id string, start_ts bigint, end_ts bigint")
    want = brute_force_gaps(case_rows, packet_rows)
    for broadcast_rows in (200_000, 0):
        got = sorted(tuple(r) for r in intervals.case_gap_report(
            packets, cases_df, bucket_ms=100, max_buckets=4, broadcast_rows=broadcast_rows).collect())
        assert got == want
    assert any(g[4] == 0 for g in want) and any(g[3] > 30 * day for g in want)
