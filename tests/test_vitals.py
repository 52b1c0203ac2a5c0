"""As-of joins, alarms, timelines and signal coverage against plain comparisons of all rows."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pytest

from casetrail import DEFAULT_MARK
from casetrail.operators import export, tracks, vitals
from casetrail.plans import catalog
from casetrail.sources.tables import ETL_META_SCHEMA

HOUR = 3_600_000
PACKETS = "device_id string, case_id string, start_ts bigint, end_ts bigint, type string, format string, srate string, " \
          "ts bigint, val array<double>"


def order(value):
    """Sort key under which None comes first."""
    return value is not None, value if value is not None else 0


def test_alarms_get_the_last_values_before_them(spark):
    rng = random.Random(4)
    day = 24 * HOUR
    alarm_rows = {(f"d{rng.randrange(4)}", rng.randrange(day - 900, day + 900), rng.choice([None, "", "hr"]))
                  for _ in range(80)}
    packets = [(f"d{rng.randrange(3)}", None, 0, 0, rng.choice([None, "HR", "SPO2"]), rng.choice(["num", "num", "wav"]),
                None, rng.randrange(day - 900, day + 900),
                rng.choice([None, [], [None], [1.0, 5.0], [7.0, None], [3.0]])) for _ in range(150)]
    packets += packets[:30]
    values = vitals.numeric_values(spark.createDataFrame(packets, PACKETS).repartition(3))
    rows = spark.createDataFrame(list(alarm_rows), "device_id string, alarm_ts bigint, alarm string")
    found = [tuple(r) for r in vitals.alarm_vitals(rows, values, max_age_ms=200).collect()]
    expected = []
    for device, at, alarm in alarm_rows:
        best = {}
        for d, _, _, _, kind, form, _, ts, val in packets:
            known = [x for x in val or [] if x is not None]
            if d == device and form == "num" and known and at - 200 <= ts <= at:
                best[kind] = max(best.get(kind, (ts, known[-1])), (ts, known[-1]))
        expected += [(device, at, alarm, kind, *m) for kind, m in best.items()] or [(device, at, alarm, None, None, None)]
    assert sorted(map(str, found)) == sorted(map(str, expected))


def test_timeline_carries_values_forward_inside_their_case(spark):
    rng = random.Random(6)
    minute, day = 60_000, 24 * HOUR
    points = [(f"d{rng.randrange(2)}", rng.choice([None, "c1", "c2"]), 0, 0, rng.choice([None, "HR", "SPO2"]),
               rng.choice(["num", "num", "NUM"]), None, day + rng.randrange(-20 * minute, 20 * minute),
               rng.choice([None, [], [None], [1.0, 4.0], [6.0, None]])) for _ in range(120)]
    means = vitals.minute_means(spark.createDataFrame(points, PACKETS).repartition(3))
    found = {tuple(r)[:4]: (pytest.approx(r.value), r.age_min) for r in vitals.case_vitals_timeline(means).collect()}
    samples = defaultdict(list)
    for device, case, _, _, kind, form, _, ts, val in points:
        if form == "num":
            samples[device, case, ts // minute * minute, kind] += [x for x in val or [] if x is not None]
    samples = {key: sum(x) / len(x) for key, x in samples.items() if x}
    expected = {}
    for device, case, at, _ in samples:
        for kind in (None, "HR", "SPO2"):
            known = [m for d, c, m, k in samples if (d, c, k) == (device, case, kind) and m <= at]
            if known:
                expected[device, case, at, kind] = (samples[device, case, max(known), kind], (at - max(known)) // minute)
    assert found == expected


def test_reconciliation_names_what_became_of_each_case(spark):
    cases = "device_id string, case_id string, start_ts bigint, end_ts bigint"
    history = [("a", "1", 0, 5), ("a", None, 1000, 9), ("a", "3", 2000, 9), ("gone", "4", 3000, 9), ("b", "5", 999, 1000)]
    found = export.reconcile_ledger(
        spark.createDataFrame(history, cases), spark.createDataFrame([("a", None, 1000, 9)] * 2, cases),
        spark.createDataFrame([("a",), ("b",)], "id string"),
        spark.createDataFrame([("19700101_000000",)] * 2 + [("elsewhere",), ("",)], "datetimestring string"))
    assert sorted(map(str, (tuple(r)[:3] + (r.status,) for r in found.collect()))) == sorted(map(str, [
        ("a", "1", "19700101_000000", "exported"), ("b", "5", "19700101_000000", "exported"),
        ("a", None, "19700101_000001", "due"), ("a", "3", "19700101_000002", "missed"),
        ("gone", "4", "19700101_000003", "unknown_device"),
        (None, None, "elsewhere", "no_case"), (None, None, "", "no_case")]))


@pytest.mark.parametrize("state_mark", [100, DEFAULT_MARK + 40_000])
def test_history_and_due_cases_come_from_one_explode(spark, scratch, monkeypatch, state_mark):
    """Made-up messages on both sides of both marks; their packets can be older or newer than the message."""
    rng = random.Random(4)
    times = [50, 20_000, *range(DEFAULT_MARK, DEFAULT_MARK + 90_000, 5_000)]
    rows = []
    for device in ("a", "b", None):
        for ts in times:
            sent = [{"ts": (ts + rng.choice([0, -30_000, 10_000])) / 1000, "val": [1]} for _ in range(3)]
            text = rng.choice([json.dumps([{"type": "HR", "data": sent}])] * 5 + [None, "[]", "odd"])
            rows += [(device, 1, ts, None, None, None, None, text)] * rng.choice([1, 2])
            rows.append((device, 2, ts, None, rng.choice([None, "x", "y", ""]), None, None, None))
    frames = {
        "ts_kv": spark.createDataFrame(rows, "entity_id string, key int, ts bigint, bool_v boolean, str_v string, "
                                             "long_v bigint, dbl_v double, json_v string"),
        "ts_kv_dictionary": spark.createDataFrame([("tracks", 1), ("caseid", 2)], "key string, key_id int"),
        "device": spark.createDataFrame([("a", "one")], "id string, name string"),
        "etl_meta": spark.createDataFrame([("a", state_mark, "x", "one", state_mark)], ETL_META_SCHEMA),
        "uploaded": spark.createDataFrame([], "datetimestring string"),
    }
    for name, frame in frames.items():
        frame.write.parquet(f"{scratch}/{name}.parquet")
    expected = [sorted(map(str, p(spark, scratch).summary.collect())) for p in (catalog.history_plan, catalog.plan)]
    assert expected[0] != expected[1] and all(expected)
    explode, calls = tracks.explode_tracks, []
    monkeypatch.setattr(tracks, "explode_tracks", lambda *a, **k: calls.append(1) or explode(*a, **k))
    found = catalog.export_reconciliation(spark, scratch).collect()
    assert len(calls) == 1 and len(found) == len(expected[0])
    assert [sorted(map(str, frame.collect())) for frame in catalog.history_and_due(spark, scratch)] == expected
