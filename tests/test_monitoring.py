"""Limit episodes, occupancy, leak suspects, summaries and the research release against plain versions."""

from __future__ import annotations

import datetime
import hashlib
import os
import random
from collections import defaultdict
from statistics import median

import pytest

from casetrail.operators import episodes, meters, occupancy
from casetrail.plans.archive import TelemetryArchive
from casetrail.plans.rollup import TelemetryRollup

DAY = 86_400_000
CASES = "device_id string, case_id string, start_ts bigint, end_ts bigint"
READINGS = "entity_id string, key int, ts bigint, bool_v boolean, str_v string, long_v bigint, dbl_v double, json_v string"
PACKETS = "device_id string, type string, name string, format string, unit string, srate string, ts bigint, " \
          "val array<double>"


@pytest.mark.parametrize("slice_ms", [7, 40, 10_000])
def test_episodes_do_not_depend_on_slices(spark, slice_ms):
    rng = random.Random(12)
    limits = {"HR": (60, 100), "SPO2": (90, None)}
    values = [(rng.choice("ab"), rng.choice("xy"), rng.choice(["HR", "SPO2"]), rng.randrange(-150, 300),
               float(rng.choice([50, 55, 60, 95, 100, 101, 120]))) for _ in range(400)]
    found = episodes.vital_limit_episodes(
        spark.createDataFrame(values, "device_id string, case_id string, name string, ts bigint, value double").repartition(3),
        limits, max_step_ms=9, slice_ms=slice_ms).collect()
    at = defaultdict(dict)
    for *key, ts, value in values:
        at[tuple(key)][ts] = max(value, at[tuple(key)].get(ts, value))
    expected = []
    for key, track in at.items():
        low, high = limits[key[2]]
        side, run = None, []
        for ts, value in [*sorted(track.items()), (10_000, low)]:
            now = "low" if value < low else "high" if high and value > high else None
            if run and (now != side or ts - run[-1][0] > 9):
                worst = (min if side == "low" else max)(v for _, v in run)
                expected.append((*key, side, run[0][0], run[-1][0], len(run), worst))
                run = []
            side = now
            if now:
                run.append((ts, value))
    assert sorted(map(tuple, found)) == sorted(expected)


def test_limited_values_take_the_last_sample_of_numeric_tracks(spark):
    packets = [("a", "M/HR", "HR", "num", None, None, 1, [50.0, 7.0, None]), ("a", "M/HR", "HR", "wav", None, None, 2, [5.0]),
               ("a", "M/HR", "hr", "num", None, None, 3, [5.0]), ("a", None, None, None, None, None, 4, [5.0]),
               ("a", "M/HR", "HR", "num", None, None, 5, [None]), ("a", "M/HR", "HR", "num", None, None, 6, None)]
    found = episodes.limited_values(spark.createDataFrame(packets, PACKETS)).collect()
    assert [tuple(r) for r in found] == [("a", "HR", 1, 7.0)]


def test_occupancy_equals_marking_every_millisecond(spark):
    rng = random.Random(13)
    hour = 40
    cases = [(f"d{rng.randrange(7)}", str(k), start, start + rng.choice([0, 1, 5, 39, 40, 90]))
             for k, start in enumerate(rng.choices(range(-100, 300), k=40))]
    cases.append(("d1", "again", *cases[0][2:]))
    tenant = {"d0": "t1", "d1": "t1", "d2": "t1", "d3": "t2", "d4": "t2"}
    device = spark.createDataFrame([*tenant.items(), ("unused", "t3")], "id string, tenant_id string")
    found = occupancy.monitor_occupancy(spark.createDataFrame(cases, CASES).repartition(3), device, hour_ms=hour).collect()
    busy = defaultdict(lambda: defaultdict(set))
    for monitor, _, start, end in cases:
        for ts in range(start, end + 1):
            busy[tenant.get(monitor), ts // hour * hour][ts].add(monitor)
    expected = {key: (len(set().union(*at.values())), max(map(len, at.values())), sum(map(len, at.values())))
                for key, at in busy.items()}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected


def test_leak_suspects_use_more_than_their_usual_days(spark):
    rng = random.Random(14)
    first = datetime.date(2025, 11, 3)
    used = {(meter, first + datetime.timedelta(days=k)): rng.choice([0, 0, 3, 4, 9, 10])
            for meter in ("a", "b", "still") for k in range(70) if rng.random() < {"a": 0.8, "b": 0.3, "still": 1}[meter]}
    used.update({key: 0 for key in used if key[0] == "still"})
    used["still", first + datetime.timedelta(days=30)] = 1
    usage = [(meter, serial, day, part) for (meter, day), n in used.items() for serial, part in ((1, n - n // 2), (None, n // 2))]
    epoch = datetime.date(1970, 1, 1)
    leaks = [(meter, 9, (day - epoch).days * DAY + rng.choice([0, DAY - 1]), rng.choice([None, False, True]), None, None, None, None)
             for meter, day in used]
    found = meters.meter_leak_suspects(
        spark.createDataFrame(usage, "device_id string, meter_serial_no bigint, day date, used bigint").repartition(3),
        spark.createDataFrame(leaks * 2, READINGS), spark.createDataFrame([("leak", 9)], "key string, key_id int")).collect()
    reported = {(meter, ts // DAY) for meter, _, ts, leak, *_ in leaks if leak}
    expected = []
    for (meter, day), n in used.items():
        before = [m for (other, at), m in used.items() if other == meter and 1 <= (day - at).days <= 28]
        if len(before) >= 7 and n > 2 * median(before):
            expected.append((meter, day, n, float(median(before)), (meter, (day - epoch).days) in reported))
    assert any(row[0] == "still" for row in expected)
    assert sorted(map(tuple, found)) == sorted(expected)


def test_late_readings_correct_the_summaries_of_their_day_only(spark, scratch):
    rng = random.Random(15)
    rows = [(rng.choice("ab"), rng.choice([1, 2]), rng.randrange(-DAY, 3 * DAY), None, rng.choice([None, "x"]),
             rng.choice([None, 4, 7]), rng.choice([None, None, 2.5, -1.0, float("nan"), float("inf")]), None) for _ in range(300)]
    names = spark.createDataFrame([("one", 1)], "key string, key_id int")
    archive = TelemetryArchive(spark, scratch)
    rollup = TelemetryRollup(spark, scratch, archive)
    rollup.refresh(spark.createDataFrame([], READINGS).schema)
    assert rollup.read(names).isEmpty()

    def refreshed(taken):
        frame = spark.createDataFrame(taken + taken[:20], READINGS)
        archive.add(frame)
        rollup.refresh(frame.schema)
        groups = defaultdict(list)
        for entity, key, ts, *_, whole, value, _ in {str(row): row for row in taken}.values():
            value = whole if value is None else value
            if value is not None and abs(value) < float("inf"):
                for span, width in (("hour", DAY // 24), ("day", DAY)):
                    groups[span, entity, key, {1: "one"}.get(key), ts // width * width].append((ts, float(value)))
        found = {tuple(r)[:5]: tuple(r)[5:] for r in rollup.read(names).collect()}
        assert found == {key: (len(g), min(v for _, v in g), max(v for _, v in g),
                               pytest.approx(sum(v for _, v in g) / len(g)), max(g)[1]) for key, g in groups.items()}
        return {os.path.join(where, name) for where, _, files in os.walk(rollup.path) for name in files if name.endswith(".parquet")}

    refreshed([row for row in rows if row[2] < DAY])
    everything = refreshed(rows)
    assert refreshed(rows) == everything
    late = refreshed([*rows, ("late", 1, 5, None, None, 3, None, None)])
    assert {path.split("day=")[1][:10] for path in late ^ everything} == {"1970-01-01"}
