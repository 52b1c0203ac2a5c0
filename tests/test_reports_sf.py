"""Reports over the sf0.01 tables checked against brute force on the collected rows."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from casetrail.operators import export, intervals
from casetrail.plans import catalog


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def points(spark, root):
    return catalog.points_in_cases(spark, root).collect()


def test_numeric_track_stats(spark, root, points):
    got = {(r.device_id, r.case_id, r.type, r.name, r.unit): (r.n_samples, r.min_v, r.max_v, r.mean_v)
           for r in catalog.numeric_track_case_stats(spark, root).collect()}
    samples = defaultdict(list)
    for p in points:
        if p.format == "num":
            samples[(p.device_id, p.case_id, p.type, p.name, p.unit)].extend(x for x in (p.val or []) if x is not None)
    assert set(got) == set(samples)
    for k, xs in samples.items():
        n, lo, hi, mean = got[k]
        assert n == len(xs)
        if xs:
            assert (lo, hi) == (min(xs), max(xs)) and math.isclose(mean, sum(xs) / len(xs), rel_tol=1e-9)
        else:
            assert (lo, hi, mean) == (None, None, None)


def test_points_multi_case(spark, root, points):
    got = {(r.device_id, r.type, r.name, r.format, r.unit, r.srate, r.ts): (r.n_cases, r.case_ids)
           for r in catalog.points_multi_case(spark, root).collect()}
    ids = defaultdict(set)
    for p in points:
        ids[(p.device_id, p.type, p.name, p.format, p.unit, p.srate, p.ts)].add(p.case_id)
    want = {k: (len(v), sorted(v, key=lambda x: (x is not None, x or ""))) for k, v in ids.items() if len(v) >= 2}
    assert got == want


def test_daily_active_cases_within_five_percent(spark, root):
    t = catalog.tables(spark, root)
    readings = t.ts_kv.where(F.col("key") == t.dictionary.where("key = 'caseid'").select("key_id").scalar()) \
        .where(F.col("str_v").isNotNull())
    exact = {r.day: r.n for r in readings.groupBy(F.to_date(F.timestamp_millis("ts")).alias("day"))
             .agg(F.count_distinct("entity_id", "str_v").alias("n")).collect()}
    est = {r.day: r.n_cases_est for r in catalog.daily_active_cases_approx(spark, root).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_single_case_export_equals_its_row_of_the_export(spark, root):
    plan = catalog.plan(spark, root)
    records = {(r.device_id, r.case_id): r for r in plan.records.collect()}
    device_id, case_id = next(iter(records))
    one = catalog.single_case_export(spark, root, device_id.upper(), case_id).collect()
    assert len(one) == 1 and one[0] == records[(device_id, case_id)]
    assert catalog.single_case_export(spark, root, device_id, "no such case").count() == 0
    newest = catalog.single_case_export(spark, root).collect()
    assert len(newest) <= 1


def test_snapshots_replace_their_date_only(spark, root, scratch):
    spark.conf.set("casetrail.storage.root", scratch)
    try:
        first = Counter(map(tuple, catalog.device_snapshot(spark, root, "20260101").collect()))
        catalog.device_snapshot(spark, root, "20260102")
        again = Counter(map(tuple, catalog.device_snapshot(spark, root, "20260101").collect()))
        assert again == first and max(first.values()) == 1
        every = spark.read.parquet(f"{catalog.job_root(spark, root, 'snapshots')}/device_snapshot")
        assert {str(r.ds): r.n for r in every.groupBy("ds").agg(F.count(F.lit(1)).alias("n")).collect()} == {
            "20260101": len(first), "20260102": len(first)}
        words = catalog.dictionary_snapshot(spark, root, "20260101")
        assert words.count() == catalog.tables(spark, root).dictionary.count()
        counts = {r.table: r.rows for r in catalog.remote_telemetry_import(spark, root, "20260101").collect()}
        t = catalog.tables(spark, root)
        assert counts == {"ts_kv": t.ts_kv.count(), "ts_kv_dictionary": t.dictionary.count(),
                          "device": t.device.count()}
    finally:
        spark.conf.unset("casetrail.storage.root")


def test_open_case_reexport_rebuilds_grown_last_cases(spark):
    schema = ("case_id string, start_ts bigint, end_ts bigint, device_id string, type string, name string, "
              "format string, unit string, srate string, ts bigint, val array<double>")
    points = spark.createDataFrame([("c1", 0, 300, "d1", "A", "n", "num", None, "1", t, [1.0]) for t in (0, 150, 300)]
                                   + [("c2", 0, 50, "d2", "A", "n", "num", None, "1", 50, [1.0])], schema)
    summary = intervals.device_case_summary(points)
    meta = spark.createDataFrame([("d1", 0, "c1", "one", 100), ("d2", 0, "c2", "two", 50)],
                                 "device_id string, last_start_ts bigint, last_case_id string, device_name string, "
                                 "last_end_ts bigint")
    device = spark.createDataFrame([("d1", "one"), ("d2", "two")], "id string, name string")
    got = export.open_case_reexport(points, summary, device, meta).collect()
    assert [(r.device_id, r.case_id, r.track[0].ts) for r in got] == [("d1", "c1", [0.0, 150.0, 300.0])]
