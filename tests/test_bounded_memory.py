"""Work on large groups and long texts stays small (invented monitors, cases and readings)."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casetrail.functions.runs import run_offsets, whole_runs
from casetrail.operators import export, telemetry
from casetrail.plans import archive

POINTS_SCHEMA = ("case_id string, start_ts bigint, end_ts bigint, device_id string, type string, name string, "
                 "format string, unit string, srate string, ts bigint, val array<double>")
TS_KV_SCHEMA = ("entity_id string, key int, ts bigint, bool_v boolean, str_v string, long_v bigint, dbl_v double, "
                "json_v string")


@pytest.fixture()
def points(spark):
    """One long track over several Arrow batches, one short one without a case id, and one with a NULL sample."""
    def packet(case, kind, ts, val):
        return (case, 0, 99_999, "d1", kind, "n", "wav", None, "1", ts, val)

    rows = [packet("c1", "A", ts, [float(ts)] * (ts % 3)) for ts in range(25_000)]
    rows += [packet(None, "A", 7, [1.0]), packet("c1", "B", 5, [None]), packet("c1", "B", 4, [2.0])]
    return spark.createDataFrame(rows, POINTS_SCHEMA)


@pytest.fixture()
def ts_kv(spark):
    same = ("e", 1, 5, None, None, None, -0.0, "[1]")
    return spark.createDataFrame(
        [same, (*same[:6], 0.0, "[1]"), ("e", 1, 4, None, "z", None, None, None), (None, 1, 3, None, None, 2, None, None),
         ("e", 1, 5, None, None, None, 0.0, "[2]")], TS_KV_SCHEMA)


def test_runs_are_whole_and_null_keys_are_equal():
    keys = [None, None, "a", "a", "a", "a", "b", None]
    batches = [pa.RecordBatch.from_pydict({"k": pa.array(part, pa.string())}) for part in (keys[:3], keys[3:5], [], keys[5:])]
    found = [(b.column("k").to_pylist(), run_offsets(b, ["k"]).to_pylist()) for b in whole_runs(iter(batches), ["k"])]
    assert found == [([None, None], [0, 2]), (["a"] * 4 + ["b"], [0, 4, 5]), ([None], [0, 1])]


def test_records_pass_one_case_at_a_time(spark, points, capsys):
    cases = spark.createDataFrame([("d1", "c1", "s1", "p1"), ("d1", None, "s2", "p2")],
                                  "device_id string, case_id string, start_stamp string, path string")
    records = export.case_records(points, cases)
    records.explain()
    assert "collect_list(_kept" not in capsys.readouterr().out
    by_case = {r.case_id: r for r in records.collect()}
    assert [t.type for t in by_case["c1"].track] == ["A"] and by_case[None].path == "p2"
    sizes = Counter(export.case_record_sizes(records).collect())
    assert sizes == Counter(export.case_record_sizes(export.plain_case_records(points, cases)).collect())


def test_repeated_rows_are_found_without_shuffling_texts(ts_kv, capsys):
    found = telemetry.raw_duplicate_rows(ts_kv)
    found.explain()
    assert "LeftSemi" in capsys.readouterr().out
    assert [(r.ts, r.json_v, r.n) for r in found.collect()] == [(5, "[1]", 2)]
    assert telemetry.ts_kv_dedup(ts_kv).count() == 4


def test_latest_values_sort_no_older_texts(spark, ts_kv, capsys):
    names = spark.createDataFrame([("x", 1)], "key string, key_id int")
    found = telemetry.attribute_latest_values(ts_kv, names)
    found.explain()
    assert "LeftSemi" in capsys.readouterr().out
    assert {(r.entity_id, r.attr, r.ts, r.json_v) for r in found.collect()} == {("e", "x", 5, "[2]"), (None, "x", 3, None)}


def test_first_archive_run_stores_readings_once(spark, ts_kv, scratch, monkeypatch):
    stored = []
    monkeypatch.setattr(archive, "cut_lineage", lambda frame: stored.append(frame) or frame)
    kept = archive.TelemetryArchive(spark, scratch)
    kept.add(ts_kv)
    assert not stored and kept.read(ts_kv.schema).count() == 4


def test_first_archive_run_finds_repeated_rows_once(spark, ts_kv, scratch):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    archive.TelemetryArchive(spark, scratch).add(ts_kv.coalesce(1).mapInArrow(counted, ts_kv.schema))
    # Once to see if there are rows, once for their hashes, and twice each to find the ranges and to write.
    assert seen.value <= 6 * ts_kv.count()


def test_only_last_loaded_cases_can_have_grown(spark):
    cases = spark.createDataFrame([("d1", "a"), ("d1", "b"), ("d2", "a"), ("d1", None)], "device_id string, case_id string")
    meta = spark.createDataFrame([("d1", "b"), ("d3", "a")], "device_id string, last_case_id string")
    assert [tuple(r) for r in export.last_loaded_cases(cases, meta).collect()] == [("d1", "b")]
