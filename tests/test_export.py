"""Case records, names and the ledger from built rows (invented devices, cases and times)."""

from __future__ import annotations

from casetrail.operators import export

POINTS_SCHEMA = ("case_id string, start_ts bigint, end_ts bigint, device_id string, type string, name string, "
                 "format string, unit string, srate string, ts bigint, val array<double>")
SUMMARY_SCHEMA = "device_id string, case_id string, start_ts bigint, end_ts bigint"
DEVICE_SCHEMA = "id string, name string"

START = 1764930225999  # 2025-12-05 10:23:45.999 UTC


def test_names_truncate_milliseconds_and_replace_slashes(spark):
    summary = spark.createDataFrame([("d1", "c1", START, START + 5), ("ghost", "c", START, START)], SUMMARY_SCHEMA)
    device = spark.createDataFrame([("d1", "ICU/007 bed 3 병상 ")], DEVICE_SCHEMA)
    rows = export.export_names(summary, device).collect()
    assert [(r.start_stamp, r.path) for r in rows] == [
        ("20251205_102345", "2025/12/05/20251205_102345_ICU-007 bed 3 병상 ")]
    missing = export.export_missing_device(summary, device).collect()
    assert [(r.device_id, r.case_id) for r in missing] == [("ghost", "c")]
    seoul = export.export_names(summary, device, tz="Asia/Seoul").collect()
    assert seoul[0].start_stamp == "20251205_192345"


def test_records_order_drop_and_ledger(spark):
    def p(case, dev, typ, fmt, ts, val):
        return (case, START, START + 10_000, dev, typ, "n", fmt, None, "1", ts, val)

    points = spark.createDataFrame([
        p("c1", "d1", "B", "wav", START + 2000, [3.0, 4.0]),
        p("c1", "d1", "B", "wav", START + 1000, [1.0, 2.0]),
        p("c1", "d1", "B", "wav", START + 1000, [1.0, 2.0]),  # a repeated packet repeats
        p("c1", "d1", "A", "num", START, [60.0]),
        p("c1", "d1", "C", "num", START, [1.0, None]),  # dropped group
        p("c2", "d1", "A", "num", START + 99_000, None),  # every group of c2 dropped
        p(None, "d2", "A", "num", START, [5.0]),
        p("c3", "d1", "A", "num", START + 200_000, [9.0]),  # stamp already in the ledger
    ], POINTS_SCHEMA)
    summary = spark.createDataFrame([
        ("d1", "c1", START, START + 2000), ("d1", "c2", START + 99_000, START + 99_000),
        ("d2", None, START, START), ("d1", "c3", START + 200_000, START + 200_000)], SUMMARY_SCHEMA)
    device = spark.createDataFrame([("d1", "one"), ("d2", "two")], DEVICE_SCHEMA)
    uploaded = spark.createDataFrame([("20251205_102705",), ("20251205_102705",)], "datetimestring string")
    records = export.case_record_export(points, summary, device, uploaded)
    got = {(r.device_id, r.case_id): r for r in records.collect()}
    assert set(got) == {("d1", "c1"), ("d1", "c2"), ("d2", None)}
    c1 = got[("d1", "c1")]
    assert [t.type for t in c1.track] == ["A", "B"]
    assert c1.track[1].ts == [float(START + 1000), float(START + 1000), float(START + 2000)]
    assert [v.v for v in c1.track[1].val] == [[1.0], [2.0], [1.0], [2.0], [3.0], [4.0]]
    assert [(t.key, t.value) for t in c1.tag] == [("", ""), ("", "")]
    assert got[("d1", "c2")].track == [] and got[("d1", "c2")].tag == []
    assert got[("d2", None)].path == "2025/12/05/20251205_102345_two"
    sizes = {(r.case_id): (r.n_tracks, r.n_tags, r.n_points, r.n_samples)
             for r in export.case_record_sizes(records).collect()}
    assert sizes == {"c1": (2, 2, 4, 7), "c2": (0, 0, 0, 0), None: (1, 1, 1, 1)}
    skipped = export.ledger_skip(export.export_names(summary, device), uploaded).collect()
    assert [(r.case_id, r.start_stamp) for r in skipped] == [("c3", "20251205_102705")]
    ledger = export.ledger_rows(records, "20260101").collect()
    assert sorted((r.ds, r.case_id or "", r.datetimestring) for r in ledger) == [
        ("20260101", "", "20251205_102345"), ("20260101", "c1", "20251205_102345"),
        ("20260101", "c2", "20251205_102524")]


def test_point_lookup_matches_device_as_uuid(spark):
    dev = "0a1b2c3d-0000-4000-8000-00000000abcd"
    points = spark.createDataFrame([("c1", 0, 9, dev, "A", "n", "num", None, "1", 1, [1.0]),
                                    ("C1", 0, 9, dev, "A", "n", "num", None, "1", 2, [1.0])], POINTS_SCHEMA)
    assert [r.ts for r in export.case_point_lookup(points, dev.upper(), "c1").collect()] == [1]
    assert export.case_point_lookup(points, "not-a-uuid", "c1").count() == 0


def test_stamp_collisions_and_name_collisions(spark):
    names = spark.createDataFrame([("d1", "a", "s1"), ("d2", "b", "s1"), ("d1", "c", "s2"), ("d1", "e", "s2")],
                                  "device_id string, case_id string, start_stamp string")
    got = [(r.start_stamp, r.n_devices, r.n_cases, r.device_ids) for r in export.ledger_stamp_collisions(names).collect()]
    assert got == [("s1", 2, 2, ["d1", "d2"])]
    device = spark.createDataFrame([("b", "W/1"), ("a", "W-1"), ("c", "w-1"), ("d", "W-1 ")], DEVICE_SCHEMA)
    got = [(r.fname, r.n_devices, r.device_ids) for r in export.export_name_collisions(device).collect()]
    assert got == [("W-1", 2, ["a", "b"])]


def test_case_keyed_ledger_keeps_same_second_cases_of_other_devices(spark):
    names = spark.createDataFrame(
        [("d1", "a", "s1", "p1"), ("d2", "b", "s1", "p2"), ("d3", None, "s2", "p3"), ("d4", "x", "old", "p4")],
        "device_id string, case_id string, start_stamp string, path string")
    uploaded = spark.createDataFrame([("old",)], "datetimestring string")
    exported = spark.createDataFrame([("d1", "a"), ("d3", None)], "device_id string, case_id string")
    got = {(r.device_id, r.case_id) for r in export.cases_not_in_ledger(names, uploaded, exported).collect()}
    assert got == {("d2", "b")}
    by_stamp = {(r.device_id, r.case_id) for r in export.cases_to_export(
        names, uploaded.unionByName(spark.createDataFrame([("s1",)], "datetimestring string"))).collect()}
    assert by_stamp == {("d3", None)}
