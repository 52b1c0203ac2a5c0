"""Explosion and quarantine of track messages, from small hand-built messages (invented values)."""

from __future__ import annotations

import json

from casetrail.operators import tracks

RAW_SCHEMA = "device_id string, ts bigint, track_data string"

GOOD = json.dumps([
    {"type": "A_WAVE", "name": "WAVE", "format": "wav", "unit": "µV", "srate": 4,
     "data": [{"ts": 1000.5, "val": [0.1, 0.2]}, {"ts": "1001.25", "val": [0.3, None]}]},
    {"type": "B_RATE", "name": "RATE", "format": "num", "unit": None, "srate": "1",
     "data": [{"ts": 1000.0015, "val": [60]}, {"ts": 1002, "val": []}, {"ts": 1003, "val": 5},
              {"ts": 1004, "val": [[1]]}, {"ts": 1005}, {"ts": "x", "val": [1]}]},
    {"type": "C_EMPTY", "name": "E", "format": "num", "unit": "u", "srate": None, "data": []},
    {"type": "D_NULL", "name": "N", "format": "num", "unit": "u", "srate": "1", "data": None},
    {"type": "E_ABSENT", "name": "A", "format": "num", "unit": "u", "srate": "1"},
])


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_explode_keeps_packets_of_each_track_without_product(spark):
    rows = [("d1", 5, GOOD), ("d1", 5, GOOD), ("d2", 6, None), ("d2", 7, '[{"type":"X"'),
            ("d2", 8, '{"type": "X", "data": [{"ts": 1, "val": [1]}]}'), ("d2", 9, "null"), ("d2", 10, "[]")]
    out = tracks.explode_tracks(raw(spark, rows)).collect()
    # two copies of the one good message, 2 + 5 packets with a numeric ts each
    assert len(out) == 14
    first = sorted((r.type, r.ts, r.srate, r.unit, None if r.val is None else tuple(r.val))
                   for r in out if r.device_id == "d1")[::2]
    assert first == [
        ("A_WAVE", 1000500, "4", "µV", (0.1, 0.2)),
        ("A_WAVE", 1001250, "4", "µV", (0.3, None)),
        ("B_RATE", 1000001, "1", None, (60.0,)),
        ("B_RATE", 1002000, "1", None, ()),
        ("B_RATE", 1003000, "1", None, None),
        ("B_RATE", 1004000, "1", None, None),
        ("B_RATE", 1005000, "1", None, None),
    ]


def test_odd_elements_spoil_no_other_packet(spark):
    track = '{"type": "T", "srate": %s, "data": [%s]}'
    good = track % ("0.0001", '{"ts": 1, "val": [1]}')
    # deliberately odd messages, made up for the test
    rows = [
        ("scalar track", 1, f"[7, {good}]"),
        ("scalar packet", 1, "[" + track % ("12345678.5", '{"ts": 1, "val": [1]}, 5, {"ts": 2, "val": [2]}') + "]"),
        ("odd times", 1, "[" + track % ("1", ", ".join('{"ts": "%s", "val": [1]}' % t for t in ("NaN", "Infinity", "12d", "3"))) + "]"),
        ("text after", 1, f"[{good}] xyz"),
        ("single quotes", 1, f"[{good}]".replace('"', "'")),
        ("bare NaN", 1, "[" + track % ("1", '{"ts": NaN, "val": [1]}') + "]"),
    ]
    frame = raw(spark, rows)
    assert sorted((r.device_id, r.srate, r.ts) for r in tracks.explode_tracks(frame).collect()) == [
        ("odd times", "1", 3000),
        ("scalar packet", "12345678.5", 1000),
        ("scalar packet", "12345678.5", 2000),
        ("scalar track", "0.0001", 1000),
    ]
    reasons = {r.device_id: r.reason for r in tracks.track_quarantine(frame).collect()}
    assert reasons == dict.fromkeys(("text after", "single quotes", "bare NaN"), "malformed")


def test_quarantine_reasons(spark):
    rows = [("d", 1, GOOD), ("d", 2, None), ("d", 3, '[{"type":"X"'), ("d", 4, '{"a": 1}'),
            ("d", 5, "null"), ("d", 6, "12"), ("d", 7, "[]"), ("d", 8, '"text"')]
    out = {r.ts: r.reason for r in tracks.track_quarantine(raw(spark, rows)).collect()}
    assert out == {3: "malformed", 4: "not_array", 5: "not_array", 6: "not_array", 8: "not_array"}


def test_packet_samples_positions(spark):
    out = tracks.packet_samples(tracks.explode_tracks(raw(spark, [("d1", 5, GOOD)]))).collect()
    got = sorted((r.type, r.ts, r.pos, r.value) for r in out)
    assert got == [
        ("A_WAVE", 1000500, 1, 0.1), ("A_WAVE", 1000500, 2, 0.2),
        ("A_WAVE", 1001250, 1, 0.3), ("A_WAVE", 1001250, 2, None),
        ("B_RATE", 1000001, 1, 60.0),
    ]


def test_daily_volume_counts_null_elements_and_not_null_arrays(spark):
    packets = tracks.explode_tracks(raw(spark, [("d1", 5, GOOD)]))
    out = {(r.format): (r.n_packets, r.n_samples) for r in tracks.daily_track_volume(packets).collect()}
    assert out == {"wav": (2, 4), "num": (5, 1)}


def test_clock_skew_uses_first_packet_of_each_message(spark):
    rows = [("d1", 1001000, GOOD), ("d1", 1003000, GOOD), ("d1", 9, "[]"), ("d2", 9, '{"a":1}')]
    out = tracks.clock_skew_per_device(raw(spark, rows)).collect()
    assert [(r.device_id, r.n_messages, r.min_lag_ms, r.max_lag_ms) for r in out] == [("d1", 2, 999, 2999)]


def test_type_catalog_groups_null_parts(spark):
    packets = tracks.explode_tracks(raw(spark, [("d1", 5, GOOD), ("d2", 5, GOOD)]))
    out = {r.type: (r.unit, r.n_packets, r.n_devices) for r in tracks.track_type_catalog(packets).collect()}
    assert out == {"A_WAVE": ("µV", 4, 2), "B_RATE": (None, 10, 2)}


def test_strings_are_told_from_arrays_and_numbers(spark):
    # deliberately odd messages, made up for the test
    track = '{"type": %s, "name": %s, "format": "num", "unit": %s, "srate": %s, "data": [{"ts": "1.0E3", "val": %s}]}'
    rows = [("d", 1, "[" + track % ('"1.0E-4"', "0.0001", "12345678.5", '"2.5E9"', '"[1,2]"') + "]"),
            ("d", 2, "[" + track % ("7", '"[x] \\"val\\":\\"[1]\\""', "null", "0.00002", "[1, 2]") + "]"),
            ("repeated name", 3, '[{"type": "A", "type": "B", "data": [{"ts": 3, "val": [1]}]}]')]
    frame = raw(spark, rows)
    found = tracks.explode_tracks(frame).collect()
    assert [tuple(r)[1:] for r in sorted(found, key=lambda r: (r.device_id, r.type))] == [
        ("1.0E-4", "0.0001", "num", "12345678.5", "2.5E9", 1_000_000, None),
        ("7", '[x] "val":"[1]"', "num", None, "0.00002", 1_000_000, [1.0, 2.0]),
        ("B", None, None, None, None, 3000, [1.0])]
    assert tracks.track_quarantine(frame).count() == 0
