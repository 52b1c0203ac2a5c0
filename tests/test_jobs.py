"""The daily jobs on the sf0.01 tables: reruns, resumes, backfills and the streaming load."""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import replace

import pytest

from casetrail.operators import incremental, tracks
from casetrail.plans.meter_job import MeterJob
from casetrail.sources.tables import TelemetryTables
from casetrail.streaming.track_stream import TrackStream


def rows(frame, columns=None):
    frame = frame.select(*(columns or frame.columns))
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in frame.collect())


def record_keys(frame):
    return rows(frame.selectExpr("device_id", "case_id", "start_stamp", "path", "size(track) AS n",
                                 "to_json(track) AS t"))


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_meter_run_refreshes_last_reading(spark, root, scratch):
    tables = TelemetryTables.from_folder(spark, root)
    first = rows(MeterJob(spark, tables, scratch).run("20260110"))
    assert rows(MeterJob(spark, tables, scratch).run("20260110")) == first
    raw = incremental.raw_meter_load(tables.ts_kv, tables.dictionary, tables.meter_meta)
    newest = {r.device_id: r.last for r in raw.groupBy("device_id").agg({"ts": "max"})
              .withColumnRenamed("max(ts)", "last").collect()}
    known = {r.id for r in tables.device.collect()}
    old = {r.device_id: r for r in tables.meter_meta.collect()}
    got = {r[0]: r for r in first}
    for dev, last in newest.items():
        if dev in old:
            assert got[dev][2] == last and got[dev][1] == old[dev].device_name
        elif dev in known:
            assert got[dev][2] == last
        else:
            assert dev not in got
    for dev, row in old.items():
        if dev not in newest:
            assert got[dev] == (row.device_id, row.device_name, row.last_ts)


def test_stream_restart_gives_each_packet_once(spark, root, scratch):
    stream = TrackStream(spark, root, scratch, files_per_trigger=1)
    stream.run_available()
    once = rows(stream.packets())
    TrackStream(spark, root, scratch, files_per_trigger=1).run_available()
    assert rows(stream.packets()) == once
    tables = TelemetryTables.from_folder(spark, root)
    every = incremental.readings(tables.ts_kv, tables.dictionary, incremental.TRACKS_KEY).selectExpr(
        "entity_id AS device_id", "ts", "json_v AS track_data")
    assert once == rows(tracks.explode_tracks(every))
    assert rows(stream.quarantine()) == rows(tracks.track_quarantine(every))
