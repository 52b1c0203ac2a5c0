"""Tables that are kept up over many runs: the archive, the streamed case intervals and the record files."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from casetrail.plans import catalog
from casetrail.plans.archive import TelemetryArchive
from casetrail.sources.tables import TelemetryTables, read_ledger_csv
from casetrail.streaming.case_stream import CaseStream

DAY = 86_400_000
READINGS = "entity_id string, key int, ts bigint, bool_v boolean, str_v string, long_v bigint, dbl_v double, json_v string"


def files_below(folder):
    return {os.path.join(where, name) for where, _, names in os.walk(folder) for name in names if name[0] not in "._"}


def counted(frame):
    return Counter(map(str, frame.select(*sorted(frame.columns)).collect()))


def test_archive_takes_late_rows_and_repeats_nothing(spark, scratch):
    rng = random.Random(9)
    rows = [(rng.choice(["a", "b"]), rng.choice([1, 2]), rng.randrange(-DAY, 3 * DAY), rng.choice([None, True]),
             rng.choice([None, "", "x"]), rng.choice([None, 0]), rng.choice([None, 0.0, -0.0, 1.5]),
             rng.choice([None, "[1]", "[1] "])) for _ in range(60)]
    frame = spark.createDataFrame(rows + rows[:9], READINGS)
    archive = TelemetryArchive(spark, scratch)
    archive.add(frame.where(F.col("ts") < DAY))
    archive.add(frame)
    written = files_below(archive.path)
    assert counted(archive.read(frame.schema).drop("day")) == counted(frame.distinct())
    archive.add(frame)
    assert files_below(archive.path) == written
    late = spark.createDataFrame([("late", 1, 5, None, "x", None, None, None)], READINGS)
    archive.add(late.union(frame))
    assert {os.path.relpath(f, archive.path).rsplit("/", 1)[0] for f in files_below(archive.path) - written} == \
        {"day=1970-01-01/key=1"}
    day = archive.read(frame.schema).where("entity_id = 'late'").select("day", "ts", "str_v").collect()
    assert [(str(r.day), r.ts, r.str_v) for r in day] == [("1970-01-01", 5, "x")]
    inventory = archive.inventory(spark.createDataFrame([("one", 1)], "key string, key_id int"), frame.schema).collect()
    assert sum(r.n_rows for r in inventory) == frame.distinct().count() + 1
    assert {(r["key"], r.attr) for r in inventory} == {(1, "one"), (2, None)}


@pytest.mark.parametrize("per_batch,fold_every", [(1, 2), (3, 50)])
def test_streamed_intervals_do_not_depend_on_batches_or_restarts(spark, scratch, per_batch, fold_every):
    rng = random.Random(10)
    rows = [(rng.choice(["a", "b"]), rng.choice([1, 1, 2]), rng.choice([rng.randrange(100, 900), 5, 10_000]), None,
             rng.choice([None, "c", "C", " c"]), 7, None, None) for _ in range(90)]
    root = os.path.join(scratch, "in")
    spark.createDataFrame([("caseid", 1)], "key string, key_id int").write.parquet(f"{root}/ts_kv_dictionary.parquet")
    for part in range(9):
        if part == 5:
            stopped = dict(expected)
        taken = rows[: 10 * part + 10]
        expected = {}
        for device, key, ts, _, case, *_ in taken:
            if key == 1 and 100 <= ts < 900:
                start, end = expected.get((device, case), (ts, ts))
                expected[device, case] = min(start, ts), max(end, ts)
        spark.createDataFrame(taken[-10:], READINGS).coalesce(1).write.mode("append").parquet(f"{root}/ts_kv.parquet")
        if part in (4, 8):
            stream = CaseStream(spark, root, f"{scratch}/out", 100, 900, files_per_trigger=per_batch, fold_every=fold_every)
            if part == 8:
                assert {tuple(r)[:2]: tuple(r)[2:] for r in stream.intervals().collect()} == stopped
            stream.run_available()
            assert {tuple(r)[:2]: tuple(r)[2:] for r in stream.intervals().collect()} == expected


RECORDS = "device_id string, path string, track array<struct<type: string, val: array<double>>>"


def test_old_ledger_as_csv(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    TelemetryTables.from_folder(spark, root).uploaded.coalesce(1).write.csv(f"{scratch}/ledger", header=True)
    assert read_ledger_csv(spark, f"{scratch}/ledger").columns == ["datetimestring"]
    assert counted(catalog.export_reconciliation(spark, root, f"{scratch}/ledger")) == \
        counted(catalog.export_reconciliation(spark, root))
