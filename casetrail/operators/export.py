"""Nested case records, their storage names and the upload ledger.

A case record holds one track element per (type, name, format, unit, srate)
group of the case, in ascending group order: its type, the packet times as
doubles and one ``{v: [x]}`` per sample, samples of all packets concatenated
in packet order; plus one empty ``{key: '', value: ''}`` tag per track.
Groups with a NULL packet value or a NULL sample are dropped (and reported
by :func:`casetrail.operators.arrays.track_group_quarantine`).

The packet rows are first matched to the cases being exported. They are then
shuffled by case and sorted, on disk where memory is short, and the cases pass
one after the other, so a task holds one record at a time.

A monitor can report for months without a case id, and the record of that case
can be too long for the memory of a task. :func:`record_parts` therefore shuffles
packets by track and day and cuts records into parts of limited size. The daily
job stores these, and :func:`joined_records` puts them together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrail.functions.ids import uuid_text
from casetrail.functions.runs import run_offsets, whole_runs
from casetrail.functions.timefmt import date_path, file_safe_name, start_stamp
from casetrail.functions.tracks import TRACK_ATTRIBUTES
from casetrail.operators.intervals import COARSE_BUCKET_MS, MAX_BROADCAST_CASE_ROWS, time_bucket

RECORD_COLUMNS = ("device_id", "case_id", "start_stamp", "path", "tag", "track")


def same_case(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on (device_id, case_id) with NULL case ids matching each other."""
    return (left["device_id"] == right["device_id"]) & left["case_id"].eqNullSafe(right["case_id"])


def export_names(summary: DataFrame, device: DataFrame, tz: str = "UTC") -> DataFrame:
    """Start stamp and storage path of each case of a known device.

    start_stamp = ``yyyyMMdd_HHmmss`` of start_ts in ``tz`` (milliseconds
    truncated); path = ``yyyy/MM/dd/`` + stamp + '_' + name with '/' → '-'.
    """
    names = device.select(F.col("id"), F.col("name").alias("device_name"))
    known = summary.join(names, summary["device_id"] == names["id"], "inner")
    stamp = start_stamp(F.col("start_ts"), tz)
    return known.select(
        "device_id", "case_id", "start_ts", "device_name",
        stamp.alias("start_stamp"),
        F.concat(date_path(F.col("start_ts"), tz), stamp, F.lit("_"), file_safe_name(F.col("device_name")))
        .alias("path"),
    )


def export_missing_device(summary: DataFrame, device: DataFrame) -> DataFrame:
    """Cases with joined packets whose device has no device row."""
    ids = device.select("id")
    return summary.join(ids, summary["device_id"] == ids["id"], "left_anti") \
        .select("device_id", "case_id", "start_ts", "end_ts")


def ledger_skip(names: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Cases whose start stamp is already in the upload ledger (exact text)."""
    stamps = uploaded.select("datetimestring")
    return names.join(stamps, names["start_stamp"] == stamps["datetimestring"], "left_semi") \
        .select("device_id", "case_id", "start_stamp")


def cases_to_export(names: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Cases of known devices whose start stamp is not in the ledger."""
    stamps = uploaded.select("datetimestring")
    return names.join(stamps, names["start_stamp"] == stamps["datetimestring"], "left_anti") \
        .select("device_id", "case_id", "start_stamp", "path")


def cases_not_in_ledger(names: DataFrame, uploaded: DataFrame, exported: DataFrame) -> DataFrame:
    """Cases of known devices not yet exported, matching the job's own ledger by case.

    ``uploaded`` is a stamp-only ledger (start stamps, any device) and is
    matched by stamp; ``exported`` holds (device_id, case_id) rows that this
    library wrote earlier and is matched by case, so two devices whose cases
    start in the same second are both exported.
    """
    fresh = cases_to_export(names, uploaded)
    done = exported.select(F.col("device_id").alias("_d"), F.col("case_id").alias("_c"))
    cond = (fresh["device_id"] == done["_d"]) & fresh["case_id"].eqNullSafe(done["_c"])
    return fresh.join(done, cond, "left_anti")


def ledger_stamp_collisions(names: DataFrame) -> DataFrame:
    """Start stamps shared by cases of two or more devices."""
    return names.groupBy("start_stamp").agg(
        F.count_distinct("device_id").alias("n_devices"),
        F.count(F.lit(1)).alias("n_cases"),
        F.array_sort(F.collect_set("device_id")).alias("device_ids"),
    ).where(F.col("n_devices") >= 2)


def case_key(frame: DataFrame) -> DataFrame:
    """``frame`` plus ``_ck`` = struct(case_id): a join key under which NULL case ids match each other.

    Joining and grouping on (device_id, _ck) instead of a null-safe condition
    keeps the key a plain column, so joins and aggregates can share its
    partitioning.
    """
    return frame.withColumn("_ck", F.struct("case_id"))


CASE_KEY = ("device_id", "case_id")
TRACK_KEY = (*CASE_KEY, *TRACK_ATTRIBUTES)
NAMES = "_names array<struct<start_stamp:string,path:string>>"


def _case_names(export_cases: DataFrame) -> DataFrame:
    """The start stamps and paths of each case, as an array: (_d, _tk, _names)."""
    return case_key(export_cases).groupBy(F.col("device_id").alias("_d"), F.col("_ck").alias("_tk")) \
        .agg(F.sort_array(F.collect_list(F.struct("start_stamp", "path"))).alias("_names"))


def export_points(points: DataFrame, export_cases: DataFrame) -> DataFrame:
    """Packets of the cases being exported with the start stamps and paths of their case.

    They are partitioned by case and sorted by track and time. Packets of other
    cases go before the shuffle.
    """
    names, keyed = _case_names(export_cases), case_key(points)
    wanted = keyed.join(names, (keyed["device_id"] == names["_d"]) & (keyed["_ck"] == names["_tk"]))
    return wanted.select(*TRACK_KEY, "ts", "val", "_names").repartition(*CASE_KEY) \
        .sortWithinPartitions(*TRACK_KEY, "ts", "val")


def _usable_tracks(packets: pa.RecordBatch) -> pa.RecordBatch:
    """``packets`` without the tracks that have a NULL value or a NULL sample."""
    val = packets.column("val")
    bad = pc.is_null(val).to_numpy(zero_copy_only=False)
    null_samples = pc.is_null(val.flatten()).to_numpy(zero_copy_only=False)
    bad[pc.list_parent_indices(val).to_numpy()[null_samples]] = True
    if not bad.any():
        return packets
    offsets = run_offsets(packets, TRACK_KEY).to_numpy()
    keep = ~np.logical_or.reduceat(bad, offsets[:-1])
    return packets.filter(pa.array(np.repeat(keep, np.diff(offsets))))


def _one_by_one(samples: pa.Array) -> pa.Array:
    """Each sample as ``{v: [x]}``."""
    single = pa.ListArray.from_arrays(pa.array(np.arange(len(samples) + 1), pa.int32()), samples)
    return pa.StructArray.from_arrays([single], ["v"])


def _case_tracks(element: Callable[[pa.Array], pa.Array]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns sorted packets into one row per case; ``element`` gives the form of the samples."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packets in whole_runs(batches, CASE_KEY):
            offsets = run_offsets(packets, CASE_KEY).to_numpy()
            for start, end in zip(offsets[:-1], offsets[1:]):
                case = packets.slice(start, end - start)
                kept = _usable_tracks(case)
                bounds = run_offsets(kept, TRACK_KEY) if kept.num_rows else pa.array([0], pa.int32())
                val = kept.column("val")
                ends = np.concatenate([[0], np.cumsum(pc.list_value_length(val).to_numpy(zero_copy_only=False))])
                tracks = pa.StructArray.from_arrays([
                    kept.column("type").take(bounds[:-1]),
                    pa.ListArray.from_arrays(bounds, kept.column("ts").cast(pa.float64())),
                    pa.ListArray.from_arrays(pa.array(ends[bounds.to_numpy()], pa.int32()), element(val.flatten())),
                ], ["type", "ts", "val"])
                track = pa.ListArray.from_arrays(pa.array([0, len(tracks)], pa.int32()), tracks)
                first = case.slice(0, 1).select([*CASE_KEY, "_names"])
                yield pa.RecordBatch.from_arrays([*first.columns, track], [*CASE_KEY, "_names", "track"])

    return rows


def _records(points: DataFrame, export_cases: DataFrame, element: Callable[[pa.Array], pa.Array], val: str) -> DataFrame:
    schema = f"device_id string, case_id string, {NAMES}, track array<struct<type:string,ts:array<double>,val:{val}>>"
    found = export_points(points, export_cases).mapInArrow(_case_tracks(element), schema)
    tag = F.array_repeat(F.struct(F.lit("").alias("key"), F.lit("").alias("value")), F.size("track"))
    return found.select(*CASE_KEY, F.inline("_names"), tag.alias("tag"), "track")


def case_records(points: DataFrame, export_cases: DataFrame) -> DataFrame:
    """One nested record per case of ``export_cases`` (device_id, case_id, start_stamp, path).

    ``points`` are the joined packets (points_in_cases). A case whose groups
    are all dropped gets empty arrays.
    """
    return _records(points, export_cases, _one_by_one, "array<struct<v:array<double>>>")


def plain_case_records(points: DataFrame, export_cases: DataFrame) -> DataFrame:
    """The same records with plain samples, a sixth of the size: ``val`` holds x in place of ``{v: [x]}``."""
    return _records(points, export_cases, lambda samples: samples, "array<double>")


PART_SAMPLES = 1_024
"""About the most packets and samples in a part of a record; a Parquet scan holds thousands of parts at once."""

ROW_SAMPLES = 1 << 20
"""About the most samples in one row of a record file."""

SLICE_KEY = (*TRACK_KEY, "slice")
"""A day of one track of a case: the packets that are sorted together when parts are made."""

PART_SCHEMA = f"device_id string, case_id string, type string, name string, format string, unit string, " \
              f"srate string, slice bigint, {NAMES}, part bigint, ts array<double>, val array<double>"

PART_COLUMNS = (*TRACK_ATTRIBUTES, "slice", "part", "ts", "val")

RECORD_KEY = ("path", *CASE_KEY, "start_stamp", "copy")

RECORD_SCHEMA = "device_id string, case_id string, start_stamp string, path string, " \
                "tag array<struct<key:string,value:string>>, " \
                "track array<struct<type:string,ts:array<double>,val:array<struct<v:array<double>>>>>"


def _track_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts sorted packets into numbered parts of limited size, each of one track and day."""
    part = 0
    for packets in batches:
        if not packets.num_rows:
            continue
        val = packets.column("val")
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(val).to_numpy(), dtype=np.int64)])
        full = np.flatnonzero(np.diff((ends + np.arange(len(ends)))[:-1] // PART_SAMPLES)) + 1
        cuts = np.union1d(run_offsets(packets, SLICE_KEY).to_numpy(), full)
        first = packets.select([*SLICE_KEY, "_names"]).take(pa.array(cuts[:-1]))
        yield pa.RecordBatch.from_arrays([
            *first.columns, pa.array(np.arange(part, part + first.num_rows)),
            pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), packets.column("ts").cast(pa.float64())),
            pa.ListArray.from_arrays(pa.array(ends[cuts], pa.int32()), val.flatten()),
        ], [*SLICE_KEY, "_names", "part", "ts", "val"])
        part += first.num_rows


def record_parts(points: DataFrame, export_cases: DataFrame, dropped: DataFrame) -> DataFrame:
    """The records of :func:`case_records` in parts of limited size.

    ``dropped`` are the tracks of these cases that have an unusable value; their
    packets go before the shuffle. Each part holds packets of one track and day
    in order. The track, ``slice`` (the day) and ``part`` give its place in the
    record. A case with dropped tracks has an empty part too, so that it has a
    record even if nothing else is left. A case that is listed more than once has
    a record for each time, told apart by ``copy``.

    The cases are counted first. Within a fixed budget they are broadcast; beyond
    it they are the hashed side of the join. The packets are not sorted by case.
    """
    track = F.struct(*TRACK_ATTRIBUTES)
    bad = case_key(dropped).groupBy(F.col("device_id").alias("_bd"), F.col("_ck").alias("_bk")) \
        .agg(F.collect_set(track).alias("_bad"))
    names = _case_names(export_cases)
    names = names.join(bad, (names["_d"] == bad["_bd"]) & (names["_tk"] == bad["_bk"]), "left")
    side = F.broadcast(names) if names.count() <= MAX_BROADCAST_CASE_ROWS else names.hint("shuffle_hash")
    keyed = case_key(points)
    wanted = keyed.join(side, (keyed["device_id"] == side["_d"]) & (keyed["_ck"] == side["_tk"])) \
        .where(~F.coalesce(F.array_contains("_bad", track), F.lit(False)))
    packets = wanted.select(*TRACK_KEY, time_bucket(F.col("ts"), COARSE_BUCKET_MS).alias("slice"), "ts", "val", "_names") \
        .repartition(*SLICE_KEY).sortWithinPartitions(*SLICE_KEY, "ts", "val")
    empty = names.where(F.col("_bad").isNotNull()) \
        .select(F.col("_d").alias("device_id"), F.col("_tk.case_id").alias("case_id"), "_names")
    parts = packets.mapInArrow(_track_parts, PART_SCHEMA).unionByName(
        empty.withColumns({"part": F.lit(0).cast("bigint"), "ts": F.array().cast("array<double>"),
                           "val": F.array().cast("array<double>")}), allowMissingColumns=True)
    return parts.select("*", F.posexplode("_names").alias("copy", "_name")) \
        .select(*CASE_KEY, "_name.*", "copy", *PART_COLUMNS)


def join_parts(most: int | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Joins the parts of :func:`sorted_parts` to records, in rows of about ``most`` samples if that is given."""

    def same(one: pa.RecordBatch, other: pa.RecordBatch, keys: tuple[str, ...]) -> bool:
        return len(run_offsets(pa.concat_batches([one, other]), keys)) == 2

    def row(parts: pa.RecordBatch, before: pa.RecordBatch | None) -> pa.RecordBatch:
        first = parts.slice(0, 1).select([*CASE_KEY, "start_stamp", "path"])
        parts = parts.filter(pc.greater(pc.list_value_length(parts.column("ts")), 0))
        bounds = run_offsets(parts, TRACK_ATTRIBUTES).to_numpy() if parts.num_rows else np.array([0])
        goes_on = before is not None and parts.num_rows > 0 and same(before, parts.slice(0, 1), (*RECORD_KEY, *TRACK_ATTRIBUTES))

        def lists(name: str, element: Callable[[pa.Array], pa.Array]) -> pa.Array:
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(parts.column(name)).to_numpy())])
            return pa.ListArray.from_arrays(pa.array(ends[bounds], pa.int32()), element(parts.column(name).flatten()))

        tracks = pa.StructArray.from_arrays(
            [parts.column("type").take(pa.array(bounds[:-1])), lists("ts", lambda ts: ts), lists("val", _one_by_one)],
            ["type", "ts", "val"])
        track = pa.ListArray.from_arrays(pa.array([0, len(tracks)], pa.int32()), tracks)
        blank = pa.array([""] * (len(tracks) - goes_on), pa.string())
        tag = pa.ListArray.from_arrays(pa.array([0, len(blank)], pa.int32()),
                                       pa.StructArray.from_arrays([blank, blank], ["key", "value"]))
        return pa.RecordBatch.from_arrays([*first.columns, tag, track], list(RECORD_COLUMNS))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, before = [], 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            cuts = run_offsets(batch, RECORD_KEY).to_numpy()
            if most:
                samples = np.cumsum(pc.list_value_length(batch.column("val")).to_numpy(), dtype=np.int64)
                cuts = np.union1d(cuts, np.flatnonzero(np.diff(samples // most)) + 1)
            for start, end in zip(cuts[:-1], cuts[1:]):
                parts = batch.slice(start, end - start)
                last = held[-1].slice(held[-1].num_rows - 1) if held else None
                if held and (most and size >= most or not same(last, parts.slice(0, 1), RECORD_KEY)):
                    yield row(pa.concat_batches(held), before)
                    held, size, before = [], 0, last
                held.append(parts)
                size += len(parts.column("val").flatten())
        if held:
            yield row(pa.concat_batches(held), before)

    return rows


def sorted_parts(parts: DataFrame) -> DataFrame:
    """``parts`` of records, partitioned by path and sorted so that those of a record follow each other in order."""
    return parts.select(*RECORD_KEY, *PART_COLUMNS).repartition("path") \
        .sortWithinPartitions(*RECORD_KEY, *TRACK_ATTRIBUTES, "slice", "part")


def joined_records(parts: DataFrame, most: int | None = None) -> DataFrame:
    """The records of which ``parts`` are the parts, sorted by path within each partition.

    With ``most`` a longer record takes several rows of about so many samples,
    one after the other. A track that goes on in the next row has its tag in the
    row where it begins.
    """
    return sorted_parts(parts).mapInArrow(join_parts(most), RECORD_SCHEMA)


def case_record_export(points: DataFrame, summary: DataFrame, device: DataFrame, uploaded: DataFrame,
                       tz: str = "UTC") -> DataFrame:
    """Records of all new cases: known device, start stamp not in the ledger."""
    return case_records(points, cases_to_export(export_names(summary, device, tz), uploaded))


def case_record_sizes(records: DataFrame) -> DataFrame:
    """Per record (of :func:`case_records` or :func:`plain_case_records`): tracks, tags, packet times and samples."""
    return records.select(
        "device_id", "case_id",
        F.size("track").cast("bigint").alias("n_tracks"),
        F.size("tag").cast("bigint").alias("n_tags"),
        F.aggregate("track", F.lit(0).cast("bigint"), lambda acc, t: acc + F.size(t["ts"])).alias("n_points"),
        F.aggregate("track", F.lit(0).cast("bigint"), lambda acc, t: acc + F.size(t["val"])).alias("n_samples"),
    )


def ledger_rows(records: DataFrame, ds: str) -> DataFrame:
    """Ledger rows of exported records: run date, device, case and start stamp."""
    return records.select(
        F.lit(ds).alias("ds"), "device_id", "case_id", F.col("start_stamp").alias("datetimestring")
    )


def case_point_lookup(points: DataFrame, device_id: str, case_id: str) -> DataFrame:
    """Rows of one device and case, as the per-case export reads them.

    The device matches as a UUID (letter case ignored, non-UUID text matches
    nothing); the case id matches exactly.
    """
    wanted = uuid_text(F.lit(device_id))
    return points.where((uuid_text(F.col("device_id")) == wanted) & (F.col("case_id") == F.lit(case_id)))


def export_name_collisions(device: DataFrame) -> DataFrame:
    """File names shared by two or more devices once '/' is replaced by '-'."""
    return device.groupBy(file_safe_name(F.col("name")).alias("fname")).agg(
        F.count(F.lit(1)).alias("n_devices"),
        F.array_sort(F.collect_list("id")).alias("device_ids"),
    ).where(F.col("n_devices") >= 2)


def last_loaded_cases(cases: DataFrame, etl_meta: DataFrame) -> DataFrame:
    """Those of ``cases`` that are the last loaded case of their device."""
    last = etl_meta.select(F.col("device_id").alias("_d"), F.col("last_case_id").alias("_c"))
    return cases.join(last, (cases["device_id"] == last["_d"]) & (cases["case_id"] == last["_c"]), "left_semi")


def grown_cases(summary: DataFrame, etl_meta: DataFrame) -> DataFrame:
    """Cases of ``summary`` that are the last loaded case of their device and now end later."""
    last = etl_meta.select(F.col("device_id").alias("_d"), F.col("last_case_id").alias("_c"),
                           F.col("last_end_ts").alias("_end"))
    cond = (summary["device_id"] == last["_d"]) & (summary["case_id"] == last["_c"]) & (summary["end_ts"] > last["_end"])
    return summary.join(last, cond, "left_semi")


def open_case_reexport(points: DataFrame, summary: DataFrame, device: DataFrame, etl_meta: DataFrame,
                       tz: str = "UTC") -> DataFrame:
    """Records of cases that were still open at an earlier run and have grown since.

    A case that was the last loaded case of its device in ``etl_meta`` and
    whose joined packets now reach past its stored end is rebuilt from all of
    its packets in ``points`` and exported again, regardless of the ledger.
    Pair it with the per-device load so the whole case is reloaded.
    """
    names = export_names(grown_cases(summary, etl_meta), device, tz)
    return case_records(points, names.select("device_id", "case_id", "start_stamp", "path"))


def reconcile_ledger(history: DataFrame, due: DataFrame, device: DataFrame, uploaded: DataFrame,
                     tz: str = "UTC") -> DataFrame:
    """What became of every case, matched with a ledger that holds start stamps only.

    ``history`` is the summary of all cases ever recorded and ``due`` that of the
    cases the next daily run loads. Columns device_id, case_id, start_stamp,
    start_ts, end_ts and status: 'exported' when the stamp is in the ledger,
    'unknown_device' when the device table lacks the device, 'due' when the next
    run takes the case, else 'missed'. Stamps that belong to no case have one row
    with status 'no_case'.
    """
    stamps = uploaded.select(F.col("datetimestring").alias("_stamp")).distinct()
    known = device.select(F.col("id").alias("_known")).distinct()
    coming = case_key(due).select(F.col("device_id").alias("_due"), F.col("_ck").alias("_dk")).distinct()
    cases = case_key(history).withColumn("start_stamp", start_stamp(F.col("start_ts"), tz))
    matched = cases.join(known, cases["device_id"] == known["_known"], "left") \
        .join(coming, (cases["device_id"] == coming["_due"]) & (cases["_ck"] == coming["_dk"]), "left") \
        .join(stamps, F.col("start_stamp") == F.col("_stamp"), "full")
    status = F.when(F.col("start_stamp").isNull(), F.lit("no_case")) \
        .when(F.col("_stamp").isNotNull(), F.lit("exported")) \
        .when(F.col("_known").isNull(), F.lit("unknown_device")) \
        .when(F.col("_due").isNotNull(), F.lit("due")).otherwise(F.lit("missed"))
    return matched.select("device_id", "case_id", F.coalesce("start_stamp", "_stamp").alias("start_stamp"),
                          "start_ts", "end_ts", status.alias("status"))


# Reference SQL (DuckDB) over the device table.

EXPORT_NAME_COLLISIONS_SQL = """
SELECT replace(name, '/', '-') AS fname, count(*) AS n_devices, list_sort(list(id)) AS device_ids
FROM device
GROUP BY 1
HAVING count(*) >= 2
"""
