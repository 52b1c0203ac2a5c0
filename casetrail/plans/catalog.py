"""The query catalogue: every report, check and job as a function of (spark, root).

``root`` is a folder holding the input tables as ``<root>/<name>.parquet``.
Each function reads the tables it needs, wires the operators and returns a
lazy DataFrame; the job entries (``track_daily_run`` and friends) run their
stages first, writing below the session's shared storage folder, and return
the table the run leaves behind.

Parameters that a report needs (an attribute name, a plausible-time window,
one case to look up) have defaults here and keyword overrides.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail import DEFAULT_MARK
from casetrail.operators import (
    arrays,
    cases,
    coverage,
    episodes,
    export,
    forecast,
    incremental,
    intervals,
    meters,
    occupancy,
    ranking,
    release,
    state,
    telemetry,
    tracks,
    vitals,
)
from casetrail.plans.archive import TelemetryArchive
from casetrail.plans.meter_job import MeterJob
from casetrail.plans.rollup import TelemetryRollup
from casetrail.plans.storage import DatedStore, cut_lineage, session_storage_root
from casetrail.plans.track_job import TrackJob, check_unique_key
from casetrail.plans.track_plan import TrackPlan
from casetrail.sources import remote
from casetrail.sources.record_files import write_record_files
from casetrail.sources.tables import TelemetryTables, empty_etl_meta, read_ledger_csv, read_table
from casetrail.streaming.case_stream import CaseStream
from casetrail.streaming.track_stream import TrackStream

RUN_DATE = "20260126"
"""Run date used when a job entry is called without one."""

PLAUSIBLE_FROM = 1735689600000
"""Default lower bound of plausible device time: 2025-01-01 00:00 UTC (ms)."""

PLAUSIBLE_UNTIL = 1782864000000
"""Default upper bound (exclusive) of plausible device time: 2026-07-01 00:00 UTC (ms)."""

SPAN_FROM, SPAN_UNTIL = 1762128000000, 1769385600000
"""Default time span of the usage and streaming reports: 2025-11-03 to 2026-01-26 UTC (ms, end exclusive)."""

BEFORE_ALL = -(1 << 63)
"""A mark that lies before every reading."""


LEARN_UNTIL = 1768176000000
"""Default end of the time that the alarm forecast learns from: 2026-01-12 UTC (ms)."""


def tables(spark: SparkSession, root: str) -> TelemetryTables:
    """The input tables below ``root``."""
    return TelemetryTables.from_folder(spark, root)


def plan(spark: SparkSession, root: str, **options) -> TrackPlan:
    """The lazy track plan over the tables below ``root``."""
    return TrackPlan(tables(spark, root), **options)


def joined_plan(spark: SparkSession, root: str, **options) -> TrackPlan:
    """The track plan with its case intervals computed once, for reports on joined packets."""
    return plan(spark, root, **options).materialize_cases()


def history_plan(spark: SparkSession, root: str, **options) -> TrackPlan:
    """The track plan over everything ever recorded, as if no case had been loaded yet."""
    return TrackPlan(replace(tables(spark, root), etl_meta=empty_etl_meta(spark)), **options)


def all_packets(spark: SparkSession, root: str) -> DataFrame:
    """The packets of every track message, loaded before or not."""
    return history_plan(spark, root, default_mark=BEFORE_ALL).packets


def named_cases(spark: SparkSession, root: str, lo: int = SPAN_FROM, hi: int = SPAN_UNTIL) -> DataFrame:
    """All cases with an id that were reported in the time span, computed once."""
    t = tables(spark, root)
    return cut_lineage(cases.named_cases(t.ts_kv, t.dictionary, lo, hi))


def materialized_plan(spark: SparkSession, root: str, points: bool = False, **options) -> TrackPlan:
    """:func:`joined_plan` with its case summary (and with ``points`` its joined packets) computed once."""
    return joined_plan(spark, root, **options).materialize(points=points)


def job_root(spark: SparkSession, root: str, job: str) -> str:
    """Storage folder of one job over one input folder, below the session's shared storage."""
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{session_storage_root(spark)}/casetrail/{job}/{digest}"


def dated(spark: SparkSession, root: str, name: str, frame: DataFrame, ds: str) -> DataFrame:
    """``frame`` written as the ``ds`` partition of the table ``name``, in place of an earlier one, and read back."""
    return DatedStore(spark, job_root(spark, root, "tables")).write_read(name, frame, ds)


# --- attribute dictionary and telemetry ---------------------------------------------------------

def attribute_key_lookup(spark: SparkSession, root: str, name: str = "tracks") -> DataFrame:
    return telemetry.attribute_key_lookup(read_table(spark, root, "ts_kv_dictionary"), name)


def attribute_history(spark: SparkSession, root: str, name: str = "hr", after: int | None = None) -> DataFrame:
    t = tables(spark, root)
    return telemetry.attribute_history(t.ts_kv, t.dictionary, name, after)


def attribute_latest_values(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return telemetry.attribute_latest_values(t.ts_kv, t.dictionary)


def raw_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.raw_duplicate_rows(read_table(spark, root, "ts_kv"))


def ts_kv_dedup(spark: SparkSession, root: str) -> DataFrame:
    return telemetry.ts_kv_dedup(read_table(spark, root, "ts_kv"))


def clock_fault_readings(spark: SparkSession, root: str, lo: int = PLAUSIBLE_FROM,
                         hi: int = PLAUSIBLE_UNTIL) -> DataFrame:
    return telemetry.clock_fault_readings(read_table(spark, root, "ts_kv"), lo, hi)


def unknown_key_readings(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return telemetry.unknown_key_readings(t.ts_kv, t.dictionary)


def unknown_entity_readings(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return telemetry.unknown_entity_readings(t.ts_kv, t.device)


# --- marks and incremental loads ----------------------------------------------------------------

def incremental_mark(spark: SparkSession, root: str, default_mark: int = DEFAULT_MARK) -> DataFrame:
    return incremental.incremental_mark(tables(spark, root).etl_meta, default_mark)


def meter_mark(spark: SparkSession, root: str, default_mark: int = DEFAULT_MARK) -> DataFrame:
    return incremental.meter_mark(tables(spark, root).meter_meta, default_mark)


def raw_track_load(spark: SparkSession, root: str, default_mark: int = DEFAULT_MARK, ds: str = RUN_DATE) -> DataFrame:
    return dated(spark, root, "raw_track", plan(spark, root, default_mark=default_mark).raw_tracks, ds)


def raw_track_load_per_device_mark(spark: SparkSession, root: str, default_mark: int = DEFAULT_MARK) -> DataFrame:
    return plan(spark, root, default_mark=default_mark, per_device_mark=True).raw_tracks


def global_mark_misses(spark: SparkSession, root: str, default_mark: int = DEFAULT_MARK) -> DataFrame:
    t = tables(spark, root)
    return incremental.global_mark_misses(t.ts_kv, t.dictionary, t.etl_meta, default_mark)


def raw_meter_load(spark: SparkSession, root: str, default_mark: int = DEFAULT_MARK, ds: str = RUN_DATE) -> DataFrame:
    t = tables(spark, root)
    return dated(spark, root, "raw_meter", incremental.raw_meter_load(t.ts_kv, t.dictionary, t.meter_meta, default_mark), ds)


def meter_global_mark_misses(spark: SparkSession, root: str, default_mark: int = DEFAULT_MARK) -> DataFrame:
    t = tables(spark, root)
    return incremental.meter_global_mark_misses(t.ts_kv, t.dictionary, t.meter_meta, default_mark)


def devices_without_new_tracks(spark: SparkSession, root: str) -> DataFrame:
    p = plan(spark, root)
    t = p.tables
    return incremental.devices_without_new_tracks(t.device, t.ts_kv, t.dictionary, p.raw_tracks)


# --- cases --------------------------------------------------------------------------------------

def case_readings_bounded(spark: SparkSession, root: str) -> DataFrame:
    return plan(spark, root).case_readings


def case_intervals(spark: SparkSession, root: str, ds: str = RUN_DATE) -> DataFrame:
    return dated(spark, root, "caseid_start_to_end", plan(spark, root).cases, ds)


def case_work_items(spark: SparkSession, root: str) -> DataFrame:
    return cases.case_work_items(plan(spark, root).cases)


def overlapping_cases(spark: SparkSession, root: str) -> DataFrame:
    return cases.overlapping_cases(plan(spark, root).cases)


def case_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    return cases.case_duration_stats(plan(spark, root).cases)


def case_id_variants(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return cases.case_id_variants(t.ts_kv, t.dictionary)


def numeric_case_ids(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return cases.numeric_case_ids(t.ts_kv, t.dictionary)


def daily_active_cases_approx(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return cases.daily_active_cases_approx(t.ts_kv, t.dictionary)


# --- tracks and packets -------------------------------------------------------------------------

def track_explode(spark: SparkSession, root: str, ds: str = RUN_DATE) -> DataFrame:
    """Packets of the loaded messages; messages that are no JSON arrays go to the table ``track_quarantine``."""
    p = plan(spark, root)
    dated(spark, root, "track_quarantine", p.track_quarantine, ds)
    return dated(spark, root, "track_per_type", p.packets, ds)


def track_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return plan(spark, root).track_quarantine


def packet_samples(spark: SparkSession, root: str) -> DataFrame:
    return tracks.packet_samples(plan(spark, root).packets)


def track_type_catalog(spark: SparkSession, root: str) -> DataFrame:
    return tracks.track_type_catalog(plan(spark, root).packets)


def daily_track_volume(spark: SparkSession, root: str) -> DataFrame:
    return tracks.daily_track_volume(plan(spark, root).packets)


def clock_skew_per_device(spark: SparkSession, root: str) -> DataFrame:
    return tracks.clock_skew_per_device(plan(spark, root).raw_tracks)


# --- packets joined to cases --------------------------------------------------------------------

def points_in_cases(spark: SparkSession, root: str, ds: str = RUN_DATE) -> DataFrame:
    return dated(spark, root, "track_per_caseid_type", joined_plan(spark, root).points, ds)


def points_outside_cases(spark: SparkSession, root: str) -> DataFrame:
    p = joined_plan(spark, root)
    return intervals.points_outside_cases(p.packets, p.cases, p.bucket_ms)


def case_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Time between consecutive cases of a monitor that no case covers, with the packets sent then."""
    p = joined_plan(spark, root)
    return intervals.case_gap_report(p.packets, p.cases, p.bucket_ms)


def points_multi_case(spark: SparkSession, root: str) -> DataFrame:
    return intervals.points_multi_case(joined_plan(spark, root).points)


def device_case_summary(spark: SparkSession, root: str, ds: str = RUN_DATE) -> DataFrame:
    return dated(spark, root, "device_case", joined_plan(spark, root).summary, ds)


def case_packet_counts(spark: SparkSession, root: str) -> DataFrame:
    return arrays.case_packet_counts(joined_plan(spark, root).points)


def numeric_track_case_stats(spark: SparkSession, root: str) -> DataFrame:
    return arrays.numeric_track_case_stats(joined_plan(spark, root).points)


def track_arrays_per_case(spark: SparkSession, root: str) -> DataFrame:
    return arrays.track_arrays_per_case(joined_plan(spark, root).points)


def track_flatten(spark: SparkSession, root: str) -> DataFrame:
    return arrays.track_flatten(arrays.track_arrays_per_case(joined_plan(spark, root).points))


def track_group_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return arrays.track_group_quarantine_from_points(joined_plan(spark, root).points)


def one_case_plan(spark: SparkSession, root: str, device_id: str | None, case_id: str | None) -> TrackPlan:
    """The track plan cut down to one case; without a device, to the newest case of the run.

    The case is looked up among the case intervals first. The spellings of its
    device id found there then filter the telemetry scan, so track messages of
    other devices are not parsed.
    """
    p = joined_plan(spark, root)
    if device_id is None:
        by_start = F.col("start_ts").desc(), "device_id", F.col("case_id").asc_nulls_first()
        newest = p.summary.orderBy(*by_start).select("device_id", "case_id").first()
        device_id, case_id = newest or ("", "")
    one = replace(p)
    one.cases = export.case_point_lookup(p.cases, device_id, case_id)
    spellings = [r.device_id for r in one.cases.select("device_id").distinct().collect()]
    one.raw_tracks = p.raw_tracks.where(F.col("device_id").isin(spellings))
    return one


def case_point_lookup(spark: SparkSession, root: str, device_id: str | None = None,
                      case_id: str | None = None) -> DataFrame:
    """Joined packets of one case; without parameters, of the newest case of the run."""
    return one_case_plan(spark, root, device_id, case_id).points


# --- vital signs --------------------------------------------------------------------------------

def alarm_vitals(spark: SparkSession, root: str, max_age_ms: int = vitals.MAX_AGE_MS) -> DataFrame:
    """The vital signs last measured before each alarm."""
    p = history_plan(spark, root)
    values = cut_lineage(vitals.numeric_values(p.packets))
    return vitals.alarm_vitals(vitals.alarms(p.tables.ts_kv, p.tables.dictionary), values, max_age_ms)


def case_vitals_timeline(spark: SparkSession, root: str) -> DataFrame:
    """All vital signs of each case side by side, minute by minute."""
    return vitals.case_vitals_timeline(cut_lineage(vitals.minute_means(joined_plan(spark, root).points)))


def track_signal_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Recorded time and longest silence of each case's waveform tracks."""
    return coverage.track_signal_coverage(cut_lineage(coverage.waveform_spans(joined_plan(spark, root).points)))


def vital_limit_episodes(spark: SparkSession, root: str, limits: episodes.Limits = episodes.NORMAL_LIMITS) -> DataFrame:
    """Episodes of each case in which a vital sign stayed outside its normal limits."""
    values = episodes.limited_values(all_packets(spark, root), limits)
    return episodes.vital_limit_episodes(intervals.points_in_cases(values, named_cases(spark, root)), limits)


def alarm_forecast(spark: SparkSession, root: str, lo: int = SPAN_FROM, split: int = LEARN_UNTIL,
                   hi: int = SPAN_UNTIL) -> DataFrame:
    """The risk of an alarm within ten minutes, for each monitor and minute from ``split`` to ``hi``.

    It is learned from the time between ``lo`` and ``split``. The model is stored,
    and new minutes can be scored with :func:`casetrail.operators.forecast.alarm_forecast`.
    """
    t = tables(spark, root)
    packets = all_packets(spark, root).where((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))
    alarm_rows = vitals.alarms(t.ts_kv, t.dictionary).where(F.col("alarm_ts") >= F.lit(lo))
    minutes = cut_lineage(forecast.with_alarms(forecast.monitored_minutes(packets), alarm_rows))
    known_until = split - (forecast.AHEAD_MIN + 1) * vitals.MINUTE_MS
    path = f"{job_root(spark, root, 'forecast')}/model"
    forecast.learn_alarm_risk(minutes.where(F.col("minute_ts") <= F.lit(known_until))).write().overwrite().save(path)
    return forecast.alarm_forecast(minutes.where(F.col("minute_ts") >= F.lit(split)), PipelineModel.load(path))


def monitor_occupancy(spark: SparkSession, root: str, lo: int = SPAN_FROM, hi: int = SPAN_UNTIL) -> DataFrame:
    """How many monitors each tenant has in use at once, hour by hour."""
    return occupancy.monitor_occupancy(named_cases(spark, root, lo, hi), tables(spark, root).device)


def research_release(spark: SparkSession, root: str, secret: str = "release-1") -> DataFrame:
    """Write a de-identified copy of all cases to a folder of its own and return it."""
    folder = f"{job_root(spark, root, 'release')}/{uuid.uuid4().hex}"
    packets = release.distinct_packets(all_packets(spark, root))
    released = release.research_release(packets, named_cases(spark, root), secret)
    release.write_release(released, folder)
    return spark.read.schema(released.schema).parquet(folder)


# --- ranking and state --------------------------------------------------------------------------

def case_rank(spark: SparkSession, root: str) -> DataFrame:
    return ranking.case_rank(materialized_plan(spark, root).summary)


def latest_case_ranked(spark: SparkSession, root: str) -> DataFrame:
    p = materialized_plan(spark, root)
    return ranking.latest_case_ranked(p.summary, p.tables.device)


def latest_case_single(spark: SparkSession, root: str) -> DataFrame:
    return joined_plan(spark, root).latest


def meta_update_matched(spark: SparkSession, root: str) -> DataFrame:
    p = joined_plan(spark, root)
    return state.meta_update_matched(p.tables.etl_meta, p.latest)


def meta_insert_new(spark: SparkSession, root: str, ds: str = RUN_DATE) -> DataFrame:
    """Rows of monitors that the state gains in this run; the whole new state is checked and written first."""
    p = joined_plan(spark, root)
    t, latest = p.tables, cut_lineage(p.latest)
    fresh = state.refresh_meta(t.etl_meta, latest, t.device)
    check_unique_key(fresh, "etl_meta")
    dated(spark, root, "etl_meta", fresh, ds)
    return state.meta_insert_new(t.etl_meta, latest, t.device)


def meta_key_check(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return state.meta_key_check(t.etl_meta, t.meter_meta)


def meta_key_repair(spark: SparkSession, root: str) -> DataFrame:
    return state.meta_key_repair(tables(spark, root).etl_meta)


def meta_stale_devices(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return state.meta_stale_devices(t.etl_meta, t.device)


def meta_name_drift(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return state.meta_name_drift(t.etl_meta, t.device)


# --- export -------------------------------------------------------------------------------------

def export_names(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    p = joined_plan(spark, root, tz=tz)
    return p.names


def export_missing_device(spark: SparkSession, root: str) -> DataFrame:
    return joined_plan(spark, root).unknown_device_cases


def export_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return export.export_name_collisions(read_table(spark, root, "device"))


def ledger_skip(spark: SparkSession, root: str) -> DataFrame:
    p = materialized_plan(spark, root)
    return export.ledger_skip(p.names, p.tables.uploaded)


def ledger_stamp_collisions(spark: SparkSession, root: str) -> DataFrame:
    return export.ledger_stamp_collisions(materialized_plan(spark, root).names)


def case_record_export(spark: SparkSession, root: str, ds: str = RUN_DATE) -> DataFrame:
    """Records of the new cases, each written to a file at its ``path``, with their ledger rows and quarantines."""
    return TrackJob(spark, tables(spark, root), job_root(spark, root, "export")).export_only(ds)


def case_record_sizes(spark: SparkSession, root: str) -> DataFrame:
    p = materialized_plan(spark, root, points=True)
    return export.case_record_sizes(export.plain_case_records(p.points, p.export_cases))


def single_case_export(spark: SparkSession, root: str, device_id: str | None = None,
                       case_id: str | None = None) -> DataFrame:
    """The record of one case as the daily export builds it, written to a file at its ``path``.

    Without parameters it is that of the newest case.
    """
    records = cut_lineage(one_case_plan(spark, root, device_id, case_id).materialize(points=True).records)
    write_record_files(records, f"{job_root(spark, root, 'single')}/record_files")
    return records


def history_and_due(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Summaries of all cases ever recorded, and of those that the next daily run loads.

    Both loads have their own mark and case intervals. The messages are parsed
    once, from the earlier mark on, and their packets meet the cases of both
    loads together; a case takes only packets of messages after its load's mark.
    """
    loads = {"history": history_plan(spark, root).materialize_cases(), "due": joined_plan(spark, root)}
    marks = {name: incremental.incremental_mark(p.tables.etl_meta, p.default_mark).first().mark
             for name, p in loads.items()}
    listed = [p.cases.withColumns({"load": F.lit(name), "mark": F.lit(marks[name])}) for name, p in loads.items()]
    both = history_plan(spark, root, default_mark=min(marks.values()))
    both.cases = listed[0].unionByName(listed[1])
    both.packets = tracks.explode_tracks(both.raw_tracks.withColumn("message_ts", F.col("ts")), keep=("message_ts",))
    both.summary = intervals.device_case_summary(both.points.where(F.col("message_ts") > F.col("mark")), "load")
    both.materialize()
    history, due = (both.summary.where(F.col("load") == F.lit(name)).drop("load") for name in loads)
    return history, due


def export_reconciliation(spark: SparkSession, root: str, ledger_csv: str | None = None,
                          ds: str = RUN_DATE) -> DataFrame:
    """Match the whole case history with the old ledger, and write a ledger by device and case from it.

    The old ledger is the table ``uploaded``, or the CSV file ``ledger_csv`` with
    the header ``datetimestring``. The new ledger holds the exported cases; the
    daily job reads such rows as its own.
    """
    t = tables(spark, root)
    history, due = history_and_due(spark, root)
    uploaded = read_ledger_csv(spark, ledger_csv) if ledger_csv else t.uploaded
    found = cut_lineage(export.reconcile_ledger(history, due, t.device, uploaded))
    exported = found.where("status = 'exported'") \
        .select("device_id", "case_id", F.col("start_stamp").alias("datetimestring"))
    DatedStore(spark, job_root(spark, root, "reconciliation")).write("ledger", exported, ds)
    return found


# --- jobs ---------------------------------------------------------------------------------------

def track_daily_run(spark: SparkSession, root: str, ds: str = RUN_DATE,
                    default_mark: int = DEFAULT_MARK) -> DataFrame:
    """Run the daily track job for ``ds``; returns etl_meta after the run."""
    job = TrackJob(spark, tables(spark, root), job_root(spark, root, "track"), default_mark=default_mark)
    return job.run(ds)


def ledger_append(spark: SparkSession, root: str, ds: str = RUN_DATE) -> DataFrame:
    """Ledger rows the daily track job of ``ds`` adds (runs the job)."""
    job = TrackJob(spark, tables(spark, root), job_root(spark, root, "track"))
    job.run(ds)
    return job.ledger(ds)


def meter_daily_run(spark: SparkSession, root: str, ds: str = RUN_DATE,
                    default_mark: int = DEFAULT_MARK) -> DataFrame:
    """Run the daily meter job for ``ds``; returns meter_meta after the run."""
    return MeterJob(spark, tables(spark, root), job_root(spark, root, "meter"), default_mark).run(ds)


def meter_device_summary(spark: SparkSession, root: str, ds: str = RUN_DATE) -> DataFrame:
    t = tables(spark, root)
    summary = meters.meter_device_summary(incremental.raw_meter_load(t.ts_kv, t.dictionary, t.meter_meta))
    return dated(spark, root, "device_meter", summary, ds)


def meter_latest_reading(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return meters.meter_latest_reading(t.ts_kv, t.dictionary)


def meter_serial_intervals(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return meters.meter_serial_intervals(t.ts_kv, t.dictionary)


def meter_reading_gaps(spark: SparkSession, root: str, span_ms: int = 2 * meters.DAY_MS) -> DataFrame:
    t = tables(spark, root)
    return meters.meter_reading_gaps(t.ts_kv, t.dictionary, span_ms)


def meter_daily_usage(spark: SparkSession, root: str, lo: int = SPAN_FROM, hi: int = SPAN_UNTIL) -> DataFrame:
    t = tables(spark, root)
    return meters.meter_daily_usage(t.ts_kv, t.dictionary, lo, hi)


def meter_leak_suspects(spark: SparkSession, root: str, factor: float = 2) -> DataFrame:
    """Days on which a meter used far more than it usually does."""
    t = tables(spark, root)
    usage = meters.meter_daily_usage(t.ts_kv, t.dictionary, SPAN_FROM, SPAN_UNTIL)
    return meters.meter_leak_suspects(usage, t.ts_kv, t.dictionary, factor)


def meta_bootstrap(spark: SparkSession, root: str, ds: str = RUN_DATE,
                   default_mark: int = DEFAULT_MARK) -> DataFrame:
    """First run of the track job with no state: etl_meta starts empty and the default mark applies.

    Each date has a store of its own, so no earlier bootstrap is taken for state.
    """
    t = replace(tables(spark, root), etl_meta=empty_etl_meta(spark))
    return TrackJob(spark, t, job_root(spark, root, f"bootstrap-{ds}"), default_mark=default_mark).run(ds)


def device_snapshot(spark: SparkSession, root: str, ds: str = RUN_DATE) -> DataFrame:
    """Write the dated two-column device snapshot of ``ds`` and read it back."""
    store = DatedStore(spark, job_root(spark, root, "snapshots"))
    written = store.write_read("device_snapshot", read_table(spark, root, "device").select("id", "name"), ds)
    return written.select("id", "name", F.lit(ds).alias("ds"))


def dictionary_snapshot(spark: SparkSession, root: str, ds: str = RUN_DATE) -> DataFrame:
    """Write the dated dictionary snapshot of ``ds`` and read it back."""
    store = DatedStore(spark, job_root(spark, root, "snapshots"))
    dictionary = read_table(spark, root, "ts_kv_dictionary").select("key", "key_id")
    written = store.write_read("dictionary_snapshot", dictionary, ds)
    return written.select("key", "key_id", F.lit(ds).alias("ds"))


def run_backfill(spark: SparkSession, root: str, first: str = "20260124", last: str = RUN_DATE) -> DataFrame:
    """Run the track job for every date from ``first`` to ``last``; returns the state after the last date."""
    return TrackJob(spark, tables(spark, root), job_root(spark, root, "backfill")).backfill(first, last)


def restart_after_stop(spark: SparkSession, root: str, ds: str = RUN_DATE) -> DataFrame:
    """Resume the track job of ``ds`` after its last finished stage; returns the state after the run."""
    return TrackJob(spark, tables(spark, root), job_root(spark, root, "track")).run(ds, resume=True)


def open_case_reexport(spark: SparkSession, root: str, ds: str = RUN_DATE) -> DataFrame:
    """Records of cases that grew since their earlier export, as the re-export option writes them.

    Only the last loaded case of a device can have grown, so no other packets
    are joined, and messages of devices without such a case are not parsed.
    """
    p = joined_plan(spark, root, per_device_mark=True)
    p.cases = cut_lineage(export.last_loaded_cases(p.cases, p.tables.etl_meta))
    devices = p.cases.select(F.col("device_id").alias("_d"))
    p.raw_tracks = p.raw_tracks.join(devices, F.col("device_id") == F.col("_d"), "left_semi")
    p.materialize(points=True)
    return export.open_case_reexport(p.points, p.summary, p.tables.device, p.tables.etl_meta)


def remote_telemetry_import(spark: SparkSession, root: str, ds: str = RUN_DATE) -> DataFrame:
    """Copy the platform tables into dated storage; here the source is the folder ``root``.

    With a JDBC URL the same copy reads the platform's database through
    :func:`casetrail.sources.remote.read_remote_table`. Returns the row count
    per copied table.
    """
    t = tables(spark, root)
    target = job_root(spark, root, "import")
    written = remote.copy_tables({"ts_kv": t.ts_kv, "ts_kv_dictionary": t.dictionary, "device": t.device},
                                 target, ds)
    counts = [spark.read.parquet(path).where(F.col("ds") == F.lit(ds))
              .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
              for name, path in written.items()]
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out


def track_points_stream(spark: SparkSession, root: str, checkpoint: str | None = None) -> DataFrame:
    """Stream every track message of ``ts_kv`` through the explode and return the packets written."""
    stream = TrackStream(spark, root, job_root(spark, root, "stream"), checkpoint)
    stream.run_available()
    return stream.packets()


def stream_case_intervals(spark: SparkSession, root: str, lo: int = SPAN_FROM, hi: int = SPAN_UNTIL,
                          checkpoint: str | None = None) -> DataFrame:
    """Stream every case-id reading inside the time span into the case intervals and return their table."""
    stream = CaseStream(spark, root, job_root(spark, root, "case-stream"), lo, hi, checkpoint)
    stream.run_available()
    return stream.intervals()


def telemetry_archive(spark: SparkSession, root: str) -> DataFrame:
    """Add the telemetry to the archive by day and attribute, and return the archive's inventory."""
    t = tables(spark, root)
    archive = TelemetryArchive(spark, job_root(spark, root, "archive"))
    archive.add(t.ts_kv)
    return archive.inventory(t.dictionary, t.ts_kv.schema)


def telemetry_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Add the telemetry to the archive, bring its hourly and daily summaries up to date, and return them."""
    t = tables(spark, root)
    archive = TelemetryArchive(spark, job_root(spark, root, "archive"))
    archive.add(t.ts_kv)
    rollup = TelemetryRollup(spark, job_root(spark, root, "archive"), archive)
    rollup.refresh(t.ts_kv.schema)
    return rollup.read(t.dictionary)
