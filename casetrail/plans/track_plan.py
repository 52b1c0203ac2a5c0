"""The track job as one lazy chain of DataFrames.

``TrackPlan`` wires the operators together in job order; each attribute is a
DataFrame computed on first use. The daily job swaps in materialised stage
outputs by assigning the attributes, so that later stages read the written
tables instead of recomputing their lineage.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from casetrail import DEFAULT_MARK
from casetrail.operators import cases as case_ops
from casetrail.operators import export, incremental, intervals, ranking, tracks
from casetrail.plans.storage import cut_lineage
from casetrail.sources.tables import TelemetryTables


@dataclass
class TrackPlan:
    """The vital-track job for one set of input tables.

    ``per_device_mark`` resumes each monitor from its own state row instead
    of the global mark; ``bucket_ms`` is the time-bucket width of the
    interval join; ``tz`` is the zone of export stamps and paths.
    ``exported`` (device_id, case_id), when given, is a ledger matched by
    case instead of by start stamp; ``tables.uploaded`` is then matched by
    stamp as a list of earlier exports of unknown device.
    """

    tables: TelemetryTables
    default_mark: int = DEFAULT_MARK
    per_device_mark: bool = False
    bucket_ms: int = intervals.DEFAULT_BUCKET_MS
    tz: str = "UTC"
    exported: DataFrame | None = None

    def materialize_cases(self) -> "TrackPlan":
        """Compute the case intervals (one row per case) once and keep them without lineage.

        The interval join sizes its case side before choosing a strategy, so
        without this the cases would be derived once for the check and once
        for the join.
        """
        self.cases = cut_lineage(self.cases)
        return self

    def materialize(self, points: bool = False) -> "TrackPlan":
        """Compute the case summary (and with ``points`` the joined packets) once, without lineage.

        Every use of a lazy summary repeats the explode and the interval join.
        Reports that use the summary twice read the stored summary, one row
        per case; with ``points`` the summary is a column-pruned scan of the
        stored packets.
        """
        if points:
            self.points = cut_lineage(self.points)
        self.summary = cut_lineage(self.summary)
        return self

    @cached_property
    def raw_tracks(self) -> DataFrame:
        t = self.tables
        load = incremental.raw_track_load_per_device_mark if self.per_device_mark else incremental.raw_track_load
        return load(t.ts_kv, t.dictionary, t.etl_meta, self.default_mark)

    @cached_property
    def case_readings(self) -> DataFrame:
        return case_ops.case_readings_bounded(self.tables.ts_kv, self.tables.dictionary, self.raw_tracks)

    @cached_property
    def cases(self) -> DataFrame:
        return case_ops.case_intervals(self.case_readings)

    @cached_property
    def packets(self) -> DataFrame:
        return tracks.explode_tracks(self.raw_tracks)

    @cached_property
    def track_quarantine(self) -> DataFrame:
        return tracks.track_quarantine(self.raw_tracks)

    @cached_property
    def points(self) -> DataFrame:
        return intervals.points_in_cases(self.packets, self.cases, self.bucket_ms)

    @cached_property
    def summary(self) -> DataFrame:
        return intervals.device_case_summary(self.points)

    @cached_property
    def latest(self) -> DataFrame:
        return ranking.latest_case_single(self.summary)

    @cached_property
    def names(self) -> DataFrame:
        return export.export_names(self.summary, self.tables.device, self.tz)

    @cached_property
    def unknown_device_cases(self) -> DataFrame:
        return export.export_missing_device(self.summary, self.tables.device)

    @cached_property
    def export_cases(self) -> DataFrame:
        if self.exported is not None:
            return export.cases_not_in_ledger(self.names, self.tables.uploaded, self.exported)
        return export.cases_to_export(self.names, self.tables.uploaded)

    @cached_property
    def records(self) -> DataFrame:
        return export.case_records(self.points, self.export_cases)
