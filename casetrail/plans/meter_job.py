"""The daily water-meter job.

For run date ``ds``: dated snapshots of the device table, the dictionary and
the serial readings newer than the meter mark (``raw_meter``); the per-meter
summary of those readings (``meter_summary``); and the refreshed
``meter_meta``, key-checked and written as the snapshot of ``ds``. Like the
track job, a run starts from the newest state dated before ``ds``, so
repeating a date gives the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetrail import DEFAULT_MARK
from casetrail.operators import incremental, meters, state
from casetrail.plans.storage import DatedStore
from casetrail.plans.track_job import check_unique_key
from casetrail.sources.tables import TelemetryTables


class MeterJob:
    """Daily meter job writing below ``root``."""

    def __init__(self, spark: SparkSession, tables: TelemetryTables, root: str, default_mark: int = DEFAULT_MARK):
        self.tables = tables
        self.store = DatedStore(spark, root)
        self.default_mark = default_mark

    def run(self, ds: str) -> DataFrame:
        """Run the job for ``ds``; returns meter_meta after the run."""
        store, t = self.store, self.tables
        prior = store.newest_before("meter_meta", ds)
        meta = t.meter_meta if prior is None else prior
        device = store.write_read("device_snapshot", t.device.select("id", "name"), ds)
        dictionary = store.write_read("dictionary_snapshot", t.dictionary.select("key", "key_id"), ds)
        raw = store.write_read("raw_meter", incremental.raw_meter_load(t.ts_kv, dictionary, meta, self.default_mark), ds)
        summary = store.write_read("meter_summary", meters.meter_device_summary(raw), ds)
        fresh = state.refresh_meter_meta(meta, summary, device)
        check_unique_key(fresh, "meter_meta")
        return store.write_read("meter_meta", fresh, ds)
