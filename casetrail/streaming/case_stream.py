"""Case intervals kept current while case-id readings stream in.

An interval is a least and a greatest time, so it can be pieced together from any
parts in any order, and a part that counts twice changes nothing. Each micro-batch
therefore only writes the intervals of its own readings, and the table is the
least and greatest time over all parts. No state is held between batches: neither
a late reading nor one from a clock that runs a year ahead can push others out.

From time to time the parts are folded into a snapshot, so that reading the table
does not slow down with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.operators.incremental import CASE_KEY
from casetrail.sources.tables import read_table
from casetrail.streaming.track_stream import DEFAULT_FILES_PER_TRIGGER, resolve_key_id, telemetry_stream

INTERVALS = "device_id STRING, case_id STRING, start_ts BIGINT, end_ts BIGINT"
DEFAULT_FOLD_EVERY = 50
"""Batches after which the parts are folded into a snapshot."""


def widest(parts: DataFrame) -> DataFrame:
    """One interval per device and case from any number of parts."""
    return parts.groupBy("device_id", "case_id").agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"))


class CaseStream:
    """Streaming case intervals of the telemetry below ``root``, kept below ``out``.

    Readings with lo <= ts < hi count. ``checkpoint`` defaults to
    ``<out>/_checkpoints/cases``; a restart goes on after the last committed
    batch, and a batch that runs again replaces its own part.
    """

    def __init__(self, spark: SparkSession, root: str, out: str, lo: int, hi: int, checkpoint: str | None = None,
                 files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER, fold_every: int = DEFAULT_FOLD_EVERY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.out = out.rstrip("/")
        self.lo, self.hi = lo, hi
        self.checkpoint = checkpoint or f"{self.out}/_checkpoints/cases"
        self.files_per_trigger = files_per_trigger
        self.fold_every = fold_every

    def _finished(self, kind: str) -> list[int]:
        """Numbers of the completely written folders of one kind, ascending."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.out}/{kind}")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(folder):
            return []
        paths = [status.getPath() for status in fs.listStatus(folder)]
        done = [p for p in paths if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
        return sorted(int(p.getName()) for p in done)

    def intervals(self) -> DataFrame:
        """The table as of the last finished batch; it can be read while the stream runs."""
        snapshots = self._finished("snapshots")[-1:]
        parts = [n for n in self._finished("parts") if n > max(snapshots, default=-1)]
        paths = [f"{self.out}/snapshots/{n}" for n in snapshots] + [f"{self.out}/parts/{n}" for n in parts]
        if not paths:
            return self.spark.createDataFrame([], INTERVALS)
        return widest(self.spark.read.schema(INTERVALS).parquet(*paths))

    def _add(self, readings: DataFrame, batch: int) -> None:
        readings = readings.select(F.col("entity_id").alias("device_id"), F.col("str_v").alias("case_id"),
                                   F.col("ts").alias("start_ts"), F.col("ts").alias("end_ts"))
        widest(readings).write.mode("overwrite").parquet(f"{self.out}/parts/{batch}")
        if (batch + 1) % self.fold_every == 0:
            self.intervals().write.mode("overwrite").parquet(f"{self.out}/snapshots/{batch}")

    def run_available(self) -> None:
        """Process all readings not yet committed, then stop."""
        key = resolve_key_id(read_table(self.spark, self.root, "ts_kv_dictionary"), CASE_KEY)
        rows = telemetry_stream(self.spark, self.root, self.files_per_trigger) \
            .where((F.col("key") == F.lit(key).cast("int")) & (F.col("ts") >= F.lit(self.lo)) & (F.col("ts") < F.lit(self.hi)))
        query = rows.writeStream.foreachBatch(self._add).option("checkpointLocation", self.checkpoint) \
            .trigger(availableNow=True).start()
        query.awaitTermination()


STREAM_CASE_INTERVALS_SQL = """
SELECT entity_id AS device_id, str_v AS case_id, min(ts) AS start_ts, max(ts) AS end_ts
FROM ts_kv
WHERE key = (SELECT key_id FROM ts_kv_dictionary WHERE key = 'caseid')
  AND ts >= 1762128000000 AND ts < 1769385600000
GROUP BY ALL
"""
"""The table after all telemetry of the usual time span, 2025-11-03 to 2026-01-26 UTC."""
