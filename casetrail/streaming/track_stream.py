"""Streaming track load and explode.

New telemetry files are read as a stream; rows of the ``tracks`` attribute
go through the same explode as the batch job and are appended to a Parquet
sink, and messages that are not JSON arrays to a quarantine sink. Each sink
is its own query with its own checkpoint, and the Parquet file sink commits
each micro-batch exactly once through its metadata log, so a stop and a
restart neither lose nor repeat an input row. No mark applies: late rows
are exploded when they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrail.operators.incremental import TRACKS_KEY
from casetrail.operators.telemetry import attribute_key_lookup
from casetrail.operators.tracks import explode_tracks, track_quarantine
from casetrail.sources.tables import read_table

DEFAULT_FILES_PER_TRIGGER = 64
"""Telemetry files taken per micro-batch."""


def resolve_key_id(dictionary: DataFrame, name: str) -> int | None:
    """Key id of ``name``; None when absent, an error when the name is listed twice."""
    rows = attribute_key_lookup(dictionary, name).select("key_id").limit(2).collect()
    if len(rows) > 1:
        raise ValueError(f"attribute {name!r} is listed more than once in the dictionary")
    return rows[0].key_id if rows else None


def track_rows(stream: DataFrame, key: int | None) -> DataFrame:
    """Track messages of a telemetry stream as (device_id, ts, track_data)."""
    rows = stream.where(F.col("key") == F.lit(key).cast("int")) if key is not None else stream.where(F.lit(False))
    return rows.select(F.col("entity_id").alias("device_id"), "ts", F.col("json_v").alias("track_data"))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def telemetry_stream(spark: SparkSession, root: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """The telemetry table below ``root`` as a stream of appended files."""
    schema = read_table(spark, root, "ts_kv").schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    table = f"{root}/ts_kv.parquet"
    if is_directory(spark, table):
        return reader.parquet(table)
    # a table stored as one file: watch its folder for that file name only
    return reader.option("pathGlobFilter", "ts_kv.parquet").parquet(root)


class TrackStream:
    """Streaming explode of the telemetry below ``root`` into sinks below ``out``.

    ``root`` holds ``ts_kv.parquet`` (a file or a folder of files) and
    ``ts_kv_dictionary.parquet``; ``checkpoint`` defaults to ``<out>/_checkpoints``.
    """

    def __init__(self, spark: SparkSession, root: str, out: str, checkpoint: str | None = None,
                 files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER):
        self.spark = spark
        self.root = root.rstrip("/")
        self.out = out.rstrip("/")
        self.checkpoint = (checkpoint or f"{self.out}/_checkpoints").rstrip("/")
        self.files_per_trigger = files_per_trigger

    def run_available(self) -> None:
        """Process every input not yet committed, then stop (a restart resumes from the checkpoints)."""
        key = resolve_key_id(read_table(self.spark, self.root, "ts_kv_dictionary"), TRACKS_KEY)
        rows = track_rows(telemetry_stream(self.spark, self.root, self.files_per_trigger), key)
        sinks = {"packets": explode_tracks(rows), "quarantine": track_quarantine(rows)}
        queries = [
            frame.writeStream.format("parquet")
            .option("path", f"{self.out}/{name}")
            .option("checkpointLocation", f"{self.checkpoint}/{name}")
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
            for name, frame in sinks.items()
        ]
        for query in queries:
            query.awaitTermination()

    def packets(self) -> DataFrame:
        """Committed packets of the sink."""
        return self.spark.read.parquet(f"{self.out}/packets")

    def quarantine(self) -> DataFrame:
        """Committed quarantined messages of the sink."""
        return self.spark.read.parquet(f"{self.out}/quarantine")
