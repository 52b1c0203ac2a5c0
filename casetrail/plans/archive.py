"""The long-term archive of the telemetry, divided by day and attribute.

Each distinct reading lies once under the UTC date of its time and its attribute
id, so one day of one attribute is read alone. New readings are appended to the
days they belong to, however late they come. Readings that the archive holds
already are found first and left out; only days and attributes with new readings
get new files. An interrupted run is simply repeated: what it had written is then
already there.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from casetrail.functions.timefmt import utc_day
from casetrail.operators.telemetry import VALUE_COLUMNS, ts_kv_dedup
from casetrail.plans.storage import cut_lineage
from casetrail.sources.tables import TELEMETRY_COLUMNS

READING = ("day", "key", "entity_id", "ts")
MAX_LISTED_PARTITIONS = 2_000
"""Up to so many days and attributes of new readings are named in the archive scan; beyond, all are compared."""


def values_digest(seed: int) -> Column:
    """64-bit hash of the typed values of a reading."""
    return F.xxhash64(F.lit(seed), *VALUE_COLUMNS)


class TelemetryArchive:
    """The archive below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/telemetry_archive"

    def read(self, schema: StructType) -> DataFrame | None:
        """All archived readings with their ``day``, or None when nothing was archived yet."""
        fields = StructType([f for f in schema.fields if f.name != "day"] + [StructField("day", DateType())])
        try:
            return self.spark.read.schema(fields).parquet(self.path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise

    def missing(self, readings: DataFrame) -> DataFrame:
        """The distinct rows of ``readings`` (with ``day``) that the archive lacks.

        Archived days without new readings are not scanned. Values are compared
        by two 64-bit hashes, so the archived texts are read but not shuffled.
        """
        archived = self.read(readings.schema)
        if archived is None:
            return readings
        touched = [tuple(r) for r in readings.select("day", "key").distinct().limit(MAX_LISTED_PARTITIONS + 1).collect()]
        if len(touched) <= MAX_LISTED_PARTITIONS:
            days, keys = {day for day, _ in touched}, {key for _, key in touched}
            archived = archived.where(F.col("day").isin(sorted(days)) & F.col("key").isin(sorted(keys)))
        digests = [values_digest(seed).alias(f"_v{seed}") for seed in (0, 1)]
        rows = readings.select("*", *digests)
        known = archived.select(*(F.col(name).alias(f"_{name}") for name in READING), *digests)
        same = [rows[name] == known[f"_{name}"] for name in READING] + [rows[v] == known[v] for v in ("_v0", "_v1")]
        return rows.join(known, same, "left_anti").select(*readings.columns)

    def add(self, ts_kv: DataFrame) -> None:
        """Archive every row of ``ts_kv`` that the archive does not hold yet."""
        rows = ts_kv_dedup(ts_kv).withColumn("day", utc_day(F.col("ts")))
        # Into an empty archive all rows go as they are read; only a comparison is worth storing.
        is_first = self.read(rows.schema) is None
        fresh = rows if is_first else cut_lineage(self.missing(rows))
        if (ts_kv if is_first else fresh).isEmpty():
            return
        # A range per task: a busy day of one attribute spreads over several files, a quiet one has one.
        fresh.repartitionByRange("day", "key", "entity_id", "ts").sortWithinPartitions("day", "key", "entity_id", "ts") \
            .write.mode("append").partitionBy("day", "key").parquet(self.path)

    def inventory(self, dictionary: DataFrame, schema: StructType) -> DataFrame:
        """Per archived day and attribute: name, readings, entities and time range."""
        archived = self.read(schema)
        if archived is None:
            archived = self.spark.createDataFrame([], StructType([*schema.fields, StructField("day", DateType())]))
        per_entity = archived.groupBy("day", "key", "entity_id").agg(
            F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi"))
        per_day = per_entity.groupBy("day", "key").agg(
            F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_entities"),
            F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts"))
        names = dictionary.select(F.col("key_id"), F.col("key").alias("attr"))
        return per_day.join(names, per_day["key"] == names["key_id"], "left") \
            .select("day", per_day["key"], "attr", "n_rows", "n_entities", "first_ts", "last_ts")


TELEMETRY_ARCHIVE_SQL = """
SELECT CAST(make_timestamp(t.ts * 1000) AS DATE) AS day, t.key, d.key AS attr, count(*) AS n_rows,
       count(DISTINCT t.entity_id) AS n_entities, min(t.ts) AS first_ts, max(t.ts) AS last_ts
FROM (SELECT DISTINCT * FROM ts_kv) t LEFT JOIN ts_kv_dictionary d ON t.key = d.key_id
GROUP BY ALL
"""
"""Inventory of an archive that holds the whole telemetry table."""
