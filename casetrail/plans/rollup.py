"""Hourly and daily summaries of the numeric telemetry, kept as a table.

The summaries are made from the archive, which has each reading once and only
grows. A day is summarised again when the archive holds more readings of it than
at the last time, so late readings correct their hours and their day, and other
days are not read. The count is noted after the summaries are written; a run that
stopped in between is simply repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casetrail.plans.archive import TelemetryArchive
from casetrail.plans.storage import cut_lineage

HOUR_MS = 60 * 60 * 1000
DAY_MS = 24 * HOUR_MS
MAX_LISTED_DAYS = 5_000
"""Up to so many days are named in the archive scan; if more have new readings, every day is summarised again."""

SUMMARIES = "span STRING, entity_id STRING, key INT, from_ts BIGINT, n BIGINT, min_v DOUBLE, max_v DOUBLE, " \
            "mean_v DOUBLE, last_v DOUBLE, day DATE"
COUNTED_DAYS = "day DATE, n_rows BIGINT"


def summaries(readings: DataFrame) -> DataFrame:
    """Hourly and daily summaries of distinct ``readings`` that carry their ``day``.

    The value is ``dbl_v`` or else ``long_v``; readings without a finite value
    are left out. ``last_v`` is the value at the latest time, the greatest of several.
    """
    value = F.coalesce("dbl_v", F.col("long_v").cast("double"))
    keys = ("day", "entity_id", "key")
    hours = readings.withColumn("v", value).where(F.abs("v") < F.lit(float("inf"))) \
        .groupBy(*keys, (F.col("ts") - F.pmod("ts", F.lit(HOUR_MS))).alias("from_ts")).agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("min_v"), F.max("v").alias("max_v"),
            F.sum("v").alias("sum_v"), F.max(F.struct("ts", "v")).alias("last"))
    hours = cut_lineage(hours)
    days = hours.groupBy(*keys).agg(
        F.min(F.col("from_ts") - F.pmod("from_ts", F.lit(DAY_MS))).alias("from_ts"), F.sum("n").alias("n"),
        F.min("min_v").alias("min_v"), F.max("max_v").alias("max_v"), F.sum("sum_v").alias("sum_v"),
        F.max("last").alias("last"))
    both = hours.withColumn("span", F.lit("hour")).unionByName(days.withColumn("span", F.lit("day")))
    return both.select("span", "entity_id", "key", "from_ts", "n", "min_v", "max_v",
                       (F.col("sum_v") / F.col("n")).alias("mean_v"), F.col("last.v").alias("last_v"), "day")


class TelemetryRollup:
    """The summaries below ``root`` of what ``archive`` holds."""

    def __init__(self, spark: SparkSession, root: str, archive: TelemetryArchive):
        self.spark = spark
        self.archive = archive
        self.path = f"{root.rstrip('/')}/telemetry_rollup"
        self.counted_path = f"{root.rstrip('/')}/telemetry_rollup_days"

    def _read(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def _outdated_days(self, archived: DataFrame) -> DataFrame:
        """Days of which the archive holds more readings than were summarised. Counting them reads no column."""
        held = archived.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"))
        counted = self._read(self.counted_path, COUNTED_DAYS).groupBy("day").agg(F.max("n_rows").alias("_counted"))
        return held.join(counted, "day", "left").where(F.col("n_rows") > F.coalesce("_counted", F.lit(0))) \
            .select("day", "n_rows")

    def refresh(self, schema: StructType) -> None:
        """Summarise every day with new readings; ``schema`` is that of the archived telemetry."""
        archived = self.archive.read(schema)
        if archived is None:
            return
        outdated = cut_lineage(self._outdated_days(archived))
        days = [row.day for row in outdated.select("day").limit(MAX_LISTED_DAYS + 1).collect()]
        if not days:
            return
        if len(days) <= MAX_LISTED_DAYS:
            archived = archived.where(F.col("day").isin(days))
        summaries(archived).repartitionByRange("day", "span", "key", "entity_id") \
            .sortWithinPartitions("day", "span", "key", "entity_id", "from_ts") \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.path)
        outdated.write.mode("append").parquet(self.counted_path)

    def read(self, dictionary: DataFrame) -> DataFrame:
        """All summaries with the names of their attributes, NULL for an id that the dictionary lacks."""
        kept = self._read(self.path, SUMMARIES)
        names = dictionary.select("key_id", F.col("key").alias("attr"))
        return kept.join(names, kept["key"] == names["key_id"], "left").select(
            "span", "entity_id", kept["key"], "attr", "from_ts", "n", "min_v", "max_v", "mean_v", "last_v")


TELEMETRY_ROLLUP_SQL = """
WITH r AS (
  SELECT entity_id, key, ts, coalesce(dbl_v, CAST(long_v AS DOUBLE)) AS v FROM (SELECT DISTINCT * FROM ts_kv)),
s AS (
  SELECT 'hour' AS span, 3600000 AS width UNION ALL SELECT 'day', 86400000)
SELECT s.span, r.entity_id, r.key, d.key AS attr, CAST(floor(r.ts / s.width) AS BIGINT) * s.width AS from_ts,
       count(*) AS n, min(v) AS min_v, max(v) AS max_v, avg(v) AS mean_v, arg_max(v, (ts, v)) AS last_v
FROM r CROSS JOIN s LEFT JOIN ts_kv_dictionary d ON d.key_id = r.key
WHERE isfinite(v)
GROUP BY ALL
"""
"""Summaries of the whole telemetry table."""
