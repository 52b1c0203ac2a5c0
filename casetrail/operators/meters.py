"""Water-meter views: loaded-reading summary, current serial and serial history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrail.functions.timefmt import utc_day
from casetrail.operators.asof import asof_join
from casetrail.operators.incremental import METER_SERIAL_KEY
from casetrail.operators.telemetry import readings


def meter_device_summary(raw_meter: DataFrame) -> DataFrame:
    """Per meter: first and last loaded reading time and number of readings."""
    return raw_meter.groupBy("device_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_readings")
    )


def meter_latest_reading(ts_kv: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per meter: newest serial reading; at equal times the greatest non-NULL serial."""
    best = readings(ts_kv, dictionary, METER_SERIAL_KEY).groupBy(F.col("entity_id").alias("device_id")) \
        .agg(F.max(F.struct("ts", "long_v")).alias("m"))
    return best.select("device_id", "m.ts", F.col("m.long_v").alias("meter_serial_no"))


def meter_serial_intervals(ts_kv: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per meter and serial number: first and last report and number of readings."""
    return readings(ts_kv, dictionary, METER_SERIAL_KEY).groupBy(
        F.col("entity_id").alias("device_id"), F.col("long_v").alias("meter_serial_no")
    ).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_readings"))


# Reference SQL (DuckDB) of the default calls (default mark 1648738800000).

METER_DEVICE_SUMMARY_SQL = """
SELECT entity_id AS device_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings
FROM ts_kv
WHERE key = (SELECT key_id FROM ts_kv_dictionary WHERE key = 'meter_serial_no')
  AND ts > (SELECT CASE WHEN max(last_ts) > 1 THEN max(last_ts) ELSE 1648738800000 END FROM meter_meta)
GROUP BY entity_id
"""

METER_LATEST_READING_SQL = """
WITH ranked AS (
  SELECT entity_id, ts, long_v,
         row_number() OVER (PARTITION BY entity_id ORDER BY ts DESC, long_v DESC NULLS LAST) AS rn
  FROM ts_kv
  WHERE key = (SELECT key_id FROM ts_kv_dictionary WHERE key = 'meter_serial_no'))
SELECT entity_id AS device_id, ts, long_v AS meter_serial_no FROM ranked WHERE rn = 1
"""

METER_SERIAL_INTERVALS_SQL = """
SELECT entity_id AS device_id, long_v AS meter_serial_no, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS n_readings
FROM ts_kv
WHERE key = (SELECT key_id FROM ts_kv_dictionary WHERE key = 'meter_serial_no')
GROUP BY entity_id, long_v
"""


DAY_MS = 24 * 60 * 60 * 1000


def meter_reading_gaps(ts_kv: DataFrame, dictionary: DataFrame, span_ms: int = 2 * DAY_MS,
                       bucket_ms: int = DAY_MS) -> DataFrame:
    """Per water meter, silences longer than ``span_ms`` between consecutive serial readings.

    Columns device_id, gap_start (the reading before the silence), gap_end
    (the reading after it) and gap_ms. A meter's readings are never sorted in
    one task: gaps inside a time bucket come from a window over
    (device, bucket); gaps across buckets from the small per-bucket first and
    last times, ordered per device.
    """
    rows = readings(ts_kv, dictionary, METER_SERIAL_KEY).select(
        F.col("entity_id").alias("device_id"), "ts", F.floor(F.col("ts") / F.lit(bucket_ms)).alias("_b"))
    inside = rows.withColumn(
        "gap_start", F.lag("ts").over(Window.partitionBy("device_id", "_b").orderBy("ts"))
    ).select("device_id", "gap_start", F.col("ts").alias("gap_end"))
    per_bucket = rows.groupBy("device_id", "_b").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    across = per_bucket.withColumn(
        "gap_start", F.lag("_last").over(Window.partitionBy("device_id").orderBy("_b"))
    ).select("device_id", "gap_start", F.col("_first").alias("gap_end"))
    gaps = inside.unionByName(across).withColumn("gap_ms", F.col("gap_end") - F.col("gap_start"))
    return gaps.where(F.col("gap_ms") > F.lit(span_ms))


METER_READING_GAPS_SQL = """
WITH r AS (
  SELECT entity_id AS device_id, ts, lag(ts) OVER (PARTITION BY entity_id ORDER BY ts) AS gap_start
  FROM ts_kv
  WHERE key = (SELECT key_id FROM ts_kv_dictionary WHERE key = 'meter_serial_no'))
SELECT device_id, gap_start, ts AS gap_end, ts - gap_start AS gap_ms FROM r WHERE ts - gap_start > 172800000
"""
"""meter_reading_gaps with the default span of two days."""


VOLUME_KEY = "volume"
"""Dictionary name of a meter's volume counter."""


def _counter_use(before: Column, now: Column) -> Column:
    """Rise of a counter between two readings; a counter that fell has started again from zero."""
    return F.when(now >= before, now - before).when(now < before, now)


def meter_daily_usage(ts_kv: DataFrame, dictionary: DataFrame, lo: int, hi: int) -> DataFrame:
    """Water use per meter, serial number and UTC day from the volume counter.

    Only readings with lo <= ts < hi and a value count. The serial number of a
    reading is the latest that its meter reported until then, NULL before the
    first. Each reading is compared with the one before of the same meter and
    serial, and the use belongs to the day of the later one. Columns device_id,
    meter_serial_no, day, used and n_readings (compared readings of the day).

    Readings are compared inside a day first; the days of a meter then come
    together as one row each, where the last reading of a day meets the first
    one of the next.
    """
    def valued(name: str, column: str) -> DataFrame:
        rows = readings(ts_kv, dictionary, name)
        return rows.where((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)) & F.col("long_v").isNotNull()) \
            .groupBy(F.col("entity_id").alias("device_id"), "ts").agg(F.max("long_v").alias(column))

    counted = asof_join(valued(VOLUME_KEY, "volume"), valued(METER_SERIAL_KEY, "meter_serial_no"), ["device_id"],
                        values=["meter_serial_no"])
    rows = counted.select("device_id", "match.meter_serial_no", utc_day(F.col("ts")).alias("day"), "ts", "volume")
    in_day = Window.partitionBy("device_id", "meter_serial_no", "day").orderBy("ts")
    used = rows.withColumn("_use", _counter_use(F.lag("volume").over(in_day), F.col("volume")))
    days = used.groupBy("device_id", "meter_serial_no", "day").agg(
        F.sum("_use").alias("_used"), F.count("_use").alias("_n"),
        F.min_by("volume", "ts").alias("_first"), F.max_by("volume", "ts").alias("_last"))
    by_day = Window.partitionBy("device_id", "meter_serial_no").orderBy("day")
    joined = days.withColumn("_overnight", _counter_use(F.lag("_last").over(by_day), F.col("_first")))
    return joined.select(
        "device_id", "meter_serial_no", "day",
        (F.coalesce("_used", F.lit(0)) + F.coalesce("_overnight", F.lit(0))).alias("used"),
        (F.col("_n") + F.col("_overnight").isNotNull().cast("bigint")).alias("n_readings"),
    ).where(F.col("n_readings") > 0)


METER_DAILY_USAGE_SQL = """
WITH v AS (
  SELECT entity_id, ts, max(long_v) AS volume FROM ts_kv
  WHERE key = (SELECT key_id FROM ts_kv_dictionary WHERE key = 'volume')
    AND ts >= 1762128000000 AND ts < 1769385600000 AND long_v IS NOT NULL
  GROUP BY ALL),
s AS (
  SELECT entity_id, ts, max(long_v) AS serial FROM ts_kv
  WHERE key = (SELECT key_id FROM ts_kv_dictionary WHERE key = 'meter_serial_no')
    AND ts >= 1762128000000 AND ts < 1769385600000 AND long_v IS NOT NULL
  GROUP BY ALL),
r AS (
  SELECT v.entity_id AS device_id, s.serial AS meter_serial_no, v.ts, v.volume
  FROM v ASOF LEFT JOIN s ON v.entity_id = s.entity_id AND v.ts >= s.ts),
c AS (
  SELECT *, lag(volume) OVER (PARTITION BY device_id, meter_serial_no ORDER BY ts) AS before FROM r)
SELECT device_id, meter_serial_no, CAST(make_timestamp(ts * 1000) AS DATE) AS day,
       CAST(sum(CASE WHEN volume >= before THEN volume - before ELSE volume END) AS BIGINT) AS used,
       count(*) AS n_readings
FROM c WHERE before IS NOT NULL
GROUP BY ALL
"""
"""meter_daily_usage of the usual time span, 2025-11-03 to 2026-01-26 UTC."""


LEAK_KEY = "leak"
"""Dictionary name of a meter's own leak report."""

USUAL_DAYS = 28
"""A day is compared with as many calendar days before it."""

MIN_USUAL_DAYS = 7
"""A day with fewer days of known use before it is not judged."""


def sorted_median(values: Column) -> Column:
    """Median of a sorted array that is not empty; the mean of the two middle values if their number is even."""
    n = F.size(values)
    return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / F.lit(2.0)


def meter_leak_suspects(usage: DataFrame, ts_kv: DataFrame, dictionary: DataFrame, factor: float = 2) -> DataFrame:
    """Days on which a meter used more than ``factor`` times its usual amount.

    ``usage`` comes from :func:`meter_daily_usage`. Usual is the median use of the
    same meter over the days before, whatever its serial number. Columns
    device_id, day, used, usual and leak_reported: whether the meter itself
    reported a leak on that UTC day.
    """
    daily = usage.groupBy("device_id", "day").agg(F.sum("used").alias("used"))
    before = Window.partitionBy("device_id").orderBy(F.unix_date("day")).rangeBetween(-USUAL_DAYS, -1)
    judged = daily.withColumn("_known", F.array_sort(F.collect_list("used").over(before))) \
        .where(F.size("_known") >= F.lit(MIN_USUAL_DAYS)).withColumn("usual", sorted_median(F.col("_known")))
    reported = readings(ts_kv, dictionary, LEAK_KEY).where("bool_v") \
        .select(F.col("entity_id").alias("device_id"), utc_day(F.col("ts")).alias("day")).distinct() \
        .withColumn("_leak", F.lit(True))
    return judged.where(F.col("used") > F.lit(factor) * F.col("usual")).join(reported, ["device_id", "day"], "left") \
        .select("device_id", "day", "used", "usual", F.col("_leak").isNotNull().alias("leak_reported"))


METER_LEAK_SUSPECTS_SQL = f"""
WITH u AS (SELECT device_id, day, CAST(sum(used) AS BIGINT) AS used FROM ({METER_DAILY_USAGE_SQL}) GROUP BY ALL),
j AS (
  SELECT u.device_id, u.day, u.used, CAST(median(b.used) AS DOUBLE) AS usual
  FROM u JOIN u b ON b.device_id = u.device_id AND b.day < u.day AND b.day >= u.day - 28
  GROUP BY ALL HAVING count(*) >= 7),
l AS (
  SELECT DISTINCT entity_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM ts_kv
  WHERE key = (SELECT key_id FROM ts_kv_dictionary WHERE key = 'leak') AND bool_v)
SELECT device_id, day, used, usual, (device_id, day) IN (SELECT (entity_id, day) FROM l) AS leak_reported
FROM j WHERE used > 2 * usual
"""
"""meter_leak_suspects of the usual time span with the factor 2."""
