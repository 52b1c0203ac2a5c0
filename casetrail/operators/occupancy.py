"""How many monitors are in use at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrail.operators.intervals import covering_buckets

HOUR_MS = 60 * 60 * 1000


def busy_pieces(cases: DataFrame, hour_ms: int = HOUR_MS) -> DataFrame:
    """The time in which each monitor runs a case, cut by hour into pieces that don't overlap.

    Columns device_id, hour_ts, from_ts, until_ts (exclusive) and ``is_first``,
    true for one piece of each monitor and hour.
    """
    hour = F.col("_bucket") * F.lit(hour_ms)
    parts = covering_buckets(cases, "start_ts", "end_ts", hour_ms).select(
        "device_id", hour.alias("hour_ts"), F.greatest(F.col("start_ts"), hour).alias("from_ts"),
        F.least(F.col("end_ts") + F.lit(1), hour + F.lit(hour_ms)).alias("until_ts"))
    before = Window.partitionBy("device_id", "hour_ts").orderBy("from_ts", "until_ts") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("_reached", F.max("until_ts").over(before)).select(
        "device_id", "hour_ts", F.greatest("from_ts", "_reached").alias("from_ts"), "until_ts",
        F.col("_reached").isNull().alias("is_first")).where(F.col("until_ts") > F.col("from_ts"))


def monitor_occupancy(cases: DataFrame, device: DataFrame, hour_ms: int = HOUR_MS) -> DataFrame:
    """Per tenant and UTC hour: monitors in use, the most at one time, and their time in use added up.

    A monitor is in use from the first to the last millisecond of any of its
    cases. Monitors without a device row share the tenant NULL. Hours without a
    monitor in use have no row.

    Starts and ends are added up per millisecond before an hour is swept, so a
    sweep never has more rows than the hour has milliseconds, however many
    monitors a tenant owns.
    """
    tenants = device.groupBy(F.col("id").alias("device_id")).agg(F.min("tenant_id").alias("tenant_id"))
    pieces = busy_pieces(cases, hour_ms).join(tenants, "device_id", "left")
    start = F.struct(F.col("from_ts").alias("ts"), F.lit(1).alias("step"), F.col("is_first").cast("int").alias("monitors"),
                     (F.col("until_ts") - F.col("from_ts")).alias("busy_ms"))
    end = F.struct(F.col("until_ts").alias("ts"), F.lit(-1).alias("step"), F.lit(0).alias("monitors"),
                   F.lit(0).cast("bigint").alias("busy_ms"))
    changes = pieces.select("tenant_id", "hour_ts", F.inline(F.array(start, end))) \
        .groupBy("tenant_id", "hour_ts", "ts") \
        .agg(*(F.sum(name).alias(name) for name in ("step", "monitors", "busy_ms")))
    in_use = F.sum("step").over(Window.partitionBy("tenant_id", "hour_ts").orderBy("ts"))
    return changes.withColumn("_in_use", in_use).groupBy("tenant_id", "hour_ts").agg(
        F.sum("monitors").alias("n_monitors"), F.max("_in_use").alias("peak"), F.sum("busy_ms").alias("busy_ms"))


MONITOR_OCCUPANCY_SQL = """
WITH c AS (
  SELECT entity_id AS device_id, min(ts) AS s, max(ts) AS e FROM ts_kv
  WHERE key = (SELECT key_id FROM ts_kv_dictionary WHERE key = 'caseid')
    AND ts >= 1762128000000 AND ts < 1769385600000 AND str_v IS NOT NULL
  GROUP BY entity_id, str_v),
h AS (
  SELECT device_id, hour_ts, greatest(s, hour_ts) AS s, least(e, hour_ts + 3599999) AS e
  FROM (SELECT *, unnest(range(s // 3600000, e // 3600000 + 1)) * 3600000 AS hour_ts FROM c)),
t AS (
  SELECT h.*, d.tenant_id FROM h LEFT JOIN (SELECT DISTINCT id, tenant_id FROM device) d ON d.id = h.device_id),
p AS (
  SELECT a.tenant_id, a.hour_ts, a.s, count(DISTINCT b.device_id) AS n
  FROM (SELECT DISTINCT tenant_id, hour_ts, s FROM t) a
  JOIN t b ON a.tenant_id IS NOT DISTINCT FROM b.tenant_id AND a.hour_ts = b.hour_ts AND a.s BETWEEN b.s AND b.e
  GROUP BY ALL),
m AS (
  SELECT *, max(e) OVER (PARTITION BY device_id, hour_ts ORDER BY s, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM t),
b AS (
  SELECT tenant_id, hour_ts, count(DISTINCT device_id) AS n_monitors,
         CAST(sum(greatest(0, e - greatest(s, coalesce(reached + 1, s)) + 1)) AS BIGINT) AS busy_ms
  FROM m GROUP BY ALL)
SELECT b.tenant_id, b.hour_ts, b.n_monitors, max(p.n) AS peak, b.busy_ms
FROM b JOIN p ON b.tenant_id IS NOT DISTINCT FROM p.tenant_id AND b.hour_ts = p.hour_ts
GROUP BY ALL
"""
"""monitor_occupancy of the usual time span; the peak is looked for at every instant at which a case starts."""
