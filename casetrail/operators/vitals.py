"""Numeric vital signs beside alarms and along cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrail.operators.asof import asof_join
from casetrail.operators.export import case_key
from casetrail.operators.telemetry import readings

ALARM_KEY = "alarm"
"""Dictionary name of the alarm attribute."""

MAX_AGE_MS = 5 * 60 * 1000
"""A vital sign older than this says nothing about an alarm: 5 minutes."""

MINUTE_MS = 60 * 1000


def alarms(ts_kv: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct alarms as (device_id, alarm_ts, alarm)."""
    return readings(ts_kv, dictionary, ALARM_KEY).select(
        F.col("entity_id").alias("device_id"), F.col("ts").alias("alarm_ts"), F.col("str_v").alias("alarm")).distinct()


def last_sample(val: Column) -> Column:
    """The last element of a sample array that is not NULL, NULL when there is none."""
    return F.try_element_at(F.filter(val, lambda x: x.isNotNull()), F.lit(-1))


def numeric_values(packets: DataFrame) -> DataFrame:
    """Packets of numeric tracks as (device_id, type, ts, value), each by its last sample."""
    return packets.where(F.col("format") == F.lit("num")) \
        .select("device_id", "type", "ts", last_sample(F.col("val")).alias("value")).where(F.col("value").isNotNull())


def alarm_vitals(alarm_rows: DataFrame, values: DataFrame, max_age_ms: int = MAX_AGE_MS) -> DataFrame:
    """For each alarm, the last value of every vital sign that is at most ``max_age_ms`` older.

    ``alarm_rows`` come from :func:`alarms` and ``values`` from
    :func:`numeric_values`, which is read twice. Columns device_id, alarm_ts,
    alarm, type, sample_ts and value; an alarm without any recent value has one
    row with the last three NULL. Of several values at one time the greatest
    counts.
    """
    types = values.select("device_id", "type").distinct()
    asked = alarm_rows.join(types, "device_id", "left")
    found = asof_join(asked, values, ("device_id", "type"), left_ts="alarm_ts", max_age_ms=max_age_ms)
    vital = F.struct("type", F.col("match.ts").alias("sample_ts"), "match.value")
    per_alarm = found.groupBy("device_id", "alarm_ts", "alarm") \
        .agg(F.collect_list(F.when(F.col("match").isNotNull(), vital)).alias("_vitals"))
    return per_alarm.select("device_id", "alarm_ts", "alarm", F.explode_outer("_vitals").alias("_v")) \
        .select("device_id", "alarm_ts", "alarm", "_v.type", "_v.sample_ts", "_v.value")


def minute_means(points: DataFrame) -> DataFrame:
    """Mean of each vital sign of a case in each minute that has samples: device_id, case_id, type, minute_ts, value."""
    samples = points.where(F.col("format") == F.lit("num")).select(
        "device_id", "case_id", "type",
        (F.col("ts") - F.pmod(F.col("ts"), F.lit(MINUTE_MS))).alias("minute_ts"), F.explode("val").alias("v"))
    return samples.where(F.col("v").isNotNull()).groupBy("device_id", "case_id", "type", "minute_ts") \
        .agg(F.avg("v").alias("value"))


def case_vitals_timeline(means: DataFrame) -> DataFrame:
    """All vital signs of a case at every minute in which one was measured.

    ``means`` come from :func:`minute_means` and are read several times. A sign
    that was not measured in a minute keeps its latest earlier value of the case;
    ``age_min`` says how many minutes old it is. Before its first value it has
    no row.
    """
    minutes = case_key(means.select("device_id", "case_id", "minute_ts").distinct())
    types = case_key(means.select("device_id", "case_id", "type").distinct()) \
        .select(F.col("device_id").alias("_d"), F.col("_ck").alias("_tk"), "type")
    grid = minutes.join(types, (minutes["device_id"] == types["_d"]) & (minutes["_ck"] == types["_tk"])) \
        .select("device_id", "case_id", "type", "minute_ts")
    found = asof_join(grid, means, ("device_id", "case_id", "type"), "minute_ts", "minute_ts")
    age = ((F.col("minute_ts") - F.col("match.ts")) / F.lit(MINUTE_MS)).cast("bigint")
    return found.where(F.col("match").isNotNull()).select(
        "device_id", "case_id", "minute_ts", "type", "match.value", age.alias("age_min"))
