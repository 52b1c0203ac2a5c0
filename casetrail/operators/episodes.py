"""Episodes in which a vital sign of a case stays outside its normal limits.

An episode is a run of successive values on the same side of the limits. Runs are
first found inside time slices, so a case of months is not sorted in one task.
Only the first and the last run of a slice can go on in another one; these come
together per case and vital sign, at most two rows per slice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrail.operators.asof import SLICE_MS
from casetrail.operators.intervals import time_bucket
from casetrail.operators.vitals import last_sample

Limits = Mapping[str, tuple[float | None, float | None]]

NORMAL_LIMITS: Limits = {
    "HR": (60, 100),
    "RR": (12, 20),
    "SPO2": (90, None),
    "TEMP": (36.1, 38),
    "NIBP_SYS": (90, 130),
}
"""Lowest and highest normal value of each vital sign, by track name."""

MAX_STEP_MS = 5 * 60 * 1000
"""Values further apart than this belong to different episodes: 5 minutes."""

VITAL_KEY = ("device_id", "case_id", "name")


def limited_values(packets: DataFrame, limits: Limits = NORMAL_LIMITS) -> DataFrame:
    """Last sample of each numeric packet whose track has limits: device_id, name, ts, value."""
    return packets.where((F.col("format") == F.lit("num")) & F.col("name").isin(*limits)) \
        .select("device_id", "name", "ts", last_sample(F.col("val")).alias("value")).where(F.col("value").isNotNull())


def limit_side(name: Column, value: Column, limits: Limits = NORMAL_LIMITS) -> Column:
    """'low' or 'high' for a value outside the limits of its track, NULL inside."""
    def beyond(track: str, low: float | None, high: float | None) -> Column:
        return F.when((name == F.lit(track)) & (value < F.lit(low).cast("double")), F.lit("low")) \
            .when((name == F.lit(track)) & (value > F.lit(high).cast("double")), F.lit("high"))

    return F.coalesce(*(beyond(track, *bounds) for track, bounds in limits.items()))


def vital_limit_episodes(values: DataFrame, limits: Limits = NORMAL_LIMITS, max_step_ms: int = MAX_STEP_MS,
                         slice_ms: int = SLICE_MS) -> DataFrame:
    """Longest runs of values of one case and track on one side of the limits.

    ``values`` are :func:`limited_values` joined to their cases. Of several values
    at one time the greatest counts. Neighbours in a run are at most
    ``max_step_ms`` apart, and a value inside the limits ends it. Columns
    device_id, case_id, name, side, from_ts, to_ts, n_values and worst, the value
    furthest outside.
    """
    in_slice = (*VITAL_KEY, "_slice")
    # Values of one time meet after the shuffle that the windows need anyway.
    rows = values.withColumn("_slice", time_bucket(F.col("ts"), slice_ms)).repartition(*in_slice) \
        .groupBy(*in_slice, "ts").agg(F.max("value").alias("value")) \
        .withColumn("side", limit_side(F.col("name"), F.col("value"), limits))
    by_time = Window.partitionBy(*in_slice).orderBy("ts")
    goes_on = F.lag("side").over(by_time).eqNullSafe(F.col("side")) \
        & (F.col("ts") - F.lag("ts").over(by_time) <= F.lit(max_step_ms))
    runs = rows.withColumn("_starts", F.when(goes_on, 0).otherwise(1)) \
        .withColumn("_run", F.sum("_starts").over(by_time)) \
        .groupBy(*in_slice, "_run", "side").agg(
            F.min("ts").alias("from_ts"), F.max("ts").alias("to_ts"), F.count(F.lit(1)).alias("n_values"),
            F.min("value").alias("_least"), F.max("value").alias("_greatest"))
    is_edge = (F.col("_run") == 1) | (F.col("_run") == F.max("_run").over(Window.partitionBy(*in_slice)))
    # Runs at the edges of slices share a window per case and track; the others are finished and stay apart.
    runs = runs.withColumn("_inner", F.when(~is_edge, F.col("_slice"))) \
        .where(F.col("side").isNotNull() | F.col("_inner").isNull())
    across = Window.partitionBy(*VITAL_KEY, "_inner").orderBy("from_ts")
    continues = (F.lag("side").over(across) == F.col("side")) & (F.lag("_slice").over(across) != F.col("_slice")) \
        & (F.col("from_ts") - F.lag("to_ts").over(across) <= F.lit(max_step_ms))
    episodes = runs.withColumn("_starts", F.when(continues, 0).otherwise(1)) \
        .withColumn("_episode", F.sum("_starts").over(across)).where(F.col("side").isNotNull()) \
        .groupBy(*VITAL_KEY, "_inner", "_episode", "side").agg(
            F.min("from_ts").alias("from_ts"), F.max("to_ts").alias("to_ts"), F.sum("n_values").alias("n_values"),
            F.min("_least").alias("_least"), F.max("_greatest").alias("_greatest"))
    worst = F.when(F.col("side") == F.lit("low"), F.col("_least")).otherwise(F.col("_greatest"))
    return episodes.select(*VITAL_KEY, "side", "from_ts", "to_ts", "n_values", worst.alias("worst"))
