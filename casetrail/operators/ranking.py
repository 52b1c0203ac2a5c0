"""Ranking of each device's cases, newest start first.

``rank`` over a window partitioned by device would sort all cases of a
device in one task. The rank is split in two levels instead: cases are
grouped into day buckets of their start; within a (device, day) the window
gives the local rank, and a small per-(device, day) count table gives how
many cases of the device start in later days. Equal starts always share a
bucket, so rank = local rank + cases in later buckets, exactly the gapped
``rank()`` (1, 1, 3).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrail.operators.intervals import time_bucket

RANK_BUCKET_MS = 24 * 60 * 60 * 1000


def case_rank(summary: DataFrame, bucket_ms: int = RANK_BUCKET_MS) -> DataFrame:
    """``summary`` plus ``rk`` = 1 + number of cases of the device with a strictly greater start_ts."""
    rows = summary.withColumn("_day", time_bucket(F.col("start_ts"), bucket_ms))
    local = rows.withColumn(
        "_local", F.rank().over(Window.partitionBy("device_id", "_day").orderBy(F.col("start_ts").desc()))
    )
    per_day = rows.groupBy(F.col("device_id").alias("_dev"), F.col("_day").alias("_d")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    later = per_day.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("_dev").orderBy(F.col("_d").desc())
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_dev", "_d", "_before")
    joined = local.join(later, (local["device_id"] == later["_dev"]) & (local["_day"] == later["_d"]), "inner")
    return joined.select(*summary.columns, (F.col("_local") + F.col("_before")).cast("int").alias("rk"))


def latest_case_ranked(summary: DataFrame, device: DataFrame) -> DataFrame:
    """Rank-1 cases (ties kept) of devices present in ``device``, with the device name.

    Rank 1 means start_ts equals the device's greatest start, found with a
    combinable aggregate and an equi-join on (device_id, start_ts).
    """
    newest = summary.groupBy(F.col("device_id").alias("_dev")).agg(F.max("start_ts").alias("_top"))
    top = summary.join(newest, (summary["device_id"] == newest["_dev"]) & (summary["start_ts"] == newest["_top"]))
    names = device.select(F.col("id"), F.col("name").alias("device_name"))
    return top.join(names, top["device_id"] == names["id"], "inner") \
        .select("device_id", "case_id", "start_ts", "end_ts", "device_name")


def latest_case_single(summary: DataFrame) -> DataFrame:
    """Exactly one newest case per device: greatest start_ts, then greatest case_id, NULL losing."""
    best = summary.groupBy("device_id").agg(F.max(F.struct("start_ts", "case_id", "end_ts")).alias("m"))
    return best.select("device_id", "m.case_id", "m.start_ts", "m.end_ts")
