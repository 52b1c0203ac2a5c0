"""Interval join of packets to the cases that contain them.

The join condition is equality on the device plus a closed time range. A
plain equi-join on the device alone would put every packet of a busy device
into one task and compare it with all of that device's cases. Instead each
case is listed once per fixed-width time bucket it covers, each packet
carries the one bucket of its time, and the join is an equi-join on
(device, bucket) with the range re-checked. Every (case, packet) pair with
start <= ts <= end meets in exactly one bucket, so the result equals the
plain range join, and a hot device spreads over as many keys as it has
buckets.

A case whose clock went wrong can span months and would be listed in
thousands of buckets. Cases covering more than ``max_buckets`` fine buckets
therefore join on coarse (one-day) buckets in a second join; they are few,
so that join has a small side for Spark's size-checked broadcast. A case
takes part in exactly one of the two joins, so each (case, packet) pair is
still found once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrail.functions.tracks import TRACK_ATTRIBUTES

DEFAULT_BUCKET_MS = 15 * 60 * 1000
"""Width of the time buckets of the interval join: 15 minutes."""

COARSE_BUCKET_MS = 24 * 60 * 60 * 1000
"""Width of the buckets of long cases: one day."""

MAX_FINE_BUCKETS = 96
"""Cases covering more fine buckets than this (a day of 15-minute buckets) join on coarse buckets."""

PACKET_KEY = ("device_id", *TRACK_ATTRIBUTES, "ts")


def time_bucket(ts: Column, bucket_ms: int) -> Column:
    """Bucket number of an epoch-ms time."""
    return F.floor(ts / F.lit(bucket_ms)).cast("bigint")


def covering_buckets(intervals: DataFrame, start: str, end: str, bucket_ms: int) -> DataFrame:
    """``intervals`` with one row per time bucket each interval touches (column ``_bucket``)."""
    return intervals.withColumn(
        "_bucket",
        F.explode(F.sequence(time_bucket(F.col(start), bucket_ms), time_bucket(F.col(end), bucket_ms))),
    )


MAX_BROADCAST_CASE_ROWS = 200_000
"""Most bucketed case rows broadcast to the packet scan (about 100 bytes each); larger sides are shuffled."""


def split_by_span(cases: DataFrame, bucket_ms: int, max_buckets: int) -> tuple[DataFrame, DataFrame]:
    """(short, long) cases: covering at most, or more than, ``max_buckets`` buckets of ``bucket_ms``."""
    span = time_bucket(F.col("end_ts"), bucket_ms) - time_bucket(F.col("start_ts"), bucket_ms) + F.lit(1)
    return cases.where(span <= F.lit(max_buckets)), cases.where(span > F.lit(max_buckets))


def case_buckets(cases: DataFrame, bucket_ms: int, coarse_ms: int, max_buckets: int) -> DataFrame:
    """One row per (case, bucket): short cases on fine buckets (``_level`` 0), long ones on coarse (1)."""
    short, long = split_by_span(cases, bucket_ms, max_buckets)

    def listed(frame: DataFrame, width: int, level: int) -> DataFrame:
        side = frame.withColumnRenamed("device_id", "_case_device")
        return covering_buckets(side, "start_ts", "end_ts", width).withColumn("_level", F.lit(level))

    return listed(short, bucket_ms, 0).unionByName(listed(long, coarse_ms, 1))


def _level_rows(side: DataFrame) -> dict[int, int]:
    return {r["_level"]: r["n"] for r in side.groupBy("_level").agg(F.count(F.lit(1)).alias("n")).collect()}


def _keyed_packets(packets: DataFrame, bucket_ms: int, coarse_ms: int) -> DataFrame:
    """Packets with one probe row per level: (0, fine bucket) and (1, coarse bucket)."""
    keys = F.array(
        F.struct(F.lit(0).alias("level"), time_bucket(F.col("ts"), bucket_ms).alias("bucket")),
        F.struct(F.lit(1).alias("level"), time_bucket(F.col("ts"), coarse_ms).alias("bucket")),
    )
    return packets.withColumn("_key", F.explode(keys)) \
        .withColumn("_level", F.col("_key.level")).withColumn("_bucket", F.col("_key.bucket")).drop("_key")


def _condition(p: DataFrame, c: DataFrame, with_level: bool) -> Column:
    cond = (p["device_id"] == c["_case_device"]) & (p["_bucket"] == c["_bucket"]) \
        & (p["ts"] >= c["start_ts"]) & (p["ts"] <= c["end_ts"])
    return cond & (p["_level"] == c["_level"]) if with_level else cond


def _bucket_join(packets: DataFrame, side: DataFrame, level: int, width: int, rows: int, how: str,
                 broadcast_rows: int) -> DataFrame:
    """Join ``packets`` to the ``level`` rows of ``side`` on (device, bucket of ``width``) plus the range."""
    c = side.where(F.col("_level") == F.lit(level))
    c = F.broadcast(c) if rows <= broadcast_rows else c.hint("shuffle_hash")
    p = packets.withColumn("_bucket", time_bucket(F.col("ts"), width))
    return p.join(c, _condition(p, c, with_level=False), how)


def points_in_cases(packets: DataFrame, cases: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS,
                    coarse_ms: int = COARSE_BUCKET_MS, max_buckets: int = MAX_FINE_BUCKETS,
                    broadcast_rows: int = MAX_BROADCAST_CASE_ROWS) -> DataFrame:
    """Each (case, packet) pair of one device with start_ts <= ts <= end_ts.

    Columns: those of the case (case_id, start_ts, end_ts and any others), then
    the packet's. A packet in two overlapping cases appears twice; repeated
    packets stay repeated.

    The bucketed case rows are counted first (one small action). Within
    ``broadcast_rows`` they are broadcast and met by one pass over the
    packets, each packet probing with its fine and its coarse bucket; beyond
    it the fine level is a shuffled hash join built on the case side, and the
    long cases get the same size check. The packet side is never broadcast.
    """
    side = case_buckets(cases, bucket_ms, coarse_ms, max_buckets)
    rows = _level_rows(side)
    of_case = ["case_id", "start_ts", "end_ts"]
    of_case += [n for n in cases.columns if n not in ("device_id", *of_case)]
    out = [*map(F.col, of_case), *[F.col(f"_p.{n}") for n in packets.columns]]
    if sum(rows.values()) <= broadcast_rows:
        p = _keyed_packets(packets, bucket_ms, coarse_ms).alias("_p")
        c = F.broadcast(side)
        return p.join(c, _condition(p, c, with_level=True), "inner").select(*out)
    fine = _bucket_join(packets.alias("_p"), side, 0, bucket_ms, rows.get(0, 0), "inner", broadcast_rows)
    coarse = _bucket_join(packets.alias("_p"), side, 1, coarse_ms, rows.get(1, 0), "inner", broadcast_rows)
    return fine.select(*out).unionByName(coarse.select(*out))


def points_in_cases_range_join(packets: DataFrame, cases: DataFrame) -> DataFrame:
    """The same result as :func:`points_in_cases` from the plain equi-plus-range join."""
    c = cases.select(F.col("device_id").alias("_case_device"), "case_id", "start_ts", "end_ts")
    cond = (packets["device_id"] == c["_case_device"]) & packets["ts"].between(c["start_ts"], c["end_ts"])
    return packets.join(c, cond, "inner").select(
        c["case_id"], c["start_ts"], c["end_ts"], *[packets[name] for name in packets.columns]
    )


def points_outside_cases(packets: DataFrame, cases: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS,
                         coarse_ms: int = COARSE_BUCKET_MS, max_buckets: int = MAX_FINE_BUCKETS,
                         broadcast_rows: int = MAX_BROADCAST_CASE_ROWS) -> DataFrame:
    """Packets that lie in no case of their device: anti joins with the fine and the coarse level in turn."""
    side = case_buckets(cases, bucket_ms, coarse_ms, max_buckets)
    rows = _level_rows(side)
    inside_none = _bucket_join(packets, side, 0, bucket_ms, rows.get(0, 0), "left_anti", broadcast_rows) \
        .select(*packets.columns)
    return _bucket_join(inside_none, side, 1, coarse_ms, rows.get(1, 0), "left_anti", broadcast_rows) \
        .select(*packets.columns)


def case_gaps(cases: DataFrame) -> DataFrame:
    """Per device, the stretches of time between two cases that no case covers.

    Cases are taken in start order; a gap opens where a case starts after the
    greatest end of all earlier cases of the same device. ``gap_start_ts`` is
    that greatest end and ``gap_end_ts`` the later start; both bounds belong
    to cases, so the gap is the open range between them. Overlapping or
    touching cases leave no gap, and time before the first or after the last
    case of a device is not a gap. The window holds one small row per case
    and spills like any sort.
    """
    earlier = Window.partitionBy("device_id").orderBy("start_ts", "end_ts") \
        .rowsBetween(Window.unboundedPreceding, -1)
    covered = cases.select("device_id", "start_ts", "end_ts").withColumn("_covered", F.max("end_ts").over(earlier))
    return covered.where(F.col("start_ts") > F.col("_covered")).select(
        "device_id",
        F.col("_covered").alias("gap_start_ts"),
        F.col("start_ts").alias("gap_end_ts"),
        (F.col("start_ts") - F.col("_covered")).alias("gap_ms"),
    )


def case_gap_report(packets: DataFrame, cases: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS,
                    coarse_ms: int = COARSE_BUCKET_MS, max_buckets: int = MAX_FINE_BUCKETS,
                    broadcast_rows: int = MAX_BROADCAST_CASE_ROWS) -> DataFrame:
    """Every gap of :func:`case_gaps` with the packets its device sent inside it.

    Columns: device_id, gap_start_ts, gap_end_ts, gap_ms, n_packets. Packets
    strictly between the two bounds count (epoch-ms times, so the closed range
    [start + 1, end - 1]); a gap without packets counts 0. The gaps go through
    the same bucketed interval join as the cases, so a gap spanning months
    joins on day buckets and only one (device, gap) row per gap is shuffled
    after the partial count.
    """
    gaps = case_gaps(cases)
    inner = gaps.where(F.col("gap_ms") > F.lit(1)).select(
        "device_id",
        F.lit(None).cast("string").alias("case_id"),
        (F.col("gap_start_ts") + F.lit(1)).alias("start_ts"),
        (F.col("gap_end_ts") - F.lit(1)).alias("end_ts"),
    )
    hits = points_in_cases(packets.select("device_id", "ts"), inner, bucket_ms, coarse_ms, max_buckets,
                           broadcast_rows)
    counts = hits.groupBy(F.col("device_id").alias("_d"), (F.col("start_ts") - F.lit(1)).alias("_s"),
                          (F.col("end_ts") + F.lit(1)).alias("_e")) \
        .agg(F.count(F.lit(1)).alias("n_packets"))
    cond = (gaps["device_id"] == counts["_d"]) & (gaps["gap_start_ts"] == counts["_s"]) \
        & (gaps["gap_end_ts"] == counts["_e"])
    return gaps.join(counts, cond, "left").select(
        "device_id", "gap_start_ts", "gap_end_ts", "gap_ms",
        F.coalesce(F.col("n_packets"), F.lit(0)).cast("bigint").alias("n_packets"),
    )


def device_case_summary(points: DataFrame, *by: str) -> DataFrame:
    """Per (device_id, case_id), and ``by`` if given, of the joined packets: least and greatest packet ts."""
    return points.groupBy("device_id", "case_id", *by).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts")
    )


def points_multi_case(points: DataFrame) -> DataFrame:
    """Packet keys held by two or more distinct cases (NULL case id counts as one), ids sorted NULL first."""
    per_key = points.groupBy(*PACKET_KEY).agg(
        F.array_sort(F.collect_set("case_id")).alias("_ids"),
        F.max(F.col("case_id").isNull().cast("int")).alias("_has_null"),
    )
    ids = F.when(F.col("_has_null") == 1, F.concat(F.array(F.lit(None).cast("string")), F.col("_ids"))) \
        .otherwise(F.col("_ids"))
    return per_key.select(*PACKET_KEY, F.size(ids).cast("bigint").alias("n_cases"), ids.alias("case_ids")) \
        .where(F.col("n_cases") >= 2)
