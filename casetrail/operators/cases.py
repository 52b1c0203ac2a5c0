"""Case (session) derivation from case-id readings, and checks on case ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.functions.timefmt import utc_day
from casetrail.operators.incremental import CASE_KEY
from casetrail.operators.intervals import (
    COARSE_BUCKET_MS,
    DEFAULT_BUCKET_MS,
    MAX_FINE_BUCKETS,
    covering_buckets,
    split_by_span,
    time_bucket,
)
from casetrail.operators.telemetry import readings


def case_readings_bounded(ts_kv: DataFrame, dictionary: DataFrame, raw_tracks: DataFrame) -> DataFrame:
    """Case-id readings whose time lies in [least, greatest] ts of the loaded track messages.

    Both bounds are scalar subqueries over one aggregate of the loaded tracks;
    an empty load gives NULL bounds and so no rows.
    """
    bounds = raw_tracks.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    return readings(ts_kv, dictionary, CASE_KEY).where(F.col("ts").between(lo, hi)).select(
        F.col("entity_id").alias("device_id"), F.col("str_v").alias("case_id"), "ts"
    )


def case_intervals(case_readings: DataFrame) -> DataFrame:
    """One closed interval per (device_id, case_id): first and last reading time.

    Case ids compare exactly as stored; NULL case ids of one device form one case.
    """
    return case_readings.groupBy("device_id", "case_id").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts")
    )


def case_work_items(cases: DataFrame) -> DataFrame:
    """Distinct (device_id, case_id) items of a run."""
    return cases.select("device_id", "case_id").distinct()


def _case_text_readings(ts_kv: DataFrame, dictionary: DataFrame) -> DataFrame:
    return readings(ts_kv, dictionary, CASE_KEY).where(F.col("str_v").isNotNull())


def named_cases(ts_kv: DataFrame, dictionary: DataFrame, lo: int, hi: int) -> DataFrame:
    """Intervals of all cases with an id, from the readings with lo <= ts < hi.

    Readings without an id are left out: on one monitor they can come from several patients.
    """
    rows = _case_text_readings(ts_kv, dictionary).where((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))
    return case_intervals(rows.select(F.col("entity_id").alias("device_id"), F.col("str_v").alias("case_id"), "ts"))


def case_id_variants(ts_kv: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Case ids of one device that differ only in letter case or surrounding white space."""
    rows = _case_text_readings(ts_kv, dictionary).select(
        F.col("entity_id").alias("device_id"), "str_v",
        F.lower(F.regexp_replace("str_v", r"^\s+|\s+$", "")).alias("norm"),
    )
    per_raw = rows.groupBy("device_id", "norm", "str_v").agg(F.count(F.lit(1)).alias("n"))
    return per_raw.groupBy("device_id", "norm").agg(
        F.array_sort(F.collect_list("str_v")).alias("variants"),
        F.sum("n").alias("n_readings"),
    ).where(F.size("variants") >= 2)


def numeric_case_ids(ts_kv: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Case-id readings sent as a number (long_v) with no text value."""
    return readings(ts_kv, dictionary, CASE_KEY) \
        .where(F.col("str_v").isNull() & F.col("long_v").isNotNull()) \
        .select(F.col("entity_id").alias("device_id"), "ts", "long_v")


def daily_active_cases_approx(ts_kv: DataFrame, dictionary: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (device, case id) pairs per UTC day (HyperLogLog++, relative error ``rsd``)."""
    return _case_text_readings(ts_kv, dictionary).groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct(F.struct("entity_id", "str_v"), rsd).cast("double").alias("n_cases_est")
    )


def _pairs_in_buckets(a: DataFrame, b: DataFrame, bucket_ms: int, extra=None) -> DataFrame:
    """Overlapping pairs (a.case_id < b.case_id) of cases listed per bucket, each emitted in the
    one bucket that holds the start of its overlap."""
    a, b = a.alias("a"), b.alias("b")
    overlap_start = F.greatest(F.col("a.start_ts"), F.col("b.start_ts"))
    overlap_end = F.least(F.col("a.end_ts"), F.col("b.end_ts"))
    cond = (
        (F.col("a.device_id") == F.col("b.device_id"))
        & (F.col("a._bucket") == F.col("b._bucket"))
        & (overlap_start <= overlap_end)
        & (time_bucket(overlap_start, bucket_ms) == F.col("a._bucket"))
    )
    if extra is not None:
        cond = cond & extra
    return a.join(b, cond, "inner").select(
        F.col("a.device_id").alias("device_id"),
        F.least(F.col("a.case_id"), F.col("b.case_id")).alias("case_a"),
        F.greatest(F.col("a.case_id"), F.col("b.case_id")).alias("case_b"),
        overlap_start.alias("overlap_start"),
        overlap_end.alias("overlap_end"),
    )


def overlapping_cases(cases: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS, coarse_ms: int = COARSE_BUCKET_MS,
                      max_buckets: int = MAX_FINE_BUCKETS) -> DataFrame:
    """Unordered pairs of distinct cases of one device whose closed intervals intersect.

    Cases are spread over the time buckets they cover and paired only within
    a bucket, and each pair is emitted in the one bucket holding the start of
    the overlap, so a device with many cases is never paired all-to-all. Pairs
    of two short cases meet on fine buckets. The few cases covering more than
    ``max_buckets`` fine buckets are listed on coarse buckets instead and
    paired there with every case of their device; a pair of two long cases is
    taken once, from its smaller case id.
    """
    named = cases.where(F.col("case_id").isNotNull())
    short, long = split_by_span(named, bucket_ms, max_buckets)
    fine = covering_buckets(short, "start_ts", "end_ts", bucket_ms)
    short_pairs = _pairs_in_buckets(fine, fine, bucket_ms, F.col("a.case_id") < F.col("b.case_id"))
    spans = time_bucket(F.col("end_ts"), bucket_ms) - time_bucket(F.col("start_ts"), bucket_ms) + F.lit(1)
    every = covering_buckets(named.withColumn("_long", spans > F.lit(max_buckets)), "start_ts", "end_ts", coarse_ms)
    longs = covering_buckets(long, "start_ts", "end_ts", coarse_ms)
    distinct_pair = (F.col("a.case_id") != F.col("b.case_id")) & (
        ~F.col("b._long") | (F.col("a.case_id") < F.col("b.case_id")))
    long_pairs = _pairs_in_buckets(longs, every, coarse_ms, distinct_pair)
    return short_pairs.unionByName(long_pairs)

# Reference SQL (DuckDB) of the default calls (default mark 1648738800000).

CASE_READINGS_BOUNDED_SQL = """
WITH m AS (SELECT CASE WHEN max(last_start_ts) > 1 THEN max(last_start_ts) ELSE 1648738800000 END AS mark
           FROM etl_meta),
     b AS (SELECT min(ts) AS lo, max(ts) AS hi FROM ts_kv
           WHERE key = (SELECT key_id FROM ts_kv_dictionary WHERE key = 'tracks')
             AND ts > (SELECT mark FROM m))
SELECT entity_id AS device_id, str_v AS case_id, ts
FROM ts_kv, b
WHERE key = (SELECT key_id FROM ts_kv_dictionary WHERE key = 'caseid') AND ts BETWEEN b.lo AND b.hi
"""

CASE_INTERVALS_SQL = (
    "SELECT device_id, case_id, min(ts) AS start_ts, max(ts) AS end_ts FROM ("
    + CASE_READINGS_BOUNDED_SQL + ") r GROUP BY device_id, case_id"
)

CASE_WORK_ITEMS_SQL = "SELECT DISTINCT device_id, case_id FROM (" + CASE_READINGS_BOUNDED_SQL + ") r"

OVERLAPPING_CASES_SQL = "WITH c AS (" + CASE_INTERVALS_SQL + """)
SELECT a.device_id, a.case_id AS case_a, b.case_id AS case_b,
       greatest(a.start_ts, b.start_ts) AS overlap_start, least(a.end_ts, b.end_ts) AS overlap_end
FROM c a JOIN c b ON a.device_id = b.device_id AND a.case_id < b.case_id
WHERE greatest(a.start_ts, b.start_ts) <= least(a.end_ts, b.end_ts)
"""

CASE_ID_VARIANTS_SQL = """
SELECT entity_id AS device_id, lower(regexp_replace(str_v, '^\\s+|\\s+$', '', 'g')) AS norm,
       list_sort(list(DISTINCT str_v)) AS variants, count(*) AS n_readings
FROM ts_kv
WHERE key = (SELECT key_id FROM ts_kv_dictionary WHERE key = 'caseid') AND str_v IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT str_v) >= 2
"""

NUMERIC_CASE_IDS_SQL = """
SELECT entity_id AS device_id, ts, long_v
FROM ts_kv
WHERE key = (SELECT key_id FROM ts_kv_dictionary WHERE key = 'caseid') AND str_v IS NULL AND long_v IS NOT NULL
"""


def case_duration_stats(cases: DataFrame) -> DataFrame:
    """Per monitor and UTC day of the case start: number of cases and their durations in ms.

    Duration is end_ts - start_ts of the case interval; the median is
    approximate (percentile_approx, accuracy 10000).
    """
    duration = F.col("end_ts") - F.col("start_ts")
    return cases.groupBy("device_id", utc_day(F.col("start_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.min(duration).alias("min_duration_ms"),
        F.max(duration).alias("max_duration_ms"),
        F.avg(duration).alias("mean_duration_ms"),
        F.percentile_approx(duration, 0.5, 10000).alias("median_duration_ms"),
    )
