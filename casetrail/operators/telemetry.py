"""Attribute lookup and whole-table views of the telemetry table ``ts_kv``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrail.plans.storage import cut_lineage
from casetrail.sources.tables import TELEMETRY_COLUMNS

VALUE_COLUMNS = ("bool_v", "str_v", "long_v", "dbl_v", "json_v")

MAX_BROADCAST_ROWS = 1_000_000
"""Most rows of a small table (ids, times or hashes) sent to every task; larger ones are shuffled."""


def attribute_key_lookup(dictionary: DataFrame, name: str) -> DataFrame:
    """Dictionary rows whose key equals ``name`` exactly (case, blanks and Unicode as stored)."""
    return dictionary.where(F.col("key") == F.lit(name)).select("key", "key_id")


def key_id(dictionary: DataFrame, name: str) -> Column:
    """The key id of ``name`` as a scalar subquery.

    NULL (so every filter on it selects nothing) when the name is absent; the
    query fails when the name is listed more than once instead of picking one.
    Spark pushes the resolved value into the Parquet scan at run time.
    """
    return attribute_key_lookup(dictionary, name).select("key_id").scalar()


def readings(ts_kv: DataFrame, dictionary: DataFrame, name: str) -> DataFrame:
    """All telemetry rows of the attribute called ``name``."""
    return ts_kv.where(F.col("key") == key_id(dictionary, name))


def attribute_history(ts_kv: DataFrame, dictionary: DataFrame, name: str, after: int | None = None) -> DataFrame:
    """Readings of one attribute with every typed value column, optionally only after ``after`` (ms)."""
    rows = readings(ts_kv, dictionary, name)
    if after is not None:
        rows = rows.where(F.col("ts") > F.lit(after))
    return rows.select("entity_id", "ts", *VALUE_COLUMNS)


def attribute_latest_values(ts_kv: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Latest reading of every (entity, attribute) with the attribute's name.

    The latest row is the greatest ``ts``; rows at that instant are ordered by
    str_v, long_v, dbl_v, bool_v, json_v, NULL losing. The greatest times are
    found first, from ids and times alone, so that the texts of older readings
    are neither sorted nor shuffled.
    """
    newest = ts_kv.groupBy(F.col("entity_id").alias("_e"), F.col("key").alias("_k")).agg(F.max("ts").alias("_ts"))
    newest = F.broadcast(newest) if newest.count() <= MAX_BROADCAST_ROWS else newest.hint("shuffle_hash")
    at_newest = F.col("entity_id").eqNullSafe(F.col("_e")) & F.col("key").eqNullSafe(F.col("_k")) \
        & F.col("ts").eqNullSafe(F.col("_ts"))
    latest = ts_kv.join(newest, at_newest, "left_semi").groupBy("entity_id", "key").agg(
        F.max(F.struct("ts", "str_v", "long_v", "dbl_v", "bool_v", "json_v")).alias("m")
    )
    names = dictionary.select(F.col("key_id"), F.col("key").alias("attr"))
    return latest.join(names, latest["key"] == names["key_id"], "left").select(
        "entity_id", latest["key"], "attr", "m.ts", "m.bool_v", "m.str_v", "m.long_v", "m.dbl_v", "m.json_v"
    )


def by_reading(ts_kv: DataFrame) -> DataFrame:
    """Telemetry partitioned by entity, attribute and time, where equal rows meet.

    An aggregate on all columns reuses this partitioning and compares whole
    rows once, after it.
    """
    return ts_kv.select(*TELEMETRY_COLUMNS).repartition("entity_id", "key", "ts")


def split_repeats(ts_kv: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """(rows that surely occur once, all others); the first is None when very many rows repeat.

    Few rows repeat. They are found by a 64-bit hash of the whole row, so only
    hashes are shuffled, not the texts of all messages. Two different rows may
    share a hash, so the others are still to be compared as a whole. The repeated
    hashes are stored, as each use would read the whole telemetry again.
    """
    rows = ts_kv.select(*TELEMETRY_COLUMNS)
    row_hash = F.xxhash64(*TELEMETRY_COLUMNS)
    hashes = rows.groupBy(row_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = cut_lineage(hashes.where("_n >= 2").select("_hash"))
    if repeated.count() > MAX_BROADCAST_ROWS:
        return None, by_reading(ts_kv)
    same = row_hash == F.col("_hash")
    return rows.join(F.broadcast(repeated), same, "left_anti"), rows.join(F.broadcast(repeated), same, "left_semi")


def raw_duplicate_rows(ts_kv: DataFrame) -> DataFrame:
    """Telemetry rows stored more than once (all columns equal, NULLs equal) with their count."""
    _, others = split_repeats(ts_kv)
    return others.groupBy(*TELEMETRY_COLUMNS).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)


def ts_kv_dedup(ts_kv: DataFrame) -> DataFrame:
    """Telemetry with exact repeat rows removed; a negative zero becomes zero, which it equals."""
    single, others = split_repeats(ts_kv)
    if single is None:
        return others.distinct()
    zero = F.when(F.col("dbl_v") == 0, F.lit(0.0)).otherwise(F.col("dbl_v"))
    return single.withColumn("dbl_v", zero).unionByName(others.distinct())


def clock_fault_readings(ts_kv: DataFrame, lo: int, hi: int) -> DataFrame:
    """Readings with device time before ``lo`` ('early') or at/after ``hi`` ('late')."""
    return ts_kv.where((F.col("ts") < F.lit(lo)) | (F.col("ts") >= F.lit(hi))).select(
        "entity_id", "key", "ts",
        F.when(F.col("ts") < F.lit(lo), F.lit("early")).otherwise(F.lit("late")).alias("reason"),
    )


def unknown_key_readings(ts_kv: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per attribute id missing from the dictionary: readings, entities and time range.

    Spark broadcasts the dictionary while its measured size is under the
    broadcast threshold and shuffles both sides otherwise; rows are reduced
    per (key, entity) before the per-key aggregate.
    """
    ids = dictionary.select("key_id")
    unknown = ts_kv.join(ids, ts_kv["key"] == ids["key_id"], "left_anti")
    per_entity = unknown.groupBy("key", "entity_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi")
    )
    return per_entity.groupBy("key").agg(
        F.sum("n").alias("readings"),
        F.count(F.lit(1)).alias("entities"),
        F.min("lo").alias("first_ts"),
        F.max("hi").alias("last_ts"),
    )


def unknown_entity_readings(ts_kv: DataFrame, device: DataFrame) -> DataFrame:
    """Entities that send telemetry but have no device row, with their volume and time range.

    Telemetry is reduced per entity first, so only one row per entity meets
    the device table.
    """
    per_key = ts_kv.groupBy("entity_id", "key").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi")
    )
    per_entity = per_key.groupBy("entity_id").agg(
        F.sum("n").alias("readings"),
        F.count(F.lit(1)).alias("keys"),
        F.min("lo").alias("first_ts"),
        F.max("hi").alias("last_ts"),
    )
    ids = device.select(F.col("id"))
    return per_entity.join(ids, per_entity["entity_id"] == ids["id"], "left_anti")


# Reference SQL (DuckDB, tables registered as views under their names) of the
# catalogue's default calls, used by the tests as an independent statement of
# the results.

TRACKS_KEY_LOOKUP_SQL = "SELECT key, key_id FROM ts_kv_dictionary WHERE key = 'tracks'"
"""attribute_key_lookup of the name 'tracks'."""

HEART_RATE_HISTORY_SQL = """
SELECT entity_id, ts, bool_v, str_v, long_v, dbl_v, json_v
FROM ts_kv
WHERE key = (SELECT key_id FROM ts_kv_dictionary WHERE key = 'hr')
"""
"""attribute_history of the name 'hr' without a mark."""

ATTRIBUTE_LATEST_VALUES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY entity_id, key
    ORDER BY ts DESC, str_v DESC NULLS LAST, long_v DESC NULLS LAST, dbl_v DESC NULLS LAST,
             bool_v DESC NULLS LAST, json_v DESC NULLS LAST) AS rn
  FROM ts_kv)
SELECT r.entity_id, r.key, d.key AS attr, r.ts, r.bool_v, r.str_v, r.long_v, r.dbl_v, r.json_v
FROM ranked r LEFT JOIN ts_kv_dictionary d ON r.key = d.key_id
WHERE r.rn = 1
"""

RAW_DUPLICATE_ROWS_SQL = """
SELECT entity_id, key, ts, bool_v, str_v, long_v, dbl_v, json_v, count(*) AS n
FROM ts_kv
GROUP BY ALL
HAVING count(*) >= 2
"""

TS_KV_DEDUP_SQL = "SELECT DISTINCT entity_id, key, ts, bool_v, str_v, long_v, dbl_v, json_v FROM ts_kv"

CLOCK_FAULT_READINGS_SQL = """
SELECT entity_id, key, ts, CASE WHEN ts < 1735689600000 THEN 'early' ELSE 'late' END AS reason
FROM ts_kv
WHERE ts < 1735689600000 OR ts >= 1782864000000
"""
"""clock_fault_readings for the window [2025-01-01, 2026-07-01) UTC."""

UNKNOWN_KEY_READINGS_SQL = """
SELECT key, count(*) AS readings, count(DISTINCT entity_id) AS entities, min(ts) AS first_ts, max(ts) AS last_ts
FROM ts_kv
WHERE key NOT IN (SELECT key_id FROM ts_kv_dictionary)
GROUP BY key
"""

UNKNOWN_ENTITY_READINGS_SQL = """
SELECT entity_id, count(*) AS readings, count(DISTINCT key) AS keys, min(ts) AS first_ts, max(ts) AS last_ts
FROM ts_kv
WHERE entity_id NOT IN (SELECT id FROM device)
GROUP BY entity_id
"""
