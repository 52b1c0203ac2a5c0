"""High-water marks and the incremental loads of the track and meter jobs.

The global mark is one value for all devices: the greatest state time when it
exceeds 1, else a default. The per-device mode resumes each device from its
own state row instead, so that devices and rows that arrive late are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrail import DEFAULT_MARK
from casetrail.operators.telemetry import readings

TRACKS_KEY = "tracks"
CASE_KEY = "caseid"
METER_SERIAL_KEY = "meter_serial_no"


def mark_frame(state: DataFrame, time_column: str, default_mark: int = DEFAULT_MARK) -> DataFrame:
    """One row, column ``mark``: greatest ``time_column`` of the state when above 1, else ``default_mark``."""
    top = F.max(time_column)
    return state.agg(F.when(top > F.lit(1), top).otherwise(F.lit(default_mark)).cast("bigint").alias("mark"))


def mark_value(state: DataFrame, time_column: str, default_mark: int = DEFAULT_MARK) -> Column:
    """The global mark as a scalar subquery."""
    return mark_frame(state, time_column, default_mark).scalar()


def incremental_mark(etl_meta: DataFrame, default_mark: int = DEFAULT_MARK) -> DataFrame:
    """Global mark of the track job: the last loaded case start."""
    return mark_frame(etl_meta, "last_start_ts", default_mark)


def meter_mark(meter_meta: DataFrame, default_mark: int = DEFAULT_MARK) -> DataFrame:
    """Global mark of the meter job: the last loaded reading time."""
    return mark_frame(meter_meta, "last_ts", default_mark)


def _track_rows(ts_kv: DataFrame, dictionary: DataFrame) -> DataFrame:
    return readings(ts_kv, dictionary, TRACKS_KEY).select(
        F.col("entity_id").alias("device_id"), "ts", F.col("json_v").alias("track_data")
    )


def raw_track_load(ts_kv: DataFrame, dictionary: DataFrame, etl_meta: DataFrame,
                   default_mark: int = DEFAULT_MARK) -> DataFrame:
    """Track messages newer than the global mark, text unchanged."""
    return _track_rows(ts_kv, dictionary).where(F.col("ts") > mark_value(etl_meta, "last_start_ts", default_mark))


def _with_device_mark(rows: DataFrame, state: DataFrame, time_column: str, default_mark: int) -> DataFrame:
    marks = state.select(F.col("device_id").alias("_mark_device"), F.col(time_column).alias("_own_mark"))
    joined = rows.join(marks, rows["device_id"] == marks["_mark_device"], "left")
    return joined.withColumn("device_mark", F.coalesce(F.col("_own_mark"), F.lit(default_mark)).cast("bigint")) \
        .drop("_mark_device", "_own_mark")


def raw_track_load_per_device_mark(ts_kv: DataFrame, dictionary: DataFrame, etl_meta: DataFrame,
                                   default_mark: int = DEFAULT_MARK) -> DataFrame:
    """Track messages newer than their own device's last loaded case start (default without state)."""
    rows = _with_device_mark(_track_rows(ts_kv, dictionary), etl_meta, "last_start_ts", default_mark)
    return rows.where(F.col("ts") > F.col("device_mark")).select("device_id", "ts", "track_data")


def global_mark_misses(ts_kv: DataFrame, dictionary: DataFrame, etl_meta: DataFrame,
                       default_mark: int = DEFAULT_MARK) -> DataFrame:
    """Track messages newer than their device's own mark but not newer than the global mark."""
    rows = _with_device_mark(_track_rows(ts_kv, dictionary), etl_meta, "last_start_ts", default_mark)
    glob = mark_value(etl_meta, "last_start_ts", default_mark)
    return rows.where((F.col("ts") > F.col("device_mark")) & (F.col("ts") <= glob)) \
        .select("device_id", "ts", "device_mark")


def _meter_rows(ts_kv: DataFrame, dictionary: DataFrame) -> DataFrame:
    return readings(ts_kv, dictionary, METER_SERIAL_KEY).select(
        F.col("entity_id").alias("device_id"), "ts", F.col("long_v").alias("meter_serial_no")
    )


def raw_meter_load(ts_kv: DataFrame, dictionary: DataFrame, meter_meta: DataFrame,
                   default_mark: int = DEFAULT_MARK) -> DataFrame:
    """Meter serial readings newer than the global meter mark; NULL serials kept."""
    return _meter_rows(ts_kv, dictionary).where(F.col("ts") > mark_value(meter_meta, "last_ts", default_mark))


def meter_global_mark_misses(ts_kv: DataFrame, dictionary: DataFrame, meter_meta: DataFrame,
                             default_mark: int = DEFAULT_MARK) -> DataFrame:
    """Meter readings newer than their meter's own mark but not newer than the global meter mark."""
    rows = _with_device_mark(_meter_rows(ts_kv, dictionary), meter_meta, "last_ts", default_mark)
    glob = mark_value(meter_meta, "last_ts", default_mark)
    return rows.where((F.col("ts") > F.col("device_mark")) & (F.col("ts") <= glob)) \
        .select("device_id", "ts", "meter_serial_no", "device_mark")


def devices_without_new_tracks(device: DataFrame, ts_kv: DataFrame, dictionary: DataFrame,
                               raw_tracks: DataFrame) -> DataFrame:
    """Device rows with no loaded track message, with the time of their last track message ever.

    Both telemetry inputs are reduced to one row per device before they meet
    the device table.
    """
    loaded = raw_tracks.select(F.col("device_id").alias("_loaded")).distinct()
    last = readings(ts_kv, dictionary, TRACKS_KEY).groupBy(F.col("entity_id").alias("_dev")) \
        .agg(F.max("ts").alias("last_track_ts"))
    idle = device.select("id", "name").join(loaded, F.col("id") == F.col("_loaded"), "left_anti")
    return idle.join(last, F.col("id") == F.col("_dev"), "left").select("id", "name", "last_track_ts")


# Reference SQL (DuckDB) of the default calls (default mark 1648738800000).

_MARK_CTE = """
WITH m AS (SELECT CASE WHEN max(last_start_ts) > 1 THEN max(last_start_ts) ELSE 1648738800000 END AS mark
           FROM etl_meta),
     tk AS (SELECT key_id FROM ts_kv_dictionary WHERE key = 'tracks')
"""

INCREMENTAL_MARK_SQL = """
SELECT CAST(CASE WHEN max(last_start_ts) > 1 THEN max(last_start_ts) ELSE 1648738800000 END AS BIGINT) AS mark
FROM etl_meta
"""

METER_MARK_SQL = """
SELECT CAST(CASE WHEN max(last_ts) > 1 THEN max(last_ts) ELSE 1648738800000 END AS BIGINT) AS mark
FROM meter_meta
"""

RAW_TRACK_LOAD_SQL = _MARK_CTE + """
SELECT entity_id AS device_id, ts, json_v AS track_data
FROM ts_kv
WHERE key = (SELECT key_id FROM tk) AND ts > (SELECT mark FROM m)
"""

RAW_TRACK_LOAD_PER_DEVICE_MARK_SQL = """
SELECT t.entity_id AS device_id, t.ts, t.json_v AS track_data
FROM ts_kv t LEFT JOIN etl_meta e ON t.entity_id = e.device_id
WHERE t.key = (SELECT key_id FROM ts_kv_dictionary WHERE key = 'tracks')
  AND t.ts > coalesce(e.last_start_ts, 1648738800000)
"""

GLOBAL_MARK_MISSES_SQL = _MARK_CTE + """
SELECT t.entity_id AS device_id, t.ts, CAST(coalesce(e.last_start_ts, 1648738800000) AS BIGINT) AS device_mark
FROM ts_kv t LEFT JOIN etl_meta e ON t.entity_id = e.device_id
WHERE t.key = (SELECT key_id FROM tk)
  AND t.ts > coalesce(e.last_start_ts, 1648738800000)
  AND t.ts <= (SELECT mark FROM m)
"""

RAW_METER_LOAD_SQL = """
SELECT entity_id AS device_id, ts, long_v AS meter_serial_no
FROM ts_kv
WHERE key = (SELECT key_id FROM ts_kv_dictionary WHERE key = 'meter_serial_no')
  AND ts > (SELECT CASE WHEN max(last_ts) > 1 THEN max(last_ts) ELSE 1648738800000 END FROM meter_meta)
"""

METER_GLOBAL_MARK_MISSES_SQL = """
SELECT t.entity_id AS device_id, t.ts, t.long_v AS meter_serial_no,
       CAST(coalesce(m.last_ts, 1648738800000) AS BIGINT) AS device_mark
FROM ts_kv t LEFT JOIN meter_meta m ON t.entity_id = m.device_id
WHERE t.key = (SELECT key_id FROM ts_kv_dictionary WHERE key = 'meter_serial_no')
  AND t.ts > coalesce(m.last_ts, 1648738800000)
  AND t.ts <= (SELECT CASE WHEN max(last_ts) > 1 THEN max(last_ts) ELSE 1648738800000 END FROM meter_meta)
"""

DEVICES_WITHOUT_NEW_TRACKS_SQL = _MARK_CTE + """,
     loaded AS (SELECT DISTINCT entity_id FROM ts_kv
                WHERE key = (SELECT key_id FROM tk) AND ts > (SELECT mark FROM m)),
     last AS (SELECT entity_id, max(ts) AS last_track_ts FROM ts_kv
              WHERE key = (SELECT key_id FROM tk) GROUP BY entity_id)
SELECT d.id, d.name, l.last_track_ts
FROM device d LEFT JOIN last l ON d.id = l.entity_id
WHERE d.id NOT IN (SELECT entity_id FROM loaded)
"""
