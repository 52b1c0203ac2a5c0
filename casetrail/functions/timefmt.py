"""Epoch-millisecond formatting used for export stamps and storage paths.

All conversions go through TIMESTAMP_NTZ so that results depend only on the
``tz`` argument, never on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_FORMAT = "yyyyMMdd_HHmmss"
DATE_PATH_FORMAT = "yyyy/MM/dd/"


def local_time(epoch_ms: Column, tz: str = "UTC") -> Column:
    """Wall-clock time in ``tz`` of an epoch-ms instant, as TIMESTAMP_NTZ."""
    utc_wall = F.timestamp_add("MILLISECOND", epoch_ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if tz.upper() == "UTC":
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def start_stamp(epoch_ms: Column, tz: str = "UTC") -> Column:
    """``yyyyMMdd_HHmmss`` of the instant in ``tz``; milliseconds are truncated."""
    return F.date_format(local_time(epoch_ms, tz), STAMP_FORMAT)


def date_path(epoch_ms: Column, tz: str = "UTC") -> Column:
    """``yyyy/MM/dd/`` directory of the instant in ``tz``."""
    return F.date_format(local_time(epoch_ms, tz), DATE_PATH_FORMAT)


def utc_day(epoch_ms: Column) -> Column:
    """UTC calendar date of an epoch-ms instant."""
    return F.to_date(local_time(epoch_ms, "UTC"))


def file_safe_name(name: Column) -> Column:
    """Device name usable as a file name: every '/' becomes '-', nothing else changes."""
    return F.replace(name, F.lit("/"), F.lit("-"))
