"""The input tables of the jobs and their fixed schemas.

Tables are read from a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``); any other reader can stand in by building a
:class:`TelemetryTables` from DataFrames directly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

ETL_META_SCHEMA = StructType([
    StructField("device_id", StringType(), False),
    StructField("last_start_ts", LongType(), False),
    StructField("last_case_id", StringType(), False),
    StructField("device_name", StringType(), True),
    StructField("last_end_ts", LongType(), False),
])
"""State of the track job: the last case loaded per monitor."""

METER_META_SCHEMA = StructType([
    StructField("device_id", StringType(), False),
    StructField("device_name", StringType(), True),
    StructField("last_ts", LongType(), False),
])
"""State of the meter job: the last reading loaded per meter."""

LEDGER_CSV_SCHEMA = "datetimestring STRING"
"""One-column upload ledger: UTC start second of an exported case."""

TELEMETRY_COLUMNS = ("entity_id", "key", "ts", "bool_v", "str_v", "long_v", "dbl_v", "json_v")
"""Columns of the telemetry table: entity, attribute id, time (ms) and the typed values."""


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger kept as CSV with a ``datetimestring`` header, all text."""
    return spark.read.schema(LEDGER_CSV_SCHEMA).csv(path, header=True)


def empty_etl_meta(spark: SparkSession) -> DataFrame:
    """An empty track state table with its fixed schema."""
    return spark.createDataFrame([], ETL_META_SCHEMA)


def empty_meter_meta(spark: SparkSession) -> DataFrame:
    """An empty meter state table with its fixed schema."""
    return spark.createDataFrame([], METER_META_SCHEMA)


@dataclass
class TelemetryTables:
    """The tables one run reads.

    ``device`` (id, name, ...), ``dictionary`` (key, key_id), ``ts_kv``
    (telemetry), ``etl_meta`` and ``meter_meta`` (state) and ``uploaded``
    (ledger of exported start stamps).
    """

    device: DataFrame
    dictionary: DataFrame
    ts_kv: DataFrame
    etl_meta: DataFrame
    meter_meta: DataFrame
    uploaded: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "TelemetryTables":
        """Tables stored as ``<root>/<name>.parquet``; a missing state table reads as empty."""
        def state(name: str, empty):
            try:
                return read_table(spark, root, name)
            except Exception as err:  # a path that does not exist yet means no state
                if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                    return empty(spark)
                raise

        return cls(
            device=read_table(spark, root, "device"),
            dictionary=read_table(spark, root, "ts_kv_dictionary"),
            ts_kv=read_table(spark, root, "ts_kv"),
            etl_meta=state("etl_meta", empty_etl_meta),
            meter_meta=state("meter_meta", empty_meter_meta),
            uploaded=read_table(spark, root, "uploaded"),
        )
