"""Import of the platform tables from its relational database.

The platform keeps telemetry, the attribute dictionary and the device table
in a relational database. Before the daily run they are copied into the
cluster as dated Parquet snapshots, read in parallel: the telemetry table is
split on its time column into ``num_partitions`` ranges so that every task
reads one slice over its own connection.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_COLUMNS = {"ts_kv": "ts"}
"""Column on which a large remote table is split into parallel range reads."""


def read_remote_table(
    spark: SparkSession,
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
    split_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """Read one table over JDBC, range-partitioned on ``split_column`` when bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if split_column is not None and lower_bound is not None and upper_bound is not None:
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def copy_tables(tables: Mapping[str, DataFrame], target_root: str, ds: str) -> dict[str, str]:
    """Write each source table as the ``ds`` partition of ``<target_root>/<name>``.

    The partition of ``ds`` is replaced on rerun; other dates stay. Returns the
    written table paths by name.
    """
    written = {}
    for name, frame in tables.items():
        path = f"{target_root.rstrip('/')}/{name}"
        (
            frame.withColumn("ds", F.lit(ds))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ds")
            .parquet(path)
        )
        written[name] = path
    return written
