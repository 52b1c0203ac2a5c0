"""Dated tables under one storage root.

Every table is a Parquet dataset partitioned by the run date ``ds``
(``yyyyMMdd``). Writing replaces the whole partition of that date, also when
there are no new rows, so a rerun of a date leaves none of its old rows behind;
other dates are never touched. Stage completion is recorded as empty marker files under
``_stages/ds=<ds>/attempt=<n>/`` so that an interrupted run can resume after
its last finished stage; a fresh run of a date opens a new attempt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StringType, StructField, StructType


def session_storage_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: ``casetrail.storage.root``, else the checkpoint dir.

    Where neither is set, a local session uses its warehouse folder; on a
    cluster that could be a folder of one machine, so this raises an error.
    """
    for key in ("casetrail.storage.root", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def cut_lineage(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and read back from shared storage, without its lineage.

    Uses ``DataFrame.checkpoint`` when the session has a checkpoint folder
    (``spark.checkpoint.dir``); otherwise writes Parquet to a new folder of its
    own below :func:`session_storage_root`. Either way each call has its own
    files, so a later call never replaces the rows an earlier DataFrame reads.
    """
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return frame.checkpoint(eager=True)
    path = f"{session_storage_root(spark)}/casetrail/lineage/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


class DatedStore:
    """Parquet tables partitioned by ``ds`` below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, frame: DataFrame, ds: str, partition_by: tuple[str, ...] = ()) -> None:
        """Replace the whole ``ds`` partition of table ``name`` with ``frame``."""
        writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(f"{self.path(name)}/ds={ds}")

    def write_read(self, name: str, frame: DataFrame, ds: str) -> DataFrame:
        """Write ``frame`` as the ``ds`` partition of ``name`` and return the written rows."""
        self.write(name, frame, ds)
        return self.read(name, ds, frame.schema)

    def read_all(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        """All partitions of ``name`` (with ``ds``), or None when it was never written.

        With ``schema`` (the columns written, without ``ds``) a table that
        holds no rows reads as empty.
        """
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(StructType(list(schema.fields) + [StructField("ds", StringType(), True)]))
        try:
            # partition discovery would read yyyyMMdd dates as integers
            return reader.parquet(self.path(name)).withColumn("ds", F.col("ds").cast("string"))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def read(self, name: str, ds: str, schema: StructType | None = None) -> DataFrame:
        """The ``ds`` partition of ``name`` without the ``ds`` column."""
        frame = self.read_all(name, schema)
        if frame is None:
            raise FileNotFoundError(self.path(name))
        return frame.where(F.col("ds") == F.lit(ds)).drop("ds")

    def newest_before(self, name: str, ds: str, schema: StructType | None = None) -> DataFrame | None:
        """The newest partition of ``name`` with a date before ``ds`` that holds rows, or None."""
        frame = self.read_all(name, schema)
        if frame is None:
            return None
        newest = frame.where(F.col("ds") < F.lit(ds)).agg(F.max("ds")).first()[0]
        if newest is None:
            return None
        return frame.where(F.col("ds") == F.lit(newest)).drop("ds")

    def before(self, name: str, ds: str, schema: StructType | None = None) -> DataFrame | None:
        """All partitions of ``name`` dated before ``ds`` (``ds`` column kept), or None."""
        frame = self.read_all(name, schema)
        return None if frame is None else frame.where(F.col("ds") < F.lit(ds))

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def _attempts(self, ds: str) -> list[int]:
        fs, folder = self._fs(f"{self.path('_stages')}/ds={ds}")
        if not fs.exists(folder):
            return []
        return sorted(int(st.getPath().getName().split("=")[1]) for st in fs.listStatus(folder)
                      if st.isDirectory() and st.getPath().getName().startswith("attempt="))

    def _attempt_folder(self, ds: str, attempt: int) -> str:
        return f"{self.path('_stages')}/ds={ds}/attempt={attempt}"

    def finished_stages(self, ds: str) -> set[str]:
        """Stages recorded as finished by the latest attempt of ``ds``."""
        attempts = self._attempts(ds)
        if not attempts:
            return set()
        fs, folder = self._fs(self._attempt_folder(ds, attempts[-1]))
        return {st.getPath().getName() for st in fs.listStatus(folder) if st.isFile()}

    def mark_finished(self, ds: str, stage: str) -> None:
        """Record ``stage`` as finished in the latest attempt of ``ds`` (an empty marker file)."""
        attempts = self._attempts(ds) or [self.start_stages(ds)]
        fs, marker = self._fs(f"{self._attempt_folder(ds, attempts[-1])}/{stage}")
        fs.create(marker, True).close()

    def start_stages(self, ds: str) -> int:
        """Open a new attempt of ``ds`` with no finished stage; earlier attempts stay as history."""
        attempts = self._attempts(ds)
        attempt = attempts[-1] + 1 if attempts else 0
        fs, folder = self._fs(self._attempt_folder(ds, attempt))
        fs.mkdirs(folder)
        return attempt
