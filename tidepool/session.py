"""Session conventions shared by every job.

All jobs treat stored timestamps as UTC wall-clock time, so the session time
zone is pinned to UTC before any table is read.  Jobs that need durable scratch
space (streaming checkpoints, state tables, lineage cuts) take it below the
shared folder named by ``spark.checkpoint.dir`` so that it survives the loss of
an executor; a fresh sub-folder is used for every run.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; it must be set by whoever owns the
    session (a shared file system on a cluster).
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that keep state"
        )
    spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below :func:`shared_dir`."""
    return f"{shared_dir(spark)}/tidepool/{job}/{uuid.uuid4().hex}"


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``{base}/{name}.parquet``.

    Zone-less timestamps are turned into session timestamps (the session is
    UTC, so the wall-clock value is kept).
    """
    use_utc(spark)
    df = spark.read.parquet(table_path(base, name))
    return ntz_to_timestamp(df)


def ntz_to_timestamp(df: DataFrame) -> DataFrame:
    cols = []
    changed = False
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.col(f.name).cast(T.TimestampType()).alias(f.name))
            changed = True
        else:
            cols.append(F.col(f.name))
    return df.select(*cols) if changed else df


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table folder as a stream, with the schema declared from the table."""
    use_utc(spark)
    schema = spark.read.parquet(table_path(base, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern that only this table matches: a stream takes a pattern where it would not take a single file.
    return ntz_to_timestamp(reader.parquet(os.path.join(base, f"{name}.parque[t]")))


def if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path does not exist or holds no data yet; other errors pass."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet a job wrote, with the schema it wrote; empty if nothing was written."""
    found = if_written(lambda: spark.read.schema(schema).parquet(path))
    return spark.createDataFrame([], schema) if found is None else found


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` once as a reliable checkpoint below :func:`shared_dir` and continue from it.

    Use where a derived table feeds several branches of one job: the branches
    read the stored rows instead of recomputing them, plans stay small, and a
    lost executor recomputes from the checkpoint rather than from the sources.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
