"""Checkpoints and intermediate tables, kept on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wheelsdown.runtime import get_shuffle_partitions
from wheelsdown.sources import files
from wheelsdown.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="wheelsdown-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def enable_checkpoints(spark: SparkSession) -> None:
    """Set Spark's checkpoint directory to the shared folder unless it is already set."""
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path under the shared folder."""
    return (
        f"{_job_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Store intermediate tables created within the context in a scratch folder that is deleted on exit.

    Intended for jobs that write their output elsewhere; DataFrames backed by these tables must not be used after exit.
    """
    with files.scratch_folder(spark, get_shared_folder(spark)) as folder:
        token = _job_folder.set(folder)
        try:
            yield
        finally:
            _job_folder.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregated result to truncate its lineage."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a flight-level result as Parquet. Unlike ``checkpoint``, this allows column pruning on reads."""
    return write_table(df, new_temp_path(df.sparkSession, prefix), mode="errorifexists")


def materialize_bucketed(df: DataFrame, prefix: str, key: str) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so that joins and aggregations on that key don't shuffle it."""
    spark = df.sparkSession
    name = f"buckets_{uuid.uuid4().hex}"
    df.write.bucketBy(get_shuffle_partitions(spark), key).saveAsTable(
        name, "parquet", path=new_temp_path(spark, prefix)
    )
    try:
        return spark.table(name)
    finally:
        # The DataFrame retains the bucketing metadata, and dropping an external table does not delete its files.
        spark.sql(f"DROP TABLE {name}")
