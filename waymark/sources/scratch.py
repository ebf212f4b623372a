"""Intermediate tables stored in the cluster's shared checkpoint folder, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from waymark.sources.files import hadoop_path

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def new_scratch_folder(spark: SparkSession) -> str:
    """Create a unique scratch folder that is deleted when the application or enclosing ``scratch_scope`` exits."""
    location = new_app_scratch_folder(spark)
    if (folders := _scoped_folders.get()) is not None:
        folders.append(location)
    return location


def new_app_scratch_folder(spark: SparkSession) -> str:
    """Create a folder like ``new_scratch_folder``, but keep it until the application exits."""
    location = f"{_get_checkpoint_dir(spark).rstrip('/')}/waymark-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch folder as Parquet and read it back, so that it is computed only once.

    This truncates lineage and gives downstream steps column pruning and accurate size statistics for join planning.
    """
    spark = df.sparkSession
    location = new_scratch_folder(spark)
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(location, mode="append")
    return spark.read.schema(df.schema).parquet(location)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. Results must be persisted elsewhere first."""
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for location in folders:
            file_system, path = hadoop_path(spark, location)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="waymark-"))
    return sc.getCheckpointDir()
