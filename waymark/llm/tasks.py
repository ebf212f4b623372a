"""Helpers for running Python on executors: shipping this package and processing texts in size-bounded sub-batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from waymark.sources.files import write_bytes
from waymark.sources.scratch import new_app_scratch_folder

SUB_BATCH_BYTES = 2 * 2**20

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}.zip"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_UPLOAD_LOCK = threading.Lock()


def prepare_executors(spark: SparkSession) -> None:
    """Make this package importable on all current and future executors, and limit the Arrow batch size.

    Spark's default batch of 10,000 rows assumes short rows. A byte limit already set on the session is respected.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(4 * SUB_BATCH_BYTES))
    with _UPLOAD_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
                for module in _PACKAGE_DIR.rglob("*.py"):
                    archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
            archive_path = f"{new_app_scratch_folder(spark)}/{_ARCHIVE_NAME}"
            spark.sparkContext.addPyFile(
                write_bytes(spark, archive_path, buffer.getvalue())
            )


def iter_sub_batches(values: pa.Array) -> Iterator[slice]:
    """Split a string or binary array into slices of about ``SUB_BATCH_BYTES``. Individual values are never split."""
    sizes = pc.binary_length(values).to_numpy()
    sub_batch_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SUB_BATCH_BYTES
    starts = np.flatnonzero(np.diff(sub_batch_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def map_sub_batches(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, in sub-batches sized by the bytes in the first column."""
    prepare_executors(spark)

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(array[rows] for array in arrays))
                for rows in iter_sub_batches(arrays[0])
            ]
        )

    return arrow_udf(apply, return_type)(*columns)


def map_texts(
    spark: SparkSession, func: Callable, return_type: str, *columns: Column
) -> Column:
    """Like ``map_sub_batches``, but call ``func`` once per row with Python values."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return map_sub_batches(spark, apply, return_type, *columns)


def batch_by_size(
    items: Iterable, get_size: Callable[..., int], limit: int
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each batch once its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += get_size(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
