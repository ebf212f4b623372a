"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FILE_SCHEMA = "path string, modified bigint, length bigint"


class FileVersion(NamedTuple):
    """Metadata identifying one version of a file. ``modified`` is in epoch milliseconds."""

    path: str
    modified: int
    length: int


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def list_files(spark: SparkSession, location: str) -> Iterator[FileVersion]:
    """Recursively list the files at a location, including empty files but skipping those Spark treats as hidden."""
    file_system, root = hadoop_path(spark, location)
    pending = [root]
    while pending:
        for status in file_system.listStatus(pending.pop()):
            path = status.getPath()
            if path.getName().startswith(("_", ".")):
                continue
            if status.isDirectory():
                pending.append(path)
            else:
                yield FileVersion(
                    path.toString(), status.getModificationTime(), status.getLen()
                )


def files_to_dataframe(spark: SparkSession, files: Iterable[FileVersion]) -> DataFrame:
    """Convert file metadata to a DataFrame with ``FILE_SCHEMA``."""
    schema = StructType.fromDDL(FILE_SCHEMA)
    rows = [dict(zip(FileVersion._fields, file)) for file in files]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def escape_glob_path(location: str) -> str:
    """Escape glob characters so that Spark's readers treat the location as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def get_total_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files at or below a location."""
    file_system, path = hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def read_lines(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield the lines of a UTF-8 file, decompressing if needed. Intended for reading only the first few lines."""
    file_system, path = hadoop_path(spark, location)
    jvm = spark._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    ).getCodec(path)
    with closing(file_system.open(path)) as stream:
        decompressed = codec.createInputStream(stream) if codec else stream
        reader = jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(decompressed, "UTF-8")
        )
        while (line := reader.readLine()) is not None:
            yield f"{line}\n"


def create_folder(spark: SparkSession, location: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = hadoop_path(spark, location)
    file_system.mkdirs(path)


def publish_folder(
    spark: SparkSession, parent: str, prefix: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a hidden staging folder, then rename the folder to make it visible to readers."""
    name = f"{prefix}-{uuid.uuid4().hex[:8]}"
    write(f"{parent}/_{name}")
    (file_system, staging_path), (_, final_path) = (
        hadoop_path(spark, f"{parent}/{child}") for child in (f"_{name}", name)
    )
    if not file_system.rename(staging_path, final_path):
        raise OSError(f"Could not publish {parent}/{name}")


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, which appears atomically even on object stores."""
    file_system, path = hadoop_path(spark, location)
    file_system.create(path, False).close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> str:
    """Create a small file and return its fully qualified location."""
    file_system, path = hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)
    return file_system.makeQualified(path).toString()
