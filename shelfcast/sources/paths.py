"""Path utilities for Hadoop-compatible file systems: local, HDFS and object stores."""

import os
import re
import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

Location = str | os.PathLike

_MAX_SAMPLED_FILES = 32


def join(folder: Location, *parts: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([os.fspath(folder).rstrip("/"), *parts])


def escape_glob(location: Location) -> str:
    """Escape glob metacharacters in a path, since Spark treats every input path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", os.fspath(location))


def _resolve_hadoop_path(spark: SparkSession, location: Location):
    path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def as_uri(spark: SparkSession, location: Location) -> str:
    """Return the fully qualified URI, including the scheme, that Spark resolves a path to."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def _glob_status(spark: SparkSession, pattern: Location):
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(path) or ()


def exists(spark: SparkSession, pattern: Location) -> bool:
    """Return whether any file or folder matches the path or glob."""
    return len(_glob_status(spark, pattern)) > 0


def require_exists(spark: SparkSession, pattern: Location) -> str:
    """Return the input path or glob as a string, raising ``FileNotFoundError`` if nothing matches it."""
    if not exists(spark, pattern):
        raise FileNotFoundError(f"No such input: {os.fspath(pattern)}")
    return os.fspath(pattern)


def is_file(spark: SparkSession, location: Location) -> bool:
    """Return whether the path exists and is a file."""
    return any(status.isFile() for status in _glob_status(spark, escape_glob(location)))


def count_names(spark: SparkSession, folder: Location, pattern: str = "*") -> int:
    """Count the folder entries that match a glob, without fetching their names from the JVM."""
    return len(_glob_status(spark, join(escape_glob(folder), pattern)))


def list_names(spark: SparkSession, folder: Location, pattern: str = "*") -> list[str]:
    """Return the sorted names of folder entries that match a glob, or an empty list if the folder doesn't exist."""
    return sorted(
        status.getPath().getName()
        for status in _glob_status(spark, join(escape_glob(folder), pattern))
    )


def listed_files(df: DataFrame) -> DataFrame:
    """Return the URIs of a DataFrame's input files in a ``value`` column. The listing stays in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    return DataFrame(
        spark._jsparkSession.createDataset(
            uris, jvm.org.apache.spark.sql.Encoders.STRING()
        ).toDF(),
        spark,
    )


def estimated_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files from an evenly spaced sample; 0 if there are none."""
    uris = df._jdf.inputFiles()
    sample_count = min(len(uris), _MAX_SAMPLED_FILES)
    sample_paths = [
        escape_glob(unquote(uris[i * len(uris) // sample_count]))
        for i in range(sample_count)
    ]
    sample_bytes = sum(
        status.getLen()
        for path in sample_paths
        for status in _glob_status(df.sparkSession, path)
    )
    return sample_bytes * len(uris) // max(sample_count, 1)


def rename(spark: SparkSession, source: Location, target: Location) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if the target exists or the rename fails."""
    file_system, path = _resolve_hadoop_path(spark, target)
    if file_system.exists(path) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], path
    ):
        raise FileExistsError(
            f"{os.fspath(source)} could not be renamed to {os.fspath(target)}"
        )


def create_marker(spark: SparkSession, location: Location, text: str = "") -> None:
    """Atomically create a marker file, failing if it already exists."""
    temp_path = join(
        os.fspath(location).rpartition("/")[0], f".draft-{uuid.uuid4().hex}"
    )
    file_system, path = _resolve_hadoop_path(spark, temp_path)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, location)


def read_marker(spark: SparkSession, location: Location) -> str | None:
    """Return the contents of a marker file, or ``None`` if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()
