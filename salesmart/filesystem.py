"""Directory and marker-file operations on any Hadoop file system available to the session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# On local or mounted paths, Hadoop writes a .crc sidecar for every file and may spawn a process to
# set its permissions. Parquet pages have their own checksums, so writers disable the sidecars.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute, percent-encoded URI."""
    fs, path = resolve_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def make_directory(spark: SparkSession, location: str) -> None:
    fs, path = resolve_path(spark, location)
    if not fs.mkdirs(path):
        raise OSError(f"cannot create {location}")


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it is missing."""
    fs, path = resolve_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, path = resolve_path(spark, source)
    if not fs.rename(path, resolve_path(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def write_marker(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small marker file atomically by renaming a temporary file."""
    temp_location = f"{location}.{uuid.uuid4().hex}"
    fs, path = resolve_path(spark, temp_location)
    stream = fs.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_location, location)


def read_marker(spark: SparkSession, location: str) -> str:
    fs, path = resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
