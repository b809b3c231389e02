"""Looking at stored files through Spark, on whatever store a path names."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    files, found = _open(spark, path)
    return files.exists(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, found = _open(spark, path)
    return files.exists(found) and files.getFileStatus(found).isDirectory()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, sorted; none if it is missing."""
    files, found = _open(spark, folder)
    return sorted(status.getPath().getName() for status in files.listStatus(found)) if files.exists(found) else []


def latest_whole(spark: SparkSession, folder: str, prefix: str) -> str | None:
    """The last by name of the tables in ``folder`` whose names begin with ``prefix`` and whose
    write has been committed."""
    for name in reversed(names(spark, folder)):
        if name.startswith(prefix) and exists(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder}/{name}"
    return None


def delete(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job has written itself."""
    files, found = _open(spark, folder)
    files.delete(found, True)
