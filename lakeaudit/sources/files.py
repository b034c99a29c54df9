"""File-system helpers through Hadoop's FileSystem API, so any cluster store works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as Spark reports file paths."""
    fs, jpath = _fs(spark, path)
    return fs.makeQualified(jpath).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def first_line_end(spark: SparkSession, path: str) -> str | None:
    """The line break that comes first in a file; only the text before it is read."""
    fs, jpath = _fs(spark, path)
    text = spark.sparkContext._jvm.java.util.Scanner(fs.open(jpath), "UTF-8")
    try:
        return text.findWithinHorizon("\r\n?|\n", 0)
    finally:
        text.close()


def list_files(spark: SparkSession, root: str) -> list[tuple[str, int]]:
    """(qualified path, length) of every regular file below ``root``.

    File metadata only, like Spark's own file index; contents are never read here.
    """
    fs, jpath = _fs(spark, root)
    out = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        status = it.next()
        if status.isFile():
            out.append((status.getPath().toString(), int(status.getLen())))
    return out


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in a folder; none if it does not exist."""
    return [name for name, is_folder in list_entries(spark, path) if is_folder] if exists(spark, path) else []


def list_entries(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, whether it is a folder) of everything directly in a folder."""
    fs, jpath = _fs(spark, path)
    return [(s.getPath().getName(), s.isDirectory()) for s in fs.listStatus(jpath)]


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
