"""Intermediate tables in the folder that the cluster shares for job state."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a new local one only where none is set."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = tempfile.mkdtemp(prefix="corpus-")
        spark.conf.set("spark.checkpoint.dir", base)
    return base.rstrip("/")


_scopes: list[list[Stored]] = []


@contextmanager
def passing_tables() -> Iterator[None]:
    """Delete the tables that are stored inside, but for lasting ones, once the block ends."""
    _scopes.append([])
    try:
        yield
    finally:
        for table in _scopes.pop():
            table.delete()


class Stored:
    """A written table: later reads neither recompute it nor depend on one executor."""

    def __init__(self, df: DataFrame, lasting: bool = False):
        self._spark = df.sparkSession
        if _scopes and not lasting:
            _scopes[-1].append(self)
        self.path = f"{shared_folder(self._spark)}/corpus-{uuid.uuid4().hex}"
        df.write.parquet(self.path)
        self.df = self._spark.read.schema(df.schema).parquet(self.path)

    def delete(self) -> None:
        """Remove the table's own folder, once nothing will read it again."""
        jvm = self._spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def store(df: DataFrame) -> DataFrame:
    return Stored(df).df
