"""Open a folder of Parquet tables as a raw schema (a name to DataFrame mapping)."""

from __future__ import annotations

import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Lazily open ``<folder>/<name>.parquet`` for each name; nothing is scanned yet,
    so later projections and filters reach the Parquet reader.  Footers are
    read concurrently, since each open waits on the file system."""
    names = list(dict.fromkeys(names))
    with ThreadPoolExecutor(max(1, min(8, len(names)))) as pool:
        frames = pool.map(lambda n: spark.read.parquet(table_path(folder, n)), names)
        return dict(zip(names, frames))
