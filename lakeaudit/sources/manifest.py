"""Checksums of the source files: which exact bytes a load read.

Executors list the folders below the root (empty files included) and then hash the files,
each streamed in chunks.  The driver sees only what lies directly in the root, and file size
is not limited.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.sources.files import list_entries, qualify

CHUNK = 8 << 20


def _functions(root_uri: str, chunk_size: int):
    """Self-contained batch functions, so executors need only the standard library, pandas
    and pyarrow, not this package."""

    def open_folder(uri: str):
        from urllib.parse import quote

        import pyarrow.fs as pafs

        scheme, _, rest = uri.partition(":")
        path = "//" + rest.lstrip("/") if scheme != "file" else "///" + rest.lstrip("/")
        return pafs.FileSystem.from_uri({"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + ":" + quote(path))

    def list_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd
        import pyarrow.fs as pafs

        fs, root = open_folder(root_uri)
        for batch in batches:
            for name, is_folder in zip(batch["name"], batch["is_folder"]):
                found = [name]
                if is_folder:
                    below = fs.get_file_info(pafs.FileSelector(f"{root}/{name}", recursive=True))
                    found = [f.path[len(root) + 1 :] for f in below if f.type == pafs.FileType.File]
                yield pd.DataFrame({"path": pd.Series(found, dtype=object)})

    def hash_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib

        fs, root = open_folder(root_uri)
        for batch in batches:
            sums = []
            for path in batch["path"]:
                digest = hashlib.sha256()
                with fs.open_input_stream(f"{root}/{path}") as stream:
                    while chunk := stream.read(chunk_size):
                        digest.update(chunk)
                sums.append(digest.hexdigest())
            yield batch.assign(sha256=sums)

    return list_files, hash_files


def file_manifest(spark: SparkSession, root: str, suffix: str = ".csv") -> DataFrame:
    """path (relative, forward slashes), sha256 of every file below ``root`` whose
    name ends in ``suffix`` (case-sensitive), in byte order of path."""
    list_files, hash_files = _functions(qualify(spark, root).rstrip("/"), CHUNK)
    entries = list_entries(spark, root)
    tasks = max(1, min(len(entries), spark.sparkContext.defaultParallelism))
    top = spark.createDataFrame(entries, "name string, is_folder boolean").repartition(tasks, "name")
    files = top.mapInPandas(list_files, "path string").where(F.endswith("path", F.lit(suffix)))
    return files.repartition("path").mapInPandas(hash_files, "path string, sha256 string").orderBy("path")
