"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINEAGE_COLUMNS = ("_source_file", "_loaded_at")

Tables = Mapping[str, DataFrame]


def col(name: str) -> Column:
    """Reference a column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def source_columns(df: DataFrame) -> list[str]:
    """Columns of a raw table in order, without the lineage columns."""
    return [c for c in df.columns if c not in LINEAGE_COLUMNS]


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames with equal column names; Spark runs all branches in one job.

    Frames are combined as a balanced tree, which keeps the analysed plans
    shallow when many small results are stacked.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    while len(frames) > 1:
        frames = [
            frames[i].unionByName(frames[i + 1]) if i + 1 < len(frames) else frames[i]
            for i in range(0, len(frames), 2)
        ]
    return frames[0]


def has_columns(tables: Tables, requirements: Iterable[tuple[str, str]]) -> bool:
    """True when every (table, column) requirement exists in the given tables."""
    return all(t in tables and c in tables[t].columns for t, c in requirements)
