"""Run plain functions of whole texts inside Spark tasks, a few rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_AT_A_TIME = 256


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[list[str]], dict[str, Any]]],
    columns: str,
    carry: tuple[str, ...] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Add columns computed from each row's whole text; null texts count as empty.

    ``make`` is called once per task and gives the function from a list of texts to
    the new columns.  Only the carried columns and the text leave the input, so other
    columns cost nothing and may have any name.
    """
    kept = docs.select(*carry, text)
    new = StructType.fromDDL(columns)
    out = StructType([kept.schema[c] for c in carry] + new.fields)
    new_arrow = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(start, ROWS_AT_A_TIME)
                made = function([t or "" for t in part.column(len(carry)).to_pylist()])
                arrays = [pa.array(made[f.name], f.type) for f in new_arrow]
                yield pa.RecordBatch.from_arrays(part.columns[: len(carry)] + arrays, names=out.names)

    return kept.mapInArrow(run, out)
