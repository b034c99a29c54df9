"""Detecting the dialect of CSV files that do not declare it.

The evidence is counted over all lines of a file, in parallel, so it does not matter
where a quote or delimiter first occurs.  Only the first line and one row of counts per
file reach the driver.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.sources.csv import csv_raw_scan

DELIMITERS = (",", ";", "\t", "|")
QUOTES = ('"', "'")
NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_ .-]*")


@dataclass(frozen=True)
class Dialect:
    delimiter: str = ","
    quote: str = '"'
    header: bool = True


def detect(spark: SparkSession, path: str) -> Dialect:
    """The dialect of one file, or of a folder of files written alike.

    The quote is the character that most often stands around whole fields: after a
    delimiter or line start, and before a delimiter or line end.  The delimiter is the one
    most frequent in the first line outside such fields; ties go to the one that meets
    more quotes.  The first line is a header if its fields are distinct names and no
    other line of a file repeats it.  An empty file has the default dialect.
    """
    lines = spark.read.text(path)
    first = lines.first()
    if first is None:
        return Dialect()
    first = first.value
    around = {
        (d, q): (f"(?:^|{re.escape(d)}){q}(?!{q}(?!{q}))", f"(?<!{q}){q}(?:{re.escape(d)}|$)") for d in DELIMITERS for q in QUOTES
    }
    sums = [
        F.sum(F.regexp_count("value", F.lit(pattern))).alias(f"n{i}")
        for i, pattern in enumerate(p for pair in around.values() for p in pair)
    ]
    found = lines.groupBy(F.col("_metadata.file_path")).agg(F.count_if(F.col("value") == first).alias("repeats"), *sums)
    counts = found.agg(F.max("repeats"), *[F.sum(f"n{i}") for i in range(len(sums))]).first()
    quoted = {pair: min(counts[1 + 2 * i], counts[2 + 2 * i]) for i, pair in enumerate(around)}

    def separators(d: str, q: str) -> int:
        return re.sub(f"{q}[^{q}]*{q}", "", first).count(d)

    quote = max(QUOTES, key=lambda q: max(quoted[d, q] for d in DELIMITERS if separators(d, q) or d == ","))
    delimiter = max(DELIMITERS, key=lambda d: (separators(d, quote), quoted[d, quote]))
    fields = [f.strip(quote) for f in first.split(delimiter)]
    header = all(NAME.fullmatch(f) for f in fields) and len(set(fields)) == len(fields) and counts[0] == 1
    return Dialect(delimiter, quote, header)


def detect_and_load(spark: SparkSession, source_root: str, registry: dict[str, str]) -> DataFrame:
    """table_name, delimiter, quote, header, column_count and rows of each registered
    file, read whole with its detected dialect."""
    out = None
    for rel, table in registry.items():
        path = source_root.rstrip("/") + "/" + rel
        found = detect(spark, path)
        df = csv_raw_scan(spark, path, found.delimiter, found.header, found.quote)
        # Every column is parsed, so that a wrong dialect fails instead of miscounting.
        parsed = df.select(F.hash(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
        counted = parsed.agg(F.count("row").alias("rows")).select(
            F.lit(table).alias("table_name"),
            F.lit(found.delimiter).alias("delimiter"),
            F.lit(found.quote).alias("quote"),
            F.lit(found.header).alias("header"),
            F.lit(len(df.columns)).alias("column_count"),
            "rows",
        )
        out = counted if out is None else out.unionByName(counted)
    return out
