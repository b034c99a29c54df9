"""Full-refresh loading of registered CSV sources into raw Parquet tables.

All registered tables are published together or not at all.  Each load writes
its tables under a fresh ``load_id`` folder, then appends one commit record to
``<raw_root>/_loads``; readers take the newest committed load.  A load that
fails midway leaves no commit, so the previous load stays what readers see, and
a rerun needs no cleanup.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeaudit.operators.common import LINEAGE_COLUMNS, union_all
from lakeaudit.sources.csv import add_lineage, csv_raw_scan
from lakeaudit.sources.dialect import Dialect, detect
from lakeaudit.sources.files import delete_own, exists, is_file

COMMITS = "_loads"
MANIFESTS = "_manifests"
CONCURRENT_LOADS = 4
COMMIT_SCHEMA = (
    "load_id string, loaded_at timestamp, committed_at timestamp, "
    "tables array<struct<table_name: string, rows: bigint>>"
)


def _join(root: str, rel: str) -> str:
    return root.rstrip("/") + "/" + rel


def locate(spark: SparkSession, source_root: str, registry: Mapping[str, str]) -> dict[str, str]:
    """The full path of each table's source, a CSV file or a folder of them.

    Nothing may be missing: a load replaces all tables, so it must not begin without one.
    """
    paths = {table: _join(source_root, rel) for rel, table in registry.items()}
    absent = {table: path for table, path in paths.items() if not exists(spark, path)}
    if absent:
        listed = "; ".join(f"{path} (table {table})" for table, path in absent.items())
        raise FileNotFoundError(f"{len(absent)} of {len(paths)} registered sources do not exist: {listed}")
    return paths


def full_refresh_load(
    spark: SparkSession,
    source_root: str,
    raw_root: str,
    registry: Mapping[str, str],
    loaded_at: dt.datetime,
    load_id: str | None = None,
    record_manifest: bool = False,
    dialects: Mapping[str, Dialect] | None = None,
    detect_dialects: bool = False,
) -> DataFrame:
    """Load every registered CSV unchanged as text with lineage; one row per
    table with its row count, in registry order.

    ``dialects`` gives the dialect of a table's source where it is not comma and double
    quotes; with ``detect_dialects`` those of the others are found from the files.  A
    ``load_id`` that was used before is refused.  With ``record_manifest`` the SHA-256 of
    every loaded file is stored with the load (before its commit record), so later loads
    can be compared file by file; this reads the sources once more.
    """
    paths = locate(spark, source_root, registry)
    load_id = load_id or uuid.uuid4().hex
    if loaded_at.tzinfo is None:
        loaded_at = loaded_at.replace(tzinfo=dt.timezone.utc)
    targets = {table: _join(raw_root, f"{table}/load_id={load_id}") for table in paths}
    manifest = _join(raw_root, f"{MANIFESTS}/load_id={load_id}")
    used = [t for t in (*targets.values(), manifest) if exists(spark, t)]
    if used:
        raise FileExistsError(f"load_id {load_id} was used before: {used[0]} exists")

    def load(rel: str, table: str) -> tuple[str, int]:
        path = paths[table]
        dialect = (dialects or {}).get(table) or (detect(spark, path) if detect_dialects else Dialect())
        raw = csv_raw_scan(spark, path, dialect.delimiter, dialect.header, dialect.quote)
        if is_file(spark, path):
            raw = add_lineage(raw, loaded_at, source_file=rel)
        else:
            raw = add_lineage(raw, loaded_at, source_root=source_root)
        observed = Observation(f"rows_{table}_{load_id}")
        raw.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(targets[table])
        return table, int(observed.get["rows"])

    try:
        with ThreadPoolExecutor(CONCURRENT_LOADS) as pool:
            counts = list(pool.map(lambda entry: load(*entry), registry.items()))
        if record_manifest:
            loaded_files(spark, source_root, registry).write.mode("errorifexists").parquet(manifest)
    except Exception:
        # None of these existed before this call.
        for target in (*targets.values(), manifest):
            delete_own(spark, target)
        raise
    commit = spark.createDataFrame(
        [(load_id, loaded_at, dt.datetime.now(dt.timezone.utc), counts)],
        COMMIT_SCHEMA,
    )
    commit.coalesce(1).write.mode("append").parquet(_join(raw_root, COMMITS))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def refresh_report(
    spark: SparkSession, source_root: str, raw_root: str, registry: Mapping[str, str], loaded_at: dt.datetime
) -> DataFrame:
    """Load sources of undeclared dialects and measure what arrived.

    table_name, delimiter, column_count (without lineage), rows, and characters: the code
    points of all values, which shows a value that was cut, merged or left in quotes.
    """
    dialects = {table: detect(spark, path) for table, path in locate(spark, source_root, registry).items()}
    full_refresh_load(spark, source_root, raw_root, registry, loaded_at, dialects=dialects)
    frames = []
    for table, df in read_raw(spark, raw_root).items():
        columns = [c for c in df.columns if c not in LINEAGE_COLUMNS]
        lengths = sum((F.coalesce(F.length(F.col(f"`{c}`")), F.lit(0)) for c in columns), F.lit(0).cast("bigint"))
        frames.append(
            df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(lengths), F.lit(0)).alias("characters")).select(
                F.lit(table).alias("table_name"),
                F.lit(dialects[table].delimiter).alias("delimiter"),
                F.lit(len(columns)).alias("column_count"),
                "rows",
                "characters",
            )
        )
    return union_all(frames)


def latest_load(spark: SparkSession, raw_root: str):
    """The newest committed load record, or None before the first load."""
    path = _join(raw_root, COMMITS)
    if not exists(spark, path):
        return None
    rows = (
        spark.read.schema(COMMIT_SCHEMA)
        .parquet(path)
        .orderBy(F.col("committed_at").desc(), F.col("load_id").desc())
        .limit(1)
        .collect()
    )
    return rows[0] if rows else None


def read_raw(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    """The raw schema as readers see it: each table of the newest committed load."""
    load = latest_load(spark, raw_root)
    if load is None:
        return {}
    return {
        t.table_name: spark.read.parquet(_join(raw_root, f"{t.table_name}/load_id={load.load_id}"))
        for t in load.tables
    }


def loaded_tables(spark: SparkSession, raw_root: str) -> DataFrame:
    """table_name, rows and loaded_at of each visible raw table."""
    frames = [
        df.groupBy().agg(F.count(F.lit(1)).alias("rows"), F.max("_loaded_at").alias("loaded_at")).select(
            F.lit(t).alias("table_name"), F.col("rows").cast("bigint"), "loaded_at"
        )
        for t, df in read_raw(spark, raw_root).items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def loaded_files(spark: SparkSession, source_root: str, registry: Mapping[str, str]) -> DataFrame:
    """path, sha256 of the CSV files a load of ``registry`` reads: registered
    files, and the CSV files inside registered folders."""
    from lakeaudit.sources.manifest import file_manifest

    entries = [rel.rstrip("/") for rel in registry]
    inside = F.lit(False)
    for rel in entries:
        inside = inside | (F.col("path") == rel) | F.col("path").startswith(rel + "/")
    return file_manifest(spark, source_root).where(inside)


def load_manifest(spark: SparkSession, raw_root: str, load_id: str) -> DataFrame:
    """path, sha256 recorded with a committed load."""
    return spark.read.schema("path string, sha256 string").parquet(
        _join(raw_root, f"{MANIFESTS}/load_id={load_id}")
    )


def committed_loads(spark: SparkSession, raw_root: str) -> DataFrame:
    """load_id, loaded_at, committed_at of every committed load."""
    return spark.read.schema(COMMIT_SCHEMA).parquet(_join(raw_root, COMMITS)).select(
        "load_id", "loaded_at", "committed_at"
    )


def manifest_drift(spark: SparkSession, raw_root: str, older: str, newer: str) -> DataFrame:
    """path, change ('added', 'removed' or 'changed'), previous_sha256, sha256:
    the source files that differ between two committed loads."""
    before = load_manifest(spark, raw_root, older).withColumnRenamed("sha256", "previous_sha256")
    after = load_manifest(spark, raw_root, newer)
    both = before.join(after, "path", "full")
    change = (
        F.when(F.col("previous_sha256").isNull(), "added")
        .when(F.col("sha256").isNull(), "removed")
        .when(F.col("previous_sha256") != F.col("sha256"), "changed")
    )
    return both.select("path", change.alias("change"), "previous_sha256", "sha256").where(
        F.col("change").isNotNull()
    )


def rows_per_source_file(raw: DataFrame) -> DataFrame:
    """source_file, rows: loaded rows per source file, from the lineage column."""
    return raw.groupBy(F.col("_source_file").alias("source_file")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )


