"""Append-only audit history of profiling runs.

Layout below one root folder:

* ``profile_runs/``: the run ledger, one appended event per state change
  (``running``, then ``completed`` or ``failed``).  The current state of a run is
  its latest event, so the ledger is never rewritten.
* ``<store>/run_id=<id>/`` for each result store: the rows of that run, written
  once.  A run that fails halfway may leave some of them behind; readers only
  see runs whose ledger says ``completed``, so such rows stay invisible.

Every write is a new set of files, committed by Spark's job commit, so a lost
executor retries tasks without duplicating rows.  Nothing is updated in place.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LEDGER = "profile_runs"
LEDGER_SCHEMA = (
    "run_id string, event_seq int, started_at timestamp, completed_at timestamp, "
    "status string, source_schema string, error_message string"
)
STORE_SCHEMAS = {
    "table_profiles": "table_name string, row_count bigint, column_count int",
    "column_profiles": (
        "table_name string, column_name string, data_type string, row_count bigint, "
        "null_count bigint, empty_count bigint, approximate_distinct_count bigint, "
        "minimum_value string, maximum_value string, minimum_length bigint, maximum_length bigint"
    ),
    "value_profiles": (
        "table_name string, column_name string, value string, value_count bigint, value_rate double"
    ),
    "type_profiles": (
        "table_name string, column_name string, target_type string, populated_count bigint, "
        "valid_count bigint, invalid_count bigint, minimum_value string, maximum_value string"
    ),
    "check_results": (
        "check_name string, category string, status string, affected_rows bigint, "
        "total_rows bigint, affected_rate double, description string"
    ),
}
STORES = tuple(STORE_SCHEMAS)
# Kept only by runs that are asked to, for comparing values between runs.
STORE_SCHEMAS["value_points"] = "table_name string, column_name string, number double, label string, share double"


class RunIdReused(ValueError):
    """A run id that already has a ledger entry was offered again."""


# Run ids name partition folders, so they are limited to path-safe characters.
RUN_ID = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


def _utc(t: dt.datetime) -> dt.datetime:
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t


class AuditStore:
    """The audit history under ``root`` (any Hadoop-compatible folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    # Ledger -----------------------------------------------------------------

    def ledger_events(self) -> DataFrame:
        path = self._path(LEDGER)
        if not self._exists(path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(path)

    def runs(self) -> DataFrame:
        """One current row per run: the latest event of each run id."""
        latest = Window.partitionBy("run_id").orderBy(F.col("event_seq").desc())
        return (
            self.ledger_events()
            .withColumn("_rank", F.row_number().over(latest))
            .where(F.col("_rank") == 1)
            .select(
                "run_id", "started_at", "completed_at", "status", "source_schema", "error_message"
            )
        )

    def _append_event(self, row: tuple) -> None:
        self.spark.createDataFrame([row], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(
            self._path(LEDGER)
        )

    def _current(self, run_id: str):
        rows = self.runs().where(F.col("run_id") == run_id).collect()
        return rows[0] if rows else None

    def begin(self, run_id: str, started_at: dt.datetime, source_schema: str = "raw") -> None:
        """Record a run as ``running``; refuse a run id seen before."""
        if not RUN_ID.fullmatch(run_id):
            raise ValueError(f"run id {run_id!r} must be letters, digits, '.', '_', ':' or '-'")
        if self._current(run_id) is not None:
            raise RunIdReused(f"run id {run_id!r} is already in the ledger")
        self._append_event((run_id, 0, _utc(started_at), None, "running", source_schema, None))

    def finish(
        self, run_id: str, completed_at: dt.datetime, status: str, error_message: str | None = None
    ) -> None:
        """Move a running run to ``completed`` or ``failed``, once."""
        if status not in ("completed", "failed"):
            raise ValueError(f"a run ends completed or failed, not {status!r}")
        current = self._current(run_id)
        if current is None or current.status != "running":
            raise ValueError(f"run {run_id!r} is not running")
        self._append_event(
            (
                run_id,
                1,
                current.started_at,
                _utc(completed_at),
                status,
                current.source_schema,
                error_message,
            )
        )

    # Result stores ----------------------------------------------------------

    def append(self, store: str, run_id: str, rows: DataFrame) -> None:
        """Write one run's rows of a result store under ``run_id=<id>``."""
        columns = [f.split(" ")[0] for f in _fields(STORE_SCHEMAS[store])]
        rows.select(*columns).write.mode("append").parquet(self._path(store, f"run_id={run_id}"))

    def read_all(self, store: str) -> DataFrame:
        """Every written row with its run id, completed or not."""
        path = self._path(store)
        schema = STORE_SCHEMAS[store] + ", run_id string"
        if not self._exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def completed_runs(self) -> DataFrame:
        return self.runs().where(F.col("status") == "completed").select("run_id")

    def read(self, store: str, run_id: str | None = None) -> DataFrame:
        """Rows of completed runs only; ``run_id`` prunes to one partition."""
        rows = self.read_all(store)
        done = self.completed_runs()
        if run_id is not None:
            rows = rows.where(F.col("run_id") == run_id)
            done = done.where(F.col("run_id") == run_id)
        # The ledger holds one row per run: a small, bounded broadcast side.
        return rows.join(F.broadcast(done), "run_id", "left_semi")


def _fields(schema: str) -> list[str]:
    return [f.strip() for f in schema.split(",")]


def visible_row_counts(store: AuditStore, run_ids: list[str] | None = None) -> DataFrame:
    """run_id, audit_table, rows: rows a reader sees per run and store, zeros kept."""
    runs = store.runs().select("run_id")
    if run_ids is not None:
        runs = runs.where(F.col("run_id").isin(run_ids))
    frames = []
    for name in STORES:
        counts = store.read(name).groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            runs.join(counts, "run_id", "left").select(
                "run_id",
                F.lit(name).alias("audit_table"),
                F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def default_root(spark: SparkSession, name: str) -> str:
    """A folder named ``name`` below the session's checkpoint folder, the shared
    location the cluster names for job state."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
    return os.path.join(base, name) if "://" not in base else base.rstrip("/") + "/" + name
