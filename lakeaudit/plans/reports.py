"""Reports over the audit history, each for one run.

They read the stores through :class:`~lakeaudit.plans.history.AuditStore`, so
only completed runs contribute rows; every report is a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeaudit.operators import profiling
from lakeaudit.operators.checks import STATUSES
from lakeaudit.plans.history import AuditStore


def run_summary(store: AuditStore, run_id: str) -> DataFrame:
    """started_at, completed_at, status, table_count and checks per status."""
    tables = store.read("table_profiles", run_id).agg(F.count(F.lit(1))).scalar()
    results = store.read("check_results", run_id)
    counts = [
        results.agg(F.count_if(F.col("status") == s)).scalar().cast("bigint").alias(s)
        for s in STATUSES
    ]
    return store.runs().where(F.col("run_id") == run_id).select(
        "run_id",
        "started_at",
        "completed_at",
        "status",
        tables.cast("bigint").alias("table_count"),
        *counts,
    )


def previous_run_id(store: AuditStore, run_id: str):
    """Scalar: the completed run other than ``run_id`` with the latest
    completion before this run's, ties to the greatest run id."""
    runs = store.runs()
    this_completed = runs.where(F.col("run_id") == run_id).agg(F.max("completed_at")).scalar()
    return (
        runs.where(
            (F.col("status") == "completed")
            & (F.col("run_id") != run_id)
            & (F.col("completed_at") < this_completed)
        )
        .orderBy(F.col("completed_at").desc(), F.col("run_id").desc())
        .limit(1)
        .select("run_id")
        .scalar()
    )


def row_count_drift(store: AuditStore, run_id: str) -> DataFrame:
    """Per table of the run: rows, columns, the previous run's rows and the change.

    A table new in this run gets NULLs; a table only in the previous run is
    not shown.
    """
    current = store.read("table_profiles", run_id)
    previous = (
        store.read_all("table_profiles")
        .where(F.col("run_id") == previous_run_id(store, run_id))
        .select("table_name", F.col("row_count").alias("previous_row_count"))
    )
    return current.join(previous, "table_name", "left").select(
        "table_name",
        "row_count",
        "column_count",
        "previous_row_count",
        (F.col("row_count") - F.col("previous_row_count")).alias("row_count_change"),
    )


def value_drift(store: AuditStore, run_id: str) -> DataFrame:
    """Per column that this run and the previous completed one profiled: ``drift``, the
    greatest difference between both shares of values at or before any value, and
    ``missing_change``, the change of the share of rows that are NULL or blank.

    Both runs must have kept their values.  ``drift`` is off by less than 1/128; it is NULL
    where a run has no value.  Only the history is read, not the tables.
    """
    column = ["table_name", "column_name"]
    previous = previous_run_id(store, run_id)

    def of(name: str, current: bool) -> DataFrame:
        rows = store.read(name, run_id) if current else store.read_all(name).where(F.col("run_id") == previous)
        return rows.withColumn("current", F.lit(current))

    value = F.struct("number", "label").alias("value")
    points = of("value_points", True).unionByName(of("value_points", False)).groupBy(*column, value)
    points = points.agg(*[F.max(F.when(F.col("current") == now, F.col("share"))).alias(name) for name, now in (("new", True), ("old", False))])
    # Shares only grow, so the largest so far is the one at or before a value.
    so_far = Window.partitionBy(*column).orderBy("value")
    new, old = (F.coalesce(F.max(name).over(so_far), F.lit(0.0)) for name in ("new", "old"))
    drift = points.select(*column, "new", "old", F.abs(new - old).alias("apart")).groupBy(*column).agg(
        F.when((F.count("new") > 0) & (F.count("old") > 0), F.max("apart")).alias("drift")
    )

    def missing(current: bool, name: str) -> DataFrame:
        share = F.try_divide((F.col("null_count") + F.col("empty_count")).cast("double"), F.col("row_count"))
        return of("column_profiles", current).select(*column, share.alias(name))

    both = missing(True, "now").join(missing(False, "before"), column).join(drift, column, "left")
    return both.select(*column, "drift", (F.col("now") - F.col("before")).alias("missing_change"))


def check_drift(store: AuditStore, run_id: str) -> DataFrame:
    """Per check of the run: affected rows and rate now and in the previous
    completed run, and the signed change.  A check that did not run in either
    run (skipped, or absent before) has NULL previous values and change."""
    current = store.read("check_results", run_id)
    previous = (
        store.read_all("check_results")
        .where(F.col("run_id") == previous_run_id(store, run_id))
        .select(
            "check_name",
            F.col("affected_rows").alias("previous_affected_rows"),
            F.col("affected_rate").alias("previous_affected_rate"),
        )
    )
    return current.join(previous, "check_name", "left").select(
        "check_name",
        "status",
        "affected_rows",
        "previous_affected_rows",
        (F.col("affected_rows") - F.col("previous_affected_rows")).alias("affected_rows_change"),
        "affected_rate",
        "previous_affected_rate",
    )


def check_findings(store: AuditStore, run_id: str) -> DataFrame:
    """Failed and observed checks of the run, by category then name."""
    return (
        store.read("check_results", run_id)
        .where(F.col("status").isin("failed", "observed"))
        .select("check_name", "category", "status", "affected_rows", "affected_rate", "description")
        .orderBy("category", "check_name")
    )


def type_risk_ranking(store: AuditStore, run_id: str) -> DataFrame:
    """Type profiles of the run ranked by invalid count."""
    return profiling.type_risk_ranking(store.read("type_profiles", run_id).drop("run_id"))


def top_missingness(store: AuditStore, run_id: str, limit: int = 30) -> DataFrame:
    """The columns of the run with the highest share of NULL or blank values."""
    return profiling.top_missingness(store.read("column_profiles", run_id), limit)


__all__ = [
    "check_drift",
    "check_findings",
    "previous_run_id",
    "row_count_drift",
    "run_summary",
    "top_missingness",
    "type_risk_ranking",
    "value_drift",
]
