"""A recorded profiling run: profiles and checks of every raw table, kept in history.

Order of work, so that a failure leaves an honest record:

1. refuse an empty raw schema (no run is recorded);
2. append a ``running`` ledger event, refusing a reused run id;
3. reject non-text raw columns, then write table, column, value and type
   profiles and check results under the run id;
4. append ``completed``, or ``failed`` with the error message and re-raise.

Failed checks are findings, not errors: they do not fail the run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeaudit import presets
from lakeaudit.operators import checks, profiling
from lakeaudit.operators.common import LINEAGE_COLUMNS
from lakeaudit.plans.history import AuditStore

Clock = Callable[[], dt.datetime]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def non_text_columns(raw: Mapping[str, DataFrame]) -> list[str]:
    return [
        f"{t}.{f.name} ({f.dataType.simpleString()})"
        for t, df in raw.items()
        for f in df.schema.fields
        if f.name not in LINEAGE_COLUMNS and not isinstance(f.dataType, StringType)
    ]


def profile_run(
    raw: Mapping[str, DataFrame],
    store: AuditStore,
    run_id: str,
    clock: Clock = utc_now,
    rules: list | None = None,
    candidates: list[tuple[str, str, str]] | None = None,
    keep_values: bool = False,
) -> DataFrame:
    """Profile and check ``raw`` as run ``run_id``; one summary row:
    run_id, status, table_count, failed_check_count.

    ``keep_values`` also stores how each column's values spread, so that a later run can
    be compared with this one (see ``reports.value_drift``)."""
    if not raw:
        raise ValueError("no raw tables found; load the sources before profiling")
    rules = presets.raw_rules() if rules is None else rules
    candidates = presets.type_candidates() if candidates is None else candidates
    store.begin(run_id, clock())
    try:
        bad = non_text_columns(raw)
        if bad:
            raise TypeError("raw columns must be text: " + ", ".join(bad))
        # One scan per table yields the table, column and type profiles and the
        # row-level rules; the small result is kept for the three writes.
        row_rules = checks.row_level_parts(raw, rules)
        passed = _durable(profiling.table_pass(raw, candidates, row_rules))
        try:
            kind = F.col("kind")
            # One small row per column: the distinct estimates choose which
            # columns the frequency profile counts exactly.
            estimates = {
                (r.table_name, r.column_name): r.approximate_distinct_count
                for r in passed.where(kind == "column")
                .select("table_name", "column_name", "approximate_distinct_count")
                .collect()
            }
            rule_rows = passed.where(kind == "rule").select(*checks.COUNT_COLUMNS)
            writes = {
                "table_profiles": passed.where(kind == "table"),
                "column_profiles": passed.where(kind == "column"),
                "type_profiles": passed.where(kind == "type"),
                "value_profiles": profiling.value_frequencies(raw, estimates=estimates),
                "check_results": checks.check_suite(raw, rules, rule_rows),
            }
            if keep_values:
                writes["value_points"] = profiling.value_points(raw, candidates)
            # The stores are independent: submit them as concurrent Spark jobs.
            with ThreadPoolExecutor(len(writes)) as pool:
                futures = [pool.submit(store.append, name, run_id, df) for name, df in writes.items()]
                for f in futures:
                    f.result()
        finally:
            passed.unpersist()
    except Exception as error:
        store.finish(run_id, clock(), "failed", f"{type(error).__name__}: {error}")
        raise
    store.finish(run_id, clock(), "completed")
    return run_result(store, run_id)


def _durable(df: DataFrame) -> DataFrame:
    """Keep the small pass result for its several readers.

    With a checkpoint folder set, the rows are written there, so a lost
    executor does not send the run back to scanning every table; otherwise
    they are cached and recomputed if lost.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.cache()


def run_result(store: AuditStore, run_id: str) -> DataFrame:
    """run_id, status, table_count, failed_check_count of one run."""
    tables = store.read("table_profiles", run_id).agg(F.count(F.lit(1))).scalar()
    failed = (
        store.read("check_results", run_id).where(F.col("status") == "failed").agg(F.count(F.lit(1))).scalar()
    )
    return store.runs().where(F.col("run_id") == run_id).select(
        "run_id",
        "status",
        tables.cast("bigint").alias("table_count"),
        failed.cast("bigint").alias("failed_check_count"),
    )
