"""The nightly refresh: load, profile, build, test, as one recorded chain.

Stages run in order.  A failed load skips everything after it, since nothing
new was published.  Failed checks and failed data tests are findings, not
errors, so they never stop later stages.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lakeaudit import presets
from lakeaudit.plans.history import AuditStore
from lakeaudit.plans.profile_run import Clock, profile_run, utc_now
from lakeaudit.plans.staging_build import read_outcomes, staging_build
from lakeaudit.sources.files import exists
from lakeaudit.sources.load import full_refresh_load, read_raw

LOADS = "_runs"
STAGES = ("ingest", "profile", "build", "test")


def nightly_refresh(
    spark: SparkSession,
    source_root: str,
    work_root: str,
    loaded_at: dt.datetime,
    registry: Mapping[str, str] | None = None,
    run_id: str | None = None,
    clock: Clock = utc_now,
) -> DataFrame:
    """stage, status ('succeeded', 'failed' or 'skipped'), findings per stage.

    ``work_root`` holds ``raw/`` (published loads), ``audit/`` (profiling history) and
    ``staging/`` (built models, their tests' outcomes and error messages), and ``errors/``:
    the message of each stage that could not run.  A ``run_id`` that was used before is
    refused before anything is written.
    """
    registry = registry or presets.source_registry()
    root = work_root.rstrip("/")
    run_id = run_id or uuid.uuid4().hex
    models, tests = presets.staging_models(), presets.staging_tests()
    if exists(spark, f"{root}/raw/{LOADS}/run_id={run_id}"):
        raise FileExistsError(f"run_id {run_id} was used before")
    spark.createDataFrame([(loaded_at,)], "loaded_at timestamp").write.parquet(f"{root}/raw/{LOADS}/run_id={run_id}")
    results: list[tuple[str, str, int | None]] = []
    errors: list[tuple[str, str]] = []

    def finish() -> DataFrame:
        if errors:
            spark.createDataFrame(errors, "stage string, message string").write.parquet(f"{root}/errors/run_id={run_id}")
        return spark.createDataFrame(results, "stage string, status string, findings bigint")

    try:
        full_refresh_load(spark, source_root, f"{root}/raw", registry, loaded_at)
        results.append(("ingest", "succeeded", 0))
    except Exception as error:
        errors.append(("ingest", str(error)))
        results.append(("ingest", "failed", None))
        results += [(s, "skipped", None) for s in STAGES[1:]]
        return finish()
    raw = read_raw(spark, f"{root}/raw")

    try:
        summary = profile_run(raw, AuditStore(spark, f"{root}/audit"), run_id, clock).first()
        results.append(("profile", "succeeded", int(summary.failed_check_count)))
    except Exception as error:
        errors.append(("profile", str(error)))
        results.append(("profile", "failed", None))

    built = staging_build(raw, models, f"{root}/staging", build_id=run_id, tests=tests)
    broken = built.where("status = 'error'").count()
    results.append(("build", "succeeded" if broken == 0 else "failed", broken))

    not_passing = read_outcomes(spark, f"{root}/staging", run_id).where("status <> 'pass'").count()
    results.append(("test", "succeeded" if not_passing == 0 else "failed", not_passing))
    return finish()
