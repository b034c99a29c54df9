"""Building the typed staging tables.

Each model is written as its own Parquet table, then the data tests run.  A model whose
strict casts fail on some value reports ``error`` and writes nothing visible; the other
models are unaffected.  Independent models are submitted as concurrent Spark jobs, so
small models do not wait behind large ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeaudit.operators.assertions import DataTest, test_outcomes
from lakeaudit.operators.staging import Model, bad_flag, quarantine_split, stage, stage_lenient
from lakeaudit.sources.files import delete_own, exists

CONCURRENT_JOBS = 8
OUTCOMES = "_tests"
MESSAGES = "_messages"
OUTCOME_SCHEMA = "model string, test_type string, column_names string, failures bigint, status string"


def _count(df: DataFrame, label: str) -> tuple[DataFrame, Observation]:
    obs = Observation(f"{label}_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _build_one(raw: DataFrame, model: Model, target: str) -> tuple[str, str, int | None, str | None]:
    """Write one model; a missing column or a failed cast makes it ``error``."""
    try:
        staged, obs = _count(stage(raw, model), model.name)
        staged.write.mode("errorifexists").parquet(target)
    except Exception as error:
        delete_own(raw.sparkSession, target)
        return model.name, "error", None, str(error)
    return model.name, "success", int(obs.get["rows"]), None


def _path(output_root: str, part: str, build_id: str) -> str:
    return f"{output_root.rstrip('/')}/{part}/build_id={build_id}"


def staging_build(
    raw: Mapping[str, DataFrame],
    models: list[Model],
    output_root: str,
    build_id: str | None = None,
    tests: Sequence[DataTest] = (),
) -> DataFrame:
    """model, status ('success' or 'error'), rows for each model.

    Built models are written to ``<output_root>/<model>/build_id=<id>``.  The tests then
    run over the built tables; a model that did not build is tested as its raw table
    converts, so its tests report ``error`` where a value fails a cast.  Outcomes and the
    models' error messages are kept with the build (``read_outcomes``, ``read_messages``).
    A ``build_id`` that was used before is refused, and its tables stay.
    """
    spark = next(iter(raw.values())).sparkSession
    build_id = build_id or uuid.uuid4().hex
    parts = [*[m.name for m in models], OUTCOMES, MESSAGES]
    used = [p for p in parts if exists(spark, _path(output_root, p, build_id))]
    if used:
        raise FileExistsError(f"build_id {build_id} was used before: it has {', '.join(used)}")
    present = [m for m in models if m.source_table in raw]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        results = list(pool.map(lambda m: _build_one(raw[m.source_table], m, _path(output_root, m.name, build_id)), present))
    results += [(m.name, "error", None, f"no raw table {m.source_table}") for m in models if m.source_table not in raw]
    built = spark.createDataFrame(results, "model string, status string, rows bigint, message string")
    built.select("model", "message").where("message is not null").write.parquet(_path(output_root, MESSAGES, build_id))
    if tests:
        _run_tests(raw, models, output_root, build_id, tests, {r[0] for r in results if r[1] == "success"})
    return built.drop("message")


def _run_tests(raw, models: list[Model], output_root: str, build_id: str, tests: Sequence[DataTest], built: set[str]) -> None:
    """Store the outcome of every test whose tables and columns exist."""
    spark = next(iter(raw.values())).sparkSession
    staged = {}
    for model in models:
        if model.name in built:
            # What was built has no value that failed a cast.
            whole = {bad_flag(c): F.lit(False) for c in model.cast_columns}
            staged[model.name] = read_built(spark, output_root, model.name, build_id).withColumns(whole)
        elif model.source_table in raw and {c.source for c in model.columns} <= set(raw[model.source_table].columns):
            staged[model.name] = stage_lenient(raw[model.source_table], model)
    runnable = [t for t in tests if t.models() <= set(staged)]
    rest = [(t.model, t.test_type, t.column_names, None, "error") for t in tests if t not in runnable]
    outcomes = spark.createDataFrame(rest, OUTCOME_SCHEMA)
    if runnable:
        outcomes = test_outcomes(staged, models, runnable).unionByName(outcomes)
    outcomes.write.parquet(_path(output_root, OUTCOMES, build_id))


def read_built(spark: SparkSession, output_root: str, model: str, build_id: str) -> DataFrame:
    return spark.read.parquet(_path(output_root, model, build_id))


def read_outcomes(spark: SparkSession, output_root: str, build_id: str) -> DataFrame:
    """model, test_type, column_names, failures, status of a build's tests."""
    return spark.read.schema(OUTCOME_SCHEMA).parquet(_path(output_root, OUTCOMES, build_id))


def read_messages(spark: SparkSession, output_root: str, build_id: str) -> DataFrame:
    """model, message of the models that did not build."""
    return spark.read.schema("model string, message string").parquet(_path(output_root, MESSAGES, build_id))


def _quarantine_one(raw: DataFrame, model: Model, root: str) -> tuple[str, int, int]:
    typed, quarantined = quarantine_split(raw, model)
    typed, typed_obs = _count(typed, model.name)
    quarantined, q_obs = _count(quarantined, model.name + "_quarantine")
    typed.write.mode("errorifexists").parquet(f"{root}/{model.name}")
    quarantined.write.mode("errorifexists").parquet(f"{root}/_quarantine/{model.name}")
    return model.name, int(typed_obs.get["rows"]), int(q_obs.get["rows"])


def stage_with_quarantine(
    raw: Mapping[str, DataFrame], models: list[Model], output_root: str
) -> DataFrame:
    """model, staged_rows, quarantined_rows.  Rows whose casts fail go to
    ``<output_root>/_quarantine/<model>`` with the table name, the raw row as
    JSON and the failing columns; the rest form the typed table."""
    spark = next(iter(raw.values())).sparkSession
    root = output_root.rstrip("/")
    work = [(raw[m.source_table], m, root) for m in models if m.source_table in raw]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        results = list(pool.map(lambda w: _quarantine_one(*w), work))
    return spark.createDataFrame(results, "model string, staged_rows bigint, quarantined_rows bigint")


def read_quarantine(spark: SparkSession, output_root: str) -> DataFrame:
    """table_name, raw_row (JSON text), failing_columns of every quarantined row
    written by :func:`stage_with_quarantine` under ``output_root``."""
    return spark.read.parquet(f"{output_root.rstrip('/')}/_quarantine/*").select(
        "table_name", "raw_row", "failing_columns"
    )
