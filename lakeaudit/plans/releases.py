"""Release staging models night by night: readers see a new version only once it passes.

Every night builds all models under its own name and tests them.  One appended record per
model then says whether that version is released; all records of a night appear at once.
Readers follow the latest release of each model, so a model that fails keeps its last good
version, and a night that dies halfway releases nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeaudit.operators.assertions import DataTest
from lakeaudit.operators.staging import Model
from lakeaudit.plans.history import RUN_ID
from lakeaudit.plans.staging_build import read_built, read_outcomes, staging_build
from lakeaudit.sources.files import exists

RECORDS = "number int, night string, model string, rows bigint, failing_tests bigint, released boolean"


class StagingReleases:
    """The released versions of staging models below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def records(self) -> DataFrame:
        """One row per night and model; nights are numbered from 1."""
        path = f"{self.root}/releases"
        return self.spark.read.schema(RECORDS).parquet(path) if exists(self.spark, path) else self.spark.createDataFrame([], RECORDS)

    def run_night(self, night: str, raw: Mapping[str, DataFrame], models: list[Model], tests: Sequence[DataTest]) -> None:
        """Build and test all models, and release those that build and pass all their tests.

        A relationship test belongs to the model that refers.  A used name is refused
        before anything is written.
        """
        if not RUN_ID.fullmatch(night):
            raise ValueError(f"night {night!r} must be letters, digits, '.', '_' or '-'")
        number = 1 + (self.records().agg(F.max("number")).first()[0] or 0)
        built = staging_build(raw, models, f"{self.root}/builds", night, tests)
        failing = read_outcomes(self.spark, f"{self.root}/builds", night).where("status <> 'pass'").groupBy("model").agg(F.count(F.lit(1)).alias("failing_tests"))
        verdicts = built.join(failing, "model", "left").fillna(0, ["failing_tests"])
        records = verdicts.select(
            F.lit(number).alias("number"), F.lit(night).alias("night"), "model", "rows", "failing_tests",
            ((F.col("status") == "success") & (F.col("failing_tests") == 0)).alias("released"),
        )
        records.coalesce(1).write.mode("append").parquet(f"{self.root}/releases")

    def current(self) -> DataFrame:
        """model, released_by, rows (both NULL if the model was never released) and
        failing_tests, those of the latest night."""
        released = F.when(F.col("released"), F.struct("number", "night", "rows"))
        latest = self.records().groupBy("model").agg(F.max(released).alias("good"), F.max_by("failing_tests", "number").alias("failing_tests"))
        return latest.select("model", F.col("good.night").alias("released_by"), "good.rows", "failing_tests")

    def read(self, model: str) -> DataFrame:
        """The released version of a model."""
        row = self.current().where(F.col("model") == model).first()
        if row is None or row.released_by is None:
            raise LookupError(f"{model} was never released")
        return read_built(self.spark, f"{self.root}/builds", model, row.released_by)
