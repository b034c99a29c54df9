"""Data tests on typed staging tables.

A test returns its offending rows, groups or values; it passes when there are
none.  Tests read the *lenient* staged table (failed casts as NULL plus a flag),
and a test that reads a column whose strict cast fails on some row reports an
error (failures NULL) instead of a count, as the strict model could not build.

Test semantics differ from the raw checks on purpose: here NULL is the only
missing value (blank text passes not-null), a blank child key is an orphan, and
unique counts offending values rather than surplus rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeaudit.functions.expressions import named_struct, quote, rows_of, text
from lakeaudit.operators.common import union_all
from lakeaudit.operators.staging import Model, bad_flag, stage_lenient

Staged = Mapping[str, DataFrame]
TEST_RESULT_COLUMNS = ("model", "test_type", "column_names", "failures", "status")


def _bad_rows_sql(models: Mapping[str, Model], model: str, columns) -> str:
    """True on rows where any of the given columns failed its cast."""
    m = models[model]
    flags = [quote(bad_flag(m.column(name))) for name in columns if m.column(name).is_cast]
    return " OR ".join(flags) if flags else "false"


def _bad_count(staged: Staged, models: Mapping[str, Model], model: str, columns) -> Column:
    """Scalar: rows of the model whose read columns failed their cast.  Text
    columns cannot fail, so tests reading only those need no extra scan."""
    if not any(models[model].column(c).is_cast for c in columns):
        return F.lit(0).cast("bigint")
    return staged[model].selectExpr(f"count_if({_bad_rows_sql(models, model, columns)})").scalar()


def _as_text(c: Column) -> Column:
    return c.cast("string")


class DataTest:
    model: str
    test_type: str

    @property
    def columns(self) -> tuple[str, ...]:
        raise NotImplementedError

    @property
    def column_names(self) -> str:
        return ",".join(self.columns)

    def models(self) -> set[str]:
        """The models whose tables the test reads."""
        return {self.model}

    def outcome(self, staged: Staged, models: Mapping[str, Model]) -> DataFrame:
        """One row: failures (bigint) and bad_rows (rows whose read columns failed a cast)."""
        raise NotImplementedError

    def row_level(self, models: Mapping[str, Model]) -> tuple[str, str] | None:
        """(failures, bad_rows) aggregate texts for tests that need one pass over the model."""
        return None


@dataclass(frozen=True)
class NotNull(DataTest):
    model: str
    column: str
    test_type: str = "not_null"

    @property
    def columns(self):
        return (self.column,)

    def row_level(self, models):
        c = models[self.model].column(self.column)
        # A failed cast is NULL in the lenient table; only real NULLs fail here.
        real_null = f"{quote(c.name)} IS NULL"
        if c.is_cast:
            real_null += f" AND NOT {quote(bad_flag(c))}"
        return f"count_if({real_null})", f"count_if({_bad_rows_sql(models, self.model, self.columns)})"

    def outcome(self, staged, models):
        failures, bad = self.row_level(models)
        return staged[self.model].selectExpr(f"{failures} AS failures", f"{bad} AS bad_rows")


@dataclass(frozen=True)
class NonNegativeTest(DataTest):
    model: str
    columns_: tuple[str, ...]
    test_type: str = "non_negative"

    @property
    def columns(self):
        return self.columns_

    def negative_sql(self) -> str:
        return " OR ".join(f"coalesce({quote(c)} < 0, false)" for c in self.columns_)

    def row_level(self, models):
        return (
            f"count_if({self.negative_sql()})",
            f"count_if({_bad_rows_sql(models, self.model, self.columns)})",
        )

    def outcome(self, staged, models):
        failures, bad = self.row_level(models)
        return staged[self.model].selectExpr(f"{failures} AS failures", f"{bad} AS bad_rows")


@dataclass(frozen=True)
class Unique(DataTest):
    model: str
    column: str
    test_type: str = "unique"

    @property
    def columns(self):
        return (self.column,)

    def groups(self, staged: Staged) -> DataFrame:
        return (
            staged[self.model]
            .where(F.col(self.column).isNotNull())
            .groupBy(F.col(self.column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
        )

    def outcome(self, staged, models):
        bad = _bad_count(staged, models, self.model, self.columns)
        return self.groups(staged).agg(F.count(F.lit(1)).alias("failures")).select(
            "failures", bad.alias("bad_rows")
        )

    def listing(self, staged: Staged) -> DataFrame:
        return self.groups(staged).select(
            F.lit(self.model).alias("model"),
            F.lit(self.column).alias("column_name"),
            _as_text(F.col("value")).alias("value"),
            F.col("n").cast("bigint").alias("n"),
        )


@dataclass(frozen=True)
class Relationship(DataTest):
    model: str
    column: str
    to_model: str
    to_column: str
    test_type: str = "relationships"

    def models(self) -> set[str]:
        return {self.model, self.to_model}

    @property
    def columns(self):
        return (self.column,)

    def orphan_values(self, staged: Staged) -> DataFrame:
        """Non-NULL child values with no equal parent value, with child row counts.

        The child is pre-aggregated per value and the parent reduced to
        distinct values, so the anti-join is one row per key on each side.
        """
        child = (
            staged[self.model]
            .where(F.col(self.column).isNotNull())
            .groupBy(F.col(self.column).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parent = staged[self.to_model].select(F.col(self.to_column).alias("value")).distinct()
        return child.join(parent, "value", "left_anti")

    def outcome(self, staged, models):
        o = self.orphan_values(staged)
        return o.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("failures")).select(
            "failures", F.lit(0).alias("bad_rows")
        )

    def listing(self, staged: Staged) -> DataFrame:
        return self.orphan_values(staged).select(
            F.lit(self.model).alias("model"),
            F.lit(self.column).alias("column_name"),
            _as_text(F.col("value")).alias("value"),
            F.col("rows").cast("bigint").alias("rows"),
        )


@dataclass(frozen=True)
class AcceptedValues(DataTest):
    model: str
    column: str
    values: tuple
    test_type: str = "accepted_values"

    @property
    def columns(self):
        return (self.column,)

    def outside(self, staged: Staged) -> DataFrame:
        c = F.col(self.column)
        return (
            staged[self.model]
            .where(c.isNotNull() & ~c.isin(*self.values))
            .groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("n"))
        )

    def _bad(self, staged, models) -> Column:
        return _bad_count(staged, models, self.model, self.columns)

    def outcome(self, staged, models):
        return self.outside(staged).agg(F.count(F.lit(1)).alias("failures")).select(
            "failures", self._bad(staged, models).alias("bad_rows")
        )

    def listing(self, staged: Staged, models: Mapping[str, Model]) -> DataFrame:
        bad = self._bad(staged, models)
        rows = self.outside(staged).where(bad == 0).select(
            F.lit(self.model).alias("model"),
            F.lit(self.column).alias("column_name"),
            _as_text(F.col("value")).alias("value"),
            F.col("n").cast("bigint").alias("n"),
        )
        error = _error_row(staged[self.model], bad).select(
            F.lit(self.model).alias("model"),
            F.lit(self.column).alias("column_name"),
            F.lit(None).cast("string").alias("value"),
            F.lit(None).cast("bigint").alias("n"),
        )
        return rows.unionByName(error)


@dataclass(frozen=True)
class UniqueGrain(DataTest):
    model: str
    columns_: tuple[str, ...]
    test_type: str = "unique_grain"

    @property
    def columns(self):
        return self.columns_

    def groups(self, staged: Staged) -> DataFrame:
        keys = [F.col(c).alias(f"key_{i + 1}") for i, c in enumerate(self.columns_)]
        return (
            staged[self.model]
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
        )

    def _bad(self, staged, models) -> Column:
        return _bad_count(staged, models, self.model, self.columns)

    def outcome(self, staged, models):
        return self.groups(staged).agg(F.count(F.lit(1)).alias("failures")).select(
            "failures", self._bad(staged, models).alias("bad_rows")
        )

    def listing(self, staged: Staged, models: Mapping[str, Model]) -> DataFrame:
        bad = self._bad(staged, models)
        keys = [_as_text(F.col(f"key_{i + 1}")).alias(f"key_{i + 1}") for i in range(len(self.columns_))]
        rows = self.groups(staged).where(bad == 0).select(
            F.lit(self.model).alias("model"), *keys, F.col("n").cast("bigint").alias("n")
        )
        error = _error_row(staged[self.model], bad).select(
            F.lit(self.model).alias("model"),
            *[F.lit(None).cast("string").alias(f"key_{i + 1}") for i in range(len(self.columns_))],
            F.lit(None).cast("bigint").alias("n"),
        )
        return rows.unionByName(error)


def _error_row(any_df: DataFrame, bad: Column) -> DataFrame:
    """A single row, present only when ``bad`` (a scalar) is positive."""
    return any_df.sparkSession.range(1).where(bad > 0)


def stage_all_lenient(raw: Mapping[str, DataFrame], models: list[Model]) -> dict[str, DataFrame]:
    """The lenient staged table of every model whose raw table is present."""
    return {m.name: stage_lenient(raw[m.source_table], m) for m in models if m.source_table in raw}


def test_outcomes(staged: Staged, models: list[Model], tests: list[DataTest]) -> DataFrame:
    """model, test_type, column_names, failures, status for each test.

    Not-null and non-negative tests of one model share a single aggregate.
    Status is ``error`` (failures NULL) when a read column failed a cast,
    ``pass`` when failures is 0, else ``fail``.
    """
    by_name = {m.name: m for m in models}
    frames = []
    fused: dict[str, list[tuple[DataTest, str, str]]] = {}
    for t in tests:
        rl = t.row_level(by_name)
        if rl is None:
            o = t.outcome(staged, by_name)
            frames.append(
                o.select(
                    F.lit(t.model).alias("model"),
                    F.lit(t.test_type).alias("test_type"),
                    F.lit(t.column_names).alias("column_names"),
                    F.col("failures").cast("bigint").alias("failures"),
                    F.col("bad_rows").cast("bigint").alias("bad_rows"),
                )
            )
        else:
            fused.setdefault(t.model, []).append((t, *rl))
    for model, parts in fused.items():
        aggregates, structs = [], []
        for i, (t, failures, bad) in enumerate(parts):
            aggregates += [f"{failures} AS f{i}", f"{bad} AS b{i}"]
            structs.append(
                named_struct(
                    [
                        ("model", text(t.model)),
                        ("test_type", text(t.test_type)),
                        ("column_names", text(t.column_names)),
                        ("failures", f"CAST(f{i} AS bigint)"),
                        ("bad_rows", f"CAST(b{i} AS bigint)"),
                    ]
                )
            )
        frames.append(staged[model].selectExpr(*aggregates).selectExpr(rows_of(structs)))
    out = union_all(frames)
    errored = F.col("bad_rows") > 0
    return out.select(
        "model",
        "test_type",
        "column_names",
        F.when(~errored, F.col("failures")).alias("failures"),
        F.when(errored, "error").when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )
