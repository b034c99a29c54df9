"""Typed staging projections of raw text tables.

A model maps one raw table to a typed, renamed projection: no filter, trim,
deduplication or join, so it has exactly one row per raw row.  Casts are
strict: NULL stays NULL, and any other value that does not convert makes the
query fail (see :func:`lakeaudit.functions.expressions.parse_strict_sql`).  Raw columns
not listed are dropped; the lineage columns, when present, follow last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakeaudit.functions.expressions import (
    cast_fails_sql,
    parse_lenient_sql,
    parse_strict_sql,
    quote,
    text,
)
from lakeaudit.operators.common import LINEAGE_COLUMNS


@dataclass(frozen=True)
class StagedColumn:
    source: str
    name: str
    type: str = "string"

    @property
    def is_cast(self) -> bool:
        return self.type != "string"


@dataclass(frozen=True)
class Model:
    name: str
    source_table: str
    columns: tuple[StagedColumn, ...]

    def column(self, name: str) -> StagedColumn:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name!r}")

    @property
    def cast_columns(self) -> tuple[StagedColumn, ...]:
        return tuple(c for c in self.columns if c.is_cast)


def _lineage(raw: DataFrame) -> list[str]:
    return [quote(c) for c in LINEAGE_COLUMNS if c in raw.columns]


def stage(raw: DataFrame, model: Model) -> DataFrame:
    """The typed model; evaluating it raises on the first value that fails a cast."""
    typed = [
        f"{parse_strict_sql(quote(c.source), c.type, f'{model.source_table}.{c.source}')} "
        f"AS {quote(c.name)}"
        for c in model.columns
    ]
    return raw.selectExpr(*typed, *_lineage(raw))


def bad_flag(c: StagedColumn) -> str:
    return f"_bad_{c.name}"


def stage_lenient(raw: DataFrame, model: Model) -> DataFrame:
    """The typed model with failed casts as NULL and a ``_bad_<column>`` flag per
    cast column, so data tests can tell a failed cast from a real NULL."""
    return raw.selectExpr(*_lenient_columns(model), *_flags(model), *_lineage(raw))


def _lenient_columns(model: Model) -> list[str]:
    return [
        f"CAST({parse_lenient_sql(quote(c.source), c.type)} AS {c.type}) AS {quote(c.name)}"
        for c in model.columns
    ]


def _flags(model: Model) -> list[str]:
    return [
        f"{cast_fails_sql(quote(c.source), c.type)} AS {quote(bad_flag(c))}"
        for c in model.cast_columns
    ]


def quarantine_split(raw: DataFrame, model: Model) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into the typed table and a quarantine of rows that fail a cast.

    The quarantine keeps the table name, the raw row as JSON text (NULL fields
    included) and the names of the failing columns.
    """
    source_columns = [c for c in raw.columns if c not in LINEAGE_COLUMNS]
    failing = [
        f"CASE WHEN {cast_fails_sql(quote(c.source), c.type)} THEN {text(c.source)} END"
        for c in model.cast_columns
    ]
    failing_sql = (
        f"filter(array({', '.join(failing)}), x -> x IS NOT NULL)"
        if failing
        else "CAST(array() AS array<string>)"
    )
    flagged = raw.selectExpr("*", f"{failing_sql} AS _failing_columns")
    ok = "size(_failing_columns) = 0"
    typed = flagged.where(ok).selectExpr(*_lenient_columns(model), *_lineage(raw))
    row_json = (
        "to_json(named_struct("
        + ", ".join(f"{text(c)}, {quote(c)}" for c in source_columns)
        + "), map('ignoreNullFields', 'false'))"
    )
    quarantined = flagged.where(f"NOT ({ok})").selectExpr(
        f"{text(model.source_table)} AS table_name",
        f"{row_json} AS raw_row",
        "_failing_columns AS failing_columns",
        *_lineage(raw),
    )
    return typed, quarantined
