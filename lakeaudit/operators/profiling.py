"""Table, column, value and type profiles of raw text tables.

Plan shapes, chosen for very large tables:

* :func:`column_profile` is one wide global aggregate per table (no shuffle
  beyond the final merge of per-task partials), one output row per column.
* :func:`column_profile_exact` unpivots the cells and aggregates per
  (column, value) first, so every statistic, the exact distinct count included,
  comes from partially aggregated distinct values; hot values collapse map-side.
* :func:`value_frequencies` first estimates distinct counts with a sketch and
  only unpivots columns that can qualify, so identifier columns are never
  shuffled value by value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeaudit.functions.expressions import (
    blank_to_null_sql,
    is_blank_sql,
    is_empty_sql,
    named_struct,
    parse_typed_sql,
    quote,
    render_typed_sql,
    rows_of,
    sortable_number_sql,
    text,
)
from lakeaudit.operators.common import Tables, col, source_columns, union_all
from lakeaudit.operators.ranks import spread_points

# Size of the distinct-count sketch: 2^14 registers, about 0.8% relative error.
# Below a few thousand values the sketch keeps exact hash coupons, so small
# counts are estimated almost exactly.
SKETCH_LG_K = 14
FREQUENCY_LIMIT = 10
FREQUENCY_MAX_DISTINCT = 50
# Candidate columns for the exact frequency gate: sketch estimates up to this
# multiple of the threshold are verified exactly.  At 50 values the sketch is
# in its exact-coupon mode, so a column that qualifies never estimates near 100.
SKETCH_GATE_SLACK = 2
WIDE_BATCH = 200
# Points kept of each column's values: shares are then known to within 0.4 %.
VALUE_STEPS = 256

COLUMN_PROFILE_SCHEMA = (
    "table_name string, column_name string, data_type string, row_count bigint, "
    "null_count bigint, empty_count bigint, approximate_distinct_count bigint, "
    "minimum_value string, maximum_value string, minimum_length bigint, maximum_length bigint"
)
VALUE_PROFILE_SCHEMA = (
    "table_name string, column_name string, value string, value_count bigint, value_rate double"
)
TYPE_PROFILE_SCHEMA = (
    "table_name string, column_name string, target_type string, populated_count bigint, "
    "valid_count bigint, invalid_count bigint, minimum_value string, maximum_value string"
)


def distinct_estimate_sql(e: str, lg_k: int = SKETCH_LG_K) -> str:
    """Estimated number of distinct non-NULL values (exact text).

    The sketch ignores empty strings, so every value is prefixed with one
    character first: the mapping is one-to-one and never empty.
    """
    return f"hll_sketch_estimate(hll_sketch_agg(concat('#', {e}), {lg_k}))"


def distinct_estimate(name: str, lg_k: int = SKETCH_LG_K) -> Column:
    return F.expr(distinct_estimate_sql(quote(name), lg_k))


def _spark(tables: Tables):
    return next(iter(tables.values())).sparkSession


def _type_name(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def column_inventory(tables: Tables) -> DataFrame:
    """table_name, column_name, ordinal (1-based), data_type for every source column.

    Read from the schemas alone; no data is scanned.
    """
    rows = [
        (t, c, i + 1, _type_name(df, c))
        for t, df in tables.items()
        for i, c in enumerate(source_columns(df))
    ]
    return _spark(tables).createDataFrame(
        rows, "table_name string, column_name string, ordinal int, data_type string"
    )


def table_profile(tables: Tables) -> DataFrame:
    """table_name, row_count, column_count (lineage columns not counted)."""
    return union_all(
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"),
            F.col("row_count").cast("bigint"),
            F.lit(len(source_columns(df))).cast("int").alias("column_count"),
        )
        for t, df in tables.items()
    )


def _batches(items: list, size: int) -> Iterable[list]:
    for i in range(0, len(items), size):
        yield items[i : i + size]


def _wide_column_profile(table: str, df: DataFrame, columns: list[str], lg_k: int) -> DataFrame:
    """One global aggregate over ``columns``, reshaped to one row per column.

    The expressions go to Spark as text in one call per step; the aggregate
    has no grouping key, so each task merges its rows into one partial buffer.
    """
    aggregates = ["count(1) AS rows"]
    structs = []
    for i, name in enumerate(columns):
        c = quote(name)
        aggregates += [
            f"count_if({c} IS NULL) AS n{i}",
            f"count_if({is_empty_sql(c)}) AS e{i}",
            f"{distinct_estimate_sql(c, lg_k)} AS d{i}",
            f"min({c}) AS lo{i}",
            f"max({c}) AS hi{i}",
            f"min(length({c})) AS ml{i}",
            f"max(length({c})) AS xl{i}",
        ]
        structs.append(
            named_struct(
                [
                    ("table_name", text(table)),
                    ("column_name", text(name)),
                    ("data_type", text(_type_name(df, name))),
                    ("row_count", "CAST(rows AS bigint)"),
                    ("null_count", f"CAST(n{i} AS bigint)"),
                    ("empty_count", f"CAST(e{i} AS bigint)"),
                    ("approximate_distinct_count", f"CAST(d{i} AS bigint)"),
                    ("minimum_value", f"CAST(lo{i} AS string)"),
                    ("maximum_value", f"CAST(hi{i} AS string)"),
                    ("minimum_length", f"CAST(ml{i} AS bigint)"),
                    ("maximum_length", f"CAST(xl{i} AS bigint)"),
                ]
            )
        )
    return df.selectExpr(*aggregates).selectExpr(rows_of(structs))


def column_profile(tables: Tables, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per source column: rows, NULLs, blanks, estimated distinct count, text
    bounds and lengths.  Bounds compare untrimmed text by code point; lengths
    count code points.  An empty table still yields one row per column."""
    frames = []
    for t, df in tables.items():
        cols = source_columns(df)
        for batch in _batches(cols, WIDE_BATCH):
            frames.append(_wide_column_profile(t, df, batch, lg_k))
    if not frames:
        return _spark(tables).createDataFrame([], COLUMN_PROFILE_SCHEMA)
    return union_all(frames)


def _cells(df: DataFrame, columns: list[tuple[int, str]]) -> DataFrame:
    """Unpivot to (column_id, value) without leaving the JVM.  A small integer
    identifies the column, so shuffled rows do not carry table and column names."""
    return df.selectExpr(
        rows_of(
            [
                named_struct([("column_id", str(i)), ("value", f"CAST({quote(c)} AS string)")])
                for i, c in columns
            ]
        )
    )


def _column_ids(tables: Tables, columns: dict[str, list[str]] | None) -> list[tuple[int, str, str, str]]:
    """(column_id, table, column, type) for the chosen columns of every table."""
    out = []
    for t, df in tables.items():
        cols = source_columns(df) if columns is None else columns.get(t, [])
        out += [(len(out) + k, t, c, _type_name(df, c)) for k, c in enumerate(cols)]
    return out


def _id_counts(tables: Tables, ids: list[tuple[int, str, str, str]]) -> DataFrame | None:
    """column_id, value, n: rows per exact value (NULL included).

    Partial aggregation before the shuffle collapses repeated values per task,
    so a value holding a third of all rows costs one row per task.
    """
    frames = []
    for t, df in tables.items():
        mine = [(i, c) for i, tt, c, _ in ids if tt == t]
        if mine:
            frames.append(_cells(df, mine))
    if not frames:
        return None
    return union_all(frames).groupBy("column_id", "value").agg(F.count(F.lit(1)).alias("n"))


def _names(spark, ids: list[tuple[int, str, str, str]]) -> DataFrame:
    # One row per column: a bounded side, broadcast to label results.
    return F.broadcast(
        spark.createDataFrame(
            ids, "column_id int, table_name string, column_name string, data_type string"
        )
    )


def value_counts(tables: Tables, columns: dict[str, list[str]] | None = None) -> DataFrame:
    """table_name, column_name, value, n: rows per exact value (NULL included)."""
    ids = _column_ids(tables, columns)
    counts = _id_counts(tables, ids)
    if counts is None:
        return _spark(tables).createDataFrame(
            [], "table_name string, column_name string, value string, n bigint"
        )
    return counts.join(_names(_spark(tables), ids), "column_id").select(
        "table_name", "column_name", "value", "n"
    )


def column_profile_exact(tables: Tables) -> DataFrame:
    """The column profile with an exact distinct count.

    Each table is read once: every figure comes from the counts per column and value."""
    ids = _column_ids(tables, None)
    counts = _id_counts(tables, ids)
    if counts is None:
        return _spark(tables).createDataFrame([], COLUMN_PROFILE_SCHEMA)
    stats = counts.groupBy("column_id").agg(
        *[
            F.expr(f"CAST(coalesce({figure}, 0) AS bigint)").alias(name)
            for name, figure in (
                ("row_count", "sum(n)"),
                ("null_count", "sum(if(value IS NULL, n, 0))"),
                ("empty_count", f"sum(if({is_empty_sql('value')}, n, 0))"),
                ("approximate_distinct_count", "count(value)"),
            )
        ],
        F.min("value").alias("minimum_value"),
        F.max("value").alias("maximum_value"),
        # With a set among the figures Spark groups by hash; without one, the least and
        # greatest text would make it sort all values.
        F.array_min(F.collect_set(F.length("value"))).cast("bigint").alias("minimum_length"),
        F.array_max(F.collect_set(F.length("value"))).cast("bigint").alias("maximum_length"),
    )
    # Columns of empty tables have no counts.
    profile = _names(_spark(tables), ids).join(stats, "column_id", "left").drop("column_id")
    return profile.fillna(0, ["row_count", "null_count", "empty_count", "approximate_distinct_count"])


def _top_values(counts: DataFrame, limit: int, max_distinct: int | None) -> DataFrame:
    """Top ``limit`` non-NULL values per column; ``max_distinct`` gates exactly."""
    per_column = Window.partitionBy("table_name", "column_name")
    ranked = counts.withColumn("table_rows", F.sum("n").over(per_column)).where(
        F.col("value").isNotNull()
    )
    if max_distinct is not None:
        ranked = ranked.withColumn("distinct_values", F.count(F.lit(1)).over(per_column)).where(
            F.col("distinct_values") <= max_distinct
        )
    order = per_column.orderBy(F.col("n").desc(), F.col("value").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= limit)
        .select(
            "table_name",
            "column_name",
            "value",
            F.col("n").cast("bigint").alias("value_count"),
            (F.col("n") / F.col("table_rows")).cast("double").alias("value_rate"),
        )
    )


def sketch_estimates(tables: Tables, lg_k: int = SKETCH_LG_K) -> dict[tuple[str, str], int]:
    """Estimated distinct non-NULL values per (table, column): one small row per
    column reaches the driver, never table data."""
    frames = []
    for t, df in tables.items():
        cols = source_columns(df)
        if not cols:
            continue
        structs = [
            named_struct(
                [
                    ("table_name", text(t)),
                    ("column_name", text(c)),
                    ("estimate", distinct_estimate_sql(quote(c), lg_k)),
                ]
            )
            for c in cols
        ]
        frames.append(df.selectExpr(f"array({', '.join(structs)}) AS s").selectExpr("inline(s)"))
    if not frames:
        return {}
    return {(r.table_name, r.column_name): int(r.estimate) for r in union_all(frames).collect()}


def value_frequencies(
    tables: Tables,
    limit: int = FREQUENCY_LIMIT,
    max_distinct: int = FREQUENCY_MAX_DISTINCT,
    estimates: dict[tuple[str, str], int] | None = None,
    gate: str = "exact",
    lg_k: int = SKETCH_LG_K,
) -> DataFrame:
    """Commonest values of low-cardinality columns, with count and share of all rows.

    ``gate='exact'`` keeps columns with at most ``max_distinct`` distinct
    non-NULL values.  A sketch pre-selects the columns worth counting exactly;
    only those are unpivoted and shuffled.  ``gate='sketch'`` qualifies columns
    on the estimate alone.  ``estimates`` may come from an earlier column profile.
    """
    if estimates is None:
        estimates = sketch_estimates(tables, lg_k)
    bound = max_distinct if gate == "sketch" else max_distinct * SKETCH_GATE_SLACK
    chosen: dict[str, list[str]] = {}
    for t, df in tables.items():
        chosen[t] = [c for c in source_columns(df) if estimates.get((t, c), bound + 1) <= bound]
    counts = value_counts(tables, chosen)
    return _top_values(counts, limit, max_distinct if gate == "exact" else None)


def type_compatibility(tables: Tables, candidates: list[tuple[str, str, str]]) -> DataFrame:
    """Per candidate (table, column, target type) whose column exists: populated
    (non-blank after trimming), valid and invalid counts, and the typed minimum
    and maximum rendered as text.  One aggregate per table."""
    by_table: dict[str, list[tuple[str, str]]] = {}
    for t, c, target in candidates:
        if t in tables and c in tables[t].columns:
            by_table.setdefault(t, []).append((c, target))
    frames = []
    for t, cands in by_table.items():
        aggregates, structs, projected = [], [], []
        for i, (c, target) in enumerate(cands):
            # Trim and parse once per row in a code-generated projection.
            v = blank_to_null_sql(quote(c))
            projected += [f"{v} AS _v{i}", f"{parse_typed_sql(v, target)} AS _p{i}"]
            aggregates += [
                f"count(_v{i}) AS p{i}",
                f"count(_p{i}) AS v{i}",
                f"min(_p{i}) AS lo{i}",
                f"max(_p{i}) AS hi{i}",
            ]
            structs.append(
                named_struct(
                    [
                        ("table_name", text(t)),
                        ("column_name", text(c)),
                        ("target_type", text(target)),
                        ("populated_count", f"CAST(p{i} AS bigint)"),
                        ("valid_count", f"CAST(v{i} AS bigint)"),
                        ("invalid_count", f"CAST(p{i} - v{i} AS bigint)"),
                        ("minimum_value", render_typed_sql(f"lo{i}", target)),
                        ("maximum_value", render_typed_sql(f"hi{i}", target)),
                    ]
                )
            )
        frames.append(
            tables[t].selectExpr(*projected).selectExpr(*aggregates).selectExpr(rows_of(structs))
        )
    if not frames:
        return _spark(tables).createDataFrame([], TYPE_PROFILE_SCHEMA)
    return union_all(frames)


def value_points(tables: Tables, candidates: list[tuple[str, str, str]], steps: int = VALUE_STEPS) -> DataFrame:
    """A summary of how each column's values spread: at most ``steps`` of them, evenly apart
    in rank, each with the share of values at or before it.

    Columns with a proposed type sort by typed ``number`` and leave out what does not
    convert; the others sort by exact text (``label``).  Blanks do not count.
    """
    types = {(t, c): target for t, c, target in candidates}
    frames = []
    for t, df in tables.items():
        cells = []
        for c in source_columns(df):
            number, label = "CAST(NULL AS double)", f"CASE WHEN NOT {is_blank_sql(quote(c))} THEN {quote(c)} END"
            if (t, c) in types:
                parsed = parse_typed_sql(blank_to_null_sql(quote(c)), types[t, c])
                number, label = sortable_number_sql(parsed, types[t, c]), "CAST(NULL AS string)"
            cells.append(named_struct([("table_name", text(t)), ("column_name", text(c)), ("number", number), ("label", label)]))
        frames.append(df.selectExpr(rows_of(cells)).where("number is not null or label is not null"))
    points = spread_points(union_all(frames), ["table_name", "column_name"], F.struct("number", "label"), steps)
    return points.select("table_name", "column_name", "value.number", "value.label", "share")


def invalid_value_counts(tables: Tables, candidates: list[tuple[str, str, str]]) -> DataFrame:
    """Each distinct untrimmed populated value that fails its candidate type, with
    its row count.  One scan per table gives the invalid cells of all its candidates."""
    by_table: dict[str, list[str]] = {}
    for t, c, target in candidates:
        if t in tables and c in tables[t].columns:
            v = blank_to_null_sql(quote(c))
            fields = [("table_name", text(t)), ("column_name", text(c)), ("target_type", text(target)), ("value", quote(c))]
            invalid = f"({v}) IS NOT NULL AND ({parse_typed_sql(v, target)}) IS NULL"
            by_table.setdefault(t, []).append(f"if({invalid}, {named_struct(fields)}, NULL)")
    if not by_table:
        return _spark(tables).createDataFrame(
            [], "table_name string, column_name string, target_type string, value string, value_count bigint"
        )
    cells = union_all(
        tables[t].selectExpr(f"array_compact(array({', '.join(found)})) AS cells").selectExpr("inline(cells)")
        for t, found in by_table.items()
    )
    return cells.groupBy("table_name", "column_name", "target_type", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("value_count")
    )


def exact_duplicate_rows(tables: Tables) -> DataFrame:
    """row_count, distinct_row_count and surplus_rows per table; rows compare on
    every source column, NULLs equal, text exact."""
    frames = []
    for t, df in tables.items():
        cols = [col(c) for c in source_columns(df)]
        groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            groups.agg(F.sum("n").alias("r"), F.count(F.lit(1)).alias("d")).select(
                F.lit(t).alias("table_name"),
                F.coalesce(F.col("r"), F.lit(0)).cast("bigint").alias("row_count"),
                F.col("d").cast("bigint").alias("distinct_row_count"),
                (F.coalesce(F.col("r"), F.lit(0)) - F.col("d")).cast("bigint").alias("surplus_rows"),
            )
        )
    return union_all(frames)


def top_missingness(column_profiles: DataFrame, limit: int = 30) -> DataFrame:
    """The ``limit`` columns with the highest nonzero (NULL + blank) share of rows;
    ties by table, then column."""
    missing = F.col("null_count") + F.col("empty_count")
    return (
        column_profiles.where(missing > 0)
        .select(
            "table_name",
            "column_name",
            "null_count",
            "empty_count",
            F.try_divide(missing.cast("double"), F.col("row_count")).alias("missing_rate"),
        )
        .orderBy(F.col("missing_rate").desc(), "table_name", "column_name")
        .limit(limit)
    )


def type_risk_ranking(type_profiles: DataFrame) -> DataFrame:
    """Type profiles ranked by invalid count, with the share of populated values
    that convert (NULL when nothing is populated).

    The ranking window has no partition key; its input is one row per candidate
    column, bounded by the schema, not by the data.
    """
    order = Window.orderBy(
        F.col("invalid_count").desc(), "table_name", "column_name", "target_type"
    )
    return type_profiles.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "table_name",
        "column_name",
        "target_type",
        "populated_count",
        "valid_count",
        "invalid_count",
        F.try_divide(F.col("valid_count").cast("double"), F.col("populated_count")).alias("valid_rate"),
        "minimum_value",
        "maximum_value",
    )


PASS_FIELDS = (
    ("kind", "string"),
    ("table_name", "string"),
    ("column_name", "string"),
    ("data_type", "string"),
    ("target_type", "string"),
    ("check_name", "string"),
    ("row_count", "bigint"),
    ("column_count", "int"),
    ("null_count", "bigint"),
    ("empty_count", "bigint"),
    ("approximate_distinct_count", "bigint"),
    ("minimum_value", "string"),
    ("maximum_value", "string"),
    ("minimum_length", "bigint"),
    ("maximum_length", "bigint"),
    ("populated_count", "bigint"),
    ("valid_count", "bigint"),
    ("invalid_count", "bigint"),
    ("affected_rows", "bigint"),
    ("total_rows", "bigint"),
)


def _pass_row(values: dict[str, str]) -> str:
    return named_struct(
        [(name, f"CAST({values.get(name, 'NULL')} AS {type_})") for name, type_ in PASS_FIELDS]
    )


def table_pass(
    tables: Tables,
    candidates: list[tuple[str, str, str]],
    row_rules: list[tuple[str, str, str, str]] = (),
    lg_k: int = SKETCH_LG_K,
) -> DataFrame:
    """Everything a profiling run needs from one scan of each table.

    One global aggregate per table computes its row count, the column profile
    of every source column, the type profile of its candidate columns and the
    counts of row-level rules (``(check_name, table, affected, total)`` texts).
    The result has one row per table, column, candidate and rule, told apart by
    ``kind`` ('table', 'column', 'type', 'rule'); its size follows the schema,
    not the data.
    """
    by_table_cands: dict[str, list[tuple[str, str]]] = {}
    for t, c, target in candidates:
        if t in tables and c in tables[t].columns:
            by_table_cands.setdefault(t, []).append((c, target))
    by_table_rules: dict[str, list[tuple[str, str, str]]] = {}
    for name, t, affected, total in row_rules:
        by_table_rules.setdefault(t, []).append((name, affected, total))
    frames = []
    for t, df in tables.items():
        all_cols = source_columns(df)
        # Very wide tables are profiled in batches of columns, one scan each, to
        # bound the size of each aggregate; the first batch carries the rest.
        batches = list(_batches(all_cols, WIDE_BATCH)) or [[]]
        for b, cols in enumerate(batches):
            frames.append(
                _table_pass_batch(
                    t, df, cols, len(all_cols), b == 0,
                    by_table_cands.get(t, []) if b == 0 else [],
                    by_table_rules.get(t, []) if b == 0 else [],
                    lg_k,
                )
            )
    return union_all(frames)


def _table_pass_batch(
    t: str,
    df: DataFrame,
    cols: list[str],
    column_count: int,
    with_table_row: bool,
    cands: list[tuple[str, str]],
    rules: list[tuple[str, str, str]],
    lg_k: int,
) -> DataFrame:
    aggregates = ["count(1) AS rows"]
    rows = []
    if with_table_row:
        rows.append(
            _pass_row(
                {"kind": "'table'", "table_name": text(t), "row_count": "rows", "column_count": str(column_count)}
            )
        )
    for i, name in enumerate(cols):
        c = quote(name)
        aggregates += [
            f"count_if({c} IS NULL) AS n{i}",
            f"count_if({is_empty_sql(c)}) AS e{i}",
            f"{distinct_estimate_sql(c, lg_k)} AS d{i}",
            f"min({c}) AS lo{i}",
            f"max({c}) AS hi{i}",
            f"min(length({c})) AS ml{i}",
            f"max(length({c})) AS xl{i}",
        ]
        rows.append(
            _pass_row(
                {
                    "kind": "'column'",
                    "table_name": text(t),
                    "column_name": text(name),
                    "data_type": text(_type_name(df, name)),
                    "row_count": "rows",
                    "null_count": f"n{i}",
                    "empty_count": f"e{i}",
                    "approximate_distinct_count": f"d{i}",
                    "minimum_value": f"lo{i}",
                    "maximum_value": f"hi{i}",
                    "minimum_length": f"ml{i}",
                    "maximum_length": f"xl{i}",
                }
            )
        )
    projected = [quote(c) for c in df.columns]
    for j, (c, target) in enumerate(cands):
        # Trim and parse once per row in a code-generated projection.
        v = blank_to_null_sql(quote(c))
        projected += [f"{v} AS _v{j}", f"{parse_typed_sql(v, target)} AS _p{j}"]
        aggregates += [f"count(_v{j}) AS tp{j}", f"count(_p{j}) AS tv{j}", f"min(_p{j}) AS tlo{j}", f"max(_p{j}) AS thi{j}"]
        rows.append(
            _pass_row(
                {
                    "kind": "'type'",
                    "table_name": text(t),
                    "column_name": text(c),
                    "target_type": text(target),
                    "populated_count": f"tp{j}",
                    "valid_count": f"tv{j}",
                    "invalid_count": f"tp{j} - tv{j}",
                    "minimum_value": render_typed_sql(f"tlo{j}", target),
                    "maximum_value": render_typed_sql(f"thi{j}", target),
                }
            )
        )
    for k, (name, affected, total) in enumerate(rules):
        aggregates += [f"{affected} AS ra{k}", f"{total} AS rt{k}"]
        rows.append(
            _pass_row(
                {
                    "kind": "'rule'",
                    "table_name": text(t),
                    "check_name": text(name),
                    "affected_rows": f"coalesce(ra{k}, 0)",
                    "total_rows": f"coalesce(rt{k}, 0)",
                }
            )
        )
    return df.selectExpr(*projected).selectExpr(*aggregates).selectExpr(rows_of(rows))
