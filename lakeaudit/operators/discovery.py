"""Find keys and references that nobody declared.

Sketches rule out most column sets and column pairs in one pass over each table; only what
is left is counted exactly.  Sketches are merged from every task, so they cover all rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeaudit.functions.expressions import quote
from lakeaudit.functions.text import is_blank
from lakeaudit.operators.checks import KeyUnique, Reference
from lakeaudit.operators.common import Tables, col, source_columns, union_all
from lakeaudit.operators.profiling import exact_duplicate_rows

# A key may have one surplus row in 200; an estimate of distinct values is off by 0.8 %.
SURPLUS = 200
KEY_SLACK = 0.06
SKETCH_LG_K = 14
KEPT_HASHES = 1 << SKETCH_LG_K
SETS_AT_ONCE = 100

KEY_COLUMNS = "table_name string, column_names string, surplus_rows bigint, declared boolean"


def _distinct_rows(tables: Tables) -> dict[str, int]:
    return {r.table_name: r.distinct_row_count for r in exact_duplicate_rows(tables).collect()}


def _estimates(df: DataFrame, sets: list[tuple[str, ...]]) -> list[int]:
    """Estimated distinct value combinations of each column set, NULL being a value."""
    found: list[int] = []
    for at in range(0, len(sets), SETS_AT_ONCE):
        hashes = [f"xxhash64({', '.join(f'{quote(c)}, {quote(c)} is null' for c in s)})" for s in sets[at : at + SETS_AT_ONCE]]
        found += df.selectExpr(*[f"hll_sketch_estimate(hll_sketch_agg({h}, {SKETCH_LG_K}))" for h in hashes]).first()
    return found


def _exact(tables: Tables, sets: list[tuple[str, tuple[str, ...]]]) -> dict[int, int]:
    """Distinct value combinations of each (table, column set), by its place in the list."""
    frames = []
    for table in dict.fromkeys(t for t, _ in sets):
        values = [F.struct(F.lit(i).alias("place"), F.array(*map(col, s)).alias("key")) for i, (t, s) in enumerate(sets) if t == table]
        frames.append(tables[table].select(F.inline(F.array(*values))))
    if not frames:
        return {}
    return {r.place: r.n for r in union_all(frames).distinct().groupBy("place").agg(F.count(F.lit(1)).alias("n")).collect()}


def undeclared_keys(tables: Tables, rules: Iterable[KeyUnique], most_columns: int = 3) -> DataFrame:
    """table_name, column_names, surplus_rows and declared for every smallest column set that
    identifies a row, but for one surplus row in 200 at most.

    Exactly repeated rows count as one.  Column sets are searched from small to large, and
    none that holds a found key is looked at again.  Tables with fewer than two different
    rows have no keys.
    """
    spark = next(iter(tables.values())).sparkSession
    declared = {(r.table, frozenset(r.columns)) for r in rules}
    rows = {t: n for t, n in _distinct_rows(tables).items() if n > 1}
    keys: dict[str, list[set[str]]] = {t: [] for t in rows}
    found = []
    for size in range(1, most_columns + 1):
        near: list[tuple[str, tuple[str, ...]]] = []
        for t, n in rows.items():
            sets = [s for s in combinations(source_columns(tables[t]), size) if not any(k <= set(s) for k in keys[t])]
            near += [(t, s) for s, estimate in zip(sets, _estimates(tables[t], sets)) if estimate >= n * (1 - KEY_SLACK)]
        for place, distinct in sorted(_exact(tables, near).items()):
            t, columns = near[place]
            surplus = rows[t] - distinct
            if surplus * SURPLUS <= rows[t]:
                keys[t].append(set(columns))
                found.append((t, ",".join(columns), surplus, (t, frozenset(columns)) in declared))
    return spark.createDataFrame(found, KEY_COLUMNS)


def _column_values(tables: Tables, columns: Iterable[tuple[str, str]]) -> DataFrame:
    """table, column, value and rows for every different populated value."""
    frames = []
    for table in dict.fromkeys(t for t, _ in columns):
        own = [c for t, c in columns if t == table]
        cells = F.array(*[F.struct(F.lit(c).alias("column"), F.when(~is_blank(c), col(c)).alias("value")) for c in own])
        frames.append(tables[table].select(F.lit(table).alias("table"), F.inline(cells)))
    values = union_all(frames).where("value is not null")
    return values.groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("rows"))


def _possible_references(tables: Tables, rows: dict[str, int]) -> list[tuple[tuple[str, str], tuple[str, str]]]:
    """(child, parent) column pairs that the sketches do not rule out."""
    sketches = []
    for t, df in tables.items():
        names = source_columns(df)
        sketch = [F.theta_sketch_agg(F.when(~is_blank(c), col(c)), SKETCH_LG_K).alias("sketch") for c in names]
        merged = df.agg(*[s.alias(f"s{i}") for i, s in enumerate(sketch)])
        cells = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(c).alias("column"), F.col(f"s{i}").alias("sketch")) for i, c in enumerate(names)])
        sketches.append(merged.select(F.inline(cells)))
    one = union_all(sketches).withColumn("size", F.theta_sketch_estimate("sketch")).where("size > 0")
    # One row per column of the schema, whatever the tables hold.
    columns = one.withColumn("all", F.lit(1)).checkpoint()
    child, parent = (columns.select("all", F.struct("table", "column", "size", "sketch").alias(name)) for name in ("child", "parent"))
    limits = F.create_map(*[x for t, n in rows.items() for x in (F.lit(t), F.lit(n))])
    slack = 0.06  # of the estimated number of parent values
    pairs = child.join(parent, "all").where("child.table <> parent.table").where(
        19 * limits[F.col("parent.table")] <= 20 * (1 + slack) * F.col("parent.size")
    )
    # How many of the child's values the coarser of both sketches has kept.
    kept = F.col("child.size") * F.least(F.lit(1.0), KEPT_HASHES / F.greatest("child.size", "parent.size"))
    share = F.theta_sketch_estimate(F.theta_intersection("parent.sketch", "child.sketch")) / F.col("child.size")
    left = pairs.where(share >= 0.5 - 3 / F.sqrt(kept)).select("child.table", "child.column", F.col("parent.table").alias("pt"), F.col("parent.column").alias("pc"))
    return [((r[0], r[1]), (r.pt, r.pc)) for r in left.collect()]


REFERENCE_COLUMNS = ("child_table", "child_column", "parent_table", "parent_column", "child_values", "found_values", "orphan_rows", "declared")


def undeclared_references(tables: Tables, rules: Iterable[Reference]) -> DataFrame:
    """Column pairs of different tables where at least half of the child's different values
    occur in the parent.

    Only a nearly unique column can be a parent: its table has at most 20 different rows for
    every 19 values.  ``orphan_rows`` counts the child's rows whose value the parent lacks.
    Values are exact, untrimmed text; blanks do not count.  Each value is looked up once for
    all pairs, by one grouping of the columns that are left.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = _distinct_rows(tables)
    pairs = _possible_references(tables, rows)
    declared = {((r.child_table, r.child_column), (r.parent_table, r.parent_column)) for r in rules}
    schema = "child_table string, child_column string, parent_table string, parent_column string, distinct_rows bigint, declared boolean"
    wanted = spark.createDataFrame([(*c, *p, rows[p[0]], (c, p) in declared) for c, p in pairs], schema)
    if not pairs:
        empty = F.lit(0).cast("bigint")
        return wanted.select(*[empty.alias(c) if c in REFERENCE_COLUMNS[4:7] else F.col(c) for c in REFERENCE_COLUMNS])

    values = _column_values(tables, sorted({c for pair in pairs for c in pair}))
    sizes = values.groupBy("table", "column").agg(F.count(F.lit(1)).alias("values"), F.sum("rows").alias("rows")).checkpoint()
    # A value is in one column or more, at most in as many as the schema has.
    places = values.groupBy("value").agg(F.collect_list(F.struct("table", "column", "rows")).alias("places")).where("size(places) > 1")
    met = places.select(F.explode("places").alias("child"), "places").select("child", F.explode("places").alias("parent"))
    met = met.groupBy(
        *[F.col(f"{side}.{part}").alias(f"{side}_{part}") for side in ("child", "parent") for part in ("table", "column")]
    ).agg(F.count(F.lit(1)).alias("found_values"), F.sum("child.rows").alias("found_rows"))

    def size_of(side: str) -> DataFrame:
        return sizes.select(*[F.col(c).alias(f"{side}_{c}") for c in sizes.columns])

    out = wanted.join(met, ["child_table", "child_column", "parent_table", "parent_column"])
    out = out.join(size_of("child"), ["child_table", "child_column"]).join(size_of("parent"), ["parent_table", "parent_column"])
    out = out.where("19 * distinct_rows <= 20 * parent_values and 2 * found_values >= child_values")
    return out.withColumn("orphan_rows", F.col("child_rows") - F.col("found_rows")).select(*REFERENCE_COLUMNS)
