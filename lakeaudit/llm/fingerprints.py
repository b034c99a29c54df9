"""Document fingerprints that show what changed: invertible Bloom lookup sketches.

A text is a set of paragraph digests.  Each digest is added to three cells of a small
table, which hold a count, the digests' exclusive or and a check.  Two tables subtract
cell by cell; what both texts have cancels out, and peeling cells that hold a single
digest recovers the digests in which they differ.  Where too many differ for a table,
the digests are dealt over several tables, and what still gets stuck into larger ones.

All of it is SQL expressions: it runs inside the engine, row by row, without a shuffle.
The names of their variables begin with ``_fp``, so columns may have any other name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A paragraph ends with its line, or with the first sentence that ends after 80 characters.
PARAGRAPH = r"[^\n]{1,80}[^\n.!?]{0,240}[.!?]*\n?|\n"
CELLS = 15
RETRY_CELLS = 45
PER_TABLE = 6
ROUNDS = 8

CELL = "struct<n:int,key:bigint,check:int>"
EMPTY_CELL = "named_struct('n', 0, 'key', 0L, 'check', 0)"
NOTHING = "cast(array() as array<struct<n:int,key:bigint>>)"


def _check(key: str) -> str:
    return f"(hash({key}) & 65535)"


def _hits(key: str, cell: str, cells: int) -> str:
    """Whether a digest belongs to a cell: one cell in each third of the table."""
    third = cells // 3
    return f"pmod(shiftrightunsigned({key}, 20 * ({cell} div {third})), {third}) = {cell} % {third}"


def _table(keys: str, cells: int) -> str:
    """The cells of a set of digests."""
    return f"""transform(sequence(0, {cells - 1}), _fpc -> aggregate(
        filter({keys}, _fpx -> {_hits('_fpx', '_fpc', cells)}), {EMPTY_CELL},
        (_fps, _fpx) -> named_struct('n', _fps.n + 1, 'key', _fps.key ^ _fpx, 'check', _fps.check ^ {_check('_fpx')})))"""


def _less(a: str, b: str) -> str:
    """One table less another."""
    return f"""zip_with({a}, {b}, (_fps, _fpt) ->
        named_struct('n', _fps.n - _fpt.n, 'key', _fps.key ^ _fpt.key, 'check', _fps.check ^ _fpt.check))"""


def _peeled(table: str, cells: int) -> str:
    """The digests of a difference of tables, as (n, key) with n 1 or -1 for the first or
    second text's, or null if peeling gets stuck."""
    single = f"abs(_fps.n) = 1 and _fps.check = {_check('_fps.key')} and {_hits('_fps.key', '_fpi', cells)}"
    singles = f"""array_distinct(filter(transform(_fpa.cells, (_fps, _fpi) ->
        if({single}, named_struct('n', _fps.n, 'key', _fps.key), null)), _fpp -> _fpp is not null))"""
    rest = f"""transform(_fpa.cells, (_fps, _fpi) -> aggregate(filter(_fpf, _fpp -> {_hits('_fpp.key', '_fpi', cells)}), _fps,
        (_fpt, _fpp) -> named_struct('n', _fpt.n - _fpp.n, 'key', _fpt.key ^ _fpp.key, 'check', _fpt.check ^ {_check('_fpp.key')})))"""
    step = f"""element_at(transform(array({singles}), _fpf ->
        if(size(_fpf) = 0, _fpa, named_struct('cells', {rest}, 'found', concat(_fpa.found, _fpf)))), 1)"""
    return f"""aggregate(sequence(1, {ROUNDS}), named_struct('cells', {table}, 'found', {NOTHING}), (_fpa, _fpr) -> {step},
        _fpa -> if(exists(_fpa.cells, _fps -> _fps.n <> 0 or _fps.key <> 0 or _fps.check <> 0), null, _fpa.found))"""


def digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs; none for null and empty texts."""
    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(parts, lambda _fpp: F.xxhash64(_fpp)))


def fingerprint(keys: str) -> Column:
    """The table of a column of digests as text; equal texts have equal fingerprints."""
    cell = "concat(hex(_fps.n), '.', hex(_fps.key), '.', hex(_fps.check))"
    return F.expr(f"concat(size({keys}), ':', array_join(transform({_table(keys, CELLS)}, _fps -> {cell}), ','))")


def stored_difference(a: str, b: str) -> Column:
    """What two columns of fingerprints differ in, without their texts: (n, key) for each
    digest, n being 1 where only the first has it and -1 where only the second does.

    NULL where more differs than a table can tell apart, about ten digests; ``difference``
    then needs the digests.
    """

    def table(name: str) -> str:
        cells = f"split(split_part({name}, ':', 2), ',')"
        return f"""transform({cells}, _fpx -> named_struct('n', cast(conv(split_part(_fpx, '.', 1), 16, -10) as int),
            'key', cast(conv(split_part(_fpx, '.', 2), 16, -10) as bigint), 'check', cast(conv(split_part(_fpx, '.', 3), 16, -10) as int)))"""

    return F.expr(_peeled(_less(table(a), table(b)), CELLS))


def difference(a: str, b: str) -> Column:
    """The digests in which two columns of digests differ, as in ``stored_difference``.

    First by one table each, as in the fingerprints.  If that gets stuck, the digests of
    both are sorted together and cut into parts of a table's size, and a table that still
    gets stuck is built again with three times the cells.  What even that cannot separate
    (two digests that share all cells) is compared directly.  The work grows with the
    number of digests.
    """
    once = _peeled(_less(_table(a, CELLS), _table(b, CELLS)), CELLS)
    own, other = (f"transform(filter(_fpq, _fpy -> _fpy.side = {side}), _fpy -> _fpy.key)" for side in (1, 2))
    small, large = (_peeled(_less(_table("_fpz.a", n), _table("_fpz.b", n)), n) for n in (CELLS, RETRY_CELLS))
    direct = """concat(transform(array_except(_fpz.a, _fpz.b), _fpy -> named_struct('n', 1, 'key', _fpy)),
        transform(array_except(_fpz.b, _fpz.a), _fpy -> named_struct('n', -1, 'key', _fpy)))"""
    # Equal digests are neighbours; a part takes its second one along, the next part leaves it.
    both = f"""array_sort(concat(transform({a}, _fpy -> named_struct('key', _fpy, 'side', 1)),
        transform({b}, _fpy -> named_struct('key', _fpy, 'side', 2))))"""
    part = f"""filter(slice(_fpu, _fpi * {PER_TABLE} + 1, {PER_TABLE} + 1), (_fpy, _fpj) ->
        if(_fpj = {PER_TABLE}, _fpy.key = _fpu[_fpi * {PER_TABLE} + {PER_TABLE - 1}].key,
           _fpj > 0 or _fpi = 0 or _fpy.key <> _fpu[_fpi * {PER_TABLE} - 1].key))"""
    parts = f"""transform(sequence(0, greatest(0, size(_fpu) - 1) div {PER_TABLE}), _fpi ->
        element_at(transform(array({part}), _fpq -> named_struct('a', {own}, 'b', {other})), 1))"""
    dealt = f"""element_at(transform(array({both}), _fpu ->
        flatten(transform({parts}, _fpz -> coalesce({small}, {large}, {direct})))), 1)"""
    few = f"abs(size({a}) - size({b})) <= {CELLS}"
    return F.expr(f"coalesce(if({few}, {once}, null), {dealt})")


def likeness(a: str, b: str) -> Column:
    """Shared digests over all digests of both sets, from 0 to 1; 1 for two empty sets."""
    both = F.size(a) + F.size(b)
    # In an array of one, so that the difference is worked out once.
    shares = F.transform(F.array(F.size(difference(a, b))), lambda _fpd: F.when(both == 0, 1.0).otherwise((both - _fpd) / (both + _fpd)))
    return F.element_at(shares, 1).cast("double")


def compare_versions(pairs: DataFrame, old: str, new: str) -> DataFrame:
    """Fingerprint two versions of a text per row and say how alike they are.

    Adds ``fingerprint`` and ``new_fingerprint`` (text) and ``near`` (0 to 1) to the columns
    of ``pairs``; ``old`` and ``new`` name its text columns.  Null texts count as empty, and
    repeated rows are compared alike.
    """
    keyed = pairs.withColumns({"_fp_old": digests(F.col(old)), "_fp_new": digests(F.col(new))})
    made = {"fingerprint": fingerprint("_fp_old"), "new_fingerprint": fingerprint("_fp_new"), "near": likeness("_fp_old", "_fp_new")}
    return keyed.withColumns(made).drop("_fp_old", "_fp_new")
