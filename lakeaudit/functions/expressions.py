"""Spark SQL expression text for blanks, strict parsing and rendering.

Wide profiles and fused checks build hundreds of expressions.  Sending each one
through the Python Column API costs a round trip to the JVM per function call,
so operators compose these texts instead and hand Spark a whole projection or
aggregate in one ``selectExpr`` call.
"""

from __future__ import annotations

# The space characters trimmed before a value counts as empty: U+0020, U+00A0,
# U+1680, U+2000 to U+200A, U+202F, U+205F and U+3000.
SPACE_CHARACTERS = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Patterns must match the whole text; they end in \z, since $ would also
# accept a trailing line break.
# Optional sign, digits, optional fraction.
DECIMAL_NUMBER = r"^[+-]?[0-9]+([.][0-9]+)?\z"
# YYYY-MM-DD HH:MM:SS
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# YYYY-MM-DD, optionally followed by a space and HH:MM:SS
TIMESTAMP_OR_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
# YYYY-MM-DD
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

TARGET_TYPES = ("TIMESTAMP", "DATE", "INTEGER", "DECIMAL(18,2)", "DOUBLE", "BOOLEAN")
STAGED_TYPES = ("string", "int", "decimal(18,2)", "double", "timestamp_ntz", "date")


def quote(name: str) -> str:
    """A column reference for any column name."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_sql(e: str) -> str:
    return f"btrim({e}, {text(SPACE_CHARACTERS)})"


def _space_set() -> str:
    return ", ".join(text(ch) for ch in SPACE_CHARACTERS)


def _starts_with_space(e: str) -> str:
    return f"substr({e}, 1, 1) IN ({_space_set()})"


def _ends_with_space(e: str) -> str:
    return f"substr({e}, -1, 1) IN ({_space_set()})"


def blank_to_null_sql(e: str) -> str:
    """The trimmed value, NULL when nothing is left.  Most values neither start
    nor end with a space character, and skip the trim."""
    return (
        f"CASE WHEN {_starts_with_space(e)} OR {_ends_with_space(e)} "
        f"THEN nullif({trim_sql(e)}, '') ELSE nullif({e}, '') END"
    )


def is_empty_sql(e: str) -> str:
    """Not NULL but empty after trimming.  A non-empty all-space value starts
    with a space character, so other values skip the trim."""
    return f"({e} = '' OR ({_starts_with_space(e)} AND {trim_sql(e)} = ''))"


def is_blank_sql(e: str) -> str:
    """NULL, or empty after trimming; never NULL itself."""
    return f"({e} IS NULL OR {is_empty_sql(e)})"


def _when(e: str, pattern: str, then: str) -> str:
    return f"CASE WHEN {e} RLIKE {text(pattern)} THEN {then} END"


def integer_sql(e: str) -> str:
    # Round half away from zero through a wide decimal, then require 32 bits.
    return _when(e, DECIMAL_NUMBER, f"try_cast(try_cast({e} AS decimal(38,0)) AS int)")


def money_sql(e: str) -> str:
    # Round half away from zero to cents; at most 16 integer digits.
    return _when(e, DECIMAL_NUMBER, f"try_cast({e} AS decimal(18,2))")


def double_sql(e: str) -> str:
    return _when(e, DECIMAL_NUMBER, f"try_cast({e} AS double)")


def timestamp_sql(e: str, grammar: str = TIMESTAMP_OR_DATE_TEXT) -> str:
    # The cast rejects dates and times that do not exist (Feb 30, hour 25).
    return _when(e, grammar, f"try_cast({e} AS timestamp_ntz)")


def boolean_sql(e: str) -> str:
    return f"CASE WHEN lower({e}) IN ('true', 'false') THEN lower({e}) = 'true' END"


def parse_typed_sql(e: str, target_type: str) -> str:
    """Text as a profile target type, NULL when not valid.  ``TIMESTAMP`` takes a
    date with an optional time, ``DATE`` a date only."""
    t = target_type.upper()
    if t == "TIMESTAMP":
        return timestamp_sql(e, TIMESTAMP_OR_DATE_TEXT)
    if t == "DATE":
        return _when(e, DATE_TEXT, f"try_cast({e} AS date)")
    if t == "INTEGER":
        return integer_sql(e)
    if t == "DECIMAL(18,2)":
        return money_sql(e)
    if t == "DOUBLE":
        return double_sql(e)
    if t == "BOOLEAN":
        return boolean_sql(e)
    raise ValueError(f"unknown target type {target_type!r}")


def render_typed_sql(e: str, target_type: str) -> str:
    """Text form of a parsed value: ISO times, plain integers, two-place decimals."""
    t = target_type.upper()
    if t == "TIMESTAMP":
        return f"date_format({e}, 'yyyy-MM-dd HH:mm:ss')"
    if t == "DATE":
        return f"date_format({e}, 'yyyy-MM-dd')"
    return f"CAST({e} AS string)"


def sortable_number_sql(e: str, target_type: str) -> str:
    """A parsed value as a double in the same order."""
    t = target_type.upper()
    if t == "TIMESTAMP":
        return f"CAST(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {e}) AS double)"
    if t == "DATE":
        return f"CAST(unix_date({e}) AS double)"
    if t == "BOOLEAN":
        return f"CAST(CAST({e} AS int) AS double)"
    return f"CAST({e} AS double)"


def parse_lenient_sql(e: str, staged_type: str) -> str:
    """Untrimmed text as a staged type, NULL when NULL or not valid.  Timestamps
    need the full ``YYYY-MM-DD HH:MM:SS`` form; a date takes the date part of
    such a text."""
    t = staged_type.lower()
    if t == "string":
        return e
    if t == "int":
        return integer_sql(e)
    if t == "decimal(18,2)":
        return money_sql(e)
    if t == "double":
        return double_sql(e)
    if t == "timestamp_ntz":
        return timestamp_sql(e, TIMESTAMP_TEXT)
    if t == "date":
        return f"to_date({timestamp_sql(e, TIMESTAMP_TEXT)})"
    raise ValueError(f"unknown staged type {staged_type!r}")


def cast_fails_sql(e: str, staged_type: str) -> str:
    """True when a non-NULL value does not convert to the staged type."""
    if staged_type.lower() == "string":
        return "false"
    return f"({e} IS NOT NULL AND ({parse_lenient_sql(e, staged_type)}) IS NULL)"


def parse_strict_sql(e: str, staged_type: str, label: str) -> str:
    """As :func:`parse_lenient_sql`, but a value that fails raises an error in the
    task that meets it, so the whole query fails and returns no rows."""
    if staged_type.lower() == "string":
        return e
    parsed = parse_lenient_sql(e, staged_type)
    message = f"concat({text(f'cannot cast {label} to {staged_type}: ')}, {e})"
    return (
        f"CAST(CASE WHEN {e} IS NULL THEN NULL WHEN ({parsed}) IS NOT NULL THEN {parsed} "
        f"ELSE raise_error({message}) END AS {staged_type})"
    )


def named_struct(fields: list[tuple[str, str]]) -> str:
    return "named_struct(" + ", ".join(f"{text(k)}, {v}" for k, v in fields) + ")"


def rows_of(structs: list[str]) -> str:
    """One output row per struct of a single input row."""
    return "inline(array(" + ", ".join(structs) + "))"
