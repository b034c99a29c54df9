"""What counts as blank text.

Raw values are compared untrimmed everywhere except where a rule asks whether a
value is *populated*.  There, a value is blank when it is NULL or consists only of
Unicode space separators.  Tabs and newlines are content, not padding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeaudit.functions.expressions import is_blank_sql, quote


def is_blank(name: str) -> Column:
    """True when column ``name`` is NULL or empty after trimming; never NULL."""
    return F.expr(is_blank_sql(quote(name)))
