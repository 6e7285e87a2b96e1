"""Column expressions for identifiers: null guards and output formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def require_present(col: Column | str, name: str) -> Column:
    """Return ``col`` unchanged, raising a query error on a null value.

    The check lives inside the value expression, so every later step that
    reads the column also evaluates the guard.  Spark file readers do not
    enforce ``NOT NULL`` and ``collect_set`` silently drops nulls, so a
    missing id would otherwise merge or vanish without notice.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.raise_error(F.lit(f"null {name} in input"))).otherwise(c)


def format_count_line(item1: Column | str, item2: Column | str, count: Column | str) -> Column:
    """Format one result row as the text line ``item1,item2,count``."""
    return F.concat_ws(",", F.col(item1) if isinstance(item1, str) else item1,
                       F.col(item2) if isinstance(item2, str) else item2,
                       F.col(count) if isinstance(count, str) else count)


def pairs_in(k: Column | str) -> Column:
    """``k(k-1)/2`` as an exact 64-bit integer: the pairs a basket of k products yields."""
    c = F.col(k) if isinstance(k, str) else k
    c = c.cast("bigint")
    # k(k-1) is always even, so shifting right by one divides exactly.
    return F.shiftright(c * (c - F.lit(1)), 1)
