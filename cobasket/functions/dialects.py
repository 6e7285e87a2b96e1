"""The two input dialects for ``order,product`` lines, as column expressions.

``text`` dialect: a line is two optionally signed ASCII decimal numbers
separated by one comma; any characters U+0000..U+0020 may surround each
number (this also absorbs a final carriage return).  Anything else, an empty
line included, is invalid.

``csv`` dialect: a final carriage return is ignored and an empty line is
skipped (neither valid nor invalid).  Otherwise the line is split at commas;
each of the first two fields may be wrapped in double quotes and must be an
optionally signed ASCII decimal number with no spaces or tabs; fields past
the second are ignored.

In both dialects each number must fit a signed 32-bit integer; leading plus
signs and leading zeros are accepted.

Everything here is a JVM-side expression (regular expressions and casts),
so validation runs inside whole-stage code generation with no Python UDF.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal number, ASCII digits only.
_NUMBER = r"[+-]?[0-9]+"
# Characters U+0000 to U+0020, the set the text dialect trims around a number.
_PAD = r"[\x00-\x20]*"

TEXT_LINE_PATTERN = rf"^{_PAD}{_NUMBER}{_PAD},{_PAD}{_NUMBER}{_PAD}\z"

# A csv field: either quoted or bare, same number syntax inside.
_CSV_FIELD = rf'(?:"{_NUMBER}"|{_NUMBER})'
CSV_LINE_PATTERN = rf"(?s)^{_CSV_FIELD},{_CSV_FIELD}(?:,.*|\r)?\z"

DIALECTS = ("text", "csv")


@dataclass(frozen=True)
class ParsedLine:
    """Expressions describing one parsed line.

    ``ids`` holds ``order_id`` and ``product_id``, which are 32-bit values, null
    when the line is not valid; it judges the line once for both.  ``valid`` is
    true for a valid line; ``skipped`` is true for a line the dialect ignores without classifying it (only empty csv lines).
    """

    ids: Column
    order_id: Column
    product_id: Column
    valid: Column
    skipped: Column


def _parsed(line: Column, pattern: str, skipped: Column) -> ParsedLine:
    """Read the first two fields of lines that match ``pattern``.

    The pattern only judges a line; cutting it at its commas costs far less than capturing groups.
    """

    def number(field: Column) -> Column:
        # try_cast passes over the characters up to U+0020 around a number and yields
        # null on 32-bit overflow instead of failing the query.
        return F.replace(field, F.lit('"')).try_cast("int")

    order = number(F.substring_index(line, ",", 1))
    product = number(F.substring_index(F.substring_index(line, ",", 2), ",", -1))
    ids = F.when(line.rlike(pattern), F.struct(order.alias("order_id"), product.alias("product_id")))
    order, product = ids["order_id"], ids["product_id"]
    return ParsedLine(ids, order, product, order.isNotNull() & product.isNotNull(), skipped)


def parse_text_line(line: Column | str) -> ParsedLine:
    """Parse a line by the text dialect."""
    c = F.col(line) if isinstance(line, str) else line
    return _parsed(c, TEXT_LINE_PATTERN, F.lit(False))


def parse_csv_line(line: Column | str) -> ParsedLine:
    """Parse a line by the csv dialect."""
    c = F.col(line) if isinstance(line, str) else line
    return _parsed(c, CSV_LINE_PATTERN, c.isin("", "\r"))


def parse_line(line: Column | str, dialect: str) -> ParsedLine:
    """Parse a line by the named dialect, ``"text"`` or ``"csv"``."""
    if dialect == "text":
        return parse_text_line(line)
    if dialect == "csv":
        return parse_csv_line(line)
    raise ValueError(f"unknown dialect {dialect!r}; expected one of {DIALECTS}")
