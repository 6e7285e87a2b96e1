"""Small column helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of space and the control characters tab to carriage return, which part words.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """The wanted column names, each with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        names.append(name)
    return names


def without_columns(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that results named ``names`` are about to replace."""
    return df.drop(*names)


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def without_white_space(text: str | Column) -> Column:
    """The text with all white space deleted; a null text is empty."""
    return F.regexp_replace(text_or_empty(text), WHITE_SPACE, "")


def document_key(id: str, text: str) -> Column:
    """A 64-bit key of a row's id and text: rows that repeat an id with another text stay apart."""
    return F.xxhash64(F.col(id), F.col(text), F.col(id).isNull(), F.col(text).isNull())
