"""Columns that several text operators use."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(column: str | Column = "text") -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def free_name(name: str, taken: Iterable[str]) -> str:
    """``name``, with underscores behind it as long as a column is called so (in any case of letters)."""
    names = {column.lower() for column in taken}
    while name.lower() in names:
        name += "_"
    return name
