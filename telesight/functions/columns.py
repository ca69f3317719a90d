"""Small helpers for accepting column names or Column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: str | Column) -> Column:
    """A column name or expression as a ``Column``."""
    return F.col(value) if isinstance(value, str) else value


def as_names(value: str | Sequence[str]) -> list[str]:
    """One column name or several, as a list."""
    return [value] if isinstance(value, str) else list(value)
