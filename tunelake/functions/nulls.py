"""Null-check predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def filled(*columns: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
