"""Small helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(value, literal: bool = False) -> Column:
    """A column from a ``Column`` or a name; with ``literal``, plain values become literals."""
    if isinstance(value, Column):
        return value
    if literal:
        return F.lit(value)
    return F.col(value)
