"""Feature helpers shared by the models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label given to a missing or blank category, so encoders see a named level.
MISSING = "(missing)"


def category(c: str | Column) -> Column:
    """A categorical value, with NULL and blank text folded into one level."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull() | (F.trim(col) == ""), F.lit(MISSING)).otherwise(col)
