"""Medal normalisation: missing or null-like medal text becomes one label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.rules import NO_MEDAL


def normalize_medal(
    c: str | Column,
    null_tokens: Sequence[str],
    default: str = NO_MEDAL,
) -> Column:
    """`default` when the value is NULL, blank after trimming spaces, or one of
    `null_tokens` ignoring case; otherwise the value with outer spaces removed.

    Only U+0020 is trimmed, so a value such as a tab followed by NA stays as it
    is, and real medals keep their case.
    """
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.trim(col)
    missing = col.isNull() | (trimmed == "") | F.lower(trimmed).isin(*null_tokens)
    return F.when(missing, F.lit(default)).otherwise(trimmed)
