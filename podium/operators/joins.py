"""Join helpers: broadcasting only a side whose size is checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast by `broadcast_if_small`.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`df` marked for broadcast when it holds at most `max_rows` rows;
    otherwise `df` unchanged, so the join is planned as a shuffle join.

    The check counts at most `max_rows + 1` rows, so it stays cheap however
    large `df` is. Select only the columns the join needs before calling it:
    the bound is on rows, and narrow rows keep the broadcast small.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
