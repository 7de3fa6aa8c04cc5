"""Records with a history: which version was in force at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_end(rows: DataFrame, key: str, start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """``rows`` with the time at which their version ends.

    Rows of one key with the same start form a version. It is in force from
    then until the key's next start; the last one has no end (NULL).
    """
    order = Window.partitionBy(key).orderBy(start)
    versions = rows.select(key, start).distinct().withColumn(end, F.lead(start).over(order))
    return rows.join(versions, [key, start])


def as_of(events: DataFrame, versions: DataFrame, key: str, time: str, start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Each event with every row of the version of its key in force at ``time``."""
    inside = (F.col(time) >= F.col(start)) & (F.col(end).isNull() | (F.col(time) < F.col(end)))
    return events.withColumnRenamed(key, "_key").join(versions, (F.col("_key") == F.col(key)) & inside).drop("_key")
