"""Merging an extract into a stored table, key by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEPT, NEW, UNCHANGED, CHANGED = "kept", "new", "unchanged", "changed"


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row: equal for rows equal in all columns, NULLs included."""
    text = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(text.cast("binary"), 256))


def changes_by_key(stored: DataFrame, extract: DataFrame, key: str) -> DataFrame:
    """(key, change) for every key of both tables, comparing sets of rows.

    ``kept``: not in the extract; ``new``: not in the stored table;
    ``unchanged``: the same distinct rows in both; else ``changed``. Only keys
    and digests of rows are shuffled.
    """
    columns = stored.columns

    def digests(rows: DataFrame, side: str) -> DataFrame:
        sides = [F.lit(side == name).alias(name) for name in ("before", "after")]
        return rows.select(key, row_digest(columns).alias("_row"), *sides)

    rows = digests(stored, "before").unionByName(digests(extract, "after"))
    rows = rows.groupBy(key, "_row").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    change = (
        F.when(~F.max("after"), KEPT).when(~F.max("before"), NEW)
        .when(F.every(F.col("before") & F.col("after")), UNCHANGED).otherwise(CHANGED)
    )
    return rows.groupBy(key).agg(change.alias("change"))


def merge_extract(stored: DataFrame, extract: DataFrame, key: str) -> DataFrame:
    """The stored rows with those of every key in the extract replaced by the
    key's distinct extract rows, and the key's ``change``.

    Other keys keep their rows as they are, repeats included. Rows without a
    key stay; an extract row without one is ignored.
    """
    extract = extract.select(*stored.columns).where(F.col(key).isNotNull())
    marks = changes_by_key(stored, extract, key)
    replaced = marks.where(F.col("change") != KEPT)
    kept = stored.join(replaced.select(key), key, "left_anti").withColumn("change", F.lit(KEPT))
    return kept.unionByName(extract.distinct().join(replaced, key).select(*stored.columns, "change"))
