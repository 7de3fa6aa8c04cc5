"""Relational sources and sinks over JDBC, and range-split parallel reads.

A whole-table JDBC read without partitioning options runs as one task. For
large tables the read is split into id ranges, one query per range; the
first range also takes ids below the lower bound and NULL ids, the last one
ids above the upper bound, so the bounds only shape the split and never drop
a row. :func:`id_range_predicates` builds those ranges; they serve
``spark.read.jdbc(predicates=...)`` and any other source whose filters push
down, such as Parquet.

The JDBC driver jar must be on the session's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_properties(user: str, password: str, driver: str | None = None) -> dict[str, str]:
    """Connection properties for Spark's JDBC reader and writer."""
    props = {"user": user, "password": password}
    if driver:
        props["driver"] = driver
    return props


def id_ranges(lower: int, upper: int, n: int) -> list[tuple[int | None, int | None]]:
    """Half-open [start, end) ranges covering all integers in n parts; the
    first starts at -inf (None), the last ends at +inf (None)."""
    if n < 1:
        raise ValueError("need at least one range")
    if upper <= lower or n == 1:
        return [(None, None)]
    n = min(n, upper - lower)
    stride = (upper - lower) // n
    bounds = [lower + i * stride for i in range(1, n)]
    starts = [None, *bounds]
    ends = [*bounds, None]
    return list(zip(starts, ends))


def id_range_predicates(column: str, lower: int, upper: int, n: int) -> list[str]:
    """SQL WHERE clauses, one per range; NULL ids fall in the first."""
    out = []
    for i, (start, end) in enumerate(id_ranges(lower, upper, n)):
        parts = []
        if start is not None:
            parts.append(f"{column} >= {start}")
        if end is not None:
            parts.append(f"{column} < {end}")
        clause = " AND ".join(parts) if parts else "1 = 1"
        if i == 0:
            clause = f"({clause}) OR {column} IS NULL" if parts else clause
        out.append(clause)
    return out


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    readers: int | None = None,
) -> DataFrame:
    """Whole-table JDBC read, split into `readers` id ranges when given."""
    if column is None or readers is None or readers <= 1:
        return spark.read.jdbc(url, table, properties=properties)
    predicates = id_range_predicates(column, int(lower), int(upper), int(readers))
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties)


def read_jdbc_capped(
    spark: SparkSession, url: str, table: str, n: int, properties: dict[str, str]
) -> DataFrame:
    """At most `n` rows of a table, the limit applied by the database."""
    return spark.read.jdbc(url, f"(SELECT * FROM {table} LIMIT {int(n)}) AS capped", properties=properties)


def read_jdbc_latest(
    spark: SparkSession,
    url: str,
    table: str,
    order_column: str,
    n: int,
    properties: dict[str, str],
) -> DataFrame:
    """The `n` rows with the greatest `order_column`, sorted and cut by the database."""
    query = f"(SELECT * FROM {table} ORDER BY {order_column} DESC LIMIT {int(n)}) AS latest"
    return spark.read.jdbc(url, query, properties=properties)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a table, creating it when absent."""
    df.write.jdbc(url, table, mode="append", properties=properties)
