"""Lake sinks: Parquet folders replaced on each write."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def overwrite_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Replace the Parquet folder at `path` with the rows of `df`.

    With `partition_by`, only the partitions present in `df` are replaced
    (dynamic partition overwrite), which makes a re-run of one batch
    idempotent without touching the others.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)
    return path


def overwrite_counted(df: DataFrame, path: str) -> int:
    """Replace the folder at `path` with `df`; return the rows written, counted
    on the rows flowing into the write."""
    observation = Observation("written")
    overwrite_table(df.observe(observation, F.count(F.lit(1)).alias("n")), path)
    return int(observation.get["n"])


def append_table(df: DataFrame, path: str) -> str:
    """Add the rows of `df` to the Parquet folder at `path`."""
    df.write.mode("append").parquet(path)
    return path


def written(spark: SparkSession, path: str) -> DataFrame:
    """Read back what a sink wrote."""
    return spark.read.parquet(path)


def written_so_far(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at `path`; no rows where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def preview(df: DataFrame, n: int = 30) -> DataFrame:
    """The first `n` rows, as a DataFrame for the caller to show or collect."""
    return df.limit(n)
