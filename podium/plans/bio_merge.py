"""Merging new extracts of athlete records into the stored bio table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.merge import merge_extract
from podium.sinks.versions import VersionedTables
from podium.sources.landing import named_rows
from podium.sources.tables import ATHLETE_BIO, LANDING_CSV, read_table
from podium.workspace import new_run_dir

INTEGER = r"^[+-]?[0-9]+$"


def split_extract(lines: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (file, line_no and the columns) and rejected lines of an extract.

    A line is rejected if it has too few or too many fields or its athlete_id
    is no 64-bit integer.
    """
    rows = named_rows(lines, columns)
    number = F.when(F.col("athlete_id").rlike(INTEGER), F.col("athlete_id").try_cast("long"))
    accepted = F.coalesce(F.col("complete") & number.isNotNull(), F.lit(False))
    return (
        rows.where(accepted).withColumn("athlete_id", number).select("file", "line_no", *columns),
        rows.where(~accepted).select("file", "line_no", "line"),
    )


def merge_bio(store: VersionedTables, lines: DataFrame) -> DataFrame:
    """Merge the extract in ``lines`` (file, line_no, line) into the stored
    bio table; return every row of the merged table with its ``change``.

    Rejected lines go to the table ``rejected`` of the new version.
    """
    stored = store.read(ATHLETE_BIO).drop("change")
    accepted, rejected = split_extract(lines, stored.columns)
    store.replace(**{ATHLETE_BIO: merge_extract(stored, accepted, "athlete_id"), "rejected": rejected})
    return store.read(ATHLETE_BIO)


def bio_extract_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bio table merged with the athlete files of the landing zone."""
    store = VersionedTables(spark, new_run_dir(spark, "bio"))
    store.replace(**{ATHLETE_BIO: read_table(spark, tables_dir, ATHLETE_BIO)})
    lines = read_table(spark, tables_dir, LANDING_CSV)
    return merge_bio(store, lines.where(F.col("file").startswith(f"{ATHLETE_BIO}/")))
