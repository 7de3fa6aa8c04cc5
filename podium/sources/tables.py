"""Lake table access: Parquet tables kept as `<folder>/<name>.parquet`.

Readers return lazy DataFrames; Catalyst prunes the columns a job selects and
pushes its filters into the Parquet scan, so selecting early costs nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Source tables of the athlete pipelines.
ATHLETE_BIO = "athlete_bio"
EVENT_RESULTS = "athlete_event_results"
RESULT_MESSAGES = "result_messages"
LANDING_CSV = "landing_csv"
ENRICHED_STATS = "enriched_stats"
GAMES = "games"

SOURCE_TABLES = (ATHLETE_BIO, EVENT_RESULTS, RESULT_MESSAGES, LANDING_CSV, ENRICHED_STATS, GAMES)


def table_path(folder: str, name: str) -> str:
    """Path of table `name` inside `folder`."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy DataFrame over table `name` of `folder`."""
    return spark.read.parquet(table_path(folder, name))


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Lazy DataFrame over a Parquet folder written by a lake stage."""
    return spark.read.parquet(path)
