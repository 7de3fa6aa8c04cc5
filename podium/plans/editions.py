"""Figures over all games so far, kept up edition by edition."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from podium.operators.editions import SUMMARY, edition_summaries, games_so_far
from podium.sinks.lake import overwrite_table
from podium.sources.tables import ATHLETE_BIO, EVENT_RESULTS, GAMES, read_table
from podium.workspace import new_run_dir


def add_editions(results: DataFrame, bio: DataFrame, path: str) -> None:
    """Store the summaries of the editions in ``results``.

    ``results`` holds all rows of these editions. A summary that is already
    there is replaced; those of other editions are neither read nor touched.
    """
    known = results.where("edition_id IS NOT NULL")
    overwrite_table(edition_summaries(known, bio), path, ("edition_id",))


def edition_summary_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athlete numbers and height quartiles of each season and sport, up to each year."""
    path = os.path.join(new_run_dir(spark, "editions"), "summaries")
    add_editions(read_table(spark, tables_dir, EVENT_RESULTS), read_table(spark, tables_dir, ATHLETE_BIO), path)
    return games_so_far(spark.read.schema(SUMMARY).parquet(path), read_table(spark, tables_dir, GAMES))
