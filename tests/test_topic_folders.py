"""Streaming jobs over a topic captured as a folder of files, and over one without messages.

All messages and athletes are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import spark_rows
from pyspark.sql import functions as F

from podium.plans.topic import results_topic
from podium.sources.tables import ATHLETE_BIO, RESULT_MESSAGES, table_path
from podium.sources.topic import MESSAGE_SCHEMA
from podium.streaming import jobs

DAY = dt.datetime(2026, 3, 1)
JUDO, GOLF = b'{"athlete_id":1,"sport":"Judo","medal":"Gold"}', b'{"athlete_id":2,"sport":"Golf"}'
MESSAGES = [(0, JUDO), (1, JUDO), (120, GOLF)]  # minutes after the day's start, value


@pytest.fixture(params=["messages", "no messages"])
def topic_dir(request, spark, scratch) -> tuple[str, bool]:
    """A tables folder, and whether its topic holds messages."""
    filled = request.param == "messages"
    rows = [(None, bytearray(v), "in", 0, n, DAY + dt.timedelta(minutes=m), 0) for n, (m, v) in enumerate(MESSAGES)]
    spark.createDataFrame(rows if filled else [], MESSAGE_SCHEMA).repartition(3).write.parquet(table_path(scratch, RESULT_MESSAGES))
    bio = [(1, "Male", "KOR", "170", "70"), (2, "Female", "NOR", "180", "60")]
    columns = "athlete_id long, sex string, country_noc string, height string, weight string"
    spark.createDataFrame(bio, columns).write.parquet(table_path(scratch, ATHLETE_BIO))
    return scratch, filled


def check(df, columns: list[str], filled: bool, expected: list[tuple]) -> None:
    assert sorted(spark_rows(df, columns)) == (sorted(expected) if filled else [])


def test_output_topic(spark, topic_dir):
    tables_dir, filled = topic_dir
    found = jobs.output_topic_readback(spark, tables_dir)
    check(found, ["sport", "medal", "sex", "avg_height"], filled, [("Judo", "Gold", "Male", 170.0), ("Golf", "No medal", "Female", 180.0)])


def test_bio_as_of_message(spark, topic_dir):
    tables_dir, filled = topic_dir
    history = jobs.read_table(spark, tables_dir, ATHLETE_BIO).withColumn("valid_from", F.lit(DAY + dt.timedelta(minutes=1)))
    found = jobs.enrich_as_of(spark, results_topic(tables_dir), history)
    check(found, ["offset", "sport", "height"], filled, [(1, "Judo", 170.0), (2, "Golf", 180.0)])


def test_message_dedup(spark, topic_dir):
    tables_dir, filled = topic_dir
    check(jobs.stream_message_dedup(spark, tables_dir), ["partition", "offset"], filled, [(0, 0), (0, 2)])


def test_running_stats(spark, topic_dir):
    tables_dir, filled = topic_dir
    found = jobs.stream_running_stats(spark, tables_dir)
    check(found, ["sport", "n_results", "avg_weight"], filled, [("Judo", 2, 70.0), ("Golf", 1, 60.0)])


def test_static_enrichment(spark, topic_dir):
    tables_dir, filled = topic_dir
    found = jobs.stream_static_enrichment(spark, tables_dir)
    check(found, ["offset", "country_noc"], filled, [(0, "KOR"), (1, "KOR"), (2, "NOR")])


def test_windowed_stats(spark, topic_dir):
    tables_dir, filled = topic_dir
    found = jobs.stream_windowed_stats(spark, tables_dir)
    check(found, ["window_start", "sport", "n_results"], filled, [(DAY, "Judo", 2), (DAY, "Golf", 1)])


def test_bursts(spark, topic_dir):
    tables_dir, filled = topic_dir
    found = jobs.topic_bursts(spark, tables_dir)
    check(found, ["first_ts", "n_messages"], filled, [(DAY, 2), (DAY + dt.timedelta(hours=2), 1)])
