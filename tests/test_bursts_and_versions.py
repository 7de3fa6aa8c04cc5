"""Bursts of messages, and records as they were when a message was published."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from conftest import assert_same_rows, check_against_sql, spark_rows

from podium.operators.versions import as_of, with_end
from podium.sources.topic import MESSAGE_SCHEMA, Topic
from podium.streaming import jobs
from podium.streaming.bursts import Bursts

START = dt.datetime(2026, 3, 1)


def after(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("scale", ["sf001", "odd_dir"])
def test_bursts_match_sql(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    check_against_sql(jobs.topic_bursts(spark, tables_dir), tables_dir, jobs.TOPIC_BURSTS_SQL)


def test_late_messages_join_bursts(spark, scratch):
    """Messages made up for the test; each batch brings some up to 40 hours late."""
    draw = random.Random(1)
    arrived = []
    for n in range(900):
        seconds = n * 300 + draw.choice([0, 60, 119.999999, 120, 240])
        arrived.append((n * 300 + (draw.randrange(40 * 3600) if n % 3 == 0 else 0), n % 2, seconds))
    # One message exactly a pause after another, and one just within it.
    arrived += [(0, 5, 0.0), (0, 5, 120.0), (0, 5, 239.999999), (10**6, 5, 10.0**6)]
    arrived.sort()
    bursts = Bursts(scratch)
    for batch_id, start in enumerate(range(0, len(arrived), 200)):
        rows = [(None, bytearray(3), "t", p, start + k, after(s), 0) for k, (_, p, s) in enumerate(arrived[start : start + 200])]
        for _ in range(1 + batch_id % 2):  # some batches run again, as after a crash
            bursts(spark.createDataFrame(rows, MESSAGE_SCHEMA), batch_id)
    expected = []
    for partition in {p for _, p, _ in arrived}:
        times = sorted(after(s) for _, p, s in arrived if p == partition)
        cuts = [0, *(k for k in range(1, len(times)) if times[k] - times[k - 1] >= dt.timedelta(minutes=2)), len(times)]
        expected += [("t", partition, times[a], times[b - 1], b - a, 3 * (b - a)) for a, b in zip(cuts, cuts[1:], strict=False)]
    assert_same_rows(spark_rows(bursts.read(spark)), expected)
    assert 0 < bursts.open.latest(spark).count() < len(expected)


def test_version_in_force(spark):
    """Against a loop over versions, with ties, gaps and events at the very start."""
    draw = random.Random(2)
    records = [(draw.randrange(5), after(3600 * draw.randrange(1, 9)), n) for n in range(30)]
    events = [(draw.randrange(7), after(1800 * draw.randrange(20)), n) for n in range(200)]
    expected = []
    for key, time, event in events:
        start = max((s for k, s, _ in records if k == key and s <= time), default=None)
        expected += [(event, r) for k, s, r in records if k == key and s == start]
    versions = with_end(spark.createDataFrame(records, "id long, valid_from timestamp, record long"), "id")
    found = as_of(spark.createDataFrame(events, "id long, time timestamp, event long"), versions, "id", "time")
    assert_same_rows(spark_rows(found, ["event", "record"]), expected)


def test_no_other_version_steps_in(spark, scratch):
    """Records and messages made up for the test."""
    history = [(1, "F", "170", after(0)), (1, "F", "171", after(0)), (1, "F", "NA", after(100)), (1, "F", "173", after(200))]
    history = spark.createDataFrame(history, "athlete_id long, sex string, height string, valid_from timestamp")
    history = history.selectExpr("*", "'ABC' AS country_noc", "'60' AS weight")
    value = bytearray(b'{"athlete_id":1,"sport":"Judo"}')
    rows = [(None, value, "t", 0, n, after(s), 0) for n, s in enumerate([-1, 0, 99, 100, 199, 200, 900])]
    inbox = os.path.join(scratch, "inbox")
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(inbox)
    found = jobs.enrich_as_of(spark, Topic("t", path=inbox), history)
    expected = [(1, 170.0, after(0)), (1, 171.0, after(0)), (2, 170.0, after(0)), (2, 171.0, after(0)), (5, 173.0, after(200)), (6, 173.0, after(200))]
    assert_same_rows(spark_rows(found, ["offset", "height", "valid_from"]), expected)
