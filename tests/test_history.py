"""Replay removal on dense histories, checked against a plain loop."""

import datetime as dt
import random

import pytest

from conftest import assert_same_rows, spark_rows

from podium.operators.history import drop_replays

SCHEMA = "sport string, medal string, sex string, country_noc string, avg_height double, avg_weight double, calculation_timestamp timestamp"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def loop_drop_replays(rows, window_s):
    """Keep a row when it is more than `window_s` after its group's last kept row."""
    last, kept = {}, []
    for r in sorted(set(rows), key=lambda r: r[6]):
        prev = last.get(r[:6])
        if prev is None or (r[6] - prev) > dt.timedelta(seconds=window_s):
            kept.append(r)
            last[r[:6]] = r[6]
    return kept


def history(seed):
    """A made-up history: one hot group written every few minutes for days,
    rows exactly one window apart, exact copies, NULL keys and -0.0."""
    rng = random.Random(seed)
    hot = ("Rowing", "Gold", "Male", "NOR", 190.25, 88.5)
    rows = []
    t = T0
    for _ in range(3000):
        t += dt.timedelta(seconds=rng.choice([1, 30, 299, 300, 301, 599, 600, 601]), microseconds=rng.choice([0, 0, 1, 999999]))
        rows.append((*hot, t))
        if rng.random() < 0.1:
            rows.append((*hot, t))
    edge = ("Judo", None, "Female", None, 0.0, None)
    for i in range(200):
        rows.append((*edge, T0 + dt.timedelta(seconds=600 * i)))
        rows.append((*edge[:4], -0.0, None, T0 + dt.timedelta(seconds=600 * i, microseconds=1)))
    for i in range(300):
        group = ("Sailing", rng.choice(["Gold", "Silver", None]), "Male", rng.choice(["DEN", "FIN"]), 180.0, 75.0)
        rows.append((*group, T0 + dt.timedelta(seconds=rng.randrange(0, 20000))))
    return rows


@pytest.mark.parametrize("seed,window_s", [(1, 600), (2, 600), (3, 1), (4, 0), (5, 7200)])
def test_drop_replays_matches_loop(spark, seed, window_s):
    rows = history(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = spark_rows(drop_replays(df, window_s))
    assert_same_rows(got, loop_drop_replays(rows, window_s))


def test_drop_replays_no_python_stage(spark):
    df = spark.createDataFrame(history(6), SCHEMA)
    out = drop_replays(df, 600)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
