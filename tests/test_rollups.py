"""Gold averages at all levels, and figures merged over editions."""

from __future__ import annotations

import math
import os
from itertools import product

import pytest
from conftest import check_against_sql, duck, spark_rows

from podium.operators.editions import SUMMARY, games_so_far
from podium.plans.editions import add_editions, edition_summary_rollup
from podium.plans.gold import GOLD_ALL_LEVELS_SQL, all_levels, gold_all_levels
from podium.plans.sql_rules import BATCH_BIO
from podium.rules import GROUP_KEYS
from podium.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf001", "odd_dir"])
def test_every_level_matches_sql(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    levels = gold_all_levels(spark, tables_dir)
    check_against_sql(levels, tables_dir, GOLD_ALL_LEVELS_SQL)
    totals = levels.groupBy("level").sum("n_results").collect()
    assert len(totals) == 16 and len({r[1] for r in totals}) == 1


def exact_figures(tables_dir: str) -> dict[tuple, tuple]:
    """Row number, distinct athletes and sorted heights for each season, year and sport."""
    con = duck(tables_dir)
    rows = con.execute(
        "SELECT season, year, sport, athlete_id FROM athlete_event_results JOIN games USING (edition_id) WHERE athlete_id IS NOT NULL"
    ).fetchall()
    heights: dict[int, list[float]] = {}
    for athlete, height in con.execute(f"SELECT athlete_id, height FROM ({BATCH_BIO})").fetchall():
        heights.setdefault(athlete, []).append(height)
    found = {}
    for season, year, sport in {r[:3] for r in rows}:
        athletes = [a for s, y, p, a in rows if (s, p) == (season, sport) and y <= year]
        found[season, year, sport] = len(athletes), len(set(athletes)), sorted(h for a in athletes for h in heights.get(a, []))
    return found


def check_figures(rows: list[tuple], tables_dir: str) -> None:
    exact = exact_figures(tables_dir)
    assert {r[:3] for r in rows} == set(exact) and len(rows) == len(exact)
    for row in rows:
        n_rows, athletes, heights = exact[row[:3]]
        assert row[3] == n_rows and row[5] == len(heights)
        assert abs(row[4] - athletes) <= (0.05 * athletes if athletes >= 100 else 0)
        for q, value in zip((0.25, 0.5, 0.75), row[6:], strict=True):
            if not heights:
                assert value is None
                continue
            rank, slack = math.ceil(q * len(heights)), max(1, 0.01 * len(heights))
            ranks = [n for n, h in enumerate(heights, 1) if h == value]
            assert ranks and ranks[0] - slack <= rank <= ranks[-1] + slack


@pytest.mark.parametrize("scale", ["sf0001", "odd_dir"])
def test_figures_over_all_games(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    check_figures(spark_rows(edition_summary_rollup(spark, tables_dir)), tables_dir)


def test_editions_may_come_in_any_order(spark, scratch, odd_dir):
    results, bio, games = (read_table(spark, odd_dir, t) for t in ("athlete_event_results", "athlete_bio", "games"))
    path = os.path.join(scratch, "summaries")
    for part in (2, 0, 1, 0):  # the last one replaces what is there
        add_editions(results.where(f"edition_id % 3 = {part}"), bio, path)
    found = games_so_far(spark.read.schema(SUMMARY).parquet(path), games)
    check_figures(spark_rows(found), odd_dir)


def test_athletes_count_once_at_every_level(spark):
    """Athletes made up for the test: one in two sports, one with two records, one without a sex."""
    results = [(1, "Judo", "Gold"), (1, "Judo", None), (1, "Golf", "Gold"), (2, "Judo", "Gold"), (3, "Golf", None), (4, "Judo", "Gold")]
    bio = [(1, "F", "NOR"), (2, "F", "NOR"), (2, "F", "SWE"), (3, None, "NOR"), (4, "F", "NOR")]
    found = all_levels(
        spark.createDataFrame(results, "athlete_id long, sport string, medal string"),
        spark.createDataFrame([(*b, "170", "70") for b in bio], "athlete_id long, sex string, country_noc string, height string, weight string"),
    )
    pairs = [(a, (s, m or "No medal", x, c)) for a, s, m in results for b, x, c in bio if a == b]
    expected = {}
    for used in product((False, True), repeat=4):
        level = ",".join(k for k, u in zip(GROUP_KEYS, used, strict=True) if u)
        for athlete, group in pairs:
            key = level, *(g if u else None for g, u in zip(group, used, strict=True))
            expected.setdefault(key, []).append(athlete)
    rows = {tuple(r[:5]): (r.n_results, r.n_athletes) for r in found.collect()}
    assert rows == {k: (len(v), len(set(v))) for k, v in expected.items()}
