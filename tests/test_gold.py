"""Gold averages against the SQL statement of the same rules."""

from conftest import check_against_sql

from podium.plans.gold import GOLD_AVG_STATS_SQL, gold_avg_stats, gold_readback


def test_gold_matches_sql(spark, sf001):
    df = gold_avg_stats(spark, sf001)
    cols = ["sport", "medal", "sex", "country_noc", "avg_weight", "avg_height"]
    check_against_sql(df, sf001, GOLD_AVG_STATS_SQL, cols)
    assert df.select("timestamp").distinct().count() == 1


def test_gold_odd_rows(spark, odd_dir):
    df = gold_avg_stats(spark, odd_dir)
    cols = ["sport", "medal", "sex", "country_noc", "avg_weight", "avg_height"]
    check_against_sql(df, odd_dir, GOLD_AVG_STATS_SQL, cols)


def test_gold_readback(spark, sf0001):
    row = gold_readback(spark, sf0001).collect()[0]
    assert row.preview_rows == min(30, row.n_rows)
    assert row.n_rows > 0
