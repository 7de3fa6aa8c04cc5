"""Analytic reports over result/bio pairs (batch rules).

Each job reads the source tables of a folder and returns a lazy DataFrame.
They share the pairing of :mod:`podium.operators.pairs`: result rows are
collapsed per athlete before the join, so no report shuffles raw result rows
by athlete_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.medals import normalize_medal
from podium.operators.joins import broadcast_if_small
from podium.operators.pairs import MULTIPLICITY, pair_means, weighted_pairs
from podium.operators.prepare import normalized_results, valid_bio
from podium.operators.profiles import (
    group_means,
    measure_profile,
    nearest_rank_quantiles,
    outliers,
    ranked_top,
)
from podium.operators.stats import average_stats
from podium.operators.validation import medal_table
from podium.plans.sql_rules import BATCH_BIO, BATCH_RESULTS, medal_rule
from podium.plans.sql_rules import half_up_mean as _mean
from podium.rules import BATCH, GROUP_KEYS
from podium.sources.tables import ATHLETE_BIO, EVENT_RESULTS, GAMES, read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, EVENT_RESULTS), read_table(spark, tables_dir, ATHLETE_BIO)


def _pairs(spark: SparkSession, tables_dir: str, result_cols=("athlete_id", "sport")) -> DataFrame:
    results, bio = _inputs(spark, tables_dir)
    prepared = normalized_results(results, BATCH).select(*result_cols)
    return weighted_pairs(prepared, valid_bio(bio, BATCH))


def group_stats_with_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold averages with the pair count and distinct athletes behind each group."""
    results, bio = _inputs(spark, tables_dir)
    return average_stats(results, bio, BATCH, count_name="n_results", athletes_name="n_athletes")


def athlete_weighted_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group averages where each athlete record counts once per group.

    An athlete joins a group through any of their result rows; distinct
    result keys meet distinct bio records, so each (athlete_id, height,
    weight) record appears once per group.
    """
    results, bio = _inputs(spark, tables_dir)
    res = normalized_results(results, BATCH).filter(F.col("athlete_id").isNotNull()).distinct()
    records = valid_bio(bio, BATCH).distinct()
    pairs = res.join(records, "athlete_id").withColumn(MULTIPLICITY, F.lit(1))
    return pair_means(pairs, GROUP_KEYS, count_name="n_athletes")


def avg_stats_by_edition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair count and averages per edition year, season and sport.

    The editions table is broadcast when its size check passes, so result
    rows are not shuffled by edition before they are collapsed per athlete.
    """
    results, bio = _inputs(spark, tables_dir)
    games = read_table(spark, tables_dir, GAMES).select("edition_id", "year", "season")
    res = results.select("athlete_id", "edition_id", "sport").join(broadcast_if_small(games), "edition_id")
    pairs = weighted_pairs(res.drop("edition_id"), valid_bio(bio, BATCH))
    return group_means(pairs, ["year", "season", "sport"])


def medal_table_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold, silver, bronze and entry counts per country code."""
    return medal_table(read_table(spark, tables_dir, EVENT_RESULTS))


def measure_profile_by_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, min, max, mean and sample deviation of height and weight per sport and sex."""
    return measure_profile(_pairs(spark, tables_dir), ["sport", "sex"])


def top_tallest_countries(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per sex, the k countries with the greatest average height over pairs."""
    stats = group_means(_pairs(spark, tables_dir), ["sex", "country_noc"]).drop("avg_weight")
    order = [F.col("avg_height").desc(), F.col("n_results").desc(), F.col("country_noc").asc_nulls_last()]
    top = ranked_top(stats, "sex", order, k)
    return top.select("sex", F.col("rank").cast("int"), "country_noc", "n_results", "avg_height")


def height_outliers_by_sport_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athlete heights more than three standard deviations from their sport and sex mean."""
    return outliers(_pairs(spark, tables_dir), ["sport", "sex"], "height", 3.0)


def approx_height_quantiles_by_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of valid height per sport over pairs (exact nearest rank)."""
    return nearest_rank_quantiles(_pairs(spark, tables_dir), "sport", "height")


def approx_distinct_athletes_by_sport(
    spark: SparkSession, tables_dir: str, exact: bool = True, rsd: float = 0.01
) -> DataFrame:
    """Result rows and distinct athletes per sport and season.

    The editions table is broadcast when its size check passes, so result
    rows are not shuffled for that join. By default the distinct count is
    exact: rows are first counted per (sport, season, athlete_id), which
    map-side aggregation keeps small, then counted per group. exact=False
    uses a HyperLogLog++ sketch instead.
    """
    results = read_table(spark, tables_dir, EVENT_RESULTS)
    games = read_table(spark, tables_dir, GAMES).select("edition_id", "season")
    rows = results.filter(F.col("athlete_id").isNotNull()).select("edition_id", "sport", "athlete_id")
    rows = rows.join(broadcast_if_small(games), "edition_id")
    if not exact:
        return rows.groupBy("sport", "season").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("athlete_id", rsd).cast("long").alias("n_athletes"),
        )
    per_athlete = rows.groupBy("sport", "season", "athlete_id").agg(F.count(F.lit(1)).alias("_c"))
    return per_athlete.groupBy("sport", "season").agg(
        F.sum("_c").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_athletes")
    )


# ---------------------------------------------------------------------------
# The same reports as plain SQL over row-level pairs (DuckDB dialect), used by
# the tests as an independent statement of what each report returns.

# Row-level pairs of normalised results and valid bio rows.
PAIRS_SQL = f"""
SELECT r.athlete_id, r.sport, r.medal, b.sex, b.country_noc, b.height, b.weight
FROM ({BATCH_RESULTS}) r JOIN ({BATCH_BIO}) b ON r.athlete_id = b.athlete_id
"""

GROUP_STATS_WITH_COUNTS_SQL = f"""
SELECT sport, medal, sex, country_noc, count(*) AS n_results,
       count(DISTINCT athlete_id) AS n_athletes,
       {_mean('height')} AS avg_height, {_mean('weight')} AS avg_weight
FROM ({PAIRS_SQL}) GROUP BY ALL
"""

ATHLETE_WEIGHTED_AVERAGES_SQL = f"""
SELECT sport, medal, sex, country_noc, count(*) AS n_athletes,
       {_mean('height')} AS avg_height, {_mean('weight')} AS avg_weight
FROM (SELECT DISTINCT sport, medal, sex, country_noc, athlete_id, height, weight FROM ({PAIRS_SQL}))
GROUP BY ALL
"""

AVG_STATS_BY_EDITION_SQL = f"""
SELECT g.year, g.season, r.sport, count(*) AS n_results,
       {_mean('b.height')} AS avg_height, {_mean('b.weight')} AS avg_weight
FROM athlete_event_results r
JOIN games g ON r.edition_id = g.edition_id
JOIN ({BATCH_BIO}) b ON r.athlete_id = b.athlete_id
GROUP BY ALL
"""

_BATCH_MEDAL = medal_rule("medal", BATCH.null_tokens)

MEDAL_TABLE_BY_COUNTRY_SQL = f"""
SELECT country_noc,
       sum(CASE WHEN {_BATCH_MEDAL} = 'Gold' THEN 1 ELSE 0 END) AS gold,
       sum(CASE WHEN {_BATCH_MEDAL} = 'Silver' THEN 1 ELSE 0 END) AS silver,
       sum(CASE WHEN {_BATCH_MEDAL} = 'Bronze' THEN 1 ELSE 0 END) AS bronze,
       count(*) AS entries
FROM athlete_event_results GROUP BY country_noc
"""

MEASURE_PROFILE_BY_SPORT_SQL = f"""
SELECT sport, sex, count(*) AS n,
       min(height) AS min_height, max(height) AS max_height, avg(height) AS avg_height,
       stddev_samp(height) AS sd_height,
       min(weight) AS min_weight, max(weight) AS max_weight, avg(weight) AS avg_weight,
       stddev_samp(weight) AS sd_weight
FROM ({PAIRS_SQL}) GROUP BY ALL
"""

TOP_TALLEST_COUNTRIES_SQL = f"""
SELECT sex, rank, country_noc, n_results, avg_height FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY sex
           ORDER BY avg_height DESC, n_results DESC, country_noc ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT sex, country_noc, count(*) AS n_results, {_mean('height')} AS avg_height
        FROM ({PAIRS_SQL}) GROUP BY ALL))
WHERE rank <= 10
"""

HEIGHT_OUTLIERS_BY_SPORT_SEX_SQL = f"""
WITH p AS ({PAIRS_SQL}),
g AS (SELECT sport, sex, avg(height) AS mu, stddev_pop(height) AS sd FROM p GROUP BY ALL)
SELECT c.athlete_id, c.sport, c.sex, c.height, (c.height - g.mu) / g.sd AS z
FROM (SELECT DISTINCT athlete_id, sport, sex, height FROM p) c
JOIN g ON c.sport IS NOT DISTINCT FROM g.sport AND c.sex IS NOT DISTINCT FROM g.sex
WHERE g.sd > 0 AND abs((c.height - g.mu) / g.sd) > 3
"""

APPROX_HEIGHT_QUANTILES_BY_SPORT_SQL = f"""
SELECT sport, max(n) AS n,
       max(CASE WHEN rn = greatest(ceil(0.25 * n), 1) THEN height END) AS p25,
       max(CASE WHEN rn = greatest(ceil(0.5 * n), 1) THEN height END) AS p50,
       max(CASE WHEN rn = greatest(ceil(0.75 * n), 1) THEN height END) AS p75
FROM (SELECT sport, height,
             row_number() OVER (PARTITION BY sport ORDER BY height) AS rn,
             count(*) OVER (PARTITION BY sport) AS n
      FROM ({PAIRS_SQL}))
GROUP BY sport
"""

APPROX_DISTINCT_ATHLETES_BY_SPORT_SQL = """
SELECT r.sport, g.season, count(*) AS n_rows, count(DISTINCT r.athlete_id) AS n_athletes
FROM athlete_event_results r JOIN games g ON r.edition_id = g.edition_id
WHERE r.athlete_id IS NOT NULL
GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Participation and medal reports over editions.


def medal_share_by_edition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per edition (year, season) and country: medals after batch
    normalisation, entries, and the country's share of the edition's medals.

    Result rows are first counted per (edition_id, country_noc), partly in
    each map task, so a hot edition or country costs a few rows per task; the
    counts are then joined to the editions table (broadcast when its size
    check passes) and summed per (year, season, country_noc). The share is a
    window over the countries of one edition.
    """
    results = read_table(spark, tables_dir, EVENT_RESULTS)
    games = read_table(spark, tables_dir, GAMES).select("edition_id", "year", "season")
    medal = normalize_medal("medal", BATCH.null_tokens)
    won = medal.isin("Gold", "Silver", "Bronze").cast("int")
    per_edition = results.groupBy("edition_id", "country_noc").agg(
        F.sum(won).alias("_won"), F.count(F.lit(1)).alias("_rows")
    )
    per_country = (
        per_edition.join(broadcast_if_small(games), "edition_id")
        .groupBy("year", "season", "country_noc")
        .agg(F.sum("_won").cast("long").alias("medals"), F.sum("_rows").cast("long").alias("entries"))
    )
    edition_total = F.sum("medals").over(Window.partitionBy("year", "season"))
    return per_country.withColumn(
        "medal_share", F.when(edition_total > 0, F.col("medals") / edition_total)
    )


def sex_balance_by_sport_edition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows per edition, sport and the athlete's bio sex, with the
    share of the (edition, sport) total.

    Results are collapsed per athlete before the bio join, as for the
    statistics; the pair counts are summed per (edition_id, sport, sex)
    before the editions table (broadcast when its size check passes) is
    joined, so the join sees one row per group rather than per result.
    """
    results = read_table(spark, tables_dir, EVENT_RESULTS)
    bio = read_table(spark, tables_dir, ATHLETE_BIO).select("athlete_id", "sex")
    games = read_table(spark, tables_dir, GAMES).select("edition_id", "year", "season")
    pairs = weighted_pairs(results.select("athlete_id", "edition_id", "sport"), bio)
    per_edition = pairs.groupBy("edition_id", "sport", "sex").agg(F.sum(MULTIPLICITY).alias("_n"))
    counts = (
        per_edition.join(broadcast_if_small(games), "edition_id")
        .groupBy("year", "season", "sport", "sex")
        .agg(F.sum("_n").cast("long").alias("n_results"))
    )
    total = F.sum("n_results").over(Window.partitionBy("year", "season", "sport"))
    return counts.withColumn("share", F.col("n_results") / total)


def athlete_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per athlete: result rows, distinct editions, first and last edition
    year, and gold, silver and bronze medals after batch normalisation.

    Result rows are first counted per (athlete_id, edition_id) with their
    medal tallies, partly in each map task, so a prolific athlete costs a few
    rows per task; the counts are joined to the editions table (broadcast
    when its size check passes) and summed per athlete. Results without an
    athlete id or a known edition are left out.
    """
    results = read_table(spark, tables_dir, EVENT_RESULTS).filter(F.col("athlete_id").isNotNull())
    games = read_table(spark, tables_dir, GAMES).select("edition_id", "year")
    medal = normalize_medal("medal", BATCH.null_tokens)
    kinds = ("gold", "silver", "bronze")
    per_edition = results.groupBy("athlete_id", "edition_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum((medal == kind.capitalize()).cast("long")).alias(f"_{kind}") for kind in kinds],
    )
    joined = per_edition.join(broadcast_if_small(games), "edition_id")
    return joined.groupBy("athlete_id").agg(
        F.sum("_rows").cast("long").alias("n_results"),
        F.countDistinct("edition_id").cast("long").alias("n_editions"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        *[F.sum(f"_{kind}").cast("long").alias(kind) for kind in kinds],
    )


MEDAL_SHARE_BY_EDITION_SQL = f"""
SELECT year, season, country_noc, medals, entries,
       CASE WHEN sum(medals) OVER (PARTITION BY year, season) > 0
            THEN medals / sum(medals) OVER (PARTITION BY year, season) END AS medal_share
FROM (SELECT g.year, g.season, r.country_noc,
             sum(CASE WHEN {_BATCH_MEDAL} IN ('Gold', 'Silver', 'Bronze') THEN 1 ELSE 0 END) AS medals,
             count(*) AS entries
      FROM athlete_event_results r JOIN games g ON r.edition_id = g.edition_id
      GROUP BY ALL)
"""

SEX_BALANCE_BY_SPORT_EDITION_SQL = """
SELECT year, season, sport, sex, n_results,
       n_results / sum(n_results) OVER (PARTITION BY year, season, sport) AS share
FROM (SELECT g.year, g.season, r.sport, b.sex, count(*) AS n_results
      FROM athlete_event_results r
      JOIN games g ON r.edition_id = g.edition_id
      JOIN athlete_bio b ON r.athlete_id = b.athlete_id
      GROUP BY ALL)
"""

ATHLETE_CAREER_SUMMARY_SQL = f"""
SELECT r.athlete_id, count(*) AS n_results, count(DISTINCT r.edition_id) AS n_editions,
       min(g.year) AS first_year, max(g.year) AS last_year,
       sum(CASE WHEN {_BATCH_MEDAL} = 'Gold' THEN 1 ELSE 0 END) AS gold,
       sum(CASE WHEN {_BATCH_MEDAL} = 'Silver' THEN 1 ELSE 0 END) AS silver,
       sum(CASE WHEN {_BATCH_MEDAL} = 'Bronze' THEN 1 ELSE 0 END) AS bronze
FROM athlete_event_results r JOIN games g ON r.edition_id = g.edition_id
WHERE r.athlete_id IS NOT NULL
GROUP BY r.athlete_id
"""
