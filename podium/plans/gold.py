"""Gold job: average height and weight per sport, medal, sex and country.

The gold `avg_stats` table is the lake's headline product. Bio rows are
validated with the batch rules (decimal text, plausible ranges), medals are
normalised, results are paired with bio rows by athlete_id, and the averages
over the pairs are written with one run time stamp.
"""

from __future__ import annotations

import os
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.means import merged_sum
from podium.operators.stats import enriched_pairs, gold_avg_stats_frame, run_time
from podium.operators.sums import MEASURES, pair_sums, rounded_means
from podium.plans.sql_rules import BATCH_BIO, BATCH_RESULTS, group_means_sql, half_up_mean
from podium.rules import BATCH, GROUP_KEYS
from podium.sinks.lake import overwrite_table, written
from podium.sources.tables import ATHLETE_BIO, EVENT_RESULTS, read_table
from podium.workspace import new_run_dir

GOLD_TABLE = "avg_stats"


def to_gold(results: DataFrame, bio: DataFrame, gold_dir: str) -> DataFrame:
    """Write gold `avg_stats` under `gold_dir`, replacing it; return the written rows.

    The time stamp is taken once, so the written and returned rows agree.
    """
    path = os.path.join(gold_dir, GOLD_TABLE)
    overwrite_table(gold_avg_stats_frame(results, bio, run_time()), path)
    return written(results.sparkSession, path)


def gold_avg_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold averages from the source tables of `tables_dir`, written to a new
    lake folder of this run and read back."""
    gold_dir = os.path.join(new_run_dir(spark, "gold"), "gold")
    return to_gold(
        read_table(spark, tables_dir, EVENT_RESULTS),
        read_table(spark, tables_dir, ATHLETE_BIO),
        gold_dir,
    )


def gold_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the written gold table and the size of a 30-row preview."""
    gold = gold_avg_stats(spark, tables_dir)
    return gold.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.least(F.col("n_rows"), F.lit(30)).cast("int").alias("preview_rows")
    )


def athletes_by_level(pairs: DataFrame) -> DataFrame:
    """``level``, the group keys and the number of distinct athletes.

    Most athletes share their set of groups with many others. Only the distinct
    sets, with their numbers of athletes, are spread over the levels.
    """
    groups = F.sort_array(F.collect_set(F.struct(*GROUP_KEYS))).alias("groups")
    profiles = pairs.groupBy("athlete_id").agg(groups).groupBy("groups").agg(F.count(F.lit(1)).alias("n_athletes"))

    def seen_at(level: tuple[str, ...]) -> Column:
        def cell(group: Column) -> Column:
            keys = [(group[k] if k in level else F.lit(None).cast("string")).alias(k) for k in GROUP_KEYS]
            return F.struct(F.lit(",".join(level)).alias("level"), *keys)

        return F.array_distinct(F.transform("groups", cell))

    levels = [level for n in range(len(GROUP_KEYS) + 1) for level in combinations(GROUP_KEYS, n)]
    cells = profiles.select(F.explode(F.flatten(F.array(*map(seen_at, levels)))).alias("cell"), "n_athletes")
    return cells.groupBy("cell").agg(F.sum("n_athletes").alias("n_athletes")).select("cell.*", "n_athletes")


def all_levels(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Gold averages for every subset of the group keys.

    ``level`` names the subset's columns; the others are NULL. Pairs are first
    summed per group, so the sixteen levels are built from those sums and not
    from the pairs.
    """
    pairs = enriched_pairs(results, bio)
    named = [F.when(F.grouping(k) == 0, F.lit(k)) for k in GROUP_KEYS]
    totals = [merged_sum(m).alias(m) for m in MEASURES]
    sums = pair_sums(pairs, GROUP_KEYS).cube(*GROUP_KEYS).agg(
        F.concat_ws(",", *named).alias("level"), F.sum("n_results").alias("n_results"), *totals
    )
    both = sums.unionByName(athletes_by_level(pairs), allowMissingColumns=True)
    levels = both.groupBy("level", *GROUP_KEYS).agg(
        F.sum("n_results").alias("n_results"), F.sum("n_athletes").alias("n_athletes"), *totals
    )
    means = rounded_means(levels, "level", *GROUP_KEYS, "n_results", "n_athletes", places=BATCH.places)
    return means.select("level", *GROUP_KEYS, "n_results", "n_athletes", "avg_height", "avg_weight")


def gold_all_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold averages at all subtotal levels, written as one table and read back."""
    path = os.path.join(new_run_dir(spark, "gold"), "gold", f"{GOLD_TABLE}_levels")
    results, bio = (read_table(spark, tables_dir, t) for t in (EVENT_RESULTS, ATHLETE_BIO))
    overwrite_table(all_levels(results, bio), path)
    return written(spark, path)


GOLD_ALL_LEVELS_SQL = f"""
SELECT concat_ws(',', {', '.join(f"CASE WHEN grouping({k}) = 0 THEN '{k}' END" for k in GROUP_KEYS)}) AS level,
       {', '.join(GROUP_KEYS)}, count(*) AS n_results, count(DISTINCT athlete_id) AS n_athletes,
       {half_up_mean('height')} AS avg_height, {half_up_mean('weight')} AS avg_weight
FROM (SELECT r.athlete_id, r.sport, r.medal, b.sex, b.country_noc, b.height, b.weight
      FROM ({BATCH_RESULTS}) r JOIN ({BATCH_BIO}) b ON r.athlete_id = b.athlete_id)
GROUP BY CUBE ({', '.join(GROUP_KEYS)})
"""

# Expected gold rows without the run time stamp (SQL, DuckDB dialect).
GOLD_AVG_STATS_SQL = group_means_sql(BATCH_RESULTS, BATCH_BIO, measures_first="weight")
