"""Summaries per games edition that can be merged without the results behind them.

A summary holds, for one edition and sport, the exact numbers of result rows and
of heights, and two sketches: one counts distinct athletes, the other gives
height quartiles. Merging sketches gives the same as one sketch over all rows,
within the stated errors, in whatever order editions come in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.pairs import MULTIPLICITY, collapse
from podium.operators.prepare import valid_bio

# 2**14 registers: the standard error of a distinct count is below 1%; below a
# few thousand athletes the count is exact but for hash collisions.
COUNT_BITS = 14
# Rank error of quartiles below 0.3%; exact for up to so many heights.
QUARTILE_ITEMS = 2000

KEYS = ("edition_id", "sport")
SUMMARY = "sport string, n_rows long, athletes binary, n_heights long, heights binary, edition_id long"


# Copies of a row that are made at a time, so no long list is held in memory.
COPIES = 10_000


def _repeated(pairs: DataFrame) -> DataFrame:
    """Each row as often as it counts; quartile sketches take no weights."""
    blocks = F.expr(f"explode(sequence(0L, ({MULTIPLICITY} - 1) div {COPIES}))").alias("_block")
    copies = F.expr(f"explode(sequence(1L, least({COPIES}, {MULTIPLICITY} - _block * {COPIES})))")
    return pairs.select("*", blocks).select(*KEYS, "height", copies)


def edition_summaries(results: DataFrame, bio: DataFrame) -> DataFrame:
    """One summary per edition and sport over the results that name an athlete.

    Heights are those of result and bio rows paired by athlete, as the gold
    averages take them.
    """
    entries = collapse(results.select("athlete_id", *KEYS))
    athletes = entries.groupBy(*KEYS).agg(
        F.sum(MULTIPLICITY).alias("n_rows"), F.hll_sketch_agg("athlete_id", F.lit(COUNT_BITS)).alias("athletes")
    )
    pairs = entries.join(valid_bio(bio).select("athlete_id", "height"), "athlete_id")
    heights = _repeated(pairs).groupBy(*KEYS).agg(
        F.count("*").alias("n_heights"), F.kll_sketch_agg_double("height", F.lit(QUARTILE_ITEMS)).alias("heights")
    )
    same = athletes["edition_id"].eqNullSafe(heights["edition_id"]) & athletes["sport"].eqNullSafe(heights["sport"])
    return athletes.join(heights, same, "left").select(
        athletes["sport"], "n_rows", "athletes", F.coalesce("n_heights", F.lit(0)).alias("n_heights"), "heights", athletes["edition_id"]
    )


def games_so_far(summaries: DataFrame, games: DataFrame) -> DataFrame:
    """For each season, year and sport: figures over that season's editions up
    to the year, from the summaries alone."""
    dated = summaries.join(games.select("edition_id", "season", "year"), "edition_id")
    points = dated.select("season", "year", "sport").distinct()
    earlier = dated.select(F.col("season").alias("_season"), F.col("year").alias("_year"), F.col("sport").alias("_sport"),
                           "n_rows", "athletes", "n_heights", "heights")
    before = (
        F.col("season").eqNullSafe(F.col("_season")) & F.col("sport").eqNullSafe(F.col("_sport")) & (F.col("_year") <= F.col("year"))
    )
    merged = points.join(earlier, before).groupBy("season", "year", "sport").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("athletes")).alias("n_athletes"),
        F.sum("n_heights").alias("n_heights"),
        F.kll_merge_agg_double("heights").alias("heights"),
    )

    def quartile(q: float):
        return F.when(F.col("n_heights") > 0, F.kll_sketch_get_quantile_double("heights", F.lit(q))).alias(f"p{round(100 * q)}")

    return merged.select("season", "year", "sport", "n_rows", "n_athletes", "n_heights", *map(quartile, (0.25, 0.5, 0.75)))
