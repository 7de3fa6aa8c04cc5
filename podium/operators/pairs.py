"""Pairing result rows with bio rows, and statistics over the pairs.

Every statistic of the pipeline is defined over *pairs*: a result row joined
to a bio row of the same athlete_id, so an athlete with three results counts
three times. Materialising the pairs would shuffle every result row to the
task owning its athlete_id, and one athlete may own a third of all results.

Instead the result side is first collapsed to one row per
(athlete_id, result keys) with its multiplicity `n`. Spark's partial
aggregation does this inside each map task, before the shuffle, so a hot
athlete costs a handful of rows per task. The collapsed rows are joined to
the bio rows (Catalyst broadcasts the bio side when its size estimate is under
the broadcast threshold and sort-merge joins otherwise; AQE re-plans with the
real sizes) and every sum is weighted by `n`, which gives exactly the values
of the row-level join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.means import half_up_mean, weighted_sum

MULTIPLICITY = "n"


def collapse(df: DataFrame, key: str = "athlete_id") -> DataFrame:
    """Distinct rows with their multiplicity `n`; rows with a NULL key drop.

    NULL keys never match in an inner join, so dropping them first only
    saves work.
    """
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(MULTIPLICITY))
    )


def weighted_pairs(results: DataFrame, bio: DataFrame, key: str = "athlete_id") -> DataFrame:
    """Join collapsed result rows to bio rows on `key`.

    Output: the key once, the result columns, the bio columns and `n`, the
    number of row-level pairs each output row stands for. Repeated bio rows
    stay separate rows, so they multiply as in the row-level join.
    """
    return collapse(results, key).join(bio, on=key, how="inner")


def pair_means(
    pairs: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = ("height", "weight"),
    places: int = 2,
    count_name: str | None = None,
    distinct_count: tuple[str, str] | None = None,
) -> DataFrame:
    """Per group of `keys`: exact means of `measures` over the pairs, rounded
    half up to `places`, named ``avg_<measure>``.

    count_name: also return the number of pairs under that name.
    distinct_count: (column, name) to also count distinct values of a column.
    NULL is a group value of its own, as in any Spark grouping.
    """
    aggs = [F.sum(MULTIPLICITY).alias("_pairs")]
    aggs += [weighted_sum(m, MULTIPLICITY).alias(f"_sum_{m}") for m in measures]
    if distinct_count is not None:
        aggs.append(F.countDistinct(distinct_count[0]).alias(distinct_count[1]))
    grouped = pairs.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    if count_name:
        out.append(F.col("_pairs").cast("long").alias(count_name))
    if distinct_count is not None:
        out.append(F.col(distinct_count[1]).cast("long"))
    out += [half_up_mean(f"_sum_{m}", "_pairs", places).alias(f"avg_{m}") for m in measures]
    return grouped.select(*out)
