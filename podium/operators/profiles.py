"""Descriptive statistics over result/bio pairs.

All functions take weighted pairs (see :mod:`podium.operators.pairs`): each
row stands for `n` identical row-level pairs, so sums, counts and moments are
weighted by `n` and never require expanding the hot athlete's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.means import half_up_mean, sum_as_double, weighted_sum
from podium.operators.joins import broadcast_if_small
from podium.operators.pairs import MULTIPLICITY
from podium.workspace import cut_lineage


def _n() -> Column:
    return F.col(MULTIPLICITY)


def _with_group_moments(
    pairs: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Per group: pair count `_N`, min_, max_, mean_ and the centred sum of
    squares `_m2_` of each measure.

    Two passes keep the deviations accurate: the exact decimal sum gives the
    mean, the mean is joined back to the weighted pairs (one row per group,
    joined on NULL-safe keys), and squared deviations from it are summed. A
    constant group has deviations of exactly zero.

    The per-group table of the first pass is materialised in the shared
    checkpoint folder and broadcast when its row count passes the check, so
    the pairs are never shuffled by group key (where a popular group would
    load one task); past the bound the join is a shuffle join.
    """
    first = [F.sum(_n()).alias("_N")]
    for m in measures:
        first += [
            F.min(m).alias(f"min_{m}"),
            F.max(m).alias(f"max_{m}"),
            weighted_sum(m, MULTIPLICITY).alias(f"_s1_{m}"),
        ]
    base = pairs.groupBy(*keys).agg(*first)
    base = base.select(
        *[F.col(k).alias(f"_g_{k}") for k in keys],
        "_N",
        *[c for m in measures for c in (f"min_{m}", f"max_{m}")],
        *[
            F.when(F.col(f"min_{m}") == F.col(f"max_{m}"), F.col(f"min_{m}"))
            .otherwise(sum_as_double(f"_s1_{m}") / F.col("_N"))
            .alias(f"mean_{m}")
            for m in measures
        ],
    )
    base = broadcast_if_small(cut_lineage(base))
    on = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        on = c if on is None else on & c
    joined = pairs.join(base, on)
    stats = [c for c in base.columns if not c.startswith("_g_")]
    second = [
        F.sum(_n() * (F.col(m) - F.col(f"mean_{m}")) * (F.col(m) - F.col(f"mean_{m}"))).alias(f"_m2_{m}")
        for m in measures
    ]
    return joined.groupBy(*keys, *stats).agg(*second)


def measure_profile(
    pairs: DataFrame, keys: Sequence[str], measures: Sequence[str] = ("height", "weight")
) -> DataFrame:
    """Per group: n, then min_, max_, avg_ (mean) and sd_ (sample standard
    deviation, NULL for one pair) of each measure, unrounded."""
    g = _with_group_moments(pairs, keys, measures)
    out = [*keys, F.col("_N").cast("long").alias("n")]
    for m in measures:
        var = F.col(f"_m2_{m}") / (F.col("_N") - 1)
        sd = F.when(F.col("_N") > 1, F.sqrt(var))
        out += [f"min_{m}", f"max_{m}", F.col(f"mean_{m}").alias(f"avg_{m}"), sd.alias(f"sd_{m}")]
    return g.select(*out)


def outliers(
    pairs: DataFrame, keys: Sequence[str], measure: str = "height", threshold: float = 3.0
) -> DataFrame:
    """Distinct (athlete_id, keys, measure) whose value lies more than
    `threshold` population standard deviations from its group mean, with z.

    Group moments are one small row per group; they are joined back to the
    distinct candidate rows with NULL-safe key equality, broadcast when
    their row count passes the check.
    """
    g = _with_group_moments(pairs, keys, [measure])
    moments = g.select(
        *[F.col(k).alias(f"_g_{k}") for k in keys],
        F.col(f"mean_{measure}").alias("_mean"),
        F.sqrt(F.col(f"_m2_{measure}") / F.col("_N")).alias("_sd"),
    ).filter(F.col("_sd") > 0)
    moments = broadcast_if_small(cut_lineage(moments))
    candidates = pairs.select("athlete_id", *keys, measure).distinct()
    on = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        on = c if on is None else on & c
    joined = candidates.join(moments, on)
    z = (F.col(measure) - F.col("_mean")) / F.col("_sd")
    return joined.select("athlete_id", *keys, measure, z.alias("z")).filter(
        F.abs(F.col("z")) > threshold
    )


def nearest_rank_quantiles(
    pairs: DataFrame,
    key: str,
    measure: str = "height",
    quantiles: Sequence[tuple[str, float]] = (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)),
) -> DataFrame:
    """Exact nearest-rank quantiles (the value at rank ceil(q * n)) per group.

    Pairs are first summed per (group, value), so each group's sorted run
    holds its distinct values only, never its row count; the running count
    over that run locates each rank.
    """
    per_value = pairs.groupBy(key, measure).agg(F.sum(_n()).alias("_c"))
    w = Window.partitionBy(key).orderBy(measure)
    ranked = per_value.select(
        key,
        measure,
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(key)).alias("_total"),
    )
    aggs = [F.max("_total").cast("long").alias("n")]
    for name, q in quantiles:
        rank = F.ceil(F.col("_total") * F.lit(q))
        rank = F.greatest(rank, F.lit(1))
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col(measure))).alias(name))
    return ranked.groupBy(key).agg(*aggs)


def ranked_top(
    df: DataFrame, partition: str, order: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first `k` rows of each partition in `order`, numbered from 1.

    Meant for already aggregated rows, whose partitions are small.
    """
    w = Window.partitionBy(partition).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)


def group_means(pairs: DataFrame, keys: Sequence[str], places: int = 2) -> DataFrame:
    """Pair count and rounded mean height/weight per group."""
    g = pairs.groupBy(*keys).agg(
        F.sum(_n()).alias("_pairs"),
        weighted_sum("height", MULTIPLICITY).alias("_sh"),
        weighted_sum("weight", MULTIPLICITY).alias("_sw"),
    )
    return g.select(
        *keys,
        F.col("_pairs").cast("long").alias("n_results"),
        half_up_mean("_sh", "_pairs", places).alias("avg_height"),
        half_up_mean("_sw", "_pairs", places).alias("avg_weight"),
    )
