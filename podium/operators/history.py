"""Operations on the output table's history of published statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.rules import GROUP_KEYS
from podium.sinks.versions import VersionedTables
from podium.workspace import cut_lineage

TIME = "calculation_timestamp"
VALUES = ("avg_height", "avg_weight")


def latest_rows(df: DataFrame, n: int = 30, time_col: str = TIME) -> DataFrame:
    """The `n` newest rows by `time_col` (a top-k, planned as a bounded sort)."""
    return df.orderBy(F.col(time_col).desc()).limit(n)


def latest_per_group(
    df: DataFrame,
    keys: Sequence[str] = GROUP_KEYS,
    order: Sequence[str] = (TIME, *VALUES),
) -> DataFrame:
    """The newest row of each group: greatest `order` tuple, compared in turn.

    A max over a struct is an ordinary hash aggregate with map-side partial
    results, so a group with a long history never has to be sorted in one
    task.
    """
    others = [c for c in df.columns if c not in keys and c not in order]
    best = df.groupBy(*keys).agg(F.max(F.struct(*order, *others)).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in df.columns if c not in keys]).select(
        *df.columns
    )


def upsert_latest(
    existing: DataFrame,
    new_rows: DataFrame,
    keys: Sequence[str] = GROUP_KEYS,
) -> DataFrame:
    """One current row per group: the new row where a group has one, else the
    group's newest existing row. NULL keys match NULL keys.

    Both sides are reduced to one row per group first; the merge is a full
    outer join on null-safe keys, so it is a single shuffle on the keys.
    """
    current = latest_per_group(existing, keys)
    cols = existing.columns
    tagged_new = new_rows.select(*cols).withColumn("_rank", F.lit(1))
    tagged_old = current.withColumn("_rank", F.lit(0))
    both = tagged_old.unionByName(tagged_new)
    best = both.groupBy(*keys).agg(
        F.max(F.struct("_rank", *[c for c in cols if c not in keys])).alias("_b")
    )
    return best.select(*keys, *[F.col("_b")[c].alias(c) for c in cols if c not in keys]).select(*cols)


def upsert_table(store: VersionedTables, table: str, new_rows: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Merge `new_rows` into a stored table, as a new version that replaces it
    once it is whole; running the same merge twice leaves the same rows."""
    store.replace(**{table: upsert_latest(store.read(table), new_rows, keys)})
    return store.read(table)


# State meaning "no row of the previous bucket was kept".
NO_ROW = -(2**63)


def _group_key(df: DataFrame, cols: Sequence[str]) -> Column:
    """One string per group of equal values, NULLs equal and -0.0 equal to 0.0."""
    types = dict(df.dtypes)
    fields = []
    for c in cols:
        col = F.col(c)
        if types[c] in ("double", "float"):
            col = F.when(col == 0, F.lit(0.0).cast(types[c])).otherwise(col)
        fields.append(col.alias(c))
    return F.to_json(F.struct(*fields))


def _replay_buckets(rows: DataFrame, step: int) -> DataFrame:
    """Per group and time bucket: first and last time, session start and size.

    A session is a run of consecutive non-empty buckets; it ends before a
    bucket whose first row is at least `step` after the previous bucket's
    last row, so that row is kept whatever came before. The window runs over
    one row per non-empty bucket of a group, never over the group's rows.
    """
    w = Window.partitionBy("_g").orderBy("_b")
    prev_b = F.lag("_b").over(w)
    prev_last = F.lag("_last").over(w)
    starts = prev_b.isNull() | (prev_b != F.col("_b") - 1) | (F.col("_first") - prev_last >= step)
    buckets = (
        rows.groupBy("_g", "_b")
        .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
        .withColumn("_start", F.when(starts, F.col("_b")))
        .withColumn("_s", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_r", F.col("_b") - F.col("_s"))
    )
    size = F.max("_r").over(Window.partitionBy("_g", "_s")) + 1
    return buckets.withColumn("_len", size).select("_g", "_b", "_s", "_r", "_len", "_first")


def _bucket_steps(rows: DataFrame, buckets: DataFrame, step: int) -> DataFrame:
    """What each bucket keeps for each state it may be entered with.

    Rows (_g, _s, _k, _x, _y): entering bucket _k of session _s when the
    previous bucket kept time _x (or kept nothing, NO_ROW), the bucket keeps
    _y, its first time at least `step` after _x (or nothing, NO_ROW). The
    first time at or after each probe is an ordered frame per bucket.
    """
    actual = rows.select("_g", "_b", F.col("_t").alias("_pos"), F.lit(None).cast("long").alias("_x"), F.col("_t").alias("_a"))
    probes = rows.select(
        "_g",
        (F.col("_b") + 1).alias("_b"),
        (F.col("_t") + step).alias("_pos"),
        F.col("_t").alias("_x"),
        F.lit(None).cast("long").alias("_a"),
    )
    # Descending position, rows before probes at equal times: the last row
    # seen so far is the first one at or after the probe.
    w = (
        Window.partitionBy("_g", "_b")
        .orderBy(F.col("_pos").desc(), F.col("_a").isNull().asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    answered = (
        actual.unionByName(probes)
        .withColumn("_y", F.last("_a", ignorenulls=True).over(w))
        .where(F.col("_x").isNotNull())
    )
    inside = buckets.where(F.col("_r") >= 1)
    from_rows = answered.join(inside, ["_g", "_b"]).select(
        "_g", "_s", F.col("_r").alias("_k"), "_x", F.coalesce("_y", F.lit(NO_ROW)).alias("_y"), "_len"
    )
    from_nothing = buckets.select(
        "_g", "_s", F.col("_r").alias("_k"), F.lit(NO_ROW).alias("_x"), F.col("_first").alias("_y"), "_len"
    )
    return from_rows.unionByName(from_nothing)


def _compose(steps: DataFrame, level: int) -> DataFrame:
    """Pair blocks 2m and 2m+1 of sessions longer than one block at `level`.

    The result maps each state entering block 2m to the state leaving block
    2m+1 (or 2m at the session's end).
    """
    live = steps.where(F.col("_len") > 2**level)
    left = live.where(F.col("_k") % 2 == 0).select(
        "_g", "_s", (F.col("_k") / 2).cast("long").alias("_m"), "_x", F.col("_y").alias("_mid"), "_len"
    )
    right = live.where(F.col("_k") % 2 == 1).select(
        "_g", "_s", (F.col("_k") / 2).cast("long").alias("_m"), F.col("_x").alias("_mid"), F.col("_y").alias("_y2")
    )
    joined = left.join(right, ["_g", "_s", "_m", "_mid"], "left")
    return joined.select(
        "_g", "_s", F.col("_m").alias("_k"), "_x", F.coalesce("_y2", "_mid").alias("_y"), "_len"
    )


def drop_replays(
    df: DataFrame,
    window_seconds: float = 600.0,
    value_cols: Sequence[str] = (*GROUP_KEYS, *VALUES),
    time_col: str = TIME,
) -> DataFrame:
    """Drop rows that repeat an earlier kept row's values within the window.

    Rows are taken in time order per group of equal values (NULLs equal); a
    row is kept when it is more than `window_seconds` after the last kept row
    of its group. Exact copies collapse to one row; rows without a time are
    kept once.

    Keeping is sequential within a group, yet a group may hold a large share
    of all rows, so no task ever sees a whole group. Times are cut into
    buckets one window (plus one microsecond) wide, which keep at most one
    row each; what a bucket keeps depends only on what the bucket before it
    kept. Each bucket's step (entry state -> kept row) comes from an ordered
    frame over that bucket; steps are composed pairwise up a binary tree of
    buckets with joins, and entry states are then passed down the tree, so a
    session of n buckets takes about 2*log2(n) joins over shrinking tables.
    Levels are checkpointed to the session's shared folder.
    """
    spark = df.sparkSession
    step = int(round(window_seconds * 1_000_000)) + 1
    values = list(value_cols)
    keyed = df.withColumn("_g", _group_key(df, values)).withColumn("_t", F.unix_micros(F.col(time_col)))
    timed = keyed.where(F.col("_t").isNotNull())

    rows = timed.select("_g", "_t").distinct().withColumn("_b", F.expr(f"(_t - pmod(_t, {step})) div {step}"))
    rows = cut_lineage(rows)
    buckets = cut_lineage(_replay_buckets(rows, step))
    longest = buckets.agg(F.max("_len")).first()[0] or 1
    top = 0
    while 2**top < longest:
        top += 1

    levels = [cut_lineage(_bucket_steps(rows, buckets, step))]
    for level in range(top):
        levels.append(cut_lineage(_compose(levels[level], level)))

    sessions = buckets.where(F.col("_r") == 0).select("_g", "_s", "_len")
    entries = None
    for level in range(top, -1, -1):
        low = 0 if level == 0 else 2 ** (level - 1)
        starting = sessions.where((F.col("_len") > low) & (F.col("_len") <= 2**level)).select(
            "_g", "_s", F.lit(0).cast("long").alias("_k"), F.lit(NO_ROW).alias("_e")
        )
        if entries is not None:
            steps = levels[level].select("_g", "_s", "_k", F.col("_x").alias("_e"), F.col("_y").alias("_out"), "_len")
            left = entries.select("_g", "_s", (F.col("_k") * 2).alias("_k"), "_e")
            right = (
                left.join(steps, ["_g", "_s", "_k", "_e"])
                .where((F.col("_k") + 1) * 2**level < F.col("_len"))
                .select("_g", "_s", (F.col("_k") + 1).alias("_k"), F.col("_out").alias("_e"))
            )
            starting = starting.unionByName(left).unionByName(right)
        entries = cut_lineage(starting)

    kept = (
        entries.join(levels[0].withColumnRenamed("_x", "_e"), ["_g", "_s", "_k", "_e"])
        .where(F.col("_y") != NO_ROW)
        .select("_g", F.col("_y").alias("_t"))
    )
    chosen = timed.dropDuplicates(["_g", "_t"]).join(kept, ["_g", "_t"], "left_semi").select(*df.columns)
    untimed = keyed.where(F.col("_t").isNull()).select(*df.columns).distinct()
    return chosen.unionByName(untimed)
