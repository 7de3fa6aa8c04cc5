"""Row-level jobs over the source tables: validation, cleaning, dedup, joins.

These are the building blocks of the two pipelines, exposed as jobs of
their own so each rule can be run and inspected over whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.measures import decimal_text_value, in_range, lenient_double
from podium.functions.medals import normalize_medal
from podium.functions.text import clean_text_columns
from podium.operators.history import drop_replays, latest_per_group, latest_rows
from podium.operators.prepare import valid_bio
from podium.operators.validation import (
    bio_quarantine,
    cleaning_collisions,
    duplicate_ids,
    medal_token_report,
    orphan_results,
)
from podium.plans.sql_rules import (
    BATCH_BIO,
    DECIMAL_RE,
    STREAM_BIO,
    WS,
    decimal_value,
    medal_rule,
)
from podium.rules import BATCH, HEIGHT_RANGE, STREAM, WEIGHT_RANGE
from podium.sinks.lake import overwrite_table, written
from podium.sources.tables import (
    ATHLETE_BIO,
    ENRICHED_STATS,
    EVENT_RESULTS,
    SOURCE_TABLES,
    read_table,
)
from podium.workspace import new_run_dir, shared_root


def bio_numeric_text_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream-side bio validation: plain digit text, converted, no range check."""
    return valid_bio(read_table(spark, tables_dir, ATHLETE_BIO), STREAM)


def bio_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-side bio validation: decimal text within the plausible ranges."""
    return valid_bio(read_table(spark, tables_dir, ATHLETE_BIO), BATCH)


def measure_text_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Height and weight text next to their lenient numeric values."""
    bio = read_table(spark, tables_dir, ATHLETE_BIO)
    return bio.select(
        "athlete_id",
        "height",
        "weight",
        lenient_double("height").alias("height_value"),
        lenient_double("weight").alias("weight_value"),
    )


def _medal_normalized(spark: SparkSession, tables_dir: str, tokens) -> DataFrame:
    results = read_table(spark, tables_dir, EVENT_RESULTS)
    return results.select(
        "athlete_id", "sport", "medal", normalize_medal("medal", tokens).alias("medal_clean")
    )


def medal_normalize_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each result row's medal under the stream rule (na, none, null)."""
    return _medal_normalized(spark, tables_dir, STREAM.null_tokens)


def medal_normalize_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each result row's medal under the batch rule (na, nan, none, null)."""
    return _medal_normalized(spark, tables_dir, BATCH.null_tokens)


def clean_bio_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text column of the bio table cleaned to the kept character set."""
    return clean_text_columns(read_table(spark, tables_dir, ATHLETE_BIO))


def clean_results_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text column of the results table cleaned to the kept character set."""
    return clean_text_columns(read_table(spark, tables_dir, EVENT_RESULTS))


def exact_row_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows of the results table over all columns (NULLs equal)."""
    return read_table(spark, tables_dir, EVENT_RESULTS).dropDuplicates()


def results_not_null_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows that have both an athlete id and a sport."""
    results = read_table(spark, tables_dir, EVENT_RESULTS)
    return results.filter(F.col("athlete_id").isNotNull() & F.col("sport").isNotNull())


def results_bio_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each result row with its athlete's bio fields, by inner join on athlete_id.

    This is the row-level join itself (every pair is an output row). The
    results side is hash-partitioned on athlete_id unless the bio side is
    broadcast; AQE's skew handling splits the partition of a hot athlete.
    """
    results = read_table(spark, tables_dir, EVENT_RESULTS).select("athlete_id", "sport", "medal")
    bio = read_table(spark, tables_dir, ATHLETE_BIO).select(
        "athlete_id", "sex", "country_noc", "height", "weight"
    )
    return results.join(bio, on="athlete_id", how="inner")


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each source table."""
    counts = [
        read_table(spark, tables_dir, name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name in SOURCE_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def results_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sport: result rows whose athlete has no bio row."""
    return orphan_results(
        read_table(spark, tables_dir, EVENT_RESULTS), read_table(spark, tables_dir, ATHLETE_BIO)
    )


def bio_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athlete ids with several bio rows, telling copies from conflicts."""
    return duplicate_ids(read_table(spark, tables_dir, ATHLETE_BIO))


def bio_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bio rows failing the batch checks to a quarantine table; return it."""
    path = os.path.join(new_run_dir(spark, "quarantine"), "bio")
    overwrite_table(bio_quarantine(read_table(spark, tables_dir, ATHLETE_BIO)), path)
    return written(spark, path)


def medal_token_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw medal value, its count, and its stream and batch forms."""
    return medal_token_report(read_table(spark, tables_dir, EVENT_RESULTS))


def cleaning_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group-key values of the results table that merge after text cleaning."""
    results = read_table(spark, tables_dir, EVENT_RESULTS)
    return cleaning_collisions(results, ["sport", "medal", "country_noc"])


def lake_table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the results table to a lake folder twice with overwrite; read it back."""
    results = read_table(spark, tables_dir, EVENT_RESULTS)
    path = os.path.join(new_run_dir(spark, "lake"), EVENT_RESULTS)
    overwrite_table(results, path)
    overwrite_table(results, path)
    return written(spark, path)


def sink_latest_30(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 newest rows of the output table."""
    return latest_rows(read_table(spark, tables_dir, ENRICHED_STATS), 30)


def sink_latest_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest row of each group of the output table."""
    return latest_per_group(read_table(spark, tables_dir, ENRICHED_STATS))


def sink_replay_dedup(spark: SparkSession, tables_dir: str, window_seconds: float = 600.0) -> DataFrame:
    """Rewrite the output table without the copies replayed batches left."""
    stats = read_table(spark, tables_dir, ENRICHED_STATS)
    path = os.path.join(new_run_dir(spark, "stats"), ENRICHED_STATS)
    overwrite_table(drop_replays(stats, window_seconds), path)
    return written(spark, path)


# ---------------------------------------------------------------------------
# The same jobs as plain SQL (DuckDB dialect), used by the tests as an
# independent statement of what each returns.

_STREAM_MEDAL = medal_rule("medal", STREAM.null_tokens)
_BATCH_MEDAL = medal_rule("medal", BATCH.null_tokens)
_WORD = r"^(?i)([+-]?(inf|infinity)|nan)$"


def _lenient(col: str) -> str:
    t = f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_matches({t}, '{DECIMAL_RE}') OR regexp_matches({t}, '{_WORD}') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _cleaned(col: str) -> str:
    return f"trim(regexp_replace({col}, '[^a-zA-Z0-9,.\\\\\"'']', '', 'g'), ' ')"


BIO_NUMERIC_TEXT_FILTER_SQL = STREAM_BIO
BIO_RANGE_FILTER_SQL = BATCH_BIO

MEASURE_TEXT_CAST_SQL = f"""
SELECT athlete_id, height, weight, {_lenient('height')} AS height_value, {_lenient('weight')} AS weight_value
FROM athlete_bio
"""

MEDAL_NORMALIZE_STREAM_SQL = f"SELECT athlete_id, sport, medal, {_STREAM_MEDAL} AS medal_clean FROM athlete_event_results"
MEDAL_NORMALIZE_BATCH_SQL = f"SELECT athlete_id, sport, medal, {_BATCH_MEDAL} AS medal_clean FROM athlete_event_results"

CLEAN_BIO_TEXT_SQL = f"""
SELECT athlete_id, {', '.join(f'{_cleaned(c)} AS {c}' for c in
    ['name', 'sex', 'born', 'height', 'weight', 'country', 'country_noc', 'description', 'special_notes'])}
FROM athlete_bio
"""

CLEAN_RESULTS_TEXT_SQL = f"""
SELECT {_cleaned('edition')} AS edition, edition_id, {_cleaned('country_noc')} AS country_noc,
       {_cleaned('sport')} AS sport, {_cleaned('event')} AS event, result_id,
       {_cleaned('athlete')} AS athlete, athlete_id, {_cleaned('pos')} AS pos,
       {_cleaned('medal')} AS medal, is_team_sport
FROM athlete_event_results
"""

EXACT_ROW_DEDUP_SQL = "SELECT DISTINCT * FROM athlete_event_results"

RESULTS_NOT_NULL_FILTER_SQL = (
    "SELECT * FROM athlete_event_results WHERE athlete_id IS NOT NULL AND sport IS NOT NULL"
)

RESULTS_BIO_JOIN_SQL = """
SELECT r.athlete_id, r.sport, r.medal, b.sex, b.country_noc, b.height, b.weight
FROM athlete_event_results r JOIN athlete_bio b ON r.athlete_id = b.athlete_id
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}" for name in SOURCE_TABLES
)

RESULTS_ORPHANS_SQL = """
SELECT sport, count(*) AS n_orphans, count(DISTINCT athlete_id) AS n_ids,
       sum(CASE WHEN athlete_id IS NULL THEN 1 ELSE 0 END) AS n_null_ids
FROM athlete_event_results r
WHERE athlete_id IS NULL OR NOT EXISTS (SELECT 1 FROM athlete_bio b WHERE b.athlete_id = r.athlete_id)
GROUP BY sport
"""

BIO_DUPLICATE_IDS_SQL = """
SELECT a.athlete_id, a.n_rows, d.n_distinct, d.n_distinct > 1 AS conflicting
FROM (SELECT athlete_id, count(*) AS n_rows FROM athlete_bio GROUP BY athlete_id HAVING count(*) >= 2) a
JOIN (SELECT athlete_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM athlete_bio) GROUP BY athlete_id) d
  ON a.athlete_id = d.athlete_id
"""

_H = decimal_value("height")
_W = decimal_value("weight")
BIO_QUARANTINE_SQL = f"""
SELECT athlete_id, height, weight, reason FROM (
  SELECT athlete_id, height, weight,
    CASE WHEN {_H} IS NULL OR isnan({_H}) THEN 'height_not_number'
         WHEN {_W} IS NULL OR isnan({_W}) THEN 'weight_not_number'
         WHEN NOT ({_H} BETWEEN 100 AND 250) THEN 'height_out_of_range'
         WHEN NOT ({_W} BETWEEN 30 AND 250) THEN 'weight_out_of_range' END AS reason
  FROM athlete_bio)
WHERE reason IS NOT NULL
"""

MEDAL_TOKEN_REPORT_SQL = f"""
SELECT medal, count(*) AS n_rows, {_STREAM_MEDAL} AS stream_medal, {_BATCH_MEDAL} AS batch_medal
FROM athlete_event_results GROUP BY medal
"""

CLEANING_KEY_COLLISIONS_SQL = " UNION ALL ".join(
    f"""
SELECT '{c}' AS column_name, cleaned, count(*) AS n_raw, sum(n) AS n_rows
FROM (SELECT {_cleaned(c)} AS cleaned, count(*) AS n FROM athlete_event_results
      WHERE {c} IS NOT NULL GROUP BY {c})
GROUP BY cleaned HAVING count(*) >= 2"""
    for c in ("sport", "medal", "country_noc")
)

LAKE_TABLE_ROUNDTRIP_SQL = "SELECT * FROM athlete_event_results"

BIO_TABLE_SCAN_SQL = "SELECT * FROM athlete_bio"

SINK_LATEST_PER_GROUP_SQL = """
SELECT sport, medal, sex, country_noc, avg_height, avg_weight, calculation_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY sport, medal, sex, country_noc
         ORDER BY calculation_timestamp DESC, avg_height DESC, avg_weight DESC) AS rn
  FROM enriched_stats)
WHERE rn = 1
"""

# Only the multiset of timestamps is fixed when rows tie at the 30th place.
SINK_LATEST_30_TIMES_SQL = """
SELECT calculation_timestamp FROM enriched_stats ORDER BY calculation_timestamp DESC LIMIT 30
"""


def bio_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the bio table. Spark splits the files among its tasks; a
    relational source is split by athlete_id ranges instead
    (:func:`podium.sources.jdbc.read_jdbc_table`)."""
    return read_table(spark, tables_dir, ATHLETE_BIO)


def results_capped_scan(spark: SparkSession, tables_dir: str, n: int = 10_000) -> DataFrame:
    """At most `n` result rows, cut once and stored, so that counting and
    writing them see the same rows.

    The cut rows are checkpointed to the session's shared folder; with a
    relational source the limit runs in the database instead
    (:func:`podium.sources.jdbc.read_jdbc_capped`).
    """
    results = read_table(spark, tables_dir, EVENT_RESULTS).withColumn(
        "athlete_id", F.col("athlete_id").cast("long")
    )
    shared_root(spark)
    return results.limit(int(n)).checkpoint(eager=True)


def bio_field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bio column: rows, NULLs, blanks, and for height and weight the
    values that are not decimal numbers or fall outside the plausible range.

    All counters come from one aggregation over the table, then are turned
    into one row per column.
    """
    bio = read_table(spark, tables_dir, ATHLETE_BIO)
    ranges = {"height": HEIGHT_RANGE, "weight": WEIGHT_RANGE}
    columns = [f.name for f in bio.schema.fields if f.name != "athlete_id"]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        col = F.col(c).cast("string")
        blank = col.isNotNull() & (F.trim(col) == "")
        aggs += [
            F.sum(col.isNull().cast("long")).alias(f"{c}__null"),
            F.sum(blank.cast("long")).alias(f"{c}__blank"),
        ]
        if c in ranges:
            value = decimal_text_value(c)
            present = col.isNotNull() & ~blank
            aggs += [
                F.sum((present & value.isNull()).cast("long")).alias(f"{c}__not_number"),
                F.sum((value.isNotNull() & ~in_range(value, *ranges[c])).cast("long")).alias(f"{c}__out_of_range"),
            ]
    wide = bio.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("n_rows"),
            F.col(f"{c}__null").alias("n_null"),
            F.col(f"{c}__blank").alias("n_blank"),
            (F.col(f"{c}__not_number") if c in ranges else F.lit(None).cast("long")).alias("n_not_number"),
            (F.col(f"{c}__out_of_range") if c in ranges else F.lit(None).cast("long")).alias("n_out_of_range"),
        )
        for c in columns
    ]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def _completeness_sql() -> str:
    parts = []
    for c in ["name", "sex", "born", "height", "weight", "country", "country_noc", "description", "special_notes"]:
        blank = f"({c} IS NOT NULL AND trim({c}, ' ') = '')"
        if c in ("height", "weight"):
            lo, hi = (100, 250) if c == "height" else (30, 250)
            v = decimal_value(c)
            extra = (
                f"sum(CASE WHEN {c} IS NOT NULL AND NOT {blank} AND {v} IS NULL THEN 1 ELSE 0 END) AS n_not_number, "
                f"sum(CASE WHEN {v} IS NOT NULL AND (isnan({v}) OR NOT ({v} BETWEEN {lo} AND {hi})) THEN 1 ELSE 0 END) AS n_out_of_range"
            )
        else:
            extra = "CAST(NULL AS BIGINT) AS n_not_number, CAST(NULL AS BIGINT) AS n_out_of_range"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS n_rows, "
            f"sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS n_null, "
            f"sum(CASE WHEN {blank} THEN 1 ELSE 0 END) AS n_blank, {extra} FROM athlete_bio"
        )
    return " UNION ALL ".join(parts)


BIO_FIELD_COMPLETENESS_SQL = _completeness_sql()
