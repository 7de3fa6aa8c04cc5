"""Data-quality checks: orphans, duplicate ids, quarantines and token reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.codec import RESULT_MESSAGE_SCHEMA, decode_value
from podium.functions.measures import decimal_text_value, in_range
from podium.functions.medals import normalize_medal
from podium.functions.text import clean_text
from podium.rules import BATCH, HEIGHT_RANGE, STREAM, WEIGHT_RANGE


def orphan_results(results: DataFrame, bio: DataFrame, group: str = "sport") -> DataFrame:
    """Per `group`: result rows whose athlete_id is NULL or in no bio row.

    Results are first counted per (group, athlete_id), then anti-joined with
    the distinct bio ids; NULL ids never match and so stay orphaned.
    """
    counted = results.groupBy(group, "athlete_id").agg(F.count(F.lit(1)).alias("_c"))
    ids = bio.select("athlete_id").distinct()
    orphans = counted.join(ids, on="athlete_id", how="left_anti")
    return orphans.groupBy(group).agg(
        F.sum("_c").cast("long").alias("n_orphans"),
        F.count("athlete_id").cast("long").alias("n_ids"),
        F.sum(F.when(F.col("athlete_id").isNull(), F.col("_c")).otherwise(0)).cast("long").alias("n_null_ids"),
    )


def duplicate_ids(bio: DataFrame, key: str = "athlete_id") -> DataFrame:
    """Ids with two or more rows: row count, distinct-row count, conflict flag."""
    per_row = bio.groupBy(*bio.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_id = per_row.groupBy(key).agg(
        F.sum("_c").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_distinct")
    )
    return per_id.filter(F.col("n_rows") >= 2).withColumn("conflicting", F.col("n_distinct") > 1)


def bio_rejection_reason() -> Column:
    """First failed batch measurement check of a bio row, NULL when it passes."""
    h = decimal_text_value("height")
    w = decimal_text_value("weight")
    return (
        F.when(h.isNull() | F.isnan(h), "height_not_number")
        .when(w.isNull() | F.isnan(w), "weight_not_number")
        .when(~in_range(h, *HEIGHT_RANGE), "height_out_of_range")
        .when(~in_range(w, *WEIGHT_RANGE), "weight_out_of_range")
    )


def bio_quarantine(bio: DataFrame) -> DataFrame:
    """Bio rows failing a batch check, with the first failed check as reason."""
    return (
        bio.select("athlete_id", "height", "weight", bio_rejection_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def message_rejection_reason(value: str = "value") -> Column:
    """First failed check of a topic message, NULL when the job keeps it.

    The value must be exactly one JSON object, athlete_id a JSON integer and
    sport present.
    """
    data = decode_value(value, RESULT_MESSAGE_SCHEMA)
    return (
        F.when(F.col(value).isNull(), "null_value")
        .when(data.isNull(), "not_json_object")
        .when(data["athlete_id"].isNull(), "bad_athlete_id")
        .when(data["sport"].isNull(), "missing_sport")
    )


def message_quarantine(messages: DataFrame) -> DataFrame:
    """Messages the streaming job drops, with the first failed check."""
    return (
        messages.select("partition", "offset", "value", message_rejection_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def medal_token_report(results: DataFrame) -> DataFrame:
    """Each raw medal value, its row count, and its stream and batch forms."""
    counted = results.groupBy("medal").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(
        "medal",
        "n_rows",
        normalize_medal("medal", STREAM.null_tokens).alias("stream_medal"),
        normalize_medal("medal", BATCH.null_tokens).alias("batch_medal"),
    )


def cleaning_collisions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, cleaned value) pairs that two or more distinct raw values map to."""
    parts = []
    for name in columns:
        raw = df.filter(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(
            raw.select(
                F.lit(name).alias("column_name"),
                F.trim(clean_text(F.col(name))).alias("cleaned"),
                "_c",
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (
        union.groupBy("column_name", "cleaned")
        .agg(F.count(F.lit(1)).cast("long").alias("n_raw"), F.sum("_c").cast("long").alias("n_rows"))
        .filter(F.col("n_raw") >= 2)
    )


def medal_table(results: DataFrame, key: str = "country_noc") -> DataFrame:
    """Gold, silver and bronze counts and all entries per `key`."""
    medal = normalize_medal("medal", BATCH.null_tokens)

    def count_of(label: str) -> Column:
        return F.sum(F.when(medal == label, 1).otherwise(0)).cast("long").alias(label.lower())

    return results.groupBy(key).agg(
        count_of("Gold"), count_of("Silver"), count_of("Bronze"),
        F.count(F.lit(1)).cast("long").alias("entries"),
    )
