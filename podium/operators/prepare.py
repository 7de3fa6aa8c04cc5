"""Input preparation: validated bio rows and normalised result rows.

Each function prunes its input to the columns the statistics need before
anything else, so Parquet scans read only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.measures import (
    decimal_text_value,
    digits_text_value,
    in_range,
)
from podium.functions.medals import normalize_medal
from podium.rules import BATCH, Rules


def measures_as_numbers(bio: DataFrame, rules: Rules, *others: str) -> DataFrame:
    """athlete_id, sex, country_noc and numeric height/weight (NULL when invalid),
    and the `others` as they are."""
    parse = digits_text_value if rules.measure_rule == "digits" else decimal_text_value
    return bio.select(
        F.col("athlete_id").try_cast("long").alias("athlete_id"),
        "sex",
        "country_noc",
        parse("height").alias("height"),
        parse("weight").alias("weight"),
        *others,
    )


def valid_measure_condition(rules: Rules):
    """Predicate over numeric height/weight that a kept bio row satisfies."""
    cond = F.col("height").isNotNull() & F.col("weight").isNotNull()
    for name, (low, high) in rules.ranges.items():
        cond = cond & in_range(name, low, high)
    return cond


def valid_bio(bio: DataFrame, rules: Rules = BATCH) -> DataFrame:
    """Bio rows whose measurements pass the rule set, with numeric measures.

    Repeated rows are kept; an athlete with two records keeps both.
    """
    return measures_as_numbers(bio, rules).filter(valid_measure_condition(rules))


def normalized_results(results: DataFrame, rules: Rules = BATCH) -> DataFrame:
    """athlete_id, sport and the normalised medal of each result row."""
    out = results.select(
        F.col("athlete_id").try_cast("long").alias("athlete_id"),
        "sport",
        normalize_medal("medal", rules.null_tokens, rules.no_medal).alias("medal"),
    )
    if rules.require_sport:
        out = out.filter(F.col("sport").isNotNull())
    return out
