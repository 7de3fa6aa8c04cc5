"""Height imputation: fill missing or invalid bio heights from a regression
on weight, sex, sport and country.

Each bio row gets its athlete's main sport (the sport with the most result
rows, ties by name), found with one aggregation over the results and a max
over (count, sport) per athlete. A linear regression is fitted on the rows
whose height and weight pass the batch checks; rows without a valid height
get its prediction. Rows whose weight is also unusable take the mean valid
weight as input, so every row receives a value.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.measures import decimal_text_value, in_range
from podium.models.features import category
from podium.rules import HEIGHT_RANGE, WEIGHT_RANGE

CATEGORIES = ("sex", "country_noc", "main_sport")


def main_sport(results: DataFrame) -> DataFrame:
    """athlete_id -> the sport with the most result rows (ties: greatest name)."""
    counts = (
        results.filter(F.col("athlete_id").isNotNull())
        .groupBy("athlete_id", "sport")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    best = counts.groupBy("athlete_id").agg(F.max(F.struct("_c", category("sport"))).alias("_b"))
    return best.select("athlete_id", F.col("_b").getField("col2").alias("main_sport"))


def imputation_frame(bio: DataFrame, results: DataFrame) -> DataFrame:
    """Bio rows with parsed measures, validity flags and model inputs."""
    h = decimal_text_value("height")
    w = decimal_text_value("weight")
    rows = bio.select(
        "athlete_id",
        "sex",
        "country_noc",
        F.col("height").alias("height_text"),
        h.alias("height_value"),
        w.alias("weight_value"),
    )
    rows = rows.withColumns(
        {
            "height_ok": in_range("height_value", *HEIGHT_RANGE),
            "weight_ok": in_range("weight_value", *WEIGHT_RANGE),
        }
    )
    rows = rows.join(main_sport(results), "athlete_id", "left")
    return rows.withColumns({c: category(c) for c in CATEGORIES})


def imputation_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORIES]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORIES],
        outputCols=[f"{c}_vec" for c in CATEGORIES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=["weight_input", *[f"{c}_vec" for c in CATEGORIES]], outputCol="features"
    )
    reg = LinearRegression(featuresCol="features", labelCol="height_value", regParam=0.1, elasticNetParam=0.0)
    return Pipeline(stages=[*indexers, encoder, assembler, reg])


def with_weight_input(frame: DataFrame) -> DataFrame:
    """Valid weight, or the mean valid weight where the row has none."""
    mean_weight = frame.filter("weight_ok").agg(F.avg("weight_value")).collect()[0][0]
    return frame.withColumn(
        "weight_input", F.when(F.col("weight_ok"), F.col("weight_value")).otherwise(F.lit(mean_weight))
    )


def fit_imputer(frame: DataFrame) -> PipelineModel:
    train = frame.filter(F.col("height_ok") & F.col("weight_ok"))
    return imputation_pipeline().fit(train)


def impute_heights(bio: DataFrame, results: DataFrame) -> DataFrame:
    """Every bio row: original text, valid height if any, and the filled height."""
    frame = with_weight_input(imputation_frame(bio, results))
    model = fit_imputer(frame)
    scored = model.transform(frame)
    lo, hi = HEIGHT_RANGE
    predicted = F.least(F.greatest(F.col("prediction"), F.lit(lo)), F.lit(hi))
    return scored.select(
        "athlete_id",
        F.col("height_text").alias("height"),
        F.when(F.col("height_ok"), F.col("height_value")).alias("height_value"),
        F.when(F.col("height_ok"), F.col("height_value")).otherwise(predicted).alias("height_filled"),
        (~F.col("height_ok")).alias("imputed"),
    )
