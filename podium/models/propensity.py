"""Medal propensity: the chance of a medal from height, weight, sex and sport.

Training rows are the weighted pairs of :mod:`podium.operators.pairs`:
result rows collapsed per (athlete_id, sport, medal flag) and joined to
valid bio rows, with the multiplicity as the instance weight. A logistic
regression with instance weights fits exactly what the row-level data would
give, while the hot athlete contributes a handful of training rows. Scoring
applies the fitted pipeline to every paired result row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.pairs import MULTIPLICITY, weighted_pairs
from podium.operators.prepare import normalized_results, valid_bio
from podium.models.features import category
from podium.rules import BATCH
from podium.workspace import cut_lineage, new_run_dir

MEDALS = ("Gold", "Silver", "Bronze")
FEATURES = ("height", "weight", "sex", "sport")


def medal_label(medal_col: str = "medal"):
    """1.0 when the normalised medal is a real medal, else 0.0."""
    return F.col(medal_col).isin(*MEDALS).cast("double")


def training_pairs(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Weighted training rows: features, label and weight `n`."""
    res = normalized_results(results, BATCH).select(
        "athlete_id", category("sport").alias("sport"), medal_label().alias("label")
    )
    bio_rows = valid_bio(bio, BATCH).select(
        "athlete_id", category("sex").alias("sex"), "height", "weight"
    )
    return weighted_pairs(res, bio_rows)


def propensity_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Categorical sex and sport one-hot encoded next to height and weight."""
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in ("sex", "sport")
    ]
    encoder = OneHotEncoder(inputCols=["sex_idx", "sport_idx"], outputCols=["sex_vec", "sport_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["height", "weight", "sex_vec", "sport_vec"], outputCol="features")
    model = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol=MULTIPLICITY, regParam=reg_param, maxIter=50
    )
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def fit_propensity(results: DataFrame, bio: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit on training rows stored once, as every fitting step reads them.

    The model is saved and read back: a freshly fitted one keeps its training
    summary, whose session can't be sent to the tasks that score rows.
    """
    path = new_run_dir(results.sparkSession, "propensity-model")
    propensity_pipeline(reg_param).fit(cut_lineage(training_pairs(results, bio))).save(path)
    return PipelineModel.load(path)


def score_results(model: PipelineModel, results: DataFrame, bio: DataFrame) -> DataFrame:
    """Every result row paired with a valid bio row, with its medal probability."""
    res = normalized_results(results, BATCH).filter(F.col("athlete_id").isNotNull())
    bio_rows = valid_bio(bio, BATCH)
    rows = res.join(bio_rows, "athlete_id").select(
        "athlete_id",
        "sport",
        "sex",
        "height",
        "weight",
        "medal",
        category("sport").alias("_sport"),
        category("sex").alias("_sex"),
    )
    scored = model.transform(
        rows.withColumnsRenamed({"sport": "_raw_sport", "sex": "_raw_sex"}).withColumnsRenamed(
            {"_sport": "sport", "_sex": "sex"}
        )
    )
    return scored.select(
        "athlete_id",
        F.col("_raw_sport").alias("sport"),
        F.col("_raw_sex").alias("sex"),
        "height",
        "weight",
        "medal",
        medal_label().cast("int").alias("won_medal"),
        vector_to_array("probability")[1].alias("p_medal"),
    )
