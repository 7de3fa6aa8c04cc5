"""Body types: k-means clusters of athletes by height and weight, and each
sport's share of result rows per cluster.

Athletes are the distinct valid bio records (athlete_id, height, weight);
features are standardised so height and weight weigh alike. The share of a
sport in a cluster counts result/bio pairs, weighted as everywhere else.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.pairs import MULTIPLICITY, weighted_pairs
from podium.operators.prepare import normalized_results, valid_bio
from podium.rules import BATCH


def body_type_pipeline(k: int = 4, seed: int = 7) -> Pipeline:
    assembler = VectorAssembler(inputCols=["height", "weight"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    return Pipeline(stages=[assembler, scaler, kmeans])


def athlete_records(bio: DataFrame) -> DataFrame:
    return valid_bio(bio, BATCH).select("athlete_id", "height", "weight").distinct()


def fit_body_types(bio: DataFrame, k: int = 4, seed: int = 7) -> PipelineModel:
    return body_type_pipeline(k, seed).fit(athlete_records(bio))


def cluster_centres(model: PipelineModel, bio: DataFrame) -> DataFrame:
    """Per cluster: athlete count and mean height and weight."""
    assigned = model.transform(athlete_records(bio))
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_athletes"),
        F.avg("height").alias("mean_height"),
        F.avg("weight").alias("mean_weight"),
    )


def sport_shares(model: PipelineModel, results: DataFrame, bio: DataFrame) -> DataFrame:
    """Per (sport, cluster): pairs, and their share of the sport's pairs."""
    records = model.transform(athlete_records(bio)).select("athlete_id", "height", "weight", "cluster")
    res = normalized_results(results, BATCH).select("athlete_id", "sport")
    pairs = weighted_pairs(res, records)
    counts = pairs.groupBy("sport", "cluster").agg(F.sum(MULTIPLICITY).cast("long").alias("n_results"))
    total = F.sum("n_results").over(Window.partitionBy("sport"))
    return counts.select(
        "sport", F.col("cluster").cast("int"), "n_results", (F.col("n_results") / total).alias("share")
    )
