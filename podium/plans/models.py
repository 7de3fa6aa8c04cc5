"""Model-based reports: medal propensity, height imputation, body types and
identity resolution, each over the whole source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.models.clusters import fit_body_types, sport_shares
from podium.models.imputation import impute_heights
from podium.models.propensity import fit_propensity, score_results
from podium.operators.identity import linked_records
from podium.sources.tables import ATHLETE_BIO, EVENT_RESULTS, read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, EVENT_RESULTS), read_table(spark, tables_dir, ATHLETE_BIO)


def medal_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the medal model on all pairs and score every paired result row."""
    results, bio = _inputs(spark, tables_dir)
    return score_results(fit_propensity(results, bio), results, bio)


def missing_height_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bio row with its valid height or a predicted one."""
    results, bio = _inputs(spark, tables_dir)
    return impute_heights(bio, results)


def body_type_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Each sport's share of result rows per height/weight cluster."""
    results, bio = _inputs(spark, tables_dir)
    return sport_shares(fit_body_types(bio, k), results, bio)


def athlete_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bio records linked to one entity across different athlete ids."""
    return linked_records(read_table(spark, tables_dir, ATHLETE_BIO))
