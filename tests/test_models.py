"""Model reports: held-out accuracy on rows built here, shares that add up,
and identity links against a brute-force pass over all record pairs."""

import itertools

from conftest import duck
from pyspark.sql import Observation
from pyspark.sql import functions as F

from podium.models.clusters import cluster_centres, fit_body_types, sport_shares
from podium.models.imputation import impute_heights
from podium.models.propensity import fit_propensity, score_results
from podium.operators.identity import linked_records
from podium.plans import models as M

BIO_SCHEMA = (
    "athlete_id long, name string, sex string, born string, height string, weight string, "
    "country string, country_noc string, description string, special_notes string"
)
RESULTS_SCHEMA = "athlete_id long, sport string, medal string"


def synthetic(spark, n=600):
    """Athletes made up for the test: tall ones win medals, weight tracks height."""
    bio, results = [], []
    for i in range(n):
        height = 150 + (i * 37) % 60
        weight = round(height * 0.45 - 5 + (i % 7), 1)
        sex = "Male" if i % 2 else "Female"
        bio.append((i, f"Name {i}", sex, "1990", str(height), str(weight), "X", "XYZ", None, None))
        medal = "Gold" if height >= 190 else None
        for _ in range(1 + i % 3):
            results.append((i, "Rowing" if i % 4 else "Judo", medal))
    results += [(None, "Rowing", "Gold"), (10**6, "Judo", None)]
    bio.append((600, "Odd Row", "", None, "NA", "", None, None, None, None))
    return spark.createDataFrame(results, RESULTS_SCHEMA), spark.createDataFrame(bio, BIO_SCHEMA)


def auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_propensity_separates_held_out_rows(spark):
    results, bio = synthetic(spark)
    train = results.filter(F.col("athlete_id") % 5 != 0)
    held = results.filter(F.col("athlete_id") % 5 == 0)
    model = fit_propensity(train, bio)
    scored = score_results(model, held, bio).select("won_medal", "p_medal").collect()
    assert auc([(r.won_medal, r.p_medal) for r in scored]) > 0.9


def test_propensity_scores_every_paired_row(spark, sf001):
    df = M.medal_propensity_model(spark, sf001)
    expected = duck(sf001).execute(
        """SELECT count(*) FROM athlete_event_results r JOIN (
             SELECT athlete_id FROM athlete_bio
             WHERE TRY_CAST(trim(height) AS DOUBLE) BETWEEN 100 AND 250
               AND TRY_CAST(trim(weight) AS DOUBLE) BETWEEN 30 AND 250) b
           ON r.athlete_id = b.athlete_id"""
    ).fetchall()[0][0]
    assert abs(df.count() - expected) <= expected * 0.02
    assert df.filter((F.col("p_medal") < 0) | (F.col("p_medal") > 1)).count() == 0


def test_imputation_beats_the_mean_on_held_out_heights(spark):
    results, bio = synthetic(spark)
    masked = bio.withColumn("height", F.when(F.col("athlete_id") % 5 == 0, F.lit("NA")).otherwise(F.col("height")))
    filled = {r.athlete_id: r.height_filled for r in impute_heights(masked, results).collect()}
    truth = {r.athlete_id: float(r.height) for r in bio.filter(F.col("athlete_id") % 5 == 0).collect() if r.height != "NA"}
    mean = sum(truth.values()) / len(truth)
    model_err = sum(abs(filled[k] - v) for k, v in truth.items()) / len(truth)
    mean_err = sum(abs(mean - v) for v in truth.values()) / len(truth)
    assert model_err < 0.5 * mean_err
    assert all(v is not None for v in filled.values())


def test_clusters_shares_add_up(spark, sf001):
    df = M.body_type_clusters(spark, sf001)
    totals = df.groupBy("sport").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in totals)


def test_clusters_find_separated_body_types(spark):
    rows = [(i, f"N{i}", "Male", None, str(160 + i % 3), str(50 + i % 2), None, "A", None, None) for i in range(50)]
    rows += [(100 + i, f"M{i}", "Male", None, str(200 + i % 3), str(110 + i % 2), None, "B", None, None) for i in range(50)]
    bio = spark.createDataFrame(rows, BIO_SCHEMA)
    results = spark.createDataFrame([(i, "Judo" if i < 100 else "Rowing", None) for i, *_ in rows], RESULTS_SCHEMA)
    model = fit_body_types(bio, k=2)
    centres = sorted(r.mean_height for r in cluster_centres(model, bio).collect())
    assert centres[0] < 165 and centres[1] > 195
    shares = {(r.sport, r.share) for r in sport_shares(model, results, bio).collect()}
    assert {s for _, s in shares} == {1.0}


def test_identity_links_match_brute_force(spark, odd_dir):
    import re
    import unicodedata

    def key(name, born, noc):
        if name is None or born is None or noc is None:
            return None
        folded = unicodedata.normalize("NFKD", name.lower()).encode("ascii", "ignore").decode()
        parts = re.sub(r"[^a-z\s]", " ", folded).split()
        year = re.search(r"\d{4}", born)
        if len(parts) < 2 or not year:
            return None
        return (parts[0][0] + " " + parts[-1], int(year.group()), noc)

    records = duck(odd_dir).execute("SELECT DISTINCT athlete_id, name, born, country_noc FROM athlete_bio").fetchall()
    linked = set()
    for a, b in itertools.combinations(records, 2):
        ka, kb = key(*a[1:]), key(*b[1:])
        if ka is not None and ka == kb and a[0] != b[0]:
            linked.update([a, b])
    got = {(r.athlete_id, r.name, r.born, r.country_noc) for r in linked_records(spark.read.parquet(f"{odd_dir}/athlete_bio.parquet")).collect()}
    assert got == linked and len(got) > 0


def test_scores_in_a_session_that_observed_a_query(spark):
    """The fitted model must not carry the session to the tasks that score."""
    results, bio = synthetic(spark)
    seen = Observation("rows")
    results.observe(seen, F.count(F.lit(1)).alias("n")).count()
    assert seen.get["n"] == results.count()
    scores = [r.p_medal for r in score_results(fit_propensity(results, bio), results, bio).collect()]
    assert len(scores) > 600 and all(0 <= p <= 1 for p in scores)
