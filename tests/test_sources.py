"""Range-split reads, capped scans and lake round trips."""

import pytest
from conftest import assert_same_rows, duck, spark_rows
from pyspark.sql import functions as F

from podium.plans.tables import bio_table_scan, results_capped_scan
from podium.sources.jdbc import id_range_predicates, id_ranges


@pytest.mark.parametrize("lower,upper,n", [(0, 100, 4), (10, 13, 8), (5, 5, 3), (0, 1000, 7)])
def test_ranges_cover_every_id_once(lower, upper, n):
    ranges = id_ranges(lower, upper, n)
    for x in range(-50, 1100):
        hits = [r for r in ranges if (r[0] is None or x >= r[0]) and (r[1] is None or x < r[1])]
        assert len(hits) == 1


def test_predicates_name_null_ids_once():
    preds = id_range_predicates("athlete_id", 0, 100, 4)
    assert len(preds) == 4
    assert sum("IS NULL" in p for p in preds) == 1


@pytest.mark.parametrize("scale", ["sf001", "odd_dir"])
def test_bio_table_scan_is_whole_table(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    expected = duck(tables_dir).execute("SELECT * FROM athlete_bio").fetchall()
    assert_same_rows(spark_rows(bio_table_scan(spark, tables_dir)), expected)


def test_capped_scan_rows_come_from_table(spark, sf001):
    got = results_capped_scan(spark, sf001, 500)
    assert got.count() == 500
    table = spark.read.parquet(f"{sf001}/athlete_event_results.parquet")
    missing = got.exceptAll(table.withColumn("athlete_id", F.col("athlete_id").cast("long")))
    assert missing.count() == 0
    assert results_capped_scan(spark, sf001, 10**9).count() == table.count()
