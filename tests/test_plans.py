"""Physical plans of the hot paths, and results under a heavily skewed key."""

import io
import random
import re
from contextlib import redirect_stdout

from podium.functions.text import clean_text_columns
from podium.plans.topic import decode_result_messages
from podium.sources.tables import read_table


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_decode_and_cleaning_stay_in_the_jvm(spark, sf001):
    for df in (
        decode_result_messages(spark, sf001),
        clean_text_columns(read_table(spark, sf001, "athlete_event_results")),
    ):
        plan = formatted_plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Cleaning compiles into one generated stage over the columnar scan.
    cleaning = formatted_plan(clean_text_columns(read_table(spark, sf001, "athlete_event_results")))
    assert "* Project" in cleaning and "* ColumnarToRow" in cleaning


def test_broadcast_only_after_the_size_check(spark):
    from pyspark.sql import functions as F

    from podium.operators.joins import broadcast_if_small

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumn("k", F.col("id") % 10)
        small = spark.range(10).withColumnRenamed("id", "k")
        checked = broadcast_if_small(small, max_rows=10)
        assert "BroadcastHashJoin" in formatted_plan(big.join(checked, "k"))
        over = broadcast_if_small(small, max_rows=9)
        plan = formatted_plan(big.join(over, "k"))
        assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
        assert big.join(over, "k").count() == big.join(checked, "k").count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_group_moments_join_does_not_shuffle_pairs(spark, sf001):
    from podium.plans.analytics import height_outliers_by_sport_sex, measure_profile_by_sport

    for job in (measure_profile_by_sport, height_outliers_by_sport_sex):
        plan = formatted_plan(job(spark, sf001))
        tree = plan.split("\n\n")[0]
        assert "BroadcastHashJoin" in tree
        assert "SortMergeJoin" not in tree
        # No exchange partitions rows by the null-safe group keys.
        assert not re.search(r"Exchange.*coalesce\(sport", plan)
