"""Batch jobs compared with their SQL statements over whole test tables.

Each job runs over the sf0.01 tables and over the small table set whose rows
hold NULLs, repeated rows and repeated keys.
"""

import pytest
from conftest import check_against_sql, duck, spark_rows

from podium.plans import analytics as A
from podium.plans import tables as T
from podium.plans import topic as P

CASES = [
    (A.group_stats_with_counts, A.GROUP_STATS_WITH_COUNTS_SQL),
    (A.athlete_weighted_averages, A.ATHLETE_WEIGHTED_AVERAGES_SQL),
    (A.avg_stats_by_edition, A.AVG_STATS_BY_EDITION_SQL),
    (A.medal_table_by_country, A.MEDAL_TABLE_BY_COUNTRY_SQL),
    (A.measure_profile_by_sport, A.MEASURE_PROFILE_BY_SPORT_SQL),
    (A.top_tallest_countries, A.TOP_TALLEST_COUNTRIES_SQL),
    (A.height_outliers_by_sport_sex, A.HEIGHT_OUTLIERS_BY_SPORT_SEX_SQL),
    (A.approx_height_quantiles_by_sport, A.APPROX_HEIGHT_QUANTILES_BY_SPORT_SQL),
    (A.approx_distinct_athletes_by_sport, A.APPROX_DISTINCT_ATHLETES_BY_SPORT_SQL),
    (T.bio_numeric_text_filter, T.BIO_NUMERIC_TEXT_FILTER_SQL),
    (T.bio_range_filter, T.BIO_RANGE_FILTER_SQL),
    (T.measure_text_cast, T.MEASURE_TEXT_CAST_SQL),
    (T.medal_normalize_stream, T.MEDAL_NORMALIZE_STREAM_SQL),
    (T.medal_normalize_batch, T.MEDAL_NORMALIZE_BATCH_SQL),
    (T.clean_bio_text, T.CLEAN_BIO_TEXT_SQL),
    (T.clean_results_text, T.CLEAN_RESULTS_TEXT_SQL),
    (T.exact_row_dedup, T.EXACT_ROW_DEDUP_SQL),
    (T.results_not_null_filter, T.RESULTS_NOT_NULL_FILTER_SQL),
    (T.results_bio_join, T.RESULTS_BIO_JOIN_SQL),
    (T.table_row_counts, T.TABLE_ROW_COUNTS_SQL),
    (T.results_orphans, T.RESULTS_ORPHANS_SQL),
    (T.bio_duplicate_ids, T.BIO_DUPLICATE_IDS_SQL),
    (T.bio_quarantine_job, T.BIO_QUARANTINE_SQL),
    (T.medal_token_report_job, T.MEDAL_TOKEN_REPORT_SQL),
    (T.cleaning_key_collisions, T.CLEANING_KEY_COLLISIONS_SQL),
    (T.lake_table_roundtrip, T.LAKE_TABLE_ROUNDTRIP_SQL),
    (T.sink_latest_per_group, T.SINK_LATEST_PER_GROUP_SQL),
    (P.topic_readback_decode, P.TOPIC_READBACK_DECODE_SQL),
    (P.decode_result_messages, P.DECODE_RESULT_MESSAGES_SQL),
    (P.message_quarantine_job, P.MESSAGE_QUARANTINE_SQL),
    (P.topic_offset_ranges, P.TOPIC_OFFSET_RANGES_SQL),
    (P.stream_late_messages, P.STREAM_LATE_MESSAGES_SQL),
    (T.bio_table_scan, T.BIO_TABLE_SCAN_SQL),
    (T.bio_field_completeness, T.BIO_FIELD_COMPLETENESS_SQL),
    (A.medal_share_by_edition, A.MEDAL_SHARE_BY_EDITION_SQL),
    (A.sex_balance_by_sport_edition, A.SEX_BALANCE_BY_SPORT_EDITION_SQL),
    (A.athlete_career_summary, A.ATHLETE_CAREER_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, job, sql, scale):
    tables_dir = request.getfixturevalue(scale)
    check_against_sql(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("scale", ["sf001", "odd_dir"])
def test_latest_30_times(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    df = T.sink_latest_30(spark, tables_dir)
    expected = duck(tables_dir).execute(T.SINK_LATEST_30_TIMES_SQL).fetchall()
    from conftest import assert_same_rows

    assert_same_rows(spark_rows(df, ["calculation_timestamp"]), expected)
