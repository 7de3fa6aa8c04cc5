"""Edge rows for the column rules: measurement text, medals, cleaning,
JSON codec, exact means and CSV field counts."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from podium.functions.codec import RESULT_MESSAGE_SCHEMA, decode_value, decode_messages, encode_rows
from podium.functions.measures import decimal_text_value, digits_text_value, in_range, lenient_double
from podium.functions.medals import normalize_medal
from podium.functions.means import half_up_mean, weighted_sum
from podium.functions.text import clean_text, clean_text_udf
from podium.operators.validation import message_quarantine
from podium.rules import BATCH, STREAM

NBSP = " "


def values(spark, data, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in data], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_digit_text_rule(spark):
    data = ["170", " 170 ", "170\n", "0", "170-175", "NA", "", None, "-5", "1e2", "nan", "170" + NBSP, "\t170", "17.25"]
    got = values(spark, data, digits_text_value("x"))
    assert got == [170.0, 170.0, 170.0, 0.0, None, None, None, None, None, None, None, None, None, 17.25]


def test_decimal_text_rule(spark):
    data = ["170", " 170 ", "170\n", "-5", "1e2", "1.82e2", "nan", "170-175", "NA", "", None, "170" + NBSP, ".5", "+7."]
    got = values(spark, data, decimal_text_value("x"))
    assert got == [170.0, 170.0, 170.0, -5.0, 100.0, 182.0, None, None, None, None, None, None, 0.5, 7.0]


def test_lenient_cast_reads_special_words(spark):
    got = values(spark, ["nan", "NaN", "Infinity", "-inf", "12", "abc", None], lenient_double("x"))
    assert math.isnan(got[0]) and math.isnan(got[1])
    assert got[2:] == [math.inf, -math.inf, 12.0, None, None]


def test_range_bounds_inclusive(spark):
    got = values(spark, [100.0, 250.0, 99.99, float("nan"), None], in_range("x", 100, 250), "x double")
    assert got == [True, True, False, False, False]


@pytest.mark.parametrize(
    "raw,stream,batch",
    [
        (None, "No medal", "No medal"),
        ("", "No medal", "No medal"),
        ("  ", "No medal", "No medal"),
        ("NA", "No medal", "No medal"),
        ("NULL", "No medal", "No medal"),
        ("None", "No medal", "No medal"),
        ("nan", "nan", "No medal"),
        (" Gold ", "Gold", "Gold"),
        ("\tNA", "\tNA", "\tNA"),
        ("Nomedal", "Nomedal", "Nomedal"),
        ("gold", "gold", "gold"),
    ],
)
def test_medal_rules(spark, raw, stream, batch):
    df = spark.createDataFrame([(raw,)], "m string")
    row = df.select(
        normalize_medal("m", STREAM.null_tokens).alias("s"), normalize_medal("m", BATCH.null_tokens).alias("b")
    ).collect()[0]
    assert (row.s, row.b) == (stream, batch)


CLEANING = [
    ("Ice Hockey", "IceHockey"),
    ("Côte d'Ivoire", "Cted'Ivoire"),
    ('a\\b"c', 'a\\b"c'),
    ("No medal", "Nomedal"),
    ("170-175", "170175"),
    ("a,b.c", "a,b.c"),
    ("女子 100m", "100m"),
    ("😀z", "z"),
    ("_-()[]", ""),
    ("", ""),
    (None, None),
]


def test_cleaning_native_and_udf_agree(spark):
    data = [c[0] for c in CLEANING]
    want = [c[1] for c in CLEANING]
    assert values(spark, data, clean_text("x")) == want
    assert values(spark, data, clean_text_udf("x")) == want


def test_cleaning_is_idempotent(spark):
    once = values(spark, [c[0] for c in CLEANING], clean_text("x"))
    assert values(spark, once, clean_text("x")) == once


def test_json_decode_fixed_schema(spark):
    # Payloads made up for the test, malformed ones included on purpose.
    payloads = [
        '{"athlete_id":1,"sport":"a","medal":"Gold","x":3}',
        '{"athlete_id":"2","sport":"a"}',
        '{"athlete_id":3.0,"sport":"a"}',
        "{bad",
        "null",
        "[]",
        "",
        None,
        '[{"athlete_id":1}]',
        '{"athlete_id":4,"sport":null}',
        '{"athlete_id":5,"sport":7,"medal":{"z":1}}',
    ]
    msgs = spark.createDataFrame(
        [(i, 0, None if p is None else bytearray(p, "utf-8")) for i, p in enumerate(payloads)],
        "offset long, partition int, value binary",
    )
    got = {r.offset: (r.athlete_id, r.sport, r.medal) for r in decode_messages(msgs, RESULT_MESSAGE_SCHEMA).collect()}
    assert got[0] == (1, "a", "Gold")
    assert got[1] == (None, "a", None) and got[2] == (None, "a", None)
    assert all(got[i] == (None, None, None) for i in (3, 4, 5, 6, 7, 8))
    assert got[9] == (4, None, None)
    assert got[10] == (5, "7", '{"z":1}')
    kept = decode_messages(msgs, RESULT_MESSAGE_SCHEMA, required=("athlete_id", "sport"))
    assert sorted(r.offset for r in kept.collect()) == [0, 10]


def test_json_encode_omits_nulls_and_keeps_millis(spark):
    ts = dt.datetime(2026, 3, 1, 1, 2, 3, 123456)
    df = spark.createDataFrame([(1, None, 2.5, ts, "Ærø ×")], "a long, b string, c double, t timestamp, s string")
    value = encode_rows(df).collect()[0][0]
    assert json.loads(value) == {"a": 1, "c": 2.5, "t": "2026-03-01T01:02:03.123Z", "s": "Ærø ×"}


def test_half_up_mean_on_ties(spark):
    # 1818.3 / 12 is exactly 151.525; a double average gives 151.52499999999998.
    vals = [151.5] * 11 + [151.8]
    df = spark.createDataFrame([(v, 1) for v in vals], "h double, n long")
    agg = df.agg(weighted_sum("h", "n").alias("s"), F.sum("n").alias("c"))
    assert agg.select(half_up_mean("s", "c")).collect()[0][0] == 151.53
    weighted = spark.createDataFrame([(170.0, 3), (180.0, 1)], "h double, n long")
    agg = weighted.agg(weighted_sum("h", "n").alias("s"), F.sum("n").alias("c"))
    assert agg.select(half_up_mean("s", "c")).collect()[0][0] == 172.5


@pytest.mark.parametrize(
    ("heights", "mean"),
    [
        ([170.1249999], 170.12),
        ([10000000000000.0, 180.0], 5000000000090.0),
        ([1e20, 1e20], 1e20),
        ([0.005], 0.01),
        ([None], None),
    ],
)
def test_half_up_mean_leaves_no_value_out(spark, heights, mean):
    df = spark.createDataFrame([(h, 1) for h in heights], "h double, n long")
    agg = df.agg(weighted_sum("h", "n").alias("s"), F.sum("n").alias("c"))
    assert agg.select(half_up_mean("s", "c")).collect()[0][0] == mean


def test_decode_takes_exactly_one_object(spark):
    # Message values made up for the test, most of them malformed on purpose.
    sport = {
        '{"sport": "Judo"}': "Judo",
        '{"sport": "Judo"} x': None,
        '{"sport": "Judo"}{"sport": "Golf"}': None,
        '{"sport": "Judo"},{"sport": "Golf"}': None,
        "{'sport': 'Judo'}": None,
        '["Judo"]': None,
        "null": None,
        "": None,
    }
    df = spark.createDataFrame([(v.encode(),) for v in sport], "value binary")
    found = df.select(decode_value("value", RESULT_MESSAGE_SCHEMA)["sport"]).collect()
    assert [row[0] for row in found] == list(sport.values())


@pytest.mark.parametrize(
    ("value", "is_object"),
    [
        ('{"athlete_id":1,"sport":"J"}', True),
        (' {"athlete_id":1,"sport":"J","x":[1]}\n', True),
        ('{"athlete_id":1,"sport":"J","x":"a]"}', True),
        ('{"athlete_id":1,"sport":"J"}] junk', False),
        ('{"athlete_id":1,"sport":"J"}] {}', False),
        ('{"athlete_id":1,"sport":"J"} junk', False),
        ('{"athlete_id":1,"sport":"J"}{"athlete_id":2}', False),
        ('{"athlete_id":1,"sport":"J"},{"athlete_id":2}', False),
        ('{"athlete_id":1,"sport":"J"}],[{}', False),
        ("{'athlete_id':1,'sport':'J'}", False),
    ],
)
def test_exactly_one_json_object(spark, value, is_object):
    """Texts made up for the test; decoding and quarantine must agree."""
    row = spark.createDataFrame([(0, 1, bytearray(value, "utf-8"))], "partition int, offset long, value binary")
    assert decode_messages(row, RESULT_MESSAGE_SCHEMA, required=("athlete_id",)).count() == is_object
    assert [r.reason for r in message_quarantine(row).collect()] == ([] if is_object else ["not_json_object"])


def test_means_beyond_64_bits(spark):
    rows = spark.createDataFrame([(1, 9.5e18), (2, 3e18), (2, 4e18), (3, 1e25), (3, 1.0)], "g int, v double")
    means = rows.groupBy("g").agg(weighted_sum("v").alias("t"), F.count("*").alias("n"))
    assert {r.g: r.m for r in means.select("g", half_up_mean("t", "n").alias("m")).collect()} == {1: 9.5e18, 2: 3.5e18, 3: 5e24}
