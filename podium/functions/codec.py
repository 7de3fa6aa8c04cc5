"""JSON message codec: row <-> topic message value.

Message values are UTF-8 JSON objects. Decoding uses a fixed schema with
``from_json`` in PERMISSIVE mode, so a value that is not a JSON object yields
all-NULL fields and a field of the wrong JSON type yields NULL, without
failing the job. Encoding uses ``to_json(struct(*))``, which leaves NULL
fields out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Fields the enrichment job takes from a results message.
RESULT_MESSAGE_SCHEMA = StructType(
    [
        StructField("athlete_id", LongType(), True),
        StructField("sport", StringType(), True),
        StructField("medal", StringType(), True),
    ]
)

# Fields of an output statistics message; the time travels as text.
STATS_MESSAGE_SCHEMA = StructType(
    [
        StructField("sport", StringType(), True),
        StructField("medal", StringType(), True),
        StructField("sex", StringType(), True),
        StructField("country_noc", StringType(), True),
        StructField("avg_height", DoubleType(), True),
        StructField("avg_weight", DoubleType(), True),
        StructField("calculation_timestamp", StringType(), True),
    ]
)

# Timestamps in messages: UTC, ISO 8601, milliseconds, 'Z' suffix.
JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "ignoreNullFields": "true",
}


def value_text(value: str | Column = "value") -> Column:
    """Message value bytes read as UTF-8 text."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def decode_value(value: str | Column, schema: StructType) -> Column:
    """Struct of the schema's fields parsed from a JSON message value; NULL
    unless the value is exactly one JSON object.

    The value is read as a list's only element, as a lone object would hide
    text that follows it. Only a value with a bracket of its own could close
    that list early, so such a value must also be readable as an object's field.
    """
    text = value_text(value)
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema), options)
    field = StructType([StructField("v", schema, True)])
    held = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), field, options)
    whole = ~F.contains(text, F.lit("]")) | held["v"].isNotNull()
    return F.when((F.size(listed) == 1) & whole, listed[0])


def decode_messages(
    messages: DataFrame,
    schema: StructType = RESULT_MESSAGE_SCHEMA,
    keep: tuple[str, ...] = ("partition", "offset"),
    required: tuple[str, ...] = (),
) -> DataFrame:
    """Flatten each message's decoded value next to the `keep` columns.

    Rows where any `required` field is NULL are dropped.
    """
    decoded = messages.select(*keep, decode_value("value", schema).alias("_data"))
    flat = decoded.select(*keep, *[F.col("_data")[f.name].alias(f.name) for f in schema.fields])
    for name in required:
        flat = flat.filter(F.col(name).isNotNull())
    return flat


def encode_row(df: DataFrame, alias: str = "value") -> Column:
    """JSON object of all of a row's columns, NULL fields left out."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias(alias)


def encode_rows(df: DataFrame) -> DataFrame:
    """One `value` string column holding each row's JSON text."""
    return df.select(encode_row(df))
