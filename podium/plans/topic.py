"""Batch jobs over message topics: decode, quarantine, offsets, lateness, publish."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.codec import RESULT_MESSAGE_SCHEMA, decode_messages, encode_rows
from podium.operators.validation import message_quarantine
from podium.plans.sql_rules import DECODED_MESSAGES
from podium.sinks.lake import overwrite_table, written
from podium.sinks.topic import publish
from podium.sources.tables import EVENT_RESULTS, RESULT_MESSAGES, read_table, table_path
from podium.sources.topic import Topic, read_topic
from podium.workspace import new_run_dir

LOG = logging.getLogger(__name__)

# Offsets per block when scanning a partition's offsets in order; bounds the
# rows one window task sorts.
OFFSET_BLOCK = 1 << 20


def results_topic(tables_dir: str) -> Topic:
    """The raw results topic as captured in a tables folder, as one file or a folder of files."""
    return Topic(name="athlete_event_results_raw", path=table_path(tables_dir, RESULT_MESSAGES))


def topic_readback_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the topic with its value decoded by the fixed schema."""
    return decode_messages(read_topic(spark, results_topic(tables_dir)), RESULT_MESSAGE_SCHEMA)


def decode_result_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages that carry an athlete id and a sport."""
    return decode_messages(
        read_topic(spark, results_topic(tables_dir)),
        RESULT_MESSAGE_SCHEMA,
        required=("athlete_id", "sport"),
    )


def message_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write dropped messages, raw value included, to a quarantine table; return
    their partition, offset and reason."""
    path = os.path.join(new_run_dir(spark, "quarantine"), "messages")
    overwrite_table(message_quarantine(read_topic(spark, results_topic(tables_dir))), path)
    return written(spark, path).select("partition", "offset", "reason")


def topic_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: first and last offset and time, message count."""
    messages = read_topic(spark, results_topic(tables_dir))
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("n_messages"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def late_messages(messages: DataFrame, delay_seconds: float = 3600.0, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages published more than `delay_seconds` before the newest earlier
    message (smaller offset) of the same topic partition.

    The running maximum over offsets is computed in two levels so that no task
    sorts a whole partition: offsets are cut into blocks, the maximum time
    before each block comes from a window over the (few) block maxima, and
    the maximum within a block from a window over that block only.
    """
    m = messages.select("topic", "partition", "offset", "timestamp").withColumn(
        "_block", F.floor(F.col("offset") / F.lit(block))
    )
    part = ["topic", "partition"]
    blocks = m.groupBy(*part, "_block").agg(F.max("timestamp").alias("_bmax"))
    before = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*part, "_block", F.max("_bmax").over(before).alias("_prior_blocks"))
    within = Window.partitionBy(*part, "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    m = m.withColumn("_prior_in_block", F.max("timestamp").over(within))
    joined = m.join(blocks, [*part, "_block"])
    prior = F.greatest("_prior_in_block", "_prior_blocks")
    lag = F.unix_micros(prior) - F.unix_micros(F.col("timestamp"))
    return (
        joined.select("partition", "offset", "timestamp", (lag / F.lit(1_000_000.0)).alias("lag_seconds"))
        .filter(F.col("lag_seconds") > delay_seconds)
    )


def stream_late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages more than an hour older than earlier messages of their partition."""
    return late_messages(read_topic(spark, results_topic(tables_dir)), 3600.0)


def encode_rows_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each results row as the JSON text of a topic message."""
    return encode_rows(read_table(spark, tables_dir, EVENT_RESULTS))


def publish_table(
    df: DataFrame, topic: Topic, limit: int | None = None, partitions: int | None = None
) -> int:
    """Publish `df` (at most `limit` rows) to `topic`; return the records written.

    The count is observed on the rows flowing into the write, in the same
    pass, so it describes exactly the records written even when `limit`
    picks arbitrary rows, and nothing is cached.
    """
    taken = df if limit is None else df.limit(limit)
    observation = Observation("published")
    publish(taken.observe(observation, F.count(F.lit(1)).alias("n")), topic, partitions=partitions)
    return int(observation.get["n"])


def publish_results_topic(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Publish the results table to a fresh input topic and return its values."""
    topic = Topic(name="athlete_event_results", path=os.path.join(new_run_dir(spark, "topic"), "input"))
    results = read_table(spark, tables_dir, EVENT_RESULTS)
    LOG.info("published %d records to %s", publish_table(results, topic, limit), topic.name)
    return read_topic(spark, topic).select(F.col("value").cast("string").alias("value"))


# ---------------------------------------------------------------------------
# The same jobs as plain SQL (DuckDB dialect), for the tests.

TOPIC_READBACK_DECODE_SQL = f"""
SELECT "partition", "offset", athlete_id, sport, medal FROM ({DECODED_MESSAGES})
"""

DECODE_RESULT_MESSAGES_SQL = f"""
SELECT "partition", "offset", athlete_id, sport, medal FROM ({DECODED_MESSAGES})
WHERE athlete_id IS NOT NULL AND sport IS NOT NULL
"""

MESSAGE_QUARANTINE_SQL = f"""
SELECT "partition", "offset", reason FROM (
  SELECT "partition", "offset",
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN NOT is_object THEN 'not_json_object'
         WHEN athlete_id IS NULL THEN 'bad_athlete_id'
         WHEN sport IS NULL THEN 'missing_sport' END AS reason
  FROM ({DECODED_MESSAGES}))
WHERE reason IS NOT NULL
"""

TOPIC_OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS n_messages, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM result_messages GROUP BY topic, "partition"
"""

STREAM_LATE_MESSAGES_SQL = """
SELECT "partition", "offset", "timestamp", lag_seconds FROM (
  SELECT *, (epoch_us(prior) - epoch_us("timestamp")) / 1000000.0 AS lag_seconds FROM (
    SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM result_messages))
WHERE lag_seconds > 3600
"""
