"""Streaming enrichment: results topic -> per-micro-batch group averages.

The stream is stateless up to the sink: messages are decoded, filtered and
their medals normalised as they arrive. Each micro-batch then goes through
``foreachBatch``, where the batch is paired with a fresh read of the bio
table and reduced to group averages with the same code as the batch lake
(:mod:`podium.operators.pairs`), so the hot athlete's messages are collapsed
before any shuffle.

Each batch's rows are stamped with one time, persisted once, and written to
the output topic and the output table. Both writes are keyed by the batch id
and replace that batch's earlier output, so replaying a batch after a crash
between the two writes leaves each sink holding its rows once. An empty batch
writes nothing; its progress is still committed by the checkpoint.

An optional audit table gets one row for every batch that runs, empty or
not: its message count, publish-time span, lag behind processing and the
number of group rows it produced. The counts are observed metrics of the
same scan that computes the statistics, so auditing reads no batch twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from podium.functions.codec import RESULT_MESSAGE_SCHEMA, decode_value
from podium.functions.medals import normalize_medal
from podium.operators.pairs import pair_means, weighted_pairs
from podium.operators.prepare import valid_bio
from podium.rules import GROUP_KEYS, STREAM, Rules
from podium.sinks.lake import overwrite_table
from podium.sinks.topic import ensure_topic, publish
from podium.sources.topic import Topic, stream_topic

BATCH_ID = "batch_id"
TIME_COL = "calculation_timestamp"
STATS_COLUMNS = (*GROUP_KEYS, "avg_height", "avg_weight", TIME_COL)


@dataclass(frozen=True)
class StatsSinks:
    """Where each micro-batch's statistics go.

    table_path: lake folder of the output table, partitioned by batch id.
    topic: output topic for the JSON copies of the rows.
    jdbc: optional (url, table, properties) of a relational copy, appended.
    audit_path: optional lake folder of the per-batch audit table,
    partitioned by batch id.
    """

    table_path: str | None = None
    topic: Topic | None = None
    jdbc: tuple[str, str, dict] | None = None
    audit_path: str | None = None


# Columns of the audit table, one row per micro-batch.
AUDIT_SCHEMA = StructType(
    [
        StructField("n_messages", LongType(), False),
        StructField("first_publish", TimestampType(), True),
        StructField("last_publish", TimestampType(), True),
        StructField("processed_at", TimestampType(), False),
        StructField("lag_seconds", DoubleType(), True),
        StructField("n_groups", LongType(), False),
        StructField(BATCH_ID, LongType(), False),
    ]
)
AUDIT_COLUMNS = (BATCH_ID, *(f.name for f in AUDIT_SCHEMA.fields if f.name != BATCH_ID))

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _micros(when: dt.datetime) -> int:
    return (when - _EPOCH) // dt.timedelta(microseconds=1)


def observed_batch(batch: DataFrame, batch_id: int) -> tuple[DataFrame, Observation]:
    """`batch` with its row count and publish-time span observed as it is scanned."""
    observation = Observation(f"batch-audit-{batch_id}-{uuid.uuid4().hex[:8]}")
    observed = batch.observe(
        observation,
        F.count(F.lit(1)).alias("n"),
        F.min(F.unix_micros("timestamp")).alias("lo"),
        F.max(F.unix_micros("timestamp")).alias("hi"),
    )
    return observed, observation


def audit_row(
    spark: SparkSession, batch_id: int, metrics: dict, when: dt.datetime, n_groups: int
) -> DataFrame:
    """The audit row of one batch from its observed metrics.

    lag_seconds is the processing time minus the newest publish time of the
    batch (NULL when the batch held no message).
    """
    raw = spark.createDataFrame(
        [(int(metrics["n"]), metrics["lo"], metrics["hi"], _micros(when), int(n_groups), int(batch_id))],
        "n long, lo long, hi long, at long, groups long, batch long",
    )
    return raw.select(
        F.col("n").alias("n_messages"),
        F.timestamp_micros("lo").alias("first_publish"),
        F.timestamp_micros("hi").alias("last_publish"),
        F.timestamp_micros("at").alias("processed_at"),
        ((F.col("at") - F.col("hi")) / F.lit(1_000_000.0)).alias("lag_seconds"),
        F.col("groups").alias("n_groups"),
        F.col("batch").alias(BATCH_ID),
    )


def decoded_results(messages: DataFrame, rules: Rules = STREAM, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode message values, keep those with athlete_id and sport, normalise medals."""
    data = decode_value("value", RESULT_MESSAGE_SCHEMA)
    out = messages.select(*keep, data.alias("_d")).select(
        *keep,
        F.col("_d.athlete_id").alias("athlete_id"),
        F.col("_d.sport").alias("sport"),
        normalize_medal(F.col("_d.medal"), rules.null_tokens, rules.no_medal).alias("medal"),
    )
    return out.filter(F.col("athlete_id").isNotNull() & F.col("sport").isNotNull())


def batch_stats(
    results: DataFrame, bio: DataFrame, rules: Rules = STREAM, when: dt.datetime | None = None
) -> DataFrame:
    """Group averages of one micro-batch, stamped with the batch's time."""
    pairs = weighted_pairs(results.select("athlete_id", "sport", "medal"), valid_bio(bio, rules))
    stats = pair_means(pairs, GROUP_KEYS, places=rules.places)
    stamp = when or dt.datetime.now(dt.timezone.utc)
    return stats.withColumn(TIME_COL, F.lit(stamp).cast("timestamp")).select(*STATS_COLUMNS)


class StatsBatchWriter:
    """The ``foreachBatch`` callback of the enrichment job.

    bio_loader is called once per batch, so every batch sees the bio table as
    it is then. after_topic_write, when given, runs between the two sink
    writes (a hook for failure drills and metrics).
    """

    def __init__(
        self,
        bio_loader: Callable[[], DataFrame],
        sinks: StatsSinks,
        rules: Rules = STREAM,
        after_topic_write: Callable[[int], None] | None = None,
        batch_prepare: Callable[[DataFrame, int], DataFrame] | None = None,
    ):
        self.bio_loader = bio_loader
        self.sinks = sinks
        self.rules = rules
        self.after_topic_write = after_topic_write
        self.batch_prepare = batch_prepare

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        when = dt.datetime.now(dt.timezone.utc)
        if self.batch_prepare is not None:
            batch = decoded_results(self.batch_prepare(batch, batch_id), self.rules, keep=("timestamp",))
        observation = None
        if self.sinks.audit_path is not None:
            batch, observation = observed_batch(batch, batch_id)
        stats = batch_stats(batch, self.bio_loader(), self.rules, when).persist()
        try:
            empty = stats.isEmpty()
            if observation is not None:
                n_groups = 0 if empty else stats.count()
                audit = audit_row(batch.sparkSession, batch_id, observation.get, when, n_groups)
                overwrite_table(audit, self.sinks.audit_path, partition_by=(BATCH_ID,))
            if empty:
                return
            if self.sinks.topic is not None:
                publish(stats, self.sinks.topic, key=F.lit(str(batch_id)), batch_id=batch_id)
            if self.after_topic_write is not None:
                self.after_topic_write(batch_id)
            if self.sinks.table_path is not None:
                tagged = stats.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
                overwrite_table(tagged, self.sinks.table_path, partition_by=(BATCH_ID,))
            if self.sinks.jdbc is not None:
                url, table, props = self.sinks.jdbc
                stats.write.jdbc(url, table, mode="append", properties=props)
        finally:
            stats.unpersist()


def run_enrichment(
    spark: SparkSession,
    source: Topic,
    bio_loader: Callable[[], DataFrame],
    sinks: StatsSinks,
    checkpoint: str,
    rules: Rules = STREAM,
    max_files_per_batch: int | None = None,
    max_messages_per_batch: int | None = None,
    after_topic_write: Callable[[int], None] | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    batch_prepare: Callable[[DataFrame, int], DataFrame] | None = None,
) -> None:
    """Run the enrichment stream over everything present at start, then stop.

    The checkpoint records committed batches: a restart resumes after the last
    one, and a restart with no new messages runs no batch. `prepare` may
    transform the raw message stream first; `batch_prepare` transforms each
    micro-batch of raw messages with its batch id (for example to drop
    replays with :class:`podium.streaming.replays.BatchReplayFilter`).
    """
    if sinks.table_path is not None:
        ensure_stats_table(spark, sinks.table_path)
    if sinks.topic is not None:
        ensure_topic(spark, sinks.topic)
    if sinks.audit_path is not None:
        spark.createDataFrame([], AUDIT_SCHEMA).write.mode("append").partitionBy(BATCH_ID).parquet(
            sinks.audit_path
        )
    messages = stream_topic(spark, source, max_messages_per_batch, max_files_per_batch)
    if prepare is not None:
        messages = prepare(messages)
    if batch_prepare is None:
        messages = decoded_results(messages, rules, keep=("timestamp",))
    writer = StatsBatchWriter(bio_loader, sinks, rules, after_topic_write, batch_prepare)
    query = (
        messages.writeStream.foreachBatch(writer)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stats_schema(with_batch: bool = False):
    """Schema of the output table (optionally with its batch tag)."""
    fields = [StructField(k, StringType(), True) for k in GROUP_KEYS] + [
        StructField("avg_height", DoubleType(), True),
        StructField("avg_weight", DoubleType(), True),
        StructField(TIME_COL, TimestampType(), True),
    ]
    if with_batch:
        fields.append(StructField(BATCH_ID, LongType(), True))
    return StructType(fields)


def ensure_stats_table(spark: SparkSession, table_path: str) -> None:
    """Create the output table folder (no rows) if the job has not yet written."""
    empty = spark.createDataFrame([], stats_schema(with_batch=True))
    empty.write.mode("append").partitionBy(BATCH_ID).parquet(table_path)


def read_stats_table(spark: SparkSession, table_path: str, with_batch: bool = False) -> DataFrame:
    """Rows of the output table, without the batch tag unless asked for."""
    df = spark.read.schema(stats_schema(with_batch=True)).parquet(table_path)
    return df if with_batch else df.select(*STATS_COLUMNS)


def read_audit_table(spark: SparkSession, audit_path: str) -> DataFrame:
    """Rows of the audit table, batch id first."""
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_path).select(*AUDIT_COLUMNS)
