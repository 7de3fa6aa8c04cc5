"""Streaming jobs over the results topic captured in a tables folder.

Each job reads the topic and the bio table of `tables_dir`, runs its stream
until the messages present at start are processed (``availableNow``), writes
to sinks in a fresh run folder under the session's shared folder, and
returns what the sinks hold.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from podium.functions.codec import STATS_MESSAGE_SCHEMA, decode_messages
from podium.operators.history import upsert_table
from podium.operators.reconcile import reconciled
from podium.operators.stats import average_stats
from podium.operators.versions import with_end
from podium.plans.sql_rules import (
    STREAM_BIO,
    STREAM_MESSAGES,
    group_means_sql,
    half_up_mean,
    medal_rule,
)
from podium.plans.topic import publish_table, results_topic
from podium.rules import STREAM
from podium.sinks.lake import overwrite_table
from podium.sinks.versions import VersionedTables
from podium.sources.tables import ATHLETE_BIO, ENRICHED_STATS, EVENT_RESULTS, read_table
from podium.sources.topic import Topic, read_topic, stream_topic
from podium.streaming.enrich import (
    StatsSinks,
    read_audit_table,
    read_stats_table,
    run_enrichment,
)
from podium.streaming.bursts import Bursts
from podium.streaming.enriched_rows import EnrichedRows, RowsAsOfMessage
from podium.streaming.intake import TopicLake
from podium.streaming.replays import BatchReplayFilter, KeptMessages, run_batches
from podium.streaming.sums import DailySums, RunningSums
from podium.workspace import new_run_dir

OUTPUT_TOPIC = "athlete_stats_enriched"

# Equal messages count as replays within this time, and messages may be this late.
REPLAY_SECONDS = 600.0
LATENESS_SECONDS = 48 * 3600.0


class EnrichmentRun:
    """Folders of one enrichment deployment: checkpoint, output table, topic
    and the per-batch audit table."""

    def __init__(self, spark: SparkSession, name: str = "stream"):
        self.root = new_run_dir(spark, name)
        self.checkpoint = os.path.join(self.root, "checkpoint")
        self.table_path = os.path.join(self.root, "output_table")
        self.audit_path = os.path.join(self.root, "batch_audit")
        self.topic = Topic(name=OUTPUT_TOPIC, path=os.path.join(self.root, "output_topic"))

    @property
    def sinks(self) -> StatsSinks:
        return StatsSinks(table_path=self.table_path, topic=self.topic)

    @property
    def audited_sinks(self) -> StatsSinks:
        return StatsSinks(table_path=self.table_path, topic=self.topic, audit_path=self.audit_path)


def bio_loader(spark: SparkSession, tables_dir: str):
    """A loader that reads the bio table afresh on every call."""
    return lambda: read_table(spark, tables_dir, ATHLETE_BIO)


def stream_enrich_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-micro-batch group averages of the topic, written to table and topic."""
    run = EnrichmentRun(spark)
    run_enrichment(spark, results_topic(tables_dir), bio_loader(spark, tables_dir), run.sinks, run.checkpoint)
    return read_stats_table(spark, run.table_path)


def stream_batch_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the enrichment with its audit table and return one row per
    micro-batch: batch id, valid messages, first and last publish time, the
    processing time, the lag of processing behind the newest message, and the
    group rows the batch wrote.
    """
    run = EnrichmentRun(spark, "audit")
    run_enrichment(
        spark, results_topic(tables_dir), bio_loader(spark, tables_dir), run.audited_sinks, run.checkpoint
    )
    return read_audit_table(spark, run.audit_path)


def output_topic_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the enrichment, then decode every record of its output topic."""
    run = EnrichmentRun(spark)
    run_enrichment(spark, results_topic(tables_dir), bio_loader(spark, tables_dir), run.sinks, run.checkpoint)
    return decode_messages(read_topic(spark, run.topic), STATS_MESSAGE_SCHEMA, keep=())


def stream_end_to_end_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the results table to an input topic, then enrich that topic."""
    run = EnrichmentRun(spark, "end-to-end")
    source = Topic(name="athlete_event_results", path=os.path.join(run.root, "input_topic"))
    publish_table(read_table(spark, tables_dir, EVENT_RESULTS), source)
    run_enrichment(spark, source, bio_loader(spark, tables_dir), run.sinks, run.checkpoint)
    return read_stats_table(spark, run.table_path)


def stream_dedup_enrich_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment with replayed payloads (same value within 10 minutes) counted once.

    Replays are removed per micro-batch by the distributed pass of
    :class:`BatchReplayFilter`, with each payload's last kept time carried
    between batches in the run's folder.
    """
    run = EnrichmentRun(spark, "dedup")
    replay_filter = BatchReplayFilter(os.path.join(run.root, "replay_state"), REPLAY_SECONDS, LATENESS_SECONDS)
    run_enrichment(
        spark,
        results_topic(tables_dir),
        bio_loader(spark, tables_dir),
        run.sinks,
        run.checkpoint,
        batch_prepare=replay_filter,
    )
    return read_stats_table(spark, run.table_path)


def stream_message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's messages without replayed copies of a payload."""
    root = new_run_dir(spark, "message-dedup")
    kept = KeptMessages(os.path.join(root, "kept"), REPLAY_SECONDS, LATENESS_SECONDS)
    run_batches(stream_topic(spark, results_topic(tables_dir)), kept, os.path.join(root, "checkpoint"))
    return kept.read(spark)


def stream_static_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages joined to valid bio rows, emitted as enriched rows."""
    root = new_run_dir(spark, "enriched")
    rows = EnrichedRows(os.path.join(root, "rows"), bio_loader(spark, tables_dir))
    run_batches(stream_topic(spark, results_topic(tables_dir)), rows, os.path.join(root, "checkpoint"))
    return rows.read(spark)


def stream_running_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group averages over all messages so far, kept as sums between batches."""
    root = new_run_dir(spark, "running")
    sums = RunningSums(root, bio_loader(spark, tables_dir))
    run_batches(stream_topic(spark, results_topic(tables_dir)), sums, os.path.join(root, "checkpoint"))
    return sums.read(spark)


def stream_windowed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of publish time and sport: pair count and rounded averages,
    accepting messages up to 48 hours late."""
    root = new_run_dir(spark, "windowed")
    sums = DailySums(root, bio_loader(spark, tables_dir))
    run_batches(stream_topic(spark, results_topic(tables_dir)), sums, os.path.join(root, "checkpoint"))
    return sums.read(spark)


def stream_batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming job's averages beside the batch job's, group by group.

    The results table is published to a topic and streamed from there."""
    root = new_run_dir(spark, "reconciliation")
    results = read_table(spark, tables_dir, EVENT_RESULTS)
    source = Topic(name="athlete_event_results", path=os.path.join(root, "input_topic"))
    publish_table(results, source)
    sums = RunningSums(root, bio_loader(spark, tables_dir))
    run_batches(stream_topic(spark, source), sums, os.path.join(root, "checkpoint"))
    batch = average_stats(results, read_table(spark, tables_dir, ATHLETE_BIO), count_name="n_results")
    return reconciled(sums.read(spark), batch)


def topic_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of messages less than two minutes apart, per topic partition."""
    root = new_run_dir(spark, "bursts")
    bursts = Bursts(root, lateness_seconds=LATENESS_SECONDS)
    run_batches(stream_topic(spark, results_topic(tables_dir)), bursts, os.path.join(root, "checkpoint"))
    return bursts.read(spark)


def enrich_as_of(spark: SparkSession, source: Topic, history: DataFrame) -> DataFrame:
    """Messages of ``source`` with the bio record in force when they were published.

    history: bio rows with valid_from. They are stored with the end of their
    version first, so every micro-batch joins the same versions."""
    root = new_run_dir(spark, "as-of")
    stored = overwrite_table(with_end(history, "athlete_id"), os.path.join(root, "versions"))
    rows = RowsAsOfMessage(os.path.join(root, "rows"), lambda: spark.read.parquet(stored))
    run_batches(stream_topic(spark, source), rows, os.path.join(root, "checkpoint"))
    return rows.read(spark)


def topic_to_silver_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver results fed from the topic instead of landing files."""
    lake = TopicLake(spark, new_run_dir(spark, "topic-lake"))
    lake.take_in(results_topic(tables_dir))
    return lake.silver()


def stats_upsert_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the enrichment's new group averages into the output table: one row
    per group, new rows replacing the group's existing row.

    The run's output table starts as the current history.
    """
    new_rows = stream_enrich_stats(spark, tables_dir)
    store = VersionedTables(spark, new_run_dir(spark, "merged"))
    store.replace(output_table=read_table(spark, tables_dir, ENRICHED_STATS))
    return upsert_table(store, "output_table", new_rows)


# ---------------------------------------------------------------------------
# The same results as plain SQL (DuckDB dialect) over the captured topic, for
# the tests. Run time stamps are left out: no statement can know them.

STREAM_ENRICH_STATS_SQL = group_means_sql(STREAM_MESSAGES, STREAM_BIO)

STREAM_STATIC_ENRICHMENT_SQL = f"""
SELECT m."partition", m."offset", m.athlete_id, m.sport, m.medal, b.sex, b.country_noc, b.height, b.weight
FROM ({STREAM_MESSAGES}) m JOIN ({STREAM_BIO}) b ON m.athlete_id = b.athlete_id
"""

TOPIC_BURSTS_SQL = """
SELECT topic, "partition", min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) AS n_messages, CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS n_bytes
FROM (SELECT *, sum(starts) OVER (PARTITION BY topic, "partition" ORDER BY "timestamp") AS burst
      FROM (SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "timestamp")
                           < INTERVAL 2 MINUTE THEN 0 ELSE 1 END AS starts
            FROM result_messages))
GROUP BY topic, "partition", burst
"""

STREAM_RUNNING_STATS_SQL = f"""
SELECT sport, medal, sex, country_noc, count(*) AS n_results,
       {half_up_mean('height')} AS avg_height, {half_up_mean('weight')} AS avg_weight
FROM ({STREAM_STATIC_ENRICHMENT_SQL}) GROUP BY ALL
"""

STREAM_WINDOWED_STATS_SQL = f"""
SELECT time_bucket(INTERVAL 1 DAY, r."timestamp") AS window_start, m.sport, count(*) AS n_results,
       {half_up_mean('b.height')} AS avg_height, {half_up_mean('b.weight')} AS avg_weight
FROM ({STREAM_MESSAGES}) m
JOIN result_messages r ON m."partition" = r."partition" AND m."offset" = r."offset"
JOIN ({STREAM_BIO}) b ON m.athlete_id = b.athlete_id
GROUP BY ALL
"""

STREAM_END_TO_END_FROM_TABLE_SQL = group_means_sql(
    f"""SELECT athlete_id, sport, {medal_rule('medal', STREAM.null_tokens)} AS medal
FROM athlete_event_results WHERE athlete_id IS NOT NULL AND sport IS NOT NULL""",
    STREAM_BIO,
)
