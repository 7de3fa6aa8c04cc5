"""Streaming jobs: results against SQL and brute force, restarts, empty
batches, replays after a failure between the two sinks."""

import datetime as dt
import hashlib
import json
import os

import pytest
from conftest import assert_same_rows, check_against_sql, duck, spark_rows

from podium.functions.codec import STATS_MESSAGE_SCHEMA, decode_messages
from podium.plans.gold import GOLD_AVG_STATS_SQL
from podium.plans.topic import results_topic
from podium.sources.tables import read_table
from podium.sources.topic import Topic, read_topic
from podium.streaming import jobs as J
from podium.streaming.enrich import StatsSinks, read_stats_table, run_enrichment

STAT_COLS = ["sport", "medal", "sex", "country_noc", "avg_height", "avg_weight"]


def test_enrich_stats_one_batch(spark, sf001):
    df = J.stream_enrich_stats(spark, sf001)
    check_against_sql(df, sf001, J.STREAM_ENRICH_STATS_SQL, STAT_COLS)
    assert df.select("calculation_timestamp").distinct().count() == 1


def test_output_topic_matches_table(spark, sf001):
    df = J.output_topic_readback(spark, sf001)
    check_against_sql(df, sf001, J.STREAM_ENRICH_STATS_SQL, STAT_COLS)
    stamp = df.select("calculation_timestamp").distinct().collect()
    assert len(stamp) == 1
    assert stamp[0][0].endswith("Z") and len(stamp[0][0]) == len("2026-03-01T00:00:00.000Z")


@pytest.mark.parametrize(
    "job,sql",
    [
        (J.stream_static_enrichment, J.STREAM_STATIC_ENRICHMENT_SQL),
        (J.stream_running_stats, J.STREAM_RUNNING_STATS_SQL),
        (J.stream_windowed_stats, J.STREAM_WINDOWED_STATS_SQL),
    ],
    ids=["static", "running", "windowed"],
)
@pytest.mark.parametrize("scale", ["sf001", "odd_dir"])
def test_stream_jobs_match_sql(spark, request, job, sql, scale):
    tables_dir = request.getfixturevalue(scale)
    check_against_sql(job(spark, tables_dir), tables_dir, sql)


def test_end_to_end_from_table(spark, sf001):
    df = J.stream_end_to_end_from_table(spark, sf001)
    check_against_sql(df, sf001, J.STREAM_END_TO_END_FROM_TABLE_SQL, STAT_COLS)


def kept_by_brute_force(tables_dir, window_s=600):
    """Replay removal written as a plain loop over the messages in time order."""
    rows = duck(tables_dir).execute(
        'SELECT "partition", "offset", "timestamp", value FROM result_messages'
    ).fetchall()
    rows.sort(key=lambda r: (r[2], r[0], r[1]))
    last, kept = {}, []
    for p, o, ts, v in rows:
        if v is None:
            kept.append((p, o, ts))
            continue
        prev = last.get(v)
        if prev is None or (ts - prev).total_seconds() > window_s:
            kept.append((p, o, ts))
            last[v] = ts
    return kept


@pytest.mark.parametrize("scale", ["sf001", "odd_dir"])
def test_message_dedup_brute_force(spark, request, scale):
    tables_dir = request.getfixturevalue(scale)
    df = J.stream_message_dedup(spark, tables_dir)
    assert_same_rows(spark_rows(df, ["partition", "offset", "timestamp"]), kept_by_brute_force(tables_dir))


def test_dedup_enrich_stats(spark, sf001):
    from podium.plans.sql_rules import STREAM_BIO, STREAM_MESSAGES, group_means_sql

    kept = kept_by_brute_force(sf001)
    con = duck(sf001)
    con.execute('CREATE TABLE kept ("partition" INTEGER, "offset" BIGINT)')
    con.executemany("INSERT INTO kept VALUES (?, ?)", [(p, o) for p, o, _ in kept])
    kept_messages = f"""SELECT m.* FROM ({STREAM_MESSAGES}) m
        JOIN kept k ON m."partition" = k."partition" AND m."offset" = k."offset\""""
    expected = con.execute(group_means_sql(kept_messages, STREAM_BIO)).fetchall()
    df = J.stream_dedup_enrich_stats(spark, sf001)
    assert_same_rows(spark_rows(df, STAT_COLS), expected)


def bio_reader(spark, tables_dir):
    def read():
        return read_table(spark, tables_dir, "athlete_bio")

    return read


def _write_messages(spark, tables_dir, folder, condition):
    read_table(spark, tables_dir, "result_messages").filter(condition).write.mode("append").parquet(folder)


def test_restart_resumes_and_skips_empty(spark, sf001, scratch):
    """Two deliveries: the second run sees only what the first did not commit;
    a third start with nothing new adds nothing."""
    from pyspark.sql import functions as F

    cut = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
    inbox = os.path.join(scratch, "inbox")
    table = os.path.join(scratch, "table")
    sinks = StatsSinks(table_path=table, topic=Topic("out", path=os.path.join(scratch, "topic")))
    ckpt = os.path.join(scratch, "ckpt")
    bio = bio_reader(spark, sf001)
    source = Topic("in", path=inbox)
    _write_messages(spark, sf001, os.path.join(inbox, "first"), F.col("timestamp") < F.lit(cut))
    run_enrichment(spark, source, bio, sinks, ckpt)
    first = read_stats_table(spark, table, with_batch=True).select("batch_id").distinct().count()
    _write_messages(spark, sf001, os.path.join(inbox, "second"), F.col("timestamp") >= F.lit(cut))
    run_enrichment(spark, source, bio, sinks, ckpt)
    out = read_stats_table(spark, table, with_batch=True)
    batches = sorted(r[0] for r in out.select("batch_id").distinct().collect())
    assert first == 1 and len(batches) == 2
    second = out.filter(F.col("batch_id") == batches[-1])
    from podium.plans.sql_rules import STREAM_BIO, STREAM_MESSAGES, group_means_sql

    later = f"""SELECT m.* FROM ({STREAM_MESSAGES}) m JOIN result_messages r
        ON m."partition" = r."partition" AND m."offset" = r."offset"
        WHERE r."timestamp" >= TIMESTAMPTZ '2026-03-16 00:00:00+00'"""
    expected = duck(sf001).execute(group_means_sql(later, STREAM_BIO)).fetchall()
    assert_same_rows(spark_rows(second, STAT_COLS), expected)
    before = out.count()
    run_enrichment(spark, source, bio, sinks, ckpt)
    assert read_stats_table(spark, table).count() == before


def test_replay_after_failure_between_sinks(spark, sf001, scratch):
    table = os.path.join(scratch, "table")
    topic = Topic("out", path=os.path.join(scratch, "topic"))
    ckpt = os.path.join(scratch, "ckpt")
    bio = bio_reader(spark, sf001)

    def fail(batch_id):
        raise RuntimeError("injected failure between the sinks")

    with pytest.raises(Exception):
        run_enrichment(spark, results_topic(sf001), bio, StatsSinks(table, topic), ckpt, after_topic_write=fail)
    run_enrichment(spark, results_topic(sf001), bio, StatsSinks(table, topic), ckpt)
    rows = read_stats_table(spark, table)
    check_against_sql(rows, sf001, J.STREAM_ENRICH_STATS_SQL, STAT_COLS)
    published = decode_messages(read_topic(spark, topic), STATS_MESSAGE_SCHEMA, keep=())
    check_against_sql(published, sf001, J.STREAM_ENRICH_STATS_SQL, STAT_COLS)


def test_upsert_by_group(spark, sf001):
    df = J.stats_upsert_by_group(spark, sf001)
    keys = ["sport", "medal", "sex", "country_noc"]
    new = duck(sf001).execute(J.STREAM_ENRICH_STATS_SQL).fetchall()
    new_keys = {tuple(r[:4]) for r in new}
    latest = duck(sf001).execute(
        """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sport, medal, sex, country_noc
           ORDER BY calculation_timestamp DESC, avg_height DESC, avg_weight DESC) rn FROM enriched_stats)
           WHERE rn = 1"""
    ).fetchall()
    expected = list(new) + [tuple(r[:6]) for r in latest if tuple(r[:4]) not in new_keys]
    assert_same_rows(spark_rows(df, STAT_COLS), expected)
    assert df.groupBy(*keys).count().filter("count > 1").count() == 0


def test_encode_rows_round_trip(spark, sf001):
    from podium.plans.topic import encode_rows_json

    values = [json.loads(r[0]) for r in encode_rows_json(spark, sf001).collect()]
    rows = read_table(spark, sf001, "athlete_event_results").collect()
    expected = [json.dumps({k: v for k, v in r.asDict().items() if v is not None}, sort_keys=True) for r in rows]
    got = [json.dumps(v, sort_keys=True) for v in values]
    assert sorted(got) == sorted(expected)


def replay_brute_force(tables_dir, window_s=600):
    """Replay removal of output-table rows written as a plain loop."""
    rows = duck(tables_dir).execute(
        "SELECT sport, medal, sex, country_noc, avg_height, avg_weight, calculation_timestamp FROM enriched_stats"
    ).fetchall()
    rows.sort(key=lambda r: r[6])
    last, kept = {}, []
    for r in rows:
        prev = last.get(r[:6])
        if prev is None or (r[6] - prev).total_seconds() > window_s:
            kept.append(r)
            last[r[:6]] = r[6]
    return kept


@pytest.mark.parametrize("scale", ["sf001", "odd_dir"])
def test_sink_replay_dedup_brute_force(spark, request, scale):
    from podium.plans.tables import sink_replay_dedup

    tables_dir = request.getfixturevalue(scale)
    got = sink_replay_dedup(spark, tables_dir)
    assert_same_rows(spark_rows(got), replay_brute_force(tables_dir))


def test_running_stats_do_not_depend_on_batches(spark, sf001, scratch):
    """The running figures after many small batches and a restart equal the
    figures of one batch over the same messages."""
    from podium.sources.topic import stream_topic
    from podium.streaming.replays import run_batches
    from podium.streaming.sums import RunningSums

    inbox, folder = os.path.join(scratch, "inbox"), os.path.join(scratch, "sums")
    read_table(spark, sf001, "result_messages").repartitionByRange(6, "offset").write.parquet(inbox)
    for limit in (2, 1):  # the second start resumes from the checkpoint and finds nothing new
        sums = RunningSums(folder, bio_reader(spark, sf001))
        messages = stream_topic(spark, Topic("in", path=inbox), max_files_per_batch=limit)
        run_batches(messages, sums, os.path.join(scratch, "ckpt"))
    assert spark.read.parquet(sums.updates).select("batch_id").distinct().count() >= 3
    check_against_sql(sums.read(spark), sf001, J.STREAM_RUNNING_STATS_SQL)


def test_sums_of_nothing_and_of_late_days(spark, scratch):
    """Messages made up for the test: a day comes too late, another in time."""
    from podium.sources.topic import MESSAGE_SCHEMA
    from podium.streaming.sums import DailySums, RunningSums

    bio = spark.createDataFrame([(1, "F", "ABC", "170", "60")], "athlete_id long, sex string, country_noc string, height string, weight string")

    def batch(*times):
        value = bytearray(b'{"athlete_id":1,"sport":"Judo"}')
        return spark.createDataFrame([(None, value, "t", 0, n, t, 0) for n, t in enumerate(times)], MESSAGE_SCHEMA)

    empty = RunningSums(os.path.join(scratch, "none"), lambda: bio.where("false"))
    empty(batch(dt.datetime(2026, 3, 9)), 0)
    assert empty.read(spark).count() == 0

    daily = DailySums(os.path.join(scratch, "daily"), lambda: bio)
    daily(batch(dt.datetime(2026, 3, 9), dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 7, 1)), 0)
    daily(batch(dt.datetime(2026, 3, 7, 2), dt.datetime(2026, 3, 6, 23, 59), dt.datetime(2026, 3, 10)), 1)
    found = {(r.window_start.day, r.n_results) for r in daily.read(spark).collect()}
    assert found == {(1, 1), (7, 2), (9, 1), (10, 1)}
    assert sorted(r.window_start.day for r in daily.state.latest(spark).collect()) == [9, 10]


AUDIT_FACTS_SQL = """
SELECT count(*), min(r."timestamp"), max(r."timestamp")
FROM ({messages}) m JOIN result_messages r ON m."partition" = r."partition" AND m."offset" = r."offset"
"""


@pytest.mark.parametrize("scale", ["sf001", "odd_dir"])
def test_batch_latency_report_one_batch(spark, request, scale):
    from podium.plans.sql_rules import STREAM_MESSAGES

    tables_dir = request.getfixturevalue(scale)
    audit = J.stream_batch_latency_report(spark, tables_dir)
    rows = audit.collect()
    assert len(rows) == 1
    row = rows[0]
    n, first, last = duck(tables_dir).execute(AUDIT_FACTS_SQL.format(messages=STREAM_MESSAGES)).fetchone()
    assert row["n_messages"] == n
    assert_same_rows([(row["first_publish"], row["last_publish"])], [(first, last)])
    groups = duck(tables_dir).execute(f"SELECT count(*) FROM ({J.STREAM_ENRICH_STATS_SQL})").fetchone()[0]
    assert row["n_groups"] == groups
    lag = (row["processed_at"] - row["last_publish"]).total_seconds()
    assert abs(row["lag_seconds"] - lag) < 1e-6


def test_batch_latency_report_per_delivery(spark, sf001, scratch):
    """Two files read one per batch: one audit row per batch, each matching
    the messages of its file and the output rows of its batch id."""
    from pyspark.sql import functions as F

    from podium.plans.sql_rules import STREAM_MESSAGES

    cut = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
    inbox = os.path.join(scratch, "inbox")
    _write_messages(spark, sf001, os.path.join(inbox, "a"), F.col("timestamp") < F.lit(cut))
    _write_messages(spark, sf001, os.path.join(inbox, "b"), F.col("timestamp") >= F.lit(cut))
    files = sorted(
        os.path.join(d, f) for d, _, fs in os.walk(inbox) for f in fs if f.endswith(".parquet")
    )
    assert len(files) == 2
    sinks = StatsSinks(
        table_path=os.path.join(scratch, "table"),
        topic=Topic("out", path=os.path.join(scratch, "topic")),
        audit_path=os.path.join(scratch, "audit"),
    )
    run_enrichment(
        spark, Topic("in", path=inbox), bio_reader(spark, sf001), sinks, os.path.join(scratch, "ckpt"),
        max_files_per_batch=1,
    )
    from podium.streaming.enrich import read_audit_table

    audit = read_audit_table(spark, sinks.audit_path).orderBy("batch_id").collect()
    assert [r["batch_id"] for r in audit] == [0, 1]
    out = read_stats_table(spark, sinks.table_path, with_batch=True)
    per_batch = dict(out.groupBy("batch_id").count().collect())
    counts = []
    for row in audit:
        assert row["n_groups"] == per_batch.get(row["batch_id"], 0)
        counts.append(row["n_messages"])
        span = (row["first_publish"], row["last_publish"])
        assert span[0] <= span[1]
    total = duck(sf001).execute(AUDIT_FACTS_SQL.format(messages=STREAM_MESSAGES)).fetchone()[0]
    assert sum(counts) == total
    # The batches split at the cut, whichever file came first.
    lasts = sorted(r["last_publish"] for r in audit)
    firsts = sorted(r["first_publish"] for r in audit)
    assert lasts[0] < cut.replace(tzinfo=None) <= firsts[1]


def _expected_kept(records, window_s=600):
    last, kept = {}, []
    for _, v, _, p, o, ts, _ in sorted(records, key=lambda r: (r[5], r[3], r[4])):
        if v is None or v not in last or (ts - last[v]).total_seconds() > window_s:
            kept.append((p, o, ts))
            if v is not None:
                last[v] = ts
    return kept


def _deliver(spark, inbox, deliveries, base):
    from podium.sources.topic import MESSAGE_SCHEMA

    every = []
    for i, rows in enumerate(deliveries):
        records = [(None, v, "t", p, off, base + dt.timedelta(seconds=sec), 0) for v, p, off, sec in rows]
        every += records
        spark.createDataFrame(records, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(inbox, f"d{i}"))
    return every


def _run_batch_filter(spark, scratch, lateness=0.0, hot_rows=100_000):
    from podium.sources.topic import stream_topic
    from podium.streaming.replays import BatchReplayFilter, run_batches

    out = os.path.join(scratch, "kept")
    replay_filter = BatchReplayFilter(os.path.join(scratch, "state"), 600.0, lateness, hot_times=hot_rows)
    stream = stream_topic(spark, Topic("in", path=os.path.join(scratch, "inbox")), max_files_per_batch=1)

    def append(batch, batch_id):
        replay_filter(batch, batch_id).select("partition", "offset", "timestamp").write.mode("append").parquet(out)

    run_batches(stream, append, os.path.join(scratch, "ckpt"))
    return spark.read.parquet(out)


@pytest.mark.parametrize("hot_rows", [50, 100_000])
def test_batch_replay_filter_across_batches(spark, scratch, hot_rows):
    """Copies of a payload in later batches than the kept one, copies at the
    same time, and a hot payload with many copies (taking the distributed
    pass when hot_rows is small). Messages are made up for the test."""
    import random

    rng = random.Random(11)
    base = dt.datetime(2026, 3, 1, 12, 0, 0)
    a, b, c, hot = b'{"athlete_id":1}', b'{"athlete_id":2}', b'{"athlete_id":3}', b'{"athlete_id":9}'
    deliveries = [
        [(a, 0, 0, 0), (b, 0, 1, 30), (None, 0, 2, 40), (a, 1, 3, 60), (a, 1, 4, 0)],
        [(a, 0, 5, 300), (b, 0, 6, 629), (c, 1, 7, 630), (None, 1, 8, 631)],
        [(a, 0, 9, 601), (a, 0, 10, 660), (b, 1, 11, 631), (c, 0, 12, 1231), (c, 1, 13, 1300)],
    ]
    # Each delivery's hot copies lie in its own time span, so no message
    # arrives behind newer ones by more than the window.
    offset = 100
    for d, (lo, hi) in zip(deliveries, [(0, 300), (300, 630), (640, 2000)]):
        for _ in range(400):
            d.append((hot, rng.randrange(2), offset, rng.randrange(lo, hi)))
            offset += 1
    every = _deliver(spark, os.path.join(scratch, "inbox"), deliveries, base)
    got = _run_batch_filter(spark, scratch, hot_rows=hot_rows)
    assert_same_rows(spark_rows(got, ["partition", "offset", "timestamp"]), _expected_kept(every))


@pytest.mark.parametrize("lateness,late_copy_kept", [(0.0, True), (3600.0, False)])
def test_batch_replay_filter_late_messages(spark, scratch, lateness, late_copy_kept):
    """Late messages are never discarded for lateness; state lasts the window
    plus the allowance. Messages are made up for the test."""
    base = dt.datetime(2026, 3, 1, 12, 0, 0)
    deliveries = [
        [(b"a", 0, 0, 0)],
        [(b"c", 0, 1, 2000), (b"b", 0, 2, 10)],
        [(b"a", 0, 3, 100)],
    ]
    _deliver(spark, os.path.join(scratch, "inbox"), deliveries, base)
    offsets = sorted(r[0] for r in _run_batch_filter(spark, scratch, lateness).select("offset").collect())
    assert offsets == ([0, 1, 2, 3] if late_copy_kept else [0, 1, 2])


def test_batch_replay_filter_replayed_batch(spark, scratch):
    """Running a batch again after a crash gives the same rows and state.
    Messages are made up for the test."""
    from podium.sources.topic import MESSAGE_SCHEMA
    from podium.streaming.replays import BatchReplayFilter

    base = dt.datetime(2026, 3, 1, 12, 0, 0)

    def frame(rows):
        return spark.createDataFrame(
            [(None, v, "t", 0, o, base + dt.timedelta(seconds=s), 0) for v, o, s in rows], MESSAGE_SCHEMA
        )

    f = BatchReplayFilter(os.path.join(scratch, "state"), 600.0)
    first = frame([(b"a", 0, 0), (b"a", 1, 100)])
    second = frame([(b"a", 2, 500), (b"a", 3, 700), (b"b", 4, 710)])
    assert sorted(r.offset for r in f(first, 0).collect()) == [0]
    once = sorted(r.offset for r in f(second, 1).collect())
    again = sorted(r.offset for r in f(second, 1).collect())
    assert once == again == [3, 4]
    digests = sorted(hashlib.sha256(v).digest() for v in (b"a", b"b"))
    assert sorted(bytes(r.payload) for r in f.kept.latest(spark).collect()) == digests


@pytest.mark.parametrize("hot_times", [20, 100_000])
def test_kept_messages_do_not_depend_on_batches(spark, scratch, hot_times):
    """Messages made up for the test arrive up to 48 hours late, so that later
    batches correct earlier ones; the same rows come from one batch."""
    import random

    from podium.sources.topic import MESSAGE_SCHEMA
    from podium.streaming.replays import KeptMessages

    rng, base, every = random.Random(5), dt.datetime(2026, 3, 1), []
    for n in range(600):
        seconds = n * 900 + rng.randrange(600)
        late = rng.randrange(47 * 3600) if n % 5 == 0 else 0
        for copy in range(1 + n % 4):  # copies come a few minutes apart, some beyond the window
            value = rng.choice([None, b"hot", b"hot", str(n).encode()])
            when = base + dt.timedelta(seconds=seconds + copy * rng.choice([0, 200, 601]))
            every.append((seconds + late, (None, value, "t", n % 3, len(every), when, 0)))
    arrived = [message for _, message in sorted(every, key=lambda m: m[0])]
    for name, size in (("one", len(arrived)), ("many", len(arrived) // 6 + 1)):
        kept = KeptMessages(os.path.join(scratch, name), hot_times=hot_times)
        for batch_id, start in enumerate(range(0, len(arrived), size)):
            batch = spark.createDataFrame(arrived[start : start + size], MESSAGE_SCHEMA)
            kept(batch, batch_id)
            if batch_id == 2:
                kept(batch, batch_id)  # run again, as after a crash
        found = spark_rows(kept.read(spark), ["partition", "offset", "timestamp"])
        assert_same_rows(found, _expected_kept(arrived))
    assert kept.open.latest(spark).count() < len(arrived) / 2


def test_reconciliation(spark, odd_dir):
    """Each side's rows are exactly its own job's, and every status is right."""
    columns = ["sport", "medal", "sex", "country_noc"]
    rows = J.stream_batch_reconciliation(spark, odd_dir).collect()
    for side, sql in (("stream", J.STREAM_END_TO_END_FROM_TABLE_SQL), ("batch", GOLD_AVG_STATS_SQL)):
        figures = [f"{side}_avg_height", f"{side}_avg_weight"]
        found = [tuple(r[c] for c in columns + figures) for r in rows if r[f"{side}_results"]]
        expected = duck(odd_dir).execute(f"SELECT {', '.join(columns)}, avg_height, avg_weight FROM ({sql})").fetchall()
        assert_same_rows(found, expected)
    for r in rows:
        same = (r.stream_avg_height, r.stream_avg_weight) == (r.batch_avg_height, r.batch_avg_weight)
        both = "equal" if same else "different"
        assert r.status == ("stream_only" if not r.batch_results else "batch_only" if not r.stream_results else both)
    assert {r.status for r in rows} == {"stream_only", "batch_only", "equal", "different"}
