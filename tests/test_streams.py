"""Stream jobs split their input into several files, arrive partly late and
restart from their checkpoint; the final tables must equal the batch jobs."""

import os
import tempfile

from pyspark.sql import Window, functions as F

from caseledger.operators import calls as call_ops
from caseledger.plans import ingest, params
from caseledger.sources.tables import read_table
from caseledger.streaming import calls as call_stream
from caseledger.streaming import feed as feed_stream

CASE_KEY_COLUMNS = ["case_number", "filing_date", "division", "subdivision", "case_type", "calendar",
                    "ad_damnum", "court", "hash"]


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def bag(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_feed_stream_with_late_older_fetches_and_restart(spark, odd_dir):
    feed = read_table(spark, odd_dir, "case_feed")
    # Newest fetches first: every later file only holds older records.
    ranked = feed.withColumn("third", F.ntile(3).over(Window.orderBy(F.col("fetched_at").desc(), "hash")))
    work = tempfile.mkdtemp(prefix="feed-stream-")
    source, ledger_path, ckpt = (os.path.join(work, d) for d in ("source", "ledger", "checkpoint"))
    tables = ingest.read_ledger(spark, odd_dir)
    feed_stream.seed_ledger(tables, ledger_path)

    def add(i):
        ranked.filter(F.col("third") == i + 1).drop("third").write.parquet(os.path.join(source, f"part-{i}"))

    add(0)
    add(1)
    run(feed_stream.start_ingest(spark, os.path.join(source, "*"), ledger_path, ckpt, max_files_per_trigger=1))
    add(2)
    run(feed_stream.start_ingest(spark, os.path.join(source, "*"), ledger_path, ckpt, max_files_per_trigger=1))
    last = feed_stream.last_batch(spark, ledger_path)
    assert last >= 1
    got = feed_stream.read_snapshot(spark, ledger_path, last)
    batch = ingest.load_records(feed, tables, params.ts(), tempfile.mkdtemp(prefix="feed-batch-"))
    assert bag(got["court_cases"], CASE_KEY_COLUMNS) == bag(batch["court_cases"], CASE_KEY_COLUMNS)
    for name in ("case_plaintiffs", "case_defendants", "case_attorneys", "case_activities"):
        assert bag(got[name], got[name].columns) == bag(batch[name], got[name].columns), name


def test_number_of_buckets_follows_the_ledger(spark, odd_dir):
    size = feed_stream.CASES_PER_BUCKET
    assert [feed_stream.buckets_for(n) for n in (0, 1, size, size + 1, 100 * size)] == [1, 1, 1, 2, 100]
    path = tempfile.mkdtemp(prefix="feed-sized-")
    feed_stream.seed_ledger(ingest.read_ledger(spark, odd_dir), path)
    assert feed_stream.bucket_versions(spark, path, -1) == {0: -1}


def test_call_stream_appends_each_hash_once_across_restarts(spark, odd_dir):
    feed = read_table(spark, odd_dir, "call_feed")
    stored = read_table(spark, odd_dir, "court_calls")
    work = tempfile.mkdtemp(prefix="call-stream-")
    source, table, ckpt = (os.path.join(work, d) for d in ("source", "court_calls", "checkpoint"))
    call_stream.seed_table(stored, table)
    parts = feed.randomSplit([1.0, 1.0, 1.0], seed=3)
    for i in range(2):
        parts[i].write.parquet(os.path.join(source, f"part-{i}"))
    run(call_stream.start_import(spark, os.path.join(source, "*"), table, ckpt, max_files_per_trigger=1))
    parts[2].write.parquet(os.path.join(source, "part-2"))
    run(call_stream.start_import(spark, os.path.join(source, "*"), table, ckpt, max_files_per_trigger=1))
    rows_before = spark.read.parquet(table).count()
    run(call_stream.start_import(spark, os.path.join(source, "*"), table, ckpt, max_files_per_trigger=1))
    assert spark.read.parquet(table).count() == rows_before
    appended = call_stream.appended_rows(spark, table)
    expected = (feed.select("hash").filter(F.col("hash").isNotNull()).distinct()
                .join(stored.select("hash").filter(F.col("hash").isNotNull()), "hash", "left_anti"))
    assert sorted(r.hash for r in appended.collect()) == sorted(r.hash for r in expected.collect())
    projected = {tuple(r) for r in call_ops.project_calls(feed).collect()}
    assert all(tuple(r) in projected for r in appended.collect())
