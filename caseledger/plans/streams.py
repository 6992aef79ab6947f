"""Stream jobs over a ledger folder: each streams one table of the folder, runs
until the available input is processed, then returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseledger.plans import params
from caseledger.plans.ingest import read_ledger
from caseledger.session import new_work_dir
from caseledger.sources.tables import read_table, table_path
from caseledger.streaming import calls as call_stream
from caseledger.streaming import crawl_alarms as alarm_stream
from caseledger.streaming import feed as feed_stream
from caseledger.streaming import lost_fetches as lost_stream


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def court_call_import_stream(spark: SparkSession, root: str) -> DataFrame:
    """Append unseen hearing rows batch by batch; returns one row per appended hash."""
    out = new_work_dir(spark, "court_call_stream")
    call_stream.seed_table(read_table(spark, root, "court_calls"), f"{out}/court_calls")
    run_to_end(call_stream.start_import(spark, table_path(root, "call_feed"), f"{out}/court_calls", f"{out}/checkpoint"))
    return call_stream.appended_rows(spark, f"{out}/court_calls")


def feed_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the feed as a stream; returns the final court_cases snapshot."""
    out = new_work_dir(spark, "feed_stream")
    feed_stream.seed_ledger(read_ledger(spark, root), f"{out}/ledger")
    run_to_end(feed_stream.start_ingest(spark, table_path(root, "case_feed"), f"{out}/ledger", f"{out}/checkpoint"))
    return feed_stream.current_cases(spark, f"{out}/ledger", feed_stream.last_batch(spark, f"{out}/ledger"))


def crawl_alarms_stream(spark: SparkSession, root: str) -> DataFrame:
    """Replay the fetch log as a stream; returns the latest alarm row per crawl."""
    out = new_work_dir(spark, "crawl_alarm_stream")
    run_to_end(alarm_stream.start_alarms(spark, table_path(root, "fetch_log"), f"{out}/alarms", f"{out}/checkpoint",
                                         params.MISS_LIMIT, params.FAILURE_LIMIT))
    return alarm_stream.latest_alarms(spark, f"{out}/alarms")


def lost_fetches_stream(spark: SparkSession, root: str) -> DataFrame:
    """Watch the fetch log and the feed; returns the fetches that never became a record."""
    out = new_work_dir(spark, "lost_fetches_stream")
    run_to_end(lost_stream.start_watch(spark, table_path(root, "fetch_log"), table_path(root, "case_feed"), f"{out}/seen", f"{out}/checkpoint"))
    return lost_stream.lost_fetches(spark, f"{out}/seen")
