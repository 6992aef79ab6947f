"""Lost fetches, schedule changes and layout rules against plain Python."""

import datetime as dt
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from caseledger.operators import schedule_changes
from caseledger.plans import streams
from caseledger.plans.ingest import read_ledger
from caseledger.schemas import CALL_PAGES, CASE_FEED, FETCH_LOG
from caseledger.sources.tables import read_table
from caseledger.streaming import lost_fetches

WAIT = dt.timedelta(days=30)


def lost(log, feed):
    """Distinct successful fetches of (crawl, seq, at, number, status, live) without a record (number, at)."""
    newest = max((at for _, at in feed), default=None)
    times = defaultdict(list)
    for number, at in feed:
        times[number].append(at)
    return sorted({(c, s, n, at, live) for c, s, at, n, status, live in log if status == 200 and newest and at + WAIT < newest
                   and not any(at <= t <= at + WAIT for t in times[n])})


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


@pytest.mark.parametrize("root", ["sf001", "odd_dir"])
def test_lost_fetches_of_stored_tables(spark, request, root):
    folder = request.getfixturevalue(root)
    log = rows(read_table(spark, folder, "fetch_log"), "crawl", "seq", "fetched_at", "case_number", "http_status", "live")
    feed = rows(read_table(spark, folder, "case_feed"), "case_number", "fetched_at")
    assert sorted(map(tuple, streams.lost_fetches_stream(spark, folder).collect())) == lost(log, feed)


def test_late_rows_and_a_restart(spark):
    rng = random.Random(3)
    start = dt.datetime(2025, 1, 1)

    def at():
        return start + dt.timedelta(days=rng.randrange(0, 150))

    log = [(1, s, at(), str(rng.randrange(40)), rng.choice([200, 200, 404]), True) for s in range(120)]
    feed = [(str(rng.randrange(40)), at()) for _ in range(60)] + [("0", start + dt.timedelta(days=200))]
    folder = tempfile.mkdtemp(prefix="watched-")

    def deliver(part):
        """Every third row, in no order of time."""
        spark.createDataFrame(log[part::3] + log[:1], FETCH_LOG.fieldNames()).select(
            *(F.col(f.name).cast(f.dataType) for f in FETCH_LOG.fields)).coalesce(1).write.mode("append").parquet(f"{folder}/log")
        spark.createDataFrame(feed[part::3], "case_number string, fetched_at timestamp").select(
            *(F.col(f.name) if f.name in ("case_number", "fetched_at") else F.lit(None).cast(f.dataType).alias(f.name)
              for f in CASE_FEED.fields)).coalesce(1).write.mode("append").parquet(f"{folder}/feed")

    for part in range(3):
        deliver(part)
        query = lost_fetches.start_watch(spark, f"{folder}/log", f"{folder}/feed", f"{folder}/seen", f"{folder}/checkpoint", max_files_per_trigger=1)
        streams.run_to_end(query)
    assert sorted(map(tuple, lost_fetches.lost_fetches(spark, f"{folder}/seen").collect())) == lost(log, feed)


def grid(*hearings, headers=("Case Number", "Room", "Time")):
    """A made-up schedule page."""
    head = "".join(f"<th><a>{h}</a></th>" for h in headers)
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in h) + "</tr>" for h in hearings)
    return f"<table id='MainContent_grdRecords'><tr>{head}</tr>{body}<tr><td></td></tr></table>"


def test_changes_between_listings(spark):
    none = "<table id='MainContent_grdRecords'><tr><td>No cases found matching your selected criteria.</td></tr></table>"

    def page(day, html, date="1/9/2025"):
        return "CV", date, 1, html, dt.datetime(2025, 1, day, 9)

    pages = [page(1, grid(("1", "A", "9"), ("2", "A", "9"))), page(1, grid(("1", "B", "9"))), page(1, grid(("1", "B", "9"))),
             page(2, "<h1>Service Unavailable</h1>"), page(2, grid(("5", "A", "9"))),
             page(3, grid(("9", "1", "B"), ("9", "1", "A"), ("9", "3", "A"), headers=("Time", "Case Number", "Room"))),
             page(4, grid(("9", "1"), ("8", "3"), headers=("Time", "Case Number"))), page(5, none), page(6, none), page(1, grid(("7", "A", "9")), "1/10/2025")]
    found = schedule_changes.hearing_changes(schedule_changes.read_listings(spark.createDataFrame(pages, CALL_PAGES)))
    d = [dt.date(2025, 1, k) for k in range(1, 8)]
    assert sorted(tuple(r)[2:] for r in found.collect()) == sorted([
        (d[2], d[0], "2", "dropped", []), (d[2], d[0], "3", "added", []), (d[3], d[2], "3", "changed", ["Time"]),
        (d[4], d[3], "1", "dropped", []), (d[4], d[3], "3", "dropped", [])])


def stored_form(text):
    text = (text or "").strip()
    return f"{text[6:]}-{text[:2]}-{text[3:5]}" if len(text) == 10 and text[2] == text[5] == "/" else text
