"""Loads of delivered lines, staging files and schedule pages, and the change
history, against plain Python over whole tables and small odd rows."""

import datetime as dt
import hashlib
import html
import json
import re
import tempfile
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caseledger.operators import history
from caseledger.operators.calls import CALL_HEADERS
from caseledger.plans import calls, deliveries, ingest, params, reports
from caseledger.schemas import CALL_COLUMNS, CALL_PAGES, CASE_FEED, CASE_RECORD, COURT_CALLS, COURT_CASES, FEED_LINES
from caseledger.sources.tables import table_path
from tests.compare import spark_rows

T0 = dt.datetime(2025, 1, 1)
REQUIRED = ("case_number", "filing_date", "division", "case_type", "court")


def table(root, name):
    return pq.read_table(table_path(root, name)).to_pylist()


@pytest.fixture(params=["sf001", "odd_dir"])
def root(request):
    return request.getfixturevalue(request.param)


def iso(text):
    return re.sub(r"^(\d\d)/(\d\d)/(\d{4})$", r"\3-\1-\2", text or "")


def loadable(line):
    try:
        record = json.loads(line)
    except ValueError:
        return None
    good = isinstance(record, dict) and all((record.get(k) or "").strip() for k in REQUIRED)
    return record if good else None


def test_feed_lines_of_whole_tables(spark, root):
    kept = {}
    for line in sorted(r["line"] for r in table(root, "feed_lines")):
        if record := loadable(line):
            kept.setdefault(record["case_number"], record)
    stored = {r["case_number"]: r for r in table(root, "court_cases")}
    out = tempfile.mkdtemp(prefix="lines-")
    lines = spark.read.schema(FEED_LINES).parquet(table_path(root, "feed_lines"))
    loaded = deliveries.load_feed_lines(lines, ingest.read_ledger(spark, root), params.ts(), out)
    cases = {r.case_number: r for r in loaded["court_cases"].collect()}
    assert set(cases) == set(stored) | set(kept)
    assert loaded["court_cases"].count() == len(cases)
    for number, row in cases.items():
        source = kept.get(number, stored.get(number))
        for column in ("division", "case_type", "court", "hash"):
            assert row[column] == source.get(column)
        assert (row["calendar"], row["ad_damnum"]) == (source.get("calendar") or "", source.get("ad_damnum") or "")
    events = Counter((r["case_number"], r["date"], r["description"], r["comments"])
                     for r in table(root, "case_activities") if r["case_number"] not in kept)
    found = Counter(map(tuple, loaded["case_activities"].collect()))
    assert not events - found
    assert sum(found.values()) == sum(events.values()) + sum(len(r.get("events") or []) for r in kept.values())
    quarantined = Counter(r.line for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert quarantined == Counter(r["line"] for r in table(root, "feed_lines") if r["line"].strip() and not loadable(r["line"]))


def test_only_complete_objects_are_records(spark):
    # Made-up lines, most of them broken on purpose.
    good = {"case_number": "20251000001", "filing_date": "01/02/2025", "division": "D", "case_type": "T", "court": "civil"}
    text = json.dumps(good)
    lines = [text, text + " x", text + "}", text + "]", text + "] }", text + ", " + text, f"[{text}]", text[:-1], text.replace('"', "'"),
             "null", "7", '"x"', "{}", "", "  ", json.dumps(good | {"court": " "}), json.dumps(good | {"court": None})]
    out = tempfile.mkdtemp(prefix="lines-")
    loaded = deliveries.load_feed_lines(spark.createDataFrame([("f", x) for x in [*lines, None]], FEED_LINES),
                                        ingest.empty_ledger(spark), params.ts(dt.datetime(2026, 5, 1)), out)
    assert [(r.case_number, r.calendar, r.scraped_at) for r in loaded["court_cases"].collect()] == [
        ("20251000001", "", dt.datetime(2026, 5, 1))]
    report = {r.line: r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert set(report) == {x for x in lines[1:] if x.strip()}
    assert {x for x, reason in report.items() if reason == "missing_field"} == {"{}", *lines[-2:]}


def test_staging_files_keep_every_text(spark):
    texts = [" padded ", 'A "Bo", Inc', "a\nb", "c\r\nd", "e\rf", "back\\slash\\", "\\", "\tÉ ", "", None, ",", '"', "#x"]
    records = [{"case_number": str(n), "filing_date": "01/02/2025", "division": t, "case_type": t, "court": t, "ad_damnum": t,
                "calendar": t, "hash": t, "plaintiffs": [t, t], "defendants": [], "attorneys": texts,
                "events": [{"date": "01/02/2025", "description": t, "comments": t}] * 2} for n, t in enumerate(texts)]
    kept = spark.createDataFrame(records, CASE_RECORD).coalesce(1)
    staged = deliveries.write_staging_files(kept, tempfile.mkdtemp(prefix="staging-"))
    loaded = deliveries.load_staging_files(staged, ingest.empty_ledger(spark), params.ts(), tempfile.mkdtemp(prefix="staged-"))
    texts = [t or "" for t in texts]
    assert sorted((int(r.case_number), r.division, r.hash) for r in loaded["court_cases"].collect()) == [
        (n, t, t) for n, t in enumerate(texts)]
    assert Counter(map(tuple, loaded["case_activities"].collect())) == Counter(
        {(str(n), "2025-01-02", t, t): 2 for n, t in enumerate(texts)})
    assert Counter(r.attorney for r in loaded["case_attorneys"].collect()) == Counter(texts * len(texts))


def test_staging_load_of_whole_tables(spark, root):
    kept = ingest.dedup.keep_latest(spark.read.schema(CASE_FEED).parquet(table_path(root, "case_feed"))).collect()
    numbers = {r.case_number for r in kept}
    expected = Counter((r["case_number"], r["date"], r["description"], r["comments"])
                       for r in table(root, "case_activities") if r["case_number"] not in numbers)
    expected += Counter((r.case_number, iso(e.date), e.description or "", e.comments or "") for r in kept for e in r.events)
    assert Counter(map(tuple, deliveries.staging_csv_load(spark, root).collect())) == expected


def read_grid(page):
    """The hearings of a page, by its text alone."""
    _, found, grid = page.partition('<table id="MainContent_grdRecords">')
    rows = re.findall(r"<tr>(.*?)</tr>", grid.partition("<table>")[0], re.S) if found else []
    headers = [html.unescape(x) for x in re.findall(r"<a [^>]*>(.*?)</a>", rows[0], re.S)] if rows else []
    return [dict(zip(headers, (html.unescape(x) for x in re.findall(r"<td>(.*?)</td>", row, re.S)))) for row in rows[1:]]


def test_schedule_pages_of_whole_tables(spark, root):
    calendars = {r["case_number"]: r["calendar"] or None for r in table(root, "court_cases")}
    stored = {r["hash"] for r in table(root, "court_calls")}
    runs = defaultdict(list)
    for page in table(root, "call_pages"):
        for cells in read_grid(page["html"]):
            calendar = calendars.get(cells.get("Case Number"))
            key = hashlib.md5(json.dumps({**cells, "Calendar": calendar}, sort_keys=True).encode()).hexdigest()
            row = {c: cells.get(h) for c, h in CALL_HEADERS.items()} | {"calendar": calendar, "hash": key}
            runs[page["fetched_at"].date()].append(tuple(row[c] for c in CALL_COLUMNS))
    expected = Counter()
    for _, rows in sorted(runs.items()):
        new = [r for r in rows if r[-1] not in stored]
        expected.update(new)
        stored |= {r[-1] for r in new}
    assert expected
    assert Counter(map(tuple, calls.call_pages_to_ledger(spark, root).collect())) == expected


def test_schedule_pages_load_once(spark):
    row = "<tr><td>{}</td><td>&lt;a&gt; </td><td></td></tr>"
    links = "<tr>" + "".join(f"<th><a href='x'>{h}</a></th>" for h in ("Case Number", "Room", "Room")) + "</tr>"
    pager = "<tr><td><table><tr><td><a href='Page$2'>2</a></td></tr></table></td></tr>"
    grid = "<table id='MainContent_grdRecords'>" + links + row.format("1") * 2 + row.format("") + pager + "</table>"
    pages = spark.createDataFrame([("CV", "1/2/2025", 1, grid, T0), ("CV", "1/2/2025", 1, grid, T0 + dt.timedelta(days=1)),
                                   ("CV", "1/2/2025", 2, "<h1>error</h1>", T0), ("CV", "1/2/2025", 3, None, T0)], CALL_PAGES)
    cases = spark.createDataFrame([("1", "", "", "", "", "Calendar 1", "", "", "", T0, T0)], COURT_CASES)
    out = tempfile.mkdtemp(prefix="schedule-")
    spark.createDataFrame([], COURT_CALLS).write.parquet(f"{out}/calls")
    first = calls.load_schedule_pages(pages, cases, f"{out}/calls", f"{out}/1")
    assert sorted((r.case_number, r.room, r.calendar or "") for r in first.collect()) == [("", "", ""), ("1", "", "Calendar 1"), ("1", "", "Calendar 1")]
    assert spark.read.parquet(f"{out}/1/unreadable").count() == 2
    assert calls.load_schedule_pages(pages, cases, f"{out}/calls", f"{out}/2").count() == 0
    assert spark.read.parquet(f"{out}/calls").count() == 3


def test_change_history_of_whole_tables(spark, root):
    feed = spark.read.schema(CASE_FEED).parquet(table_path(root, "case_feed"))
    best = {}
    for r in ingest.dedup.keep_latest(feed, ["case_number", "fetched_at"]).collect():
        best.setdefault(r.case_number, []).append(r)
    expected = []
    for number, versions in best.items():
        versions.sort(key=lambda r: r.fetched_at)
        for old, new in zip(versions, versions[1:]):
            changed = tuple(c for c in history.COMPARED if old[c] != new[c])
            a, b = Counter(new.events), Counter(old.events)
            if changed:
                expected.append((number, new.fetched_at, old.fetched_at, changed, sum((a - b).values()), sum((b - a).values())))
    assert expected
    assert spark_rows(reports.case_change_history(spark, root)) == sorted(expected, key=repr)


def test_change_history_over_months(spark):
    def version(day, calendar, events):
        return ("1", calendar, "x", "x", "x", None, [], ["a"], [], [{"description": e} for e in events], "x", str(day), "f",
                T0 + dt.timedelta(days=day))

    feed = [version(0, None, "ab"), version(1, None, "ab"), version(1, None, "ab"), version(70, "", "ba"), version(71, "", "bbb")]
    found = history.change_history(spark.createDataFrame(feed, CASE_FEED)).orderBy("fetched_at").collect()
    assert [(r.fetched_at - T0, r.previous_at - T0, r.changed_fields, r.events_added, r.events_removed) for r in found] == [
        (dt.timedelta(70), dt.timedelta(1), ["calendar", "events"], 0, 0), (dt.timedelta(71), dt.timedelta(70), ["events"], 2, 1)]
    assert history.change_history(spark.createDataFrame([], CASE_FEED)).count() == 0


def test_run_parameters(spark, odd_dir):
    moment = dt.datetime(2026, 2, 3)
    cases = ingest.nightly_ingest(spark, odd_dir, run_ts=moment)
    assert cases.filter(F.col("updated_at") == F.lit(moment)).count() > 0
    early, late = (ingest.case_upsert(spark, odd_dir, run_ts=t).agg(F.max("updated_at")).first()[0]
                   for t in (dt.datetime(2090, 1, 1), dt.datetime(2091, 1, 1)))
    assert early < late
