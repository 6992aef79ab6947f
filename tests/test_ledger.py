"""Ledger operators on small hand-built rows: keep-latest, upsert, child
replacement, reconcile and append-unseen, including their properties
(idempotence, independence of partitioning, broadcast vs shuffle paths)."""

import datetime as dt
import tempfile

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from caseledger.operators import calls, dedup
from caseledger.operators.reconcile import rescrape_status
from caseledger.plans import ingest
from caseledger.schemas import CASE_COLUMNS, CASE_FEED, COURT_CALLS, COURT_CASES, TABLES

RUN = dt.datetime(2027, 1, 1)
T0 = dt.datetime(2025, 1, 1)


def ts(days):
    return T0 + dt.timedelta(days=days)


def case(cn, h, sub=None, scraped=0, updated=0, cal="Calendar A"):
    return (cn, "2019-03-07", "District 2", sub, "Contract", cal, "", "civil", h, ts(scraped), ts(updated))


def record(cn, h, fetched, cal=None, pl=("A",), ev=(("Filed", "03/07/2019", None),), filing="03/07/2019"):
    return (cn, cal, filing, "District 2", "Contract", None, list(pl), ["D"], [], [
        {"description": d, "date": x, "comments": c} for d, x, c in ev], "civil", h, "f.jl", ts(fetched))


def rows(df, order="case_number"):
    return [tuple(r) for r in df.orderBy(order).collect()]


def test_keep_latest_picks_latest_then_smallest_hash(spark):
    feed = spark.createDataFrame([
        record("1", "b", 1), record("1", "a", 2), record("1", "c", 2), record("2", "z", 5), record("2", "z", 5),
        record("3", None, 3), record("3", "x", 3)], CASE_FEED)
    got = {r.case_number: r.hash for r in dedup.keep_latest(feed).collect()}
    assert got == {"1": "a", "2": "z", "3": "x"}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 3), st.sampled_from(["h1", "h2", None])),
                min_size=1, max_size=25),
       st.integers(1, 5))
def test_keep_latest_any_partitioning(spark, items, parts):
    df = spark.createDataFrame([(k, ts(d), h, i) for i, (k, d, h) in enumerate(items)],
                               "case_number string, fetched_at timestamp, hash string, i int")
    got = {r.case_number: (r.fetched_at, r.hash) for r in dedup.keep_latest(df.repartition(parts)).collect()}
    expected = {}
    for k, d, h in sorted(items, key=lambda x: (-x[1], x[2] is None, x[2] or "")):
        expected.setdefault(k, (ts(d), h))
    assert got == expected


def test_nightly_load_rerun_gives_same_tables(spark):
    feed = spark.createDataFrame([
        record("20192000001", "n1", 3, pl=("Ana", ""), ev=(("New", "03/09/2019", ""), ("Old", "03/07/2019", None))),
        record("20192000001", "n0", 1),
        record("20192000002", "n2", 2, pl=()),
        record("  ", "bad", 2),
    ], CASE_FEED)
    tables = {
        "court_cases": spark.createDataFrame([case("20192000002", "h2", None, 1, 1)], COURT_CASES),
        "case_plaintiffs": spark.createDataFrame([("20192000002", "Old P"), ("7", "orphan")],
                                                 TABLES["case_plaintiffs"]),
        "case_defendants": spark.createDataFrame([], TABLES["case_defendants"]),
        "case_attorneys": spark.createDataFrame([], TABLES["case_attorneys"]),
        "case_activities": spark.createDataFrame([], TABLES["case_activities"]),
    }
    run = F.lit(RUN).cast("timestamp")
    first = ingest.load_records(feed, tables, run, tempfile.mkdtemp(prefix="load-"))
    second = ingest.load_records(feed, tables, run, tempfile.mkdtemp(prefix="load-"))
    for name in first:
        assert sorted(map(tuple, first[name].collect())) == sorted(map(tuple, second[name].collect()))
    cases = {r.case_number: r for r in first["court_cases"].collect()}
    assert set(cases) == {"20192000001", "20192000002"}
    assert cases["20192000001"].filing_date == "2019-03-07" and cases["20192000001"].subdivision == "2"
    assert cases["20192000002"].scraped_at == ts(1)
    plaintiffs = sorted(map(tuple, first["case_plaintiffs"].collect()))
    assert plaintiffs == [("20192000001", ""), ("20192000001", "Ana"), ("7", "orphan")]
    acts = sorted(tuple(r) for r in first["case_activities"].collect())
    assert acts == [("20192000001", "2019-03-07", "Old", None), ("20192000001", "2019-03-09", "New", ""),
                    ("20192000002", "2019-03-07", "Filed", None)]


def test_append_unseen_rules(spark):
    def call(h):
        return ("c", "d", "p", "x", "1/2/2025", "r", "1", "1", "cal", "9:00", "Call", h)
    feed_calls = spark.createDataFrame([call("a"), call("a"), call("b"), call(None)], COURT_CALLS)
    stored = spark.createDataFrame([call("b")], COURT_CALLS)
    assert sorted(r.hash or "" for r in calls.append_unseen(feed_calls, stored).collect()) == ["", "a", "a"]
    assert sorted(r.hash for r in calls.append_unseen_strict(feed_calls, stored).collect()) == ["a", "a"]
    blocked = stored.unionByName(spark.createDataFrame([call(None)], COURT_CALLS))
    assert calls.append_unseen_strict(feed_calls, blocked).count() == 0
    assert CASE_COLUMNS[0] == "case_number"
