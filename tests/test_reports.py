"""Reports, text files and streams over small made-up tables."""

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from caseledger.operators import coverage
from caseledger.plans import jobs, reports, streams
from caseledger.schemas import CASE_FEED, FETCH_LOG
from caseledger.sources.tables import read_table, table_path
from tests.compare import spark_rows

T0 = dt.datetime(2025, 1, 1)


def fetches(spark, *rows):
    """(crawl, seq, number, status, live) rows of a fetch log."""
    return spark.createDataFrame([(c, s, T0, n, status, live) for c, s, n, status, live in rows],
                                 "crawl long, seq long, fetched_at timestamp, case_number string, http_status int, live boolean")


def test_crawl_yield(spark):
    log = fetches(spark, (1, 1, "20251000001", 200, True), (1, 1, "20251000001", 200, True),
                  (1, 2, "20251000002", 404, False), (1, 3, "20251000002", 302, True), (2, 1, "2025CH00001", 500, False))
    assert sorted(map(tuple, coverage.crawl_yield(log).collect())) == [
        (1, "100", 3, 1, 1, 0, pytest.approx(2 / 3)), (2, None, 1, 0, 0, 1, 0.0)]


def test_coverage_gaps(spark):
    ranges = spark.createDataFrame([("law", "L", "L", 0, 100, 6), ("law", "L", "L", 0, 100, 6), ("probate", "P", "P", 5, 9, 6)],
                                   "court string, subdivision string, prefix string, first_serial long, last_serial long, serial_width int")
    cases = spark.createDataFrame([(n,) for n in ("2025L000004", "2025L000010", "2025L11", "2024L000001", "2025P000009", "2025P000400")],
                                  "case_number string")
    log = fetches(spark, (1, 1, "2025L000002", 404, True), (1, 2, "2025L000006", 500, True), (1, 3, "2025L000006", 500, False),
                  (2, 1, "2025L000008", 404, True), (2, 2, "2025L000008", 500, True), (2, 3, "2025L000050", 500, True))
    found = coverage.coverage_gaps(ranges, cases, log).collect()
    assert sorted(map(tuple, found)) == [("L", "2025", 1, 1, 1, 0), ("L", "2025", 3, 3, 1, 0), ("L", "2025", 5, 7, 3, 1),
                                         ("L", "2025", 9, 9, 1, 0), ("P", "2025", 6, 8, 3, 0)]


@pytest.mark.parametrize("root", ["sf001", "odd_dir"])
def test_change_rates_add_up(spark, request, root):
    folder = request.getfixturevalue(root)
    rows = reports.change_rate_by_court(spark, folder).collect()
    whole = jobs.change_rate_estimate(spark, folder).first()
    for level in ("all", "court", "subdivision"):
        own = [r for r in rows if r.level == level]
        assert sum(r.n_positive for r in own) == whole.n_positive
        assert sum(r.n_nonzero for r in own) == whole.n_nonzero
    assert [r.rate for r in rows if r.level == "all"] == [pytest.approx(whole.rate)]


def test_backtest_counts_every_tested_case(spark, sf001):
    rows = reports.revisit_backtest(spark, sf001).collect()
    status = {r.status: r.n for r in jobs.rescrape_status_counts(spark, sf001).collect()}
    assert sum(r.cases for r in rows) == status["changed"] + status["unchanged"]
    assert sum(r.changed for r in rows) == status["changed"]
    for court in {r.court for r in rows}:
        sizes = [r.cases for r in rows if r.court == court]
        assert max(sizes) - min(sizes) <= 1


def test_documents_hold_the_rows_of_their_case(spark, odd_dir):
    found = {r.case_number: r for r in reports.ledger_documents(spark, odd_dir).collect()}
    con = duckdb.connect()
    for table, column, name in (("case_plaintiffs", "plaintiff", "plaintiffs"), ("case_attorneys", "attorney", "attorneys")):
        lists = dict(con.sql(f"select case_number, list({column} order by {column}) from '{table_path(odd_dir, table)}' group by 1").fetchall())
        assert all(row[name] == lists.get(case, []) for case, row in found.items())
    events = dict(con.sql(f"select case_number, count(*) from '{table_path(odd_dir, 'case_activities')}' group by 1").fetchall())
    assert all(len(row.events) == events.get(case, 0) for case, row in found.items())


def test_streams_read_tables_of_many_files(spark, sf001):
    folder = tempfile.mkdtemp(prefix="caseledger-test-")
    for name in os.listdir(sf001):
        if name in ("call_feed.parquet", "case_feed.parquet", "fetch_log.parquet"):
            spark.read.parquet(os.path.join(sf001, name)).repartition(3).write.parquet(os.path.join(folder, name))
        else:
            os.symlink(os.path.join(sf001, name), os.path.join(folder, name))
    for job in (streams.court_call_import_stream, streams.crawl_alarms_stream):
        assert spark_rows(job(spark, folder)) == spark_rows(job(spark, sf001)) != []
    times = ("scraped_at", "updated_at")
    assert spark_rows(streams.feed_ingest_stream(spark, folder).drop(*times)) == spark_rows(
        streams.feed_ingest_stream(spark, sf001).drop(*times))
    with pytest.raises(FileNotFoundError):
        streams.crawl_alarms_stream(spark, os.path.join(folder, "none"))


def test_schemas_are_those_of_the_tables(spark, sf001):
    assert read_table(spark, sf001, "case_feed").schema.fieldNames() == CASE_FEED.fieldNames()
    assert read_table(spark, sf001, "fetch_log").filter(F.col("seq") < 1).count() == 0
    assert read_table(spark, sf001, "fetch_log").schema == FETCH_LOG
