"""Physical plan shapes of the jobs: top-k without a global sort, grouped
dedup instead of windows, no cartesian products, no row-at-a-time Python,
pruned and filtered Parquet scans."""

import pytest

from caseledger.plans import calls, ingest, jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_revisit_ranking_is_a_take_ordered(spark, sf001):
    p = plan(jobs.revisit_ranking(spark, sf001))
    assert "TakeOrderedAndProject" in p
    assert "CartesianProduct" not in p


def test_keep_latest_is_an_aggregate(spark, sf001):
    p = plan(jobs.keep_first_per_case(spark, sf001))
    assert "HashAggregate" in p or "ObjectHashAggregate" in p or "SortAggregate" in p
    assert "Window" not in p


@pytest.mark.parametrize("job", [jobs.revisit_priority_scores, jobs.serial_frontier, jobs.candidate_numbers,
                                 jobs.rescrape_status, jobs.call_calendar_lookup, jobs.crawl_alarms,
                                 jobs.orphan_children, jobs.not_null_violations, ingest.case_upsert,
                                 calls.court_call_import])
def test_no_python_rows_and_no_cartesian(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "CartesianProduct" not in p


def test_scans_are_pruned(spark, sf001):
    p = plan(jobs.revisit_priority_scores(spark, sf001))
    assert "ReadSchema: struct<case_number:string,court:string,scraped_at:timestamp,updated_at:timestamp>" in p


def test_frontier_filter_reaches_the_scan(spark, sf001):
    p = plan(jobs.serial_frontier(spark, sf001))
    assert "PushedFilters: [IsNotNull(case_number)" in p or "PushedFilters: [StringStartsWith(case_number" in p
