"""Reports over the ledger and its crawls, and the ledger as nested documents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from caseledger.functions.case_numbers import derive_subdivision
from caseledger.operators import coverage, dedup, history, revisit
from caseledger.operators.reconcile import CHANGED, UNKNOWN, rescrape_status
from caseledger.schemas import CASE_COLUMNS, CHILD_TABLES
from caseledger.session import materialize, new_work_dir
from caseledger.sinks.files import write_json_lines
from caseledger.sources.tables import read_table, read_tables


def change_rate_by_court(spark: SparkSession, root: str) -> DataFrame:
    """The change rate of all cases, of each court and of each subdivision, to see
    whether one rate suits them all."""
    cases = revisit.with_gap(read_table(spark, root, "court_cases")).select(
        "court", F.coalesce("subdivision", derive_subdivision(F.col("case_number"))).alias("subdivision"), "gap")
    sums = revisit.gap_sums(cases.groupBy("court", "subdivision"))  # one row for each subdivision

    def level(name: str, *keys: str) -> DataFrame:
        total = sums.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("s", "n_positive", "n_nonzero")))
        return revisit.rates(total).select(
            F.lit(name).alias("level"), *(F.col(k) if k in keys else F.lit(None).cast("string").alias(k)
                                          for k in ("court", "subdivision")), "rate", "n_positive", "n_nonzero")

    return level("all").union(level("court", "court")).union(level("subdivision", "court", "subdivision"))


def revisit_backtest(spark: SparkSession, root: str, now: datetime | None = None,
                     w: float = revisit.PRIOR_WEIGHT) -> DataFrame:
    """How many re-fetched cases had changed, by decile of their revisit score
    within their court. ``now`` is the latest fetch unless given."""
    cases, feed = read_tables(spark, root, "court_cases", "case_feed")
    tested = rescrape_status(dedup.keep_latest(feed.select("case_number", "fetched_at", "hash")), cases)
    moment = F.lit(now or cases.agg(F.max("scraped_at")).first()[0]).cast("timestamp")
    scored = (revisit.priority_scores(cases, moment, w)
              .join(tested.filter(F.col("status") != UNKNOWN), "case_number"))
    place = F.row_number().over(Window.partitionBy("court").orderBy(F.desc_nulls_last("score"), "case_number"))
    n = F.count("*").over(Window.partitionBy("court"))
    ranked = scored.select("court", "status", (F.floor(10 * (place - 1) / n) + 1).cast("int").alias("decile"))
    changed = F.count_if(F.col("status") == CHANGED)
    return ranked.groupBy("court", "decile").agg(
        F.count("*").alias("cases"), changed.alias("changed"), (changed / F.count("*")).alias("changed_share"))


def crawl_yield(spark: SparkSession, root: str) -> DataFrame:
    """Found, missing and failed fetches of each crawl and subdivision."""
    return coverage.crawl_yield(read_table(spark, root, "fetch_log"))


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Case numbers that the crawls skipped for good, as runs."""
    return coverage.coverage_gaps(*read_tables(spark, root, "subdivisions", "court_cases", "fetch_log"))


def case_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Which fields of a case changed from one fetch to the next."""
    return history.change_history(read_table(spark, root, "case_feed"))


def ledger_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger as one nested JSON document for each case; returns the
    documents."""
    documents = read_table(spark, root, "court_cases").select(*CASE_COLUMNS)
    for table, (column, name) in CHILD_TABLES.items():
        lists = read_table(spark, root, table).groupBy("case_number").agg(F.array_sort(F.collect_list(column)).alias(name))
        documents = documents.join(lists, "case_number", "left")
    event = F.struct("date", "description", "comments")
    events = (read_table(spark, root, "case_activities").groupBy("case_number")
              .agg(F.sort_array(F.collect_list(event)).alias("events")))
    documents = documents.join(events, "case_number", "left").withColumn(
        "events", F.transform("events", lambda e: F.struct(e["description"].alias("description"), e["date"].alias("date"),
                                                           e["comments"].alias("comments"))))
    lists = [name for _, name in CHILD_TABLES.values()] + ["events"]
    documents = materialize(documents.withColumns(
        {c: F.coalesce(F.col(c), F.array().cast(documents.schema[c].dataType)) for c in lists}))
    write_json_lines(documents, f"{new_work_dir(spark, 'ledger_documents')}/documents")
    return documents.select(*CASE_COLUMNS, *lists)
