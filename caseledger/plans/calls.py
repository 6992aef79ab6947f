"""Hearing-schedule import: append scraped rows whose hash is not yet stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from caseledger.functions.hashing import call_hash
from caseledger.operators import calls as call_ops, pages as page_ops
from caseledger.schemas import COURT_CALLS
from caseledger.session import new_work_dir
from caseledger.sinks.snapshot import write_parquet
from caseledger.sources.tables import read_table


def append_new_calls(spark: SparkSession, call_feed: DataFrame, table_path: str, staging_path: str) -> DataFrame:
    """Append the unseen projected rows of ``call_feed`` to the court_calls
    table at ``table_path``; returns the appended rows.

    The appended set is computed against the table and written to
    ``staging_path`` first, then appended, so the append never reads what it
    is writing.
    """
    stored = spark.read.schema(COURT_CALLS).parquet(table_path)
    new_rows = write_parquet(call_ops.append_unseen(call_ops.project_calls(call_feed), stored), staging_path)
    new_rows.write.mode("append").parquet(table_path)
    return new_rows


def court_call_import(spark: SparkSession, root: str) -> DataFrame:
    """Import the scraped hearing rows into a working copy of court_calls."""
    out = new_work_dir(spark, "court_call_import")
    write_parquet(read_table(spark, root, "court_calls"), f"{out}/court_calls")
    return append_new_calls(spark, read_table(spark, root, "call_feed"), f"{out}/court_calls",
                            f"{out}/appended")


def hearings_of_pages(pages: DataFrame, court_cases: DataFrame) -> DataFrame:
    """The hearings on parsed schedule pages (grid_headers, grid_rows, fetched_at):
    header-to-cell map, calendar of the case, hash, and the UTC day of the fetch as
    ``run``."""
    rows = page_ops.grid_rows(pages, ["fetched_at"]).select(
        F.floor(F.unix_seconds("fetched_at") / 86400).alias("run"), "fields",
        F.element_at("fields", F.lit(call_ops.CALL_HEADERS["case_number"])).alias("case_number"),
        F.lit(None).cast("string").alias("calendar"))
    found = call_ops.lookup_calendars(rows, court_cases)
    return found.select("run", "fields", "calendar", call_hash(F.col("fields"), F.col("calendar")).alias("hash"))


def load_schedule_pages(pages: DataFrame, court_cases: DataFrame, table_path: str, out_dir: str) -> DataFrame:
    """Append the hearings on ``pages`` to the court_calls table at ``table_path``
    and return the appended rows.

    All pages of a day are one run. Runs count as loaded in order, each appending
    every hearing that is not stored yet, so a hearing comes from the first run that
    lists it. Pages without a readable grid are reported in ``out_dir/unreadable``.
    """
    parsed = write_parquet(page_ops.parse_pages(pages, ["division", "court_date", "page_num", "fetched_at"],
                                                fields=("grid_headers", "grid_rows", "parse_error")), f"{out_dir}/parsed")
    write_parquet(parsed.filter("grid_rows is null").select("division", "court_date", "page_num", "fetched_at", "parse_error"),
                  f"{out_dir}/unreadable")
    hearings = write_parquet(hearings_of_pages(parsed, court_cases), f"{out_dir}/hearings")
    first = hearings.groupBy("hash").agg(F.min("run").alias("run"))
    return append_new_calls(pages.sparkSession, hearings.join(first, ["hash", "run"], "left_semi"), table_path,
                            f"{out_dir}/appended")


def call_pages_to_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Load the fetched schedule pages into a working copy of court_calls."""
    out = new_work_dir(spark, "call_pages_to_ledger")
    write_parquet(read_table(spark, root, "court_calls"), f"{out}/court_calls")
    return load_schedule_pages(read_table(spark, root, "call_pages"), read_table(spark, root, "court_cases"),
                               f"{out}/court_calls", out)
