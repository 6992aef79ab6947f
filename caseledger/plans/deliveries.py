"""Loading records as they are delivered: JSON text lines and staging CSV files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from caseledger.functions.dates import rewrite_slash_date
from caseledger.functions.text import is_blank
from caseledger.operators import dedup, ledger
from caseledger.plans import params
from caseledger.plans.exports import write_staging_files
from caseledger.plans.ingest import load_kept, load_records, read_ledger
from caseledger.schemas import CASE_FEED, CHILD_TABLES
from caseledger.session import materialize, new_work_dir
from caseledger.sinks.snapshot import write_parquet
from caseledger.sources.feeds import read_feed_folder, records_of_lines
from caseledger.sources.tables import read_table


def load_feed_lines(lines: DataFrame, tables: dict[str, DataFrame], run_ts: Column, out_dir: str) -> dict[str, DataFrame]:
    """Load delivered ``lines`` (source_file, line) into ``tables``; returns the new
    table versions.

    Blank lines are ignored. Broken lines and records without a required field are
    written whole to ``out_dir/quarantine``. Lines carry no fetch time, so of several
    for one case the smallest text counts, whatever the order of files.
    """
    read = records_of_lines(lines.filter(~is_blank(F.col("line")))).withColumn(
        "reason", F.when(F.col("record").isNull(), "not_a_record").when(ledger.missing_required("record."), "missing_field"))
    write_parquet(read.filter("reason is not null").select("source_file", "line", "reason"), f"{out_dir}/quarantine")
    kept = read.filter("reason is null").groupBy("record.case_number").agg(F.min("line").alias("line"))
    return load_kept(records_of_lines(kept).select("record.*"), tables, run_ts, out_dir)


def load_feed_folder(spark: SparkSession, path: str, tables: dict[str, DataFrame], run_ts: Column,
                     out_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load a folder of feed files into ``tables`` as one batch; returns the new table
    versions and a report for each file: its form, how many records it holds, how many
    were set aside for missing fields, and how many were loaded."""
    records = write_parquet(read_feed_folder(spark, path), f"{out_dir}/records")
    loaded = load_records(records.drop("form"), tables, run_ts, out_dir)
    files = records.groupBy("source_file", "form").agg(F.count("*").alias("records"), F.count_if(ledger.missing_required()).alias("quarantined"))
    kept = spark.read.schema(CASE_FEED).parquet(f"{out_dir}/batch").groupBy("source_file").agg(F.count("*").alias("kept"))
    return loaded, files.join(kept, "source_file", "left").fillna(0, ["kept"])


def load_staging_files(staged: dict[str, DataFrame], tables: dict[str, DataFrame], run_ts: Column,
                       out_dir: str) -> dict[str, DataFrame]:
    """Load the five staging files, ``cases`` having one line for each case, into
    ``tables``; returns the new table versions. All child rows of the cases are
    replaced, and what is null in a file is stored as ''."""
    staged = {name: df.fillna("") for name, df in staged.items()}
    batch = staged["cases"].withColumn("filing_date", rewrite_slash_date(F.col("filing_date")))
    cases = ledger.fill_subdivision(ledger.upsert_cases(tables["court_cases"], batch, run_ts))
    out = {"court_cases": write_parquet(cases, f"{out_dir}/court_cases")}
    rows = {table: staged[name] for table, (_, name) in CHILD_TABLES.items()}
    rows["case_activities"] = staged["events"].withColumn("date", rewrite_slash_date(F.col("date")))
    for table, new in rows.items():
        out[table] = write_parquet(ledger.replace_children(tables[table], new, batch), f"{out_dir}/{table}")
    return out


def feed_lines_to_ledger(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Load the delivered feed lines into the ledger; returns the new court_cases."""
    return load_feed_lines(read_table(spark, root, "feed_lines"), read_ledger(spark, root), params.ts(run_ts),
                           new_work_dir(spark, "feed_lines_to_ledger"))["court_cases"]


def staging_csv_load(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Write the de-duplicated feed as staging files and load these into the ledger;
    returns the new case_activities."""
    out = new_work_dir(spark, "staging_csv_load")
    staged = write_staging_files(materialize(dedup.keep_latest(read_table(spark, root, "case_feed"))), f"{out}/staging")
    return load_staging_files(staged, read_ledger(spark, root), params.ts(run_ts), f"{out}/ledger")["case_activities"]
