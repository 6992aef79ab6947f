"""Loading extracted case records into the ledger.

nightly path:  quarantine -> keep latest per case -> upsert cases ->
               replace the four child tables of loaded keys -> fill subdivisions
re-fetch path: keep latest per case -> classify against the pre-update
               snapshot -> update changed, touch unchanged -> replace children
               of changed keys

The kept batch is written once and reused by the case upsert and the four
child replacements, so the feed's de-duplication shuffle runs once.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from caseledger.functions.dates import iso_date_lenient, parse_date_lenient, rewrite_slash_date
from caseledger.operators import dedup, flatten, ledger, quality
from caseledger.operators.reconcile import CHANGED, apply_reconcile, rescrape_status
from caseledger.plans import params
from caseledger.schemas import CHILD_TABLES, TABLES
from caseledger.session import materialize, new_work_dir
from caseledger.sinks.snapshot import write_parquet
from caseledger.sources.feeds import keys_from_text, read_key_list
from caseledger.sources.tables import read_table, table_path

LEDGER_TABLES = ("court_cases", "case_plaintiffs", "case_defendants", "case_attorneys", "case_activities")


def read_ledger(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in LEDGER_TABLES}


def empty_ledger(spark: SparkSession) -> dict[str, DataFrame]:
    """The five ledger tables with their schemas and no rows."""
    return {n: spark.createDataFrame([], TABLES[n]) for n in LEDGER_TABLES}


def start_ledger(spark: SparkSession, path: str) -> None:
    """Write a new ledger without rows: its five tables and the hearing schedule."""
    for name in (*LEDGER_TABLES, "court_calls"):
        write_parquet(spark.createDataFrame([], TABLES[name]), table_path(path, name))


def child_rows(records: DataFrame, date_rule: Callable[[Column], Column]) -> dict[str, DataFrame]:
    """New child rows of every record, per stored child table."""
    out = {t: flatten.party_rows(records, arr, col) for t, (col, arr) in CHILD_TABLES.items()}
    out["case_activities"] = flatten.activity_rows(records, date_rule)
    return out


def split_quarantine(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable records, report of every flagged record with its reason).
    Only missing required fields keep a record out; a bad date or an unknown
    court is reported but loaded."""
    reason = quality.quarantine_reason()
    flagged = feed.withColumn("reason", reason)
    report = flagged.filter(F.col("reason").isNotNull()).select(
        "case_number", "fetched_at", "source_file", "reason",
        F.col("reason").isin("missing_case_number", "missing_field").alias("held_back"))
    good = feed.filter(~ledger.missing_required())
    return good, report


def load_records(records: DataFrame, tables: dict[str, DataFrame], run_ts: Column, out_dir: str,
                 save: Callable[[str, DataFrame], DataFrame] | None = None) -> dict[str, DataFrame]:
    """The nightly load of ``records`` (feed-shaped) into ``tables``; writes
    the quarantine report and the five new table versions under ``out_dir``
    and returns them. ``save`` may write the versions, by name, elsewhere."""
    good, report = split_quarantine(records)
    write_parquet(report, f"{out_dir}/quarantine")
    return load_kept(dedup.keep_latest(good), tables, run_ts, out_dir, save)


def load_kept(records: DataFrame, tables: dict[str, DataFrame], run_ts: Column, out_dir: str,
              save: Callable[[str, DataFrame], DataFrame] | None = None) -> dict[str, DataFrame]:
    """Load ``records``, one for each case, whatever delivered them."""
    save = save or (lambda name, rows: write_parquet(rows, f"{out_dir}/{name}"))
    kept = write_parquet(records, f"{out_dir}/batch")
    keys = kept.select("case_number")
    cases = ledger.upsert_cases(
        tables["court_cases"],
        ledger.batch_cases(kept, rewrite_slash_date(F.col("filing_date"))), run_ts)
    out = {"court_cases": save("court_cases", ledger.fill_subdivision(cases))}
    for name, rows in child_rows(kept, rewrite_slash_date).items():
        out[name] = save(name, ledger.replace_children(tables[name], rows, keys))
    return out


def reconcile_records(records: DataFrame, tables: dict[str, DataFrame], run_ts: Column, out_dir: str) -> dict[str, DataFrame]:
    """Reconcile re-fetched ``records`` with ``tables`` by content hash.

    Status is decided once, from the snapshot before any change. Changed
    cases take the record's values with dates read leniently (unreadable
    dates kept as text and listed in ``date_flags``); unchanged cases are
    only touched; unknown keys are ignored.
    """
    good, _ = split_quarantine(records)
    kept = write_parquet(dedup.keep_latest(good), f"{out_dir}/batch")
    status = write_parquet(rescrape_status(kept, tables["court_cases"]),
                           f"{out_dir}/status")
    changed_keys = status.filter(F.col("status") == CHANGED).select("case_number")
    changed = kept.join(changed_keys, "case_number", "left_semi")
    flags = changed.select("case_number", F.lit("filing_date").alias("column_name"),
                           F.col("filing_date").alias("value")).unionByName(
        flatten.activity_rows(changed, lambda c: c).select(
            "case_number", F.lit("event_date").alias("column_name"), F.col("date").alias("value")))
    write_parquet(flags.filter(parse_date_lenient(F.col("value")).isNull()), f"{out_dir}/date_flags")
    batch = ledger.batch_cases(kept, iso_date_lenient(F.col("filing_date")))
    cases = apply_reconcile(tables["court_cases"], batch, status, run_ts)
    out = {"court_cases": write_parquet(cases, f"{out_dir}/court_cases")}
    for name, rows in child_rows(changed, iso_date_lenient).items():
        out[name] = write_parquet(
            ledger.replace_children(tables[name], rows, changed_keys),
            f"{out_dir}/{name}")
    return out


# -- jobs ---------------------------------------------------------------------

def nightly_ingest(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Load the feed into the ledger; returns the new court_cases version."""
    out = new_work_dir(spark, "nightly_ingest")
    return load_records(read_table(spark, root, "case_feed"), read_ledger(spark, root),
                        params.ts(run_ts), out)["court_cases"]


def targeted_ingest_keys(spark: SparkSession, root: str, keys: DataFrame,
                         run_ts: datetime | None = None) -> DataFrame:
    """Load only feed records whose case number is in ``keys``."""
    feed = read_table(spark, root, "case_feed").join(
        keys.select("case_number").distinct(), "case_number", "left_semi")
    out = new_work_dir(spark, "targeted_ingest")
    return load_records(feed, read_ledger(spark, root), params.ts(run_ts), out)["court_cases"]


def targeted_ingest_text(spark: SparkSession, root: str, keys: str, run_ts: datetime | None = None) -> DataFrame:
    """Targeted load for a comma- or line-separated key text."""
    return targeted_ingest_keys(spark, root, keys_from_text(spark, keys), run_ts)


def targeted_ingest(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Targeted load of the keys the revisit ranking chose for re-fetch: the
    key-list files written per court are read back as lines."""
    from caseledger.plans.exports import write_refetch_keys
    key_dir = write_refetch_keys(spark, root)
    return targeted_ingest_keys(spark, root, read_key_list(spark, f"{key_dir}/*/*"), run_ts)


def case_upsert(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Upsert the latest record of every fed case (dates as given) into court_cases."""
    kept = materialize(dedup.keep_latest(read_table(spark, root, "case_feed")))
    return ledger.upsert_cases(read_table(spark, root, "court_cases"), ledger.batch_cases(kept),
                               params.ts(run_ts))


def children_replace(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored defendants of every fed case by its latest record's."""
    kept = materialize(dedup.keep_latest(read_table(spark, root, "case_feed")))
    rows = flatten.party_rows(kept, "defendants", "defendant")
    return ledger.replace_children(read_table(spark, root, "case_defendants"), rows,
                                   kept.select("case_number"))


def rescrape_reconcile(spark: SparkSession, root: str, run_ts: datetime | None = None) -> DataFrame:
    """Reconcile the feed as re-fetched records; returns the new court_cases."""
    out = new_work_dir(spark, "rescrape_reconcile")
    return reconcile_records(read_table(spark, root, "case_feed"), read_ledger(spark, root),
                             params.ts(run_ts), out)["court_cases"]
