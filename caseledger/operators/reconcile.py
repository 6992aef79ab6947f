"""Reconcile re-fetched records with the ledger by content hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from caseledger.schemas import CASE_COLUMNS

CHANGED, UNCHANGED, UNKNOWN = "changed", "unchanged", "unknown"


def rescrape_status(incoming: DataFrame, ledger: DataFrame) -> DataFrame:
    """(case_number, status) for every incoming key: 'unknown' when the ledger
    lacks the key or either hash is null, 'changed' when the hashes differ,
    else 'unchanged'.

    The ledger is probed with the incoming keys (broadcast when provably
    small), so only the matching stored hashes leave the scan.
    """
    inc = incoming.select("case_number", F.col("hash").alias("new_hash"))
    probe = inc.select("case_number")
    stored = (ledger.select("case_number", F.col("hash").alias("old_hash"), F.lit(True).alias("stored"))
              .join(probe, "case_number", "left_semi"))
    j = inc.join(stored, "case_number", "left")
    status = (F.when(j.stored.isNull() | j.new_hash.isNull() | j.old_hash.isNull(), F.lit(UNKNOWN))
              .when(j.new_hash != j.old_hash, F.lit(CHANGED))
              .otherwise(F.lit(UNCHANGED)))
    return j.select("case_number", status.alias("status"))


def apply_reconcile(ledger: DataFrame, batch: DataFrame, status: DataFrame, run_ts: Column) -> DataFrame:
    """New ledger snapshot: changed keys take the batch's values (``batch``
    one row per key, case columns already normalised) and
    ``scraped_at = updated_at = run_ts``; unchanged keys get
    ``scraped_at = run_ts``; ``subdivision`` is never touched; unknown keys
    are ignored (nothing is inserted)."""
    b = (batch.join(status.filter(F.col("status") != UNKNOWN), "case_number", "inner")
         .select("case_number", "status",
                 *[F.col(c).alias("n_" + c) for c in
                   ("filing_date", "division", "case_type", "calendar", "ad_damnum", "court", "hash")]))
    j = ledger.join(b, "case_number", "left")
    changed = F.col("status") == CHANGED
    touched = F.col("status").isin(CHANGED, UNCHANGED)
    cols = []
    for c in CASE_COLUMNS:
        if c in ("filing_date", "division", "case_type", "calendar", "ad_damnum", "court", "hash"):
            cols.append(F.when(changed, F.col("n_" + c)).otherwise(F.col(c)).alias(c))
        elif c == "scraped_at":
            cols.append(F.when(touched, run_ts).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(changed, run_ts).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)
