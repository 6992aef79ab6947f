"""Shape nested re-fetched records into parent and child tables.

The records are split the way a generic JSON-to-tables step does it: every
record gets a surrogate ``_key``, children carry that key in their
``case_number`` column, and every header is prefixed with its table name.
Then headers are renamed (prefixes stripped), the children's surrogate is
resolved to the natural case number, the surrogate columns are dropped, the
parent gets a null ``subdivision`` and every table takes the stored column
order.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, functions as F

from caseledger.schemas import CASE_COLUMNS
from caseledger.session import materialize

PARENT = "court_case_raw"
# Child tables: (table, record array, value columns of one element).
CHILDREN = (("plaintiff", "plaintiffs", None), ("defendant", "defendants", None),
            ("attorney", "attorneys", None), ("event", "events", ("description", "date", "comments")))
STORED_ORDER = {
    "plaintiff": ("case_number", "plaintiff"),
    "defendant": ("case_number", "defendant"),
    "attorney": ("case_number", "attorney"),
    "event": ("case_number", "date", "description", "comments"),
}


def split_nested(records: DataFrame) -> dict[str, DataFrame]:
    """Prefixed-header tables with surrogate keys (parent + four children).
    The keyed records are written once, so every table sees the same keys."""
    keyed = materialize(records.withColumn("_key", F.monotonically_increasing_id()))
    parent_cols = [c for c in keyed.columns if c not in ("_key",) + tuple(a for _, a, _ in CHILDREN)
                   and c in CASE_COLUMNS]
    out = {PARENT: keyed.select(F.col("_key").alias(f"{PARENT}._key"),
                                *[F.col(c).alias(f"{PARENT}.{c}") for c in parent_cols])}
    for table, array, fields in CHILDREN:
        exploded = keyed.select("_key", F.posexplode(array).alias("pos", "el"))
        values = ([F.col("el")[f].alias(f"{table}.{f}") for f in fields] if fields
                  else [F.col("el").alias(f"{table}.{table}")])
        out[table] = exploded.select(F.col("_key").cast("string").alias(f"{PARENT}._key"),
                                     F.col("pos").alias(f"{table}._key"), *values)
    return out


def strip_prefixes(df: DataFrame, child: bool) -> DataFrame:
    """Rename headers: the parent key becomes case_number in a child table,
    then every ``table.`` prefix is removed."""
    names = []
    for c in df.columns:
        if child and c == f"{PARENT}._key":
            names.append("case_number")
        else:
            names.append(re.sub(r"^[a-z0-9_]+\.", "", c))
    return df.toDF(*names)


def resolve_surrogates(child: DataFrame, parent: DataFrame) -> DataFrame:
    """Replace a child's surrogate case_number by the parent's natural one;
    an unmatched surrogate keeps its value."""
    keys = parent.select(F.col("_key").cast("string").alias("_pk"), F.col("case_number").alias("_natural"))
    j = child.join(keys, child.case_number == keys._pk, "left")
    return j.withColumn("case_number", F.coalesce(F.col("_natural"), F.col("case_number"))) \
            .drop("_pk", "_natural")


def shape_tables(records: DataFrame) -> dict[str, DataFrame]:
    """Parent and child tables with natural keys in stored column order."""
    raw = split_nested(records)
    parent = strip_prefixes(raw[PARENT], child=False)
    out = {}
    for table, _, _ in CHILDREN:
        child = resolve_surrogates(strip_prefixes(raw[table], child=True), parent)
        out[table] = child.select(*STORED_ORDER[table])
    cases = parent.drop("_key").withColumn("subdivision", F.lit(None).cast("string"))
    out["court_case"] = cases.select(*[c for c in CASE_COLUMNS if c in cases.columns])
    return out


def child_union(tables: dict[str, DataFrame]) -> DataFrame:
    """All child rows as (kind, case_number, value, date, comments)."""
    parts = [tables[t].select(F.lit(t).alias("kind"), "case_number", F.col(t).alias("value"),
                              F.lit(None).cast("string").alias("date"),
                              F.lit(None).cast("string").alias("comments"))
             for t in ("plaintiff", "defendant", "attorney")]
    parts.append(tables["event"].select(F.lit("event").alias("kind"), "case_number",
                                        F.col("description").alias("value"), "date", "comments"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
