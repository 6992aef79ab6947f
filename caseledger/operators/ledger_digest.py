"""Compare two ledgers by digests of their cases.

A case's rows in a table are digested into sums of row hashes, which don't depend on
the order of rows but do on repeats. Cases are dealt into ranges of their hashed
number, and the digests of a range are summed up again. Two ledgers are compared range
by range first, and the cases of a range are read only if its sums differ. Digests can
be kept, so that a ledger is read once however often it is compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from caseledger.sinks.snapshot import write_parquet

# Times of fetches say nothing about what a case holds.
LEFT_OUT = ("scraped_at", "updated_at")
RANGE_CASES = 100_000
SUMS = ("rows", "low", "high")


def _half(value: Column, shift: int) -> Column:
    """32 bits of a hash: their sum can't overflow."""
    return F.shiftrightunsigned(value, shift).bitwiseAND(F.lit(0xFFFFFFFF))


def case_digests(tables: dict[str, DataFrame], ranges: int) -> DataFrame:
    """``SUMS`` of each case's rows in each table, and the range of the case. Null
    counts as ''. Rows without a case number are left out."""
    def digests(name: str, rows: DataFrame) -> DataFrame:
        text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in sorted(rows.columns) if c not in LEFT_OUT]
        hashed = rows.filter("case_number is not null").select("case_number", F.xxhash64(*text).alias("h"))
        return hashed.groupBy("case_number").agg(F.count("*").alias("rows"), F.sum(_half(F.col("h"), 0)).alias("low"),
                                                 F.sum(_half(F.col("h"), 32)).alias("high")).withColumn("table_name", F.lit(name))
    every = reduce(DataFrame.union, (digests(*t) for t in tables.items()))
    return every.withColumn("range", F.pmod(F.xxhash64("case_number"), F.lit(ranges)).cast("int"))


def write_digests(tables: dict[str, DataFrame], path: str, ranges: int) -> None:
    """Write the digests of a ledger, one folder for each range, and those of the ranges."""
    case_digests(tables, ranges).repartition("range").write.mode("overwrite").partitionBy("range").parquet(f"{path}/cases")
    cases = tables["court_cases"].sparkSession.read.schema(DIGEST).parquet(f"{path}/cases")
    # Mixed before they are summed up again, so that cases can't make up for one another.
    mixed = F.xxhash64("case_number", "table_name", *SUMS)
    write_parquet(cases.groupBy("range").agg(F.count("*").alias("rows"), F.sum(_half(mixed, 0)).alias("low"),
                                             F.sum(_half(mixed, 32)).alias("high")), f"{path}/ranges")


DIGEST = "case_number string, rows bigint, low bigint, high bigint, table_name string, range int"
RANGE = "range int, rows bigint, low bigint, high bigint"


def differing_ranges(spark, old_path: str, new_path: str) -> list[int]:
    """Ranges of which the two ledgers hold different cases."""
    old, new = (spark.read.schema(RANGE).parquet(f"{p}/ranges").alias(a) for p, a in ((old_path, "o"), (new_path, "n")))
    unequal = ~F.struct(*(f"o.{c}" for c in SUMS)).eqNullSafe(F.struct(*(f"n.{c}" for c in SUMS)))
    return [r[0] for r in old.join(new, "range", "full").filter(unequal).select("range").collect()]


def differences(spark, old_path: str, new_path: str) -> DataFrame:
    """One row for each case that differs between two written digests: its status
    ('stored_only', 'new_only' or 'changed') and the tables whose rows differ."""
    here = F.col("range").isin(differing_ranges(spark, old_path, new_path))
    old, new = (spark.read.schema(DIGEST).parquet(f"{p}/cases").filter(here).drop("range").alias(a)
                for p, a in ((old_path, "o"), (new_path, "n")))
    both = old.join(new, ["case_number", "table_name"], "full")
    unequal = F.col("o.rows").isNull() | F.col("n.rows").isNull() | reduce(
        Column.__or__, (F.col(f"o.{c}") != F.col(f"n.{c}") for c in SUMS))
    found = both.groupBy("case_number").agg(
        F.max(F.col("o.rows").isNotNull()).alias("stored"), F.max(F.col("n.rows").isNotNull()).alias("new"),
        F.array_sort(F.collect_set(F.when(unequal, F.col("table_name")))).alias("tables"))
    return found.filter(F.size("tables") > 0).select(
        "case_number", F.when(~F.col("new"), "stored_only").when(~F.col("stored"), "new_only").otherwise("changed").alias("status"),
        "tables")
