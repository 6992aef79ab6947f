"""Serial frontier and candidate case numbers per subdivision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from caseledger.functions.case_numbers import (derive_subdivision, format_case_number,
                                               serial_number, serial_text)

# Courts whose frontier is tracked per subdivision; others per court.
PER_SUBDIVISION_COURTS = ("civil", "probate")
# Candidate generation works in blocks of this many serials, so one
# subdivision's range is produced by many tasks.
CANDIDATE_BLOCK = 10_000


def select_run_set(subdivisions: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Subdivision rows whose prefix equals a listed name exactly; unknown
    names drop out, a name listed twice gives its row once."""
    dims = subdivisions.dropDuplicates()
    if names is None:
        return dims
    return dims.filter(F.col("prefix").isin(list(dict.fromkeys(names))))


def case_serials(cases: DataFrame) -> DataFrame:
    """case_number, year, serial_text and numeric serial of stored cases."""
    sub = derive_subdivision(F.col("case_number"))
    text = serial_text(F.col("case_number"), sub)
    return cases.select("case_number", F.substring("case_number", 1, 4).alias("year"),
                        text.alias("serial_text"), serial_number(text).alias("serial"))


def _frontier_key(court: Column, subdivision: Column) -> Column:
    return F.when(court.isin(*PER_SUBDIVISION_COURTS), subdivision)


def serial_frontier(subdivisions: DataFrame, cases: DataFrame, year: str) -> DataFrame:
    """Highest stored serial of ``year`` per subdivision row, 0 when none.

    One grouped max over the year's cases (filter pushed to the scan), joined
    to the fixed dimension by court and, for civil and probate, subdivision.
    """
    sub = derive_subdivision(F.col("case_number"))
    yearly = (cases.filter(F.col("case_number").startswith(year))
              .select("court", _frontier_key(F.col("court"), sub).alias("k"),
                      serial_number(serial_text(F.col("case_number"), sub)).alias("serial")))
    best = yearly.groupBy("court", "k").agg(F.max("serial").alias("last_serial"))
    dims = subdivisions.dropDuplicates().select(
        "court", "prefix", "subdivision", "first_serial", F.col("last_serial").alias("end_serial"),
        "serial_width", _frontier_key(F.col("court"), F.col("subdivision")).alias("dk"))
    joined = dims.join(best, (dims.court == best.court) & dims.dk.eqNullSafe(best.k), "left")
    return joined.select(dims.court, "prefix", dims.subdivision, F.lit(year).alias("year"),
                         F.coalesce(best.last_serial, F.lit(0)).cast("long").alias("last_serial"),
                         "first_serial", "end_serial", "serial_width")


def candidate_numbers(frontier: DataFrame, n: int, year: str) -> DataFrame:
    """The next ``n`` serials after the frontier per subdivision (or after
    first_serial when the frontier is 0), capped at the last serial.

    Each subdivision's range is cut into blocks that are exploded in
    separate tasks, so a million-serial range is not generated by one task.
    """
    start = F.when(F.col("last_serial") > 0, F.col("last_serial")).otherwise(F.col("first_serial"))
    rng = frontier.select(
        "court", "subdivision", "prefix", "serial_width",
        (start + 1).alias("lo"), F.least(F.col("end_serial"), start + F.lit(n)).alias("hi"))
    rng = rng.filter(F.col("lo") <= F.col("hi"))
    blocks = rng.select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"),
                                  F.floor((F.col("hi") - F.col("lo")) / CANDIDATE_BLOCK).cast("long"))).alias("b"))
    blocks = blocks.repartition("prefix", "b")
    b_lo = F.col("lo") + F.col("b") * CANDIDATE_BLOCK
    b_hi = F.least(F.col("hi"), b_lo + (CANDIDATE_BLOCK - 1))
    serials = blocks.select("court", "subdivision", "prefix", "serial_width",
                            F.explode(F.sequence(b_lo, b_hi)).alias("serial"))
    return serials.select("court", "subdivision", "serial",
                          format_case_number(F.lit(year), F.col("prefix"), F.col("serial"),
                                             F.col("serial_width")).alias("case_number"))


def format_numbers(serials: DataFrame) -> DataFrame:
    """(prefix, year, serial, case_number) for rows carrying serial_width."""
    return serials.select("prefix", F.col("year").cast("int").alias("year"), F.col("serial").cast("long").alias("serial"),
                          format_case_number(F.col("year"), F.col("prefix"), F.col("serial"),
                                             F.col("serial_width")).alias("case_number"))
