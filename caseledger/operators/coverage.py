"""What crawls have reached: yield per subdivision, and numbers skipped for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from caseledger.functions.case_numbers import derive_subdivision, format_case_number
from caseledger.operators.crawl_health import ROW_KEY


def crawl_yield(fetch_log: DataFrame) -> DataFrame:
    """Fetches of each crawl and subdivision by outcome, with the share of live
    ones. Exact repeats of a log row count once."""
    rows = fetch_log.select(*ROW_KEY).distinct()
    status = F.col("http_status")
    return (rows.groupBy("crawl", derive_subdivision(F.col("case_number")).alias("subdivision"))
            .agg(F.count("*").alias("fetches"), F.count_if(status == 200).alias("found"),
                 F.count_if(status == 404).alias("missing"), F.count_if(status == 500).alias("failed"),
                 (F.count_if("live") / F.count("*")).alias("live_share")))


def coverage_gaps(subdivisions: DataFrame, court_cases: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Runs of serials below the highest stored one that are neither stored nor
    known to be missing. Only serials that are settled are looked at, never every
    possible one, so an untouched range costs nothing whatever its length."""
    ranges = subdivisions.select("prefix", "first_serial", "last_serial", "serial_width").distinct()

    def serials(numbers: DataFrame) -> DataFrame:
        """Numbers that are written as their subdivision writes them."""
        rest = F.expr("substring(case_number, 5 + length(prefix))")
        own = numbers.join(F.broadcast(ranges), F.expr("substring(case_number, 5, length(prefix)) = prefix"))
        year = F.substring("case_number", 1, 4)
        serial = F.when(rest.rlike(r"\A[0-9]+\z"), rest.try_cast("bigint"))
        own = own.withColumns({"year": year, "serial": serial}).filter(
            F.col("year").rlike(r"\A[0-9]{4}\z") & (F.col("serial") > F.col("first_serial"))
            & (F.col("serial") <= F.col("last_serial")))
        return own.filter(F.col("case_number") == format_case_number(
            F.col("year"), F.col("prefix"), F.col("serial"), F.col("serial_width")))

    stored = serials(court_cases.select("case_number").distinct()).select("prefix", "year", "serial", "first_serial")
    highest = stored.groupBy("prefix", "year").agg(F.max("serial").alias("top"), F.first("first_serial").alias("first_serial"))
    seen = serials(fetch_log.filter("http_status in (404, 500)").groupBy("case_number")
                   .agg(F.bool_or(F.col("http_status") == 404).alias("missing")))
    settled = stored.select("prefix", "year", "serial").union(seen.filter("missing").select("prefix", "year", "serial"))
    edges = (highest.select("prefix", "year", F.col("first_serial").alias("serial"))
             .union(settled.join(highest, ["prefix", "year"]).filter("serial <= top").select("prefix", "year", "serial"))
             .distinct())
    before = Window.partitionBy("prefix", "year").orderBy("serial")
    gaps = (edges.withColumn("next", F.lead("serial").over(before)).filter("next > serial + 1")
            .select("prefix", "year", (F.col("serial") + 1).alias("first_open"), (F.col("next") - 1).alias("last_open")))
    # A failed number belongs to the gap that begins last before it.
    marks = (gaps.select("prefix", "year", F.col("first_open").alias("at"), "first_open", "last_open", F.lit(0).alias("failed"))
             .unionByName(seen.filter(~F.col("missing")).select("prefix", "year", F.col("serial").alias("at"), F.lit(1).alias("failed")),
                          allowMissingColumns=True))
    so_far = Window.partitionBy("prefix", "year").orderBy("at", "failed")
    placed = marks.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in ("first_open", "last_open")})
    return (placed.filter("at <= last_open").groupBy("prefix", "year", "first_open", "last_open")
            .agg(F.sum("failed").alias("failed"))
            .select("prefix", "year", "first_open", "last_open",
                    (F.col("last_open") - F.col("first_open") + 1).alias("n"), "failed"))
