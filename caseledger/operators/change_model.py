"""How often cases change, from what repeated fetches saw.

Fetches come at irregular intervals, and one that finds a case changed doesn't say
how often it changed since the fetch before. If a case changes at a constant rate r
a day, an interval of d days shows a change with probability 1 - exp(-r * d). The
rate that makes all outcomes likeliest is where

    sum of d / (exp(r * d) - 1) over changed intervals = sum of d over the others

The left side falls with r and is convex, so Newton's steps from below never pass the
solution. Each step is one grouped sum over the intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from caseledger.functions.case_numbers import court_of_case_number
from caseledger.functions.dates import days_between

PRECISION = 1e-13
STEPS = 100
RATES = "court string, intervals bigint, changed bigint, days double, rate double"


def observations(court_cases: DataFrame, case_feed: DataFrame) -> DataFrame:
    """What each fetch of a case saw (case_number, at, hash): the smallest hash of
    those seen at one time. Rows without a time or a hash saw nothing."""
    seen = court_cases.select("case_number", F.col("scraped_at").alias("at"), "hash").union(
        case_feed.select("case_number", "fetched_at", "hash"))
    return seen.filter("at is not null and hash is not null").groupBy("case_number", "at").agg(F.min("hash").alias("hash"))


def fetch_intervals(seen: DataFrame) -> DataFrame:
    """The time between every two fetches of a case that follow each other
    (case_number, days, changed).

    Fetches are ordered within months, and months are linked by their first and last
    fetch, so that no task orders all fetches of one case."""
    seen = seen.withColumn("month", F.date_trunc("month", "at"))
    fetch = F.struct("at", "hash")
    inside = seen.select("case_number", fetch.alias("now"), F.lag(fetch).over(
        Window.partitionBy("case_number", "month").orderBy("at")).alias("before"))
    months = seen.groupBy("case_number", "month").agg(F.min(fetch).alias("now"), F.max(fetch).alias("last"))
    across = months.select("case_number", "now", F.lag("last").over(
        Window.partitionBy("case_number").orderBy("month")).alias("before"))
    return inside.union(across).filter("before is not null").select(
        "case_number", days_between(F.col("now.at"), F.col("before.at")).alias("days"),
        (F.col("now.hash") != F.col("before.hash")).alias("changed"))


def likeliest_rates(intervals: DataFrame) -> DataFrame:
    """``RATES`` of ``intervals`` (court, days, changed), read once for each step: one
    row for each court and one without a court for all of them. The rate is 0 if no
    interval is changed and null if all are."""
    spark, days = intervals.sparkSession, F.col("days")
    counted = intervals.groupBy("court").agg(
        F.count("*").alias("n"), F.count_if("changed").alias("changed"), F.sum("days").alias("days"),
        *(F.coalesce(F.sum(F.when(F.col("changed") == c, days)), F.lit(0.0)).alias(f"days_{c}") for c in (True, False))).collect()
    if not counted:
        return spark.createDataFrame([], RATES)
    totals = {r.court: tuple(r)[1:] for r in counted}
    totals[None] = tuple(map(sum, zip(*totals.values())))
    same = {c: unchanged_days for c, (*_, unchanged_days) in totals.items()}
    # d / (exp(r * d) - 1) is at least 1 / r - d / 2, which bounds the solution from below.
    rates = {c: changed / (same[c] + changed_days / 2) for c, (_, changed, _, changed_days, _) in totals.items()
             if changed and same[c]}

    def side(rate: Column) -> list[Column]:
        """The left side of the equation and how fast it falls."""
        grown = F.expm1(rate * days)
        return [F.sum(days / grown), F.sum(days * days / (grown * (1 - F.exp(-rate * days))))]

    open_ = set(rates)
    for _ in range(STEPS):
        if not open_:
            break
        of_court = F.create_map(*(F.lit(x) for c in rates if c is not None for x in (c, rates[c])), F.lit(""), F.lit(1.0))
        sums = {r.court: r for r in intervals.filter("changed").groupBy("court").agg(
            *(c.alias(f"own{k}") for k, c in enumerate(side(F.coalesce(of_court[F.col("court")], F.lit(1.0))))),
            *(c.alias(f"all{k}") for k, c in enumerate(side(F.lit(rates.get(None, 1.0)))))).collect()}
        for c in list(open_):
            value, slope = ((sums[c].own0, sums[c].own1) if c is not None else
                            (sum(r.all0 for r in sums.values()), sum(r.all1 for r in sums.values())))
            step = (value - same[c]) / slope
            rates[c] += step
            if abs(step) <= PRECISION * rates[c]:
                open_.discard(c)
    return spark.createDataFrame(
        [(c, n, changed, float(days), rates.get(c, None if same[c] == 0 else 0.0)) for c, (n, changed, days, *_) in totals.items()], RATES)


def with_court(intervals: DataFrame) -> DataFrame:
    return intervals.select(court_of_case_number(F.col("case_number")).alias("court"), "days", "changed")
