"""What the docket records on or after each scheduled hearing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from caseledger.functions.dates import parse_date_lenient


def hearing_outcomes(court_calls: DataFrame, case_activities: DataFrame) -> DataFrame:
    """Every row of ``court_calls`` with the docket entries of its case on the first
    day that has any from the hearing on.

    Entries are first summed up by case and day. What is left of a case to put in
    order are its days, however many hearings and entries it has. Unreadable dates
    have no outcome and are none."""
    hearings = court_calls.select("case_number", "court_date", "hash", parse_date_lenient(F.col("court_date")).alias("hearing_date"))
    days = (case_activities.select("case_number", parse_date_lenient(F.col("date")).alias("outcome_date"), "description")
            .filter("outcome_date is not null").groupBy("case_number", "outcome_date")
            .agg(F.count("*").alias("entries"), F.array_sort(F.collect_set("description")).alias("descriptions")))
    asked = hearings.select("case_number", F.col("hearing_date").alias("day")).filter("day is not null").distinct()
    marks = asked.withColumn("docket_day", F.lit(None).cast("date")).union(
        days.select("case_number", "outcome_date", "outcome_date"))
    later = Window.partitionBy("case_number").orderBy(F.desc("day"))  # this day and those after it
    first = (marks.withColumn("outcome_date", F.min("docket_day").over(later)).filter("docket_day is null and outcome_date is not null")
             .select("case_number", F.col("day").alias("hearing_date"), "outcome_date"))
    found = first.join(days, ["case_number", "outcome_date"])
    return hearings.join(found, ["case_number", "hearing_date"], "left").select(
        "case_number", "court_date", "hash", "hearing_date", "outcome_date",
        F.date_diff("outcome_date", "hearing_date").alias("days"), F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce("descriptions", F.array().cast("array<string>")).alias("descriptions"))
