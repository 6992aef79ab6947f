"""Hearing-schedule rows: work list, projection, append-only-unseen,
calendar lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from caseledger.functions.dates import business_days, slash_date
from caseledger.functions.text import strip_ws
from caseledger.schemas import CALL_COLUMNS

# Schedule divisions a run requests (civil, chancery, probate) and the
# number of business days after the run day it looks ahead.
SCHEDULE_DIVISIONS = ("CV", "CH", "PB")
LOOKAHEAD_DAYS = 5

# Page header of each stored hearing column (the calendar and hash come from
# the row itself, not from the page grid).
CALL_HEADERS = {
    "case_number": "Case Number",
    "division": "Division",
    "plaintiff": "Plaintiff",
    "defendant": "Defendant",
    "court_date": "Court Date",
    "room": "Room",
    "district": "District",
    "sequence": "Sequence #",
    "time": "Time",
    "call_type": "Call Type",
}


def project_calls(call_feed: DataFrame) -> DataFrame:
    """The twelve stored columns from the header-to-cell map (exact keys;
    missing key gives null, extra keys ignored, values as given)."""
    cols = []
    for c in CALL_COLUMNS:
        if c in CALL_HEADERS:
            cols.append(F.element_at(F.col("fields"), F.lit(CALL_HEADERS[c])).alias(c))
        else:
            cols.append(F.col(c))
    return call_feed.select(*cols)


def stored_hashes(court_calls: DataFrame) -> DataFrame:
    """Distinct non-null stored hashes (combined map-side before the shuffle)."""
    return court_calls.select("hash").filter(F.col("hash").isNotNull()).distinct()


def append_unseen(calls: DataFrame, court_calls: DataFrame) -> DataFrame:
    """Rows whose hash equals no non-null stored hash; repeats inside the
    batch are all kept. An anti join on the hash.

    The stored table is first cut down to the hashes of the batch."""
    stored = court_calls.select("hash")
    wanted = calls.select("hash").filter(F.col("hash").isNotNull()).distinct()
    stored = stored.join(wanted, "hash", "left_semi")
    return calls.join(stored_hashes(stored), "hash", "left_anti").select(*CALL_COLUMNS)


def append_unseen_strict(calls: DataFrame, court_calls: DataFrame) -> DataFrame:
    """The strict NOT IN rule: nothing is appended when any stored hash is
    null, and rows with a null hash are never appended. The null check is an
    EXISTS subquery and the rest a plain anti join, avoiding the null-aware
    nested-loop plan of NOT IN against a large table."""
    blocked = court_calls.filter(F.col("hash").isNull()).exists()
    return append_unseen(calls.filter(F.col("hash").isNotNull() & ~blocked), court_calls)


def lookup_calendars(calls: DataFrame, court_cases: DataFrame) -> DataFrame:
    """Each call's calendar looked up once per case number from the ledger
    (when stored and not ''), else the row's own calendar. Rows, repeats
    included, keep their order-free identity; the distinct case numbers of
    the batch are looked up, then joined back."""
    wanted = calls.select("case_number").filter(F.col("case_number").isNotNull()).distinct()
    found = (court_cases.select("case_number", F.col("calendar").alias("stored_calendar"))
             .filter(F.col("stored_calendar").isNotNull() & (F.col("stored_calendar") != ""))
             .join(wanted, "case_number", "left_semi"))
    out = calls.join(found, "case_number", "left")
    return out.withColumn("calendar", F.coalesce(F.col("stored_calendar"), F.col("calendar"))) \
              .drop("stored_calendar")


def call_worklist(run_days: DataFrame, call_feed: DataFrame, divisions=SCHEDULE_DIVISIONS,
                  n: int = LOOKAHEAD_DAYS) -> DataFrame:
    """For every run day (column ``run_day``), the (division, court date)
    pages a schedule run requests: the run day and the next ``n`` business
    days, crossed with ``divisions``; each with the number of scraped rows
    in ``call_feed`` for that division and court date (values stripped).

    The scraped rows are counted per (division, date) before the join, so
    a date holding a third of all rows reaches the join as one row.
    """
    div = spark_divisions(run_days, divisions)
    items = (run_days.select("run_day", F.posexplode(business_days(F.col("run_day"), n)).alias("pos", "day"))
             .crossJoin(div)
             .select("run_day", "division", (F.col("pos") + 1).cast("int").alias("position"),
                     slash_date(F.col("day")).alias("court_date")))
    found = (call_feed.select(strip_ws(F.element_at("fields", F.lit("Division"))).alias("division"),
                              strip_ws(F.element_at("fields", F.lit("Court Date"))).alias("court_date"))
             .groupBy("division", "court_date").agg(F.count(F.lit(1)).cast("long").alias("scraped_rows")))
    return (items.join(found, ["division", "court_date"], "left")
            .select("run_day", "division", "position", "court_date",
                    F.coalesce(F.col("scraped_rows"), F.lit(0).cast("long")).alias("scraped_rows")))


def spark_divisions(like: DataFrame, divisions) -> DataFrame:
    """The division list as a one-column DataFrame (a handful of rows, broadcast)."""
    return F.broadcast(like.sparkSession.createDataFrame([(d,) for d in divisions], "division string"))
