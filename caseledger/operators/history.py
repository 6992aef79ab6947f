"""What changed in a case from one fetch to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from caseledger.operators.dedup import keep_latest

# Fields that are compared, in alphabetical order.
COMPARED = ("ad_damnum", "attorneys", "calendar", "case_type", "court", "defendants", "division", "events",
            "filing_date", "plaintiffs")


def beyond(items: Column, others: Column) -> Column:
    """How many of ``items`` go beyond the number of equal ones in ``others``."""

    def times(item: Column, within: Column) -> Column:
        return F.size(F.filter(within, lambda x: x.eqNullSafe(item)))

    surplus = F.transform(F.array_distinct(items), lambda x: F.greatest(times(x, items) - times(x, others), F.lit(0)))
    return F.aggregate(surplus, F.lit(0).cast("bigint"), lambda total, n: total + n)


def with_previous(versions: DataFrame) -> DataFrame:
    """``versions`` (case_number, fetched_at, record) with the version before each
    one as ``previous`` (fetched_at, record), null for a case's first.

    Versions are ordered within a month. The first of a month follows the last of
    the case's month before it, so that no task orders all versions of a case.
    """
    versions = versions.withColumns({"month": F.date_trunc("month", "fetched_at"), "version": F.struct("fetched_at", "record")})
    month = ["case_number", "month"]
    last = versions.groupBy(*month).agg(F.max_by("version", "fetched_at").alias("last"))
    carried = last.select(*month, F.lag("last").over(Window.partitionBy("case_number").orderBy("month")).alias("carried"))
    inside = F.lag("version").over(Window.partitionBy(*month).orderBy("fetched_at"))
    return (versions.withColumn("inside", inside).join(carried, month)
            .select("case_number", "fetched_at", "record", F.coalesce("inside", "carried").alias("previous")))


def change_history(feed: DataFrame) -> DataFrame:
    """One row for each fetch of a case whose record differs from that of the fetch
    before, with the names of the fields that differ and the number of events that
    came and went. Of several records of one fetch time, the one that a load would
    keep counts. Lists are compared in order."""
    versions = keep_latest(feed, ["case_number", "fetched_at"]).select("case_number", "fetched_at", F.struct(*COMPARED).alias("record"))
    pairs = with_previous(versions).filter("previous is not null")
    old, new = F.col("previous.record"), F.col("record")
    changed = F.array_compact(F.array(*[F.when(~new[c].eqNullSafe(old[c]), F.lit(c)) for c in COMPARED]))
    none = F.array().cast(feed.schema["events"].dataType)
    events, before = F.coalesce(new["events"], none), F.coalesce(old["events"], none)
    return pairs.filter(~new.eqNullSafe(old)).select(
        "case_number", "fetched_at", F.col("previous.fetched_at").alias("previous_at"), changed.alias("changed_fields"),
        beyond(events, before).alias("events_added"), beyond(before, events).alias("events_removed"))
