"""Flatten nested case records into child rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from caseledger.functions.dates import rewrite_slash_date

PARTY_ARRAYS = (("plaintiff", "plaintiffs"), ("defendant", "defendants"), ("attorney", "attorneys"))


def _tag_party(array: str, role: str):
    def tag(name, i):
        return F.struct(F.lit(role).alias("role"), (i + 1).alias("pos"), name.alias("name"))
    return F.transform(F.coalesce(F.col(array), F.array().cast("array<string>")), tag)


def flatten_parties(records: DataFrame, keep: tuple[str, ...] = ("case_number", "fetched_at")) -> DataFrame:
    """One row per party of every record: role, 1-based position, name as
    given ('' kept). Empty arrays give no rows. One pass over the records."""
    tagged = F.concat(*[_tag_party(arr, role) for role, arr in PARTY_ARRAYS])
    return records.select(*keep, F.inline(tagged))


def flatten_events(records: DataFrame, keep: tuple[str, ...] = ("case_number", "fetched_at")) -> DataFrame:
    """One row per activity: 1-based position as stored plus its three fields."""
    return (records.select(*keep, F.posexplode("events").alias("p", "e"))
            .select(*keep, (F.col("p") + 1).cast("int").alias("pos"),
                    F.col("e.description").alias("description"),
                    F.col("e.date").alias("date"), F.col("e.comments").alias("comments")))


def events_oldest_first(records: DataFrame) -> DataFrame:
    """The activity list reversed (pages list newest first)."""
    return records.select("case_number", "fetched_at",
                          F.reverse("events").alias("events_oldest_first"))


def party_rows(records: DataFrame, array: str, value: str) -> DataFrame:
    """Stored child rows (case_number, <value>) from one party array."""
    return records.select("case_number", F.explode(array).alias(value))


def activity_rows(records: DataFrame, date_rule=rewrite_slash_date) -> DataFrame:
    """Stored activity rows (case_number, date, description, comments); dates
    pass through ``date_rule``."""
    return (records.select("case_number", F.explode("events").alias("e"))
            .select("case_number", date_rule(F.col("e.date")).alias("date"),
                    F.col("e.description").alias("description"),
                    F.col("e.comments").alias("comments")))
