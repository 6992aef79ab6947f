"""Successful fetches that never became a case record.

The fetch log and the feed arrive as one stream of rows in any order. Every batch is
stored by month. Its fetches are looked up among the records of the months in which
theirs may lie, and its records among the fetches of those months, so the cost of a
batch follows its own rows. Fetches that have their record are noted. A fetch is lost
when its record is overdue by the newest record of the feed; until then it is open.

A batch that runs again after a restart rewrites its own files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from caseledger.schemas import CASE_FEED, FETCH_LOG
from caseledger.sources.streams import stream_table

WAIT_DAYS = 30
FETCH = "crawl bigint, seq bigint, case_number string, fetched_at timestamp, live boolean"
FETCH_KEYS = ("crawl", "seq", "case_number", "fetched_at", "live")
STORED = f"{FETCH}, month date, batch int"


def wait(days: int) -> Column:
    return F.make_dt_interval(days=F.lit(days))


def recorded(fetches: DataFrame, records: DataFrame, wait_days: int = WAIT_DAYS) -> DataFrame:
    """The ``fetches`` with a record of their case number (case_number, fetched_at)
    from their own time up to ``wait_days`` later."""
    f, r = fetches.alias("f"), records.alias("r")
    in_time = (F.col("r.fetched_at") >= F.col("f.fetched_at")) & (F.col("r.fetched_at") <= F.col("f.fetched_at") + wait(wait_days))
    return f.join(r, (F.col("f.case_number") == F.col("r.case_number")) & in_time, "left_semi")


def _store(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows by month. An empty one leaves no files of an earlier try."""
    rows.withColumn("month", F.to_date(F.date_trunc("month", "fetched_at"))).write.mode("overwrite").partitionBy("month").parquet(
        f"{path}/batch={batch_id}")


def _near(spark: SparkSession, path: str, batch_id: int, months: list, first: int, last: int) -> DataFrame:
    """Stored rows up to a batch in months that begin ``first`` to ``last`` days from one of ``months``."""
    stored = spark.read.schema(STORED).parquet(path).filter(F.col("batch") <= batch_id)
    near = (F.col("month").between(F.date_add(F.lit(m), first), F.date_add(F.lit(m), last)) for m in months)
    return stored.filter(reduce(Column.__or__, near, F.lit(False)))


def start_watch(spark: SparkSession, log_path: str, feed_path: str, out: str, checkpoint: str, wait_days: int = WAIT_DAYS,
                max_files_per_trigger: int | None = None):
    """Watch the fetch log and the feed until all that is there is read."""
    fetches = stream_table(spark, log_path, FETCH_LOG, max_files_per_trigger).filter("http_status = 200")
    records = stream_table(spark, feed_path, CASE_FEED, max_files_per_trigger)
    nothing = {c: F.lit(None) for c in ("crawl", "seq", "live")}
    rows = fetches.select(*FETCH_KEYS, F.lit(True).alias("is_fetch")).union(
        records.withColumns(nothing).select(*FETCH_KEYS, F.lit(False)))

    def match(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.filter("fetched_at is not null")
        found = []
        for name, is_fetch in (("fetches", True), ("records", False)):
            _store(batch.filter(F.col("is_fetch") == is_fetch).select(*FETCH_KEYS), f"{out}/{name}", batch_id)
        for name in ("fetches", "records"):
            own = session.read.schema(STORED).parquet(f"{out}/{name}").filter(F.col("batch") == batch_id)
            months = [r[0] for r in own.select("month").distinct().collect()]
            if name == "fetches":
                found.append(recorded(own, _near(session, f"{out}/records", batch_id, months, 0, wait_days + 31), wait_days))
            else:
                found.append(recorded(_near(session, f"{out}/fetches", batch_id, months, -wait_days - 31, 0), own, wait_days))
        found[0].union(found[1]).select(*FETCH_KEYS).distinct().write.mode("overwrite").parquet(f"{out}/recorded/batch={batch_id}")

    return (rows.writeStream.foreachBatch(match).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def lost(fetches: DataFrame, with_record: DataFrame, newest: Column, wait_days: int = WAIT_DAYS) -> DataFrame:
    """The distinct ``fetches`` that are overdue at ``newest`` and not in ``with_record``."""
    same = reduce(Column.__and__, (F.col(f"f.{c}").eqNullSafe(F.col(f"r.{c}")) for c in FETCH_KEYS))
    overdue = fetches.select(*FETCH_KEYS).distinct().filter(F.col("fetched_at") + wait(wait_days) < newest)
    return overdue.alias("f").join(with_record.alias("r"), same, "left_anti")


def lost_fetches(spark: SparkSession, out: str, wait_days: int = WAIT_DAYS) -> DataFrame:
    """The fetches that are lost by all that was watched so far."""
    fetches, records = (spark.read.schema(STORED).parquet(f"{out}/{n}") for n in ("fetches", "records"))
    newest = records.agg(F.max("fetched_at")).first()[0]
    return lost(fetches, spark.read.schema(FETCH).parquet(f"{out}/recorded"), F.lit(newest).cast("timestamp"), wait_days)
