"""Crawl alarms over a fetch log that arrives as a stream.

Crawls are cut into stretches of their fetch order. Every micro-batch is stored, the
stretches it touches are condensed again from all that is stored of them, and the
crawls it touches are replayed from their condensed stretches, by the same code as the
batch job. So late rows, gaps, repeats and rows that share a place in the order need no
rules of their own, and a batch reads the stored log of its own stretches only. Folders
hold neighbouring crawls, which lets Spark skip those of all others. Alarms are written
in the batch that completes them. A batch that runs again after a restart rewrites its
own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from caseledger.operators import crawl_health
from caseledger.schemas import FETCH_LOG
from caseledger.sources.streams import stream_table

ALARMS = "crawl bigint, alarm_seq bigint, alarm string, peak_misses bigint, peak_failures bigint, batch int"
CRAWLS_PER_FOLDER = 32


def _store(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write ``rows`` as those of the batch; returns all rows stored up to it."""
    folder = F.floor(F.col("crawl") / CRAWLS_PER_FOLDER).cast("int")
    (rows.withColumn("crawls", folder).hint("rebalance", F.col("crawls"))
     .write.mode("overwrite").partitionBy("crawls").parquet(f"{path}/batch={batch_id}"))
    stored = T.StructType([*rows.schema.fields, T.StructField("batch", T.IntegerType()), T.StructField("crawls", T.IntegerType())])
    return rows.sparkSession.read.schema(stored).parquet(path).filter(F.col("batch") <= batch_id)


def condense_batch(batch: DataFrame, batch_id: int, alarms_path: str, length: int) -> DataFrame:
    """Store a batch of fetches; returns the condensed fetches of all crawls in it."""
    log = _store(batch.select(*crawl_health.ROW_KEY), f"{alarms_path}/log", batch_id)
    arrived = log.filter(F.col("batch") == batch_id)
    touched = arrived.select("crawls", "crawl", crawl_health.stretch_of(length)).distinct()
    rows = log.select("*", crawl_health.stretch_of(length)).join(touched, touched.columns, "left_semi")
    condensed = _store(crawl_health.condense(rows, length), f"{alarms_path}/stretches", batch_id)
    condensed = condensed.join(arrived.select("crawls", "crawl").distinct(), ["crawls", "crawl"], "left_semi")
    newest = condensed.groupBy("crawl", "stretch").agg(F.max("batch").alias("batch"))
    return condensed.join(newest, newest.columns, "left_semi").select(*crawl_health.ROW_KEY)


def start_alarms(spark: SparkSession, source_path: str, alarms_path: str, checkpoint: str,
                 miss_limit: int = 50, failure_limit: int = 20, max_files_per_trigger: int | None = None,
                 stretch: int = crawl_health.DEFAULT_STRETCH):
    """Run the alarm stream over the fetch-log files at ``source_path``; stored rows
    go to ``<alarms>/log``, condensed ones to ``<alarms>/stretches``, alarms to
    ``<alarms>/alarms``. Keep ``stretch`` the same for the life of ``alarms_path``."""

    def replay(batch: DataFrame, batch_id: int) -> None:
        replayed = crawl_health.replay(condense_batch(batch, batch_id, alarms_path, stretch))
        alarms = crawl_health.crawl_alarms(replayed, miss_limit, failure_limit)
        alarms.write.mode("overwrite").parquet(f"{alarms_path}/alarms/batch={batch_id}")

    return (stream_table(spark, source_path, FETCH_LOG, max_files_per_trigger).writeStream.foreachBatch(replay)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def latest_alarms(spark: SparkSession, alarms_path: str) -> DataFrame:
    """The newest alarm row of every crawl."""
    rows = spark.read.schema(ALARMS).parquet(f"{alarms_path}/alarms")
    columns = [c for c in rows.columns if c != "batch"]
    best = rows.groupBy("crawl").agg(F.max_by(F.struct(*columns), "batch").alias("r"))
    return best.select("r.*")
