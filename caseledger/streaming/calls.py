"""Continuous hearing-row import.

Each micro-batch is projected and anti-joined against the hashes stored
before it (the initial table plus every earlier batch's output), and its
appended rows are written to ``<table>/batch=<id>``, replacing any earlier
attempt of the same batch, so a restart from the checkpoint appends nothing
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from caseledger.operators import calls as call_ops
from caseledger.schemas import CALL_FEED, COURT_CALLS
from caseledger.sources.streams import stream_table

INITIAL_BATCH = -1


def seed_table(initial: DataFrame, table_path: str) -> None:
    initial.select(*COURT_CALLS.fieldNames()).write.mode("overwrite").parquet(
        f"{table_path}/batch={INITIAL_BATCH}")


def stored_before(spark: SparkSession, table_path: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(table_path).filter(F.col("batch") < batch_id)


def start_import(spark: SparkSession, source_path: str, table_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None):
    """Start the import stream over feed files at ``source_path`` (processes
    what is available, then stops). Returns the StreamingQuery."""
    feed = stream_table(spark, source_path, CALL_FEED, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        stored = stored_before(batch.sparkSession, table_path, batch_id)
        new_rows = call_ops.append_unseen(call_ops.project_calls(batch.filter("hash is not null")), stored)
        new_rows.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    return (feed.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def appended_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows appended by the stream, one per hash."""
    rows = spark.read.parquet(table_path).filter(F.col("batch") > INITIAL_BATCH)
    return rows.dropDuplicates(["hash"]).select(*COURT_CALLS.fieldNames())
