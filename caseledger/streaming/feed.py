"""Continuous feed ingest into the ledger.

Every micro-batch is one nightly load (quarantine, latest record per case,
upsert, child replacement, subdivision fill) with ``run_ts`` = the batch's
latest fetch time. The loaded record of every case is kept, so that late arrivals
are harmless: a new record is chosen or dropped by the same rule as within one
batch.

The ledger is split into buckets by case number. Batch ``n`` reads and writes only
the buckets of its cases, as ``<ledger>/<table>/batch=<n>/bucket=<b>``, and lists
them in ``<ledger>/buckets/batch=<n>`` when all is written. A snapshot takes each
bucket from the last batch that wrote it, so replaying a batch after a restart
rewrites the same files and no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from caseledger.operators import dedup, ledger
from caseledger.plans.ingest import LEDGER_TABLES, load_records, split_quarantine
from caseledger.schemas import CASE_FEED, TABLES
from caseledger.sources.streams import stream_table
from caseledger.sinks.snapshot import write_parquet

# What a ledger is made of; ``versions`` are the loaded records.
SNAPSHOT = {name: TABLES[name] for name in LEDGER_TABLES} | {"versions": CASE_FEED}
# Cases in a bucket of a new ledger: few enough to rewrite quickly, enough for files of useful size.
CASES_PER_BUCKET = 50_000


def buckets_for(cases: int) -> int:
    """How many buckets a ledger of so many cases starts with."""
    return max(1, -(-cases // CASES_PER_BUCKET))


def bucket_of(buckets: int) -> Column:
    return F.pmod(F.hash("case_number"), F.lit(buckets)).cast("int")


def write_buckets(df: DataFrame, ledger_path: str, name: str, batch_id: int, buckets: int) -> None:
    """Write the rows of ``df`` as what batch ``batch_id`` leaves in their buckets."""
    (df.withColumn("bucket", bucket_of(buckets)).hint("rebalance", "bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{ledger_path}/{name}/batch={batch_id}"))


def seed_ledger(tables: dict[str, DataFrame], ledger_path: str, buckets: int | None = None) -> None:
    """Write the starting tables as batch -1, with no loaded records. Missing
    subdivisions are filled here, as a batch fills only those of its own buckets.
    The number of buckets, if not given, follows the number of cases."""
    spark = tables["court_cases"].sparkSession
    buckets = buckets or buckets_for(tables["court_cases"].count())
    tables = tables | {"court_cases": ledger.fill_subdivision(tables["court_cases"])}
    for name in SNAPSHOT:
        rows = tables[name] if name in tables else spark.createDataFrame([], SNAPSHOT[name])
        write_buckets(rows, ledger_path, name, -1, buckets)
    write_parquet(spark.range(buckets).select(F.col("id").cast("int").alias("bucket")), f"{ledger_path}/buckets/batch=-1")


def bucket_versions(spark: SparkSession, ledger_path: str, batch_id: int) -> dict[int, int]:
    """For every bucket, the last batch up to ``batch_id`` that wrote it."""
    written = spark.read.schema("bucket int, batch int").parquet(f"{ledger_path}/buckets").filter(F.col("batch") <= batch_id)
    return dict(written.groupBy("bucket").agg(F.max("batch")).collect())


def read_snapshot(spark: SparkSession, ledger_path: str, batch_id: int, only: set[int] | None = None) -> dict[str, DataFrame]:
    """The tables as batch ``batch_id`` left them, or ``only`` some buckets of them."""
    by_batch: dict[int, list[int]] = {}
    for bucket, batch in bucket_versions(spark, ledger_path, batch_id).items():
        if only is None or bucket in only:
            by_batch.setdefault(batch, []).append(bucket)
    current = F.lit(False)
    for batch, own in sorted(by_batch.items()):
        current = current | ((F.col("batch") == batch) & F.col("bucket").isin(own))

    def read(name: str) -> DataFrame:
        columns = SNAPSHOT[name].fieldNames()
        stored = T.StructType([*SNAPSHOT[name], T.StructField("batch", T.IntegerType()), T.StructField("bucket", T.IntegerType())])
        return spark.read.schema(stored).parquet(f"{ledger_path}/{name}").filter(current).select(*columns)

    return {name: read(name) for name in SNAPSHOT}


def newer_than_loaded(batch: DataFrame, versions: DataFrame) -> DataFrame:
    """Records of ``batch`` (one for each case) that win over the loaded one of
    their case, by the rule that also picks one record within a batch."""
    loaded = versions.join(batch.select("case_number"), "case_number", "left_semi")
    both = loaded.withColumn("is_new", F.lit(False)).unionByName(batch.withColumn("is_new", F.lit(True)))
    return dedup.keep_latest(both).filter("is_new").drop("is_new")


def ingest_batch(batch: DataFrame, batch_id: int, ledger_path: str) -> None:
    spark = batch.sparkSession
    work = f"{ledger_path}/loads/batch={batch_id}"
    batch = write_parquet(batch, f"{work}/input")
    run_ts = batch.agg(F.max("fetched_at")).scalar()
    good, _ = split_quarantine(batch)
    buckets = len(bucket_versions(spark, ledger_path, -1))
    touched = good.select(bucket_of(buckets).alias("bucket")).distinct()
    prev = read_snapshot(spark, ledger_path, batch_id - 1, {r.bucket for r in touched.collect()})

    def save(name: str, rows: DataFrame) -> DataFrame:
        write_buckets(rows, ledger_path, name, batch_id, buckets)
        return rows

    fresh = write_parquet(newer_than_loaded(dedup.keep_latest(good), prev["versions"]), f"{work}/fresh")
    # The load reports the records that lack a required field, and leaves them out.
    load_records(fresh.unionByName(batch.filter(ledger.missing_required())), prev, run_ts, work, save)
    save("versions", prev["versions"].join(fresh.select("case_number"), "case_number", "left_anti").unionByName(fresh))
    write_parquet(touched, f"{ledger_path}/buckets/batch={batch_id}")


def start_ingest(spark: SparkSession, source_path: str, ledger_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None):
    """Start the feed ingest stream (processes what is available, then stops)."""
    feed = stream_table(spark, source_path, CASE_FEED, max_files_per_trigger)
    return (feed.writeStream.foreachBatch(lambda df, i: ingest_batch(df, i, ledger_path))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def last_batch(spark: SparkSession, ledger_path: str) -> int:
    """Greatest batch id that was written to the end."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{ledger_path}/buckets/batch=*/_SUCCESS")
    done = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return max(int(status.getPath().getParent().getName()[len("batch="):]) for status in done)


def current_cases(spark: SparkSession, ledger_path: str, batch_id: int) -> DataFrame:
    return read_snapshot(spark, ledger_path, batch_id)["court_cases"]
