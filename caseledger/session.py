"""Spark session defaults and the shared work folder of a job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC session time zone (timestamps are
# UTC microseconds), adaptive execution with skew-join splitting and partition
# coalescing, Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.ui.enabled": "false",
    # Checkpoints are deleted once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def scale_conf(input_bytes: int, partition_bytes: int = 256 << 20,
               min_partitions: int = 200) -> dict[str, str]:
    """Session settings sized for ``input_bytes`` of Parquet input: scan
    splits and shuffle partitions of about ``partition_bytes`` each (so a
    partition fits in an executor task's memory with room to spare), and
    adaptive execution allowed to coalesce small shuffle partitions back
    to that size. For 100 TB at 256 MB this starts from about 400,000
    shuffle partitions, which adaptive execution merges where the data
    after filters and aggregates is smaller."""
    partitions = max(min_partitions, -(-input_bytes // partition_bytes))
    size = f"{partition_bytes // (1 << 20)}m"
    return {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{4 * partition_bytes // (1 << 20)}m",
    }


def build_session(master: str | None = None, app_name: str = "caseledger",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no setting, a private folder is created and set so
    that tests and single-machine runs work; on a cluster the setting is
    required, because a machine-local folder would not survive executor loss.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="caseledger-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/caseledger-work/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` as a table in the shared checkpoint folder and continue
    from it (one pass; later stages neither re-plan nor re-run what came
    before, and a lost executor does not force recomputation from the source).
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/caseledger-stage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
