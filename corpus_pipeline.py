"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, root)``: a session, the documents that the stage
before it kept, and the folder of the stored tables. All stages but the last return
rows with the columns of documents.

Missing and very short texts go in the first stage. Of repeated rows one stays, with or
without a doc_id. Further columns pass through up to the last stage. Without labels the
classifier finds every text good, and without documents the result is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from caseledger.llm import decontaminate, jobs, near_duplicates, packing, quality_model, quality_rules
from caseledger.llm.tokens import read_tokenizer
from caseledger.session import new_work_dir

SIMILARITY = 80  # percent of the shingles of near duplicates that are in both


def keep_well_formed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that keep to the quality rules."""
    return quality_rules.keep_good(docs)


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier, learned from the labelled ones, finds good."""
    learned_from = jobs.read(spark, root, "documents")
    labels = jobs.read(spark, root, "labels").filter(~jobs.held_out())
    return quality_model.keep_good(docs, quality_model.learn_quality(learned_from, labels), jobs.GOOD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return near_duplicates.keep_first(docs, SIMILARITY)


def remove_test_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages of benchmark items."""
    clean = decontaminate.remove_passages(docs, jobs.read(spark, root, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(packing.cut_documents(docs, read_tokenizer()))


STAGES = [
    ("quality rules", keep_well_formed),
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_test_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents. What a stage returns is written as a
    table before the next one reads it."""
    folder = new_work_dir(spark, "corpus")
    docs = jobs.read(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
