"""The operators applied to the tables of a folder.

Every job takes ``(spark, root)``, reads ``<root>/<table>.parquet`` whole and
returns one row for each document, page, conversation or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from caseledger.llm import (decontaminate, fill_middle, language_id, language_model, main_text, near_duplicates, packing,
                            quality_model, quality_rules, repeated_passages, search, token_files)
from caseledger.llm.tokens import read_tokenizer
from caseledger.session import new_work_dir
from caseledger.sources.tables import table_path

# Least score of a document that counts as good.
GOOD = 0.7


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages of test items, and of which."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.with_matches(docs, read(spark, root, "benchmark"), "m")
    names = F.array_sort(F.transform("m.items", lambda i: i.cast("string")))
    return found.select("doc_id", "m.n_words", "m.n_hit", F.size("m.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (F.col("m.n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = packing.cut_documents(read(spark, root, "documents"), read_tokenizer())
    return packing.pack(pieces)


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents' ids to token files and list what the files hold."""
    path = f"{new_work_dir(spark, 'token-files')}/ids"
    token_files.write_token_files(read(spark, root, "documents"), path, read_tokenizer())
    return token_files.read_documents(spark, path)


def rule_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document and whether it keeps to the quality rules."""
    found = read(spark, root, "documents").select("doc_id", quality_rules.measures(F.col("text")).alias("m"))
    return found.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                        quality_rules.base_failed(F.col("m")).alias("base_failed"),
                        quality_rules.verdict(F.col("m")).alias("kept"))


def held_out() -> Column:
    """True for the fourth of all documents that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page."""
    pages = read(spark, root, "pages").select("page_id", "url", main_text.main_text_of(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = read(spark, root, "documents")
    model = quality_model.learn_quality(docs, read(spark, root, "labels").filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_model.quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document."""
    docs = read(spark, root, "documents")
    samples = language_id.sample_dictionaries(docs.filter(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_id.language_of(F.col("text"), samples).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.decided")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much better each document is predicted by a model of the documents
    labelled good than by one of all documents (lower is better)."""
    scored = language_model.score(read(spark, root, "documents"), read(spark, root, "labels").filter("quality = 1"))
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    found = near_duplicates.duplicate_groups(read(spark, root, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the documents as texts with a middle to fill in, and of the texts
    restored from these."""
    docs = read(spark, root, "documents")
    found = docs.select("doc_id", fill_middle.rearranged(F.col("text"), F.col("doc_id")).alias("r"))
    return found.select("doc_id", "r.n", "r.form", "r.prefix_chars", "r.middle_chars",
                        F.sha2("r.output", 256).alias("output_sha256"),
                        F.sha2(fill_middle.restored(F.col("r.output"), F.col("r.form")), 256).alias("restored_sha256"))


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(read(spark, root, "documents"), read(spark, root, "benchmark"))


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document also stands elsewhere, and a digest of the rest."""
    found = repeated_passages.without_repeats(read(spark, root, "documents").select("doc_id", "text"), "r")
    return found.select("doc_id", "r.n_bytes", "r.n_removed", "r.n_spans", F.sha2("r.kept", 256).alias("kept_sha256"))
