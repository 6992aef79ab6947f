"""The stages one after another, over stored documents with a few made-up ones among them."""

import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from caseledger.llm import jobs

CLASHING = ("start", "length", "score", "group", "row", "m", "words", "piece")


@pytest.fixture(scope="module")
def stages(spark, odd_dir):
    """What each stage returns: {name: {doc_id: rows}}, and the columns of documents."""
    root = tempfile.mkdtemp(prefix="caseledger-test-")
    docs = jobs.read(spark, odd_dir, "documents")
    good = jobs.read(spark, odd_dir, "labels").filter("quality = 1").select("doc_id")
    longest = docs.join(good, "doc_id").orderBy(F.desc(F.length("text")), "doc_id").first()
    words = longest.text.split()
    added = [(-1, None), (-2, ""), (-3, " ".join([*words, "end"])), (None, longest.text), (-4, "# $ % " * 50)]
    made = spark.createDataFrame(added, "doc_id long, text string")
    everything = docs.unionByName(made, allowMissingColumns=True).withColumns({c: F.lit("own") for c in CLASHING})
    everything.write.parquet(f"{root}/documents.parquet")
    jobs.read(spark, odd_dir, "labels").write.parquet(f"{root}/labels.parquet")
    item = spark.createDataFrame([(1, " ".join(words[20:40]))], "item_id long, text string")
    item.write.parquet(f"{root}/benchmark.parquet")
    found, docs = {}, jobs.read(spark, root, "documents")
    columns = docs.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, root).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
        found[name] = docs.collect()
        assert name == "packing" or docs.columns == columns
    return found, longest


def test_each_stage_takes_effect(stages):
    found, longest = stages
    ids = {name: {r.doc_id for r in rows} for name, rows in found.items()}
    assert not ids["quality rules"] & {-1, -2, -4}
    assert {-3, None, longest.doc_id} <= ids["quality classifier"] <= ids["quality rules"]
    # Of the text, its repeated row and its near copy, the first by doc_id stays.
    assert ids["near duplicates"] & {-3, None, longest.doc_id} == {-3}
    assert ids["benchmark decontamination"] == ids["near duplicates"]
    clean = next(r.text for r in found["benchmark decontamination"] if r.doc_id == -3)
    passage = " ".join(longest.text.split()[20:40])
    assert passage not in " ".join(clean.split()) and len(clean) > len(longest.text) / 2


def test_every_kept_document_is_packed(stages):
    found, _ = stages
    assert {r.doc_id for r in found["packing"]} == {r.doc_id for r in found["benchmark decontamination"]}
