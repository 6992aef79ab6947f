"""Fill-in-the-middle texts against plain Python. All texts are made up."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from caseledger.llm import fill_middle, jobs


def expected(doc_id, text, seed=1):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    n = len(units)
    digest = hashlib.sha256(f"{seed}:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k: 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    odd = [None, "", "a", "Z", "é", "@[`{", "ab", "a\x00b", "x<P>y", "<S", "<M>", "<<S>", "S>", "日本😀語 word", "a" * 40, "\n\n", "<P", ">"]
    made = ["".join(rng.choice("abZ é日😀<>PSM.\n") for _ in range(rng.randrange(60))) for _ in range(400)]
    long = "".join(rng.choice("abcXYZ  é😀\n") for _ in range(1_200_000))
    return [*enumerate(odd + made + [long]), (None, "some words of a text"), (5, "repeated id"), (5, "repeated id")]


def test_texts_are_cut_between_units_and_can_be_restored(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3).withColumn("output", F.lit("own"))
    found = docs.select("doc_id", "text", fill_middle.rearranged(F.col("text"), F.col("doc_id")).alias("r")).select(
        "doc_id", "text", "r.*", fill_middle.restored(F.col("r.output"), F.col("r.form")).alias("restored")).collect()
    assert len(found) == len(texts)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text)
        assert r.restored == (r.text or "")


def test_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert none.select(fill_middle.rearranged(F.col("text"), F.col("doc_id"))).collect() == []


def test_digests_of_stored_documents(spark, odd_dir):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    stored = jobs.read(spark, odd_dir, "documents").select("doc_id", "text").collect()
    wanted = [(d, *(e := expected(d, t))[:4], digest(e[4]), digest(t or "")) for d, t in stored]
    found = jobs.fill_in_middle(spark, odd_dir).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted))
