"""Ranked search against plain Python. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from caseledger.llm import jobs, search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def terms(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, best=10):
    counted = [(d, Counter(terms(t))) for d, t in docs]
    with_words = sum(bool(c) for _, c in counted)
    words = sum(sum(c.values()) for _, c in counted)
    held_by = Counter(t for _, c in counted for t in c)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms(text))
    out = []
    for item, query in queries.items():
        scored = []
        for doc, c in counted:
            length = 10 + 90 * sum(c.values()) * with_words // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * with_words + 2) / (2 * held_by[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * length)) for t in query if t in c)
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(item, k, doc, -score) for k, (score, _, doc) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out, key=str)


def found(*args, **options):
    return sorted(map(tuple, search.search(*args, **options).collect()), key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdé") for _ in range(4)) for _ in range(150)]

    def text(n):
        return " ".join(vocabulary[min(int(rng.expovariate(0.05)), 149)] for _ in range(n))

    docs = [(k, text(rng.randrange(1, 80))) for k in range(600)]
    docs += [(1000 + k, docs[3][1]) for k in range(30)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "-- !"), (2003, text(40_000)), (None, docs[5][1]), (7, docs[7][1])]
    items = [(k, text(rng.randrange(1, 30))) for k in range(40)]
    items += [(100, None), (101, "."), (102, "unheard of"), (3, "more words " + vocabulary[0]), (None, vocabulary[1]), (103, docs[3][1])]
    return docs, items


@pytest.mark.parametrize("share_bytes, batch_bytes", [(4 << 20, 8 << 20), (700, 3000)])
def test_best_texts_are_those_of_all_scores(spark, rows, share_bytes, batch_bytes, monkeypatch):
    monkeypatch.setattr(search, "BATCH_BYTES", batch_bytes)
    docs = spark.createDataFrame(rows[0], DOCS).repartition(3).selectExpr("*", "'own' as score", "'own' as item_id")
    assert found(docs, spark.createDataFrame(rows[1], ITEMS), share_bytes=share_bytes) == expected(*rows)


def test_few_batches_need_every_word(rows):
    """Later batches are compared with the best of earlier ones."""
    import numpy as np
    import pyarrow as pa

    docs, items = [r for r in rows[0] if r[0] is not None], [(1, rows[1][0][1])]
    words = search.find_words(pa.array([items[0][1]]))
    vocabulary = np.unique(words.hash)
    texts = pa.array([t for _, t in docs], pa.string())
    every = search.find_words(texts)
    held_by = np.bincount(search.occurrences(every, vocabulary)[0], minlength=len(vocabulary))
    counts = np.append(held_by, [np.count_nonzero(np.diff(every.bounds)), len(every.hash)])
    searcher = search.Searcher(vocabulary, [np.arange(len(vocabulary))], counts)
    for at in range(0, len(docs), 50):
        searcher.add(np.array([d for d, _ in docs[at: at + 50]]), texts.slice(at, 50))
    wanted = expected(docs, items)
    assert sorted(zip(searcher.best[0][1].tolist(), searcher.best[0][0].tolist())) == sorted((d, s) for _, _, d, s in wanted)


def test_empty_tables(spark, rows):
    none = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    docs, items = spark.createDataFrame(rows[0][:5], DOCS), spark.createDataFrame(rows[1][:5], ITEMS)
    assert found(docs, none[1]) == found(none[0], items) == found(*none) == []


def test_stored_documents(spark, odd_dir):
    docs, items = (jobs.read(spark, odd_dir, t).select(i, "text").collect() for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(map(tuple, jobs.ranked_search(spark, odd_dir).collect()), key=str) == expected(docs, items)
