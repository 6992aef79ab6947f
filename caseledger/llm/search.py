"""Find the texts that match each of many queries best, by the words they share.

A word counts more the fewer texts hold it, and less for each repeat; long texts
need more repeats (BM25, in whole numbers, so that every run ranks alike).

A task keeps the best texts it has seen for each query and takes its texts in
batches. In a batch a query's words are worked through one at a time, the rarest
first, each adding to the scores of the texts that hold it. No text is given a new
score once all remaining words together cannot lift it to the last place among the
best; texts that have a score go on to their exact sum. Only the best of each task
are compared with those of others.

Queries are taken in shares of bounded size, as every task needs all of a share.
A null text has no words and matches nothing. Queries without words find nothing;
rows of one query id count as one query with the words of all. Texts without an id
rank behind others of equal score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from caseledger.llm import textscan
from caseledger.llm.language_model import place_in
from caseledger.session import new_work_dir

BEST = 10
SHARE_BYTES = 4 << 20  # of query texts that are searched for at once
BATCH_BYTES = 8 << 20
LENGTH_PERCENT = 90  # how far a text's length counts against it
NO_ID = np.iinfo(np.int64).max

FOUND = "item_id bigint, doc_id bigint, score bigint"


def find_words(texts: pa.Array) -> textscan.Words:
    return textscan.find_words(*textscan.text_buffer(texts), textscan.ALNUM)


def occurrences(words: textscan.Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which text holds which of ``terms`` how often, by term and then by text."""
    n = np.diff(words.bounds)
    term = place_in(words.hash, terms)
    known = term >= 0
    pair, times = np.unique(term[known] * len(n) + np.repeat(np.arange(len(n)), n)[known], return_counts=True)
    return *np.divmod(pair, max(len(n), 1)), times


def corpus_counts(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many texts each of ``terms`` occurs; then how many texts have words,
    and how many words all texts have."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for _, texts in textscan.batches_of(batch.column(0), BATCH_BYTES):
                words = find_words(texts)
                term, _, _ = occurrences(words, terms)
                total += np.append(np.bincount(term, minlength=len(terms)),
                                   [np.count_nonzero(np.diff(words.bounds)), len(words.hash)])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["what", "n"])

    total = np.zeros(len(terms) + 2, np.int64)
    for what, n in docs.select("text").mapInArrow(counted, "what bigint, n bigint").groupBy("what").agg(F.sum("n")).collect():
        total[what] = n
    return total


class Searcher:
    """The best texts so far for each of some queries."""

    def __init__(self, terms: np.ndarray, queries: list[np.ndarray], counts: np.ndarray, best: int = BEST) -> None:
        self.terms, self.size = terms, best
        *held_by, self.texts, self.words = counts.tolist()
        self.weight = np.array([math.floor(1000 * math.log((2 * self.texts + 2) / (2 * n + 1))) for n in held_by], np.int64)
        # Rarest first, without words that every text has.
        self.queries = [q[np.argsort(-self.weight[q], kind="stable")][: np.count_nonzero(self.weight[q])] for q in queries]
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]  # scores and ids

    def _least(self, scores: np.ndarray) -> int:
        """The score of the last place among the best, 0 while places are free."""
        return int(np.partition(scores, -self.size)[-self.size]) if len(scores) >= self.size else 0

    def add(self, ids: np.ndarray, texts: pa.Array) -> None:
        words = find_words(texts)
        term, holder, times = occurrences(words, self.terms)
        if not len(term):
            return
        length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * np.diff(words.bounds) * self.texts // self.words
        gain = 1_000_000_000 * times // (1000 * times + 8 * length[holder])
        begin = np.searchsorted(term, np.arange(len(self.terms) + 1))
        most = np.zeros(len(self.terms), np.int64)
        most[term[np.flatnonzero(np.diff(term, prepend=-1))]] = np.maximum.reduceat(gain, np.flatnonzero(np.diff(term, prepend=-1)))
        for k, query in enumerate(self.queries):
            scores = self._scores(query[most[query] > 0], begin, holder, gain, most, len(ids), self._least(self.best[k][0]))
            some = np.flatnonzero(scores)
            if len(some):
                score, doc = np.append(self.best[k][0], scores[some]), np.append(self.best[k][1], ids[some])
                top = np.lexsort((doc, -score))[: self.size]
                self.best[k] = score[top], doc[top]

    def _scores(self, query: np.ndarray, begin: np.ndarray, holder: np.ndarray, gain: np.ndarray, most: np.ndarray,
                n: int, least: int) -> np.ndarray:
        """The score of each text of a batch; 0 for those that can't be among the best."""
        scores, scored = np.zeros(n, np.int64), None
        reach = np.cumsum((self.weight[query] * most[query])[::-1])[::-1].tolist()  # of a word and all after it
        for term, left in zip(query.tolist(), reach):
            if scored is None and left < least:
                scored = np.flatnonzero(scores)
            here = slice(begin[term], begin[term + 1])
            holders, gains = holder[here], self.weight[term] * gain[here]
            if scored is None:
                scores[holders] += gains
                least = max(least, self._least(scores))
            elif len(scored):
                at = place_in(scored, holders)
                scores[scored[at >= 0]] += gains[at[at >= 0]]
            else:
                break
        return scores


def query_shares(queries: DataFrame, share_bytes: int) -> Iterator[tuple[list[int | None], np.ndarray, list[np.ndarray]]]:
    """The queries in shares of about ``share_bytes``: ids, all their terms in
    ascending order, and which of these each query has."""
    queries = queries.select(F.col("item_id").cast("bigint"), "text").filter("text is not null")
    total = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // share_bytes)
    for k in range(n):
        rows = queries.filter(F.pmod(F.xxhash64("item_id"), F.lit(n)) == k).collect()
        words = find_words(pa.array([text for _, text in rows], pa.string()))
        terms, number = np.unique(words.hash, return_inverse=True)
        of_id: dict[int | None, list[np.ndarray]] = {}
        for i, (item, _) in enumerate(rows):
            of_id.setdefault(item, []).append(number[words.bounds[i]: words.bounds[i + 1]])
        yield list(of_id), terms, [np.unique(np.concatenate(parts)) for parts in of_id.values()]


def search(docs: DataFrame, queries: DataFrame, best: int = BEST, share_bytes: int = SHARE_BYTES) -> DataFrame:
    """The ``best`` texts of ``docs`` (doc_id, text) for each query (item_id, text),
    as rows of item_id, ``rank`` from 1, doc_id and score. Texts of equal score
    rank by doc_id; those that share no word with a query are not returned."""
    spark = docs.sparkSession
    docs = docs.select("text", F.col("doc_id").cast("bigint"))
    path = new_work_dir(spark, "search")
    spark.createDataFrame([], FOUND).write.parquet(path)
    for items, terms, wanted in query_shares(queries, share_bytes):
        counts = corpus_counts(docs, terms)

        def find(batches: Iterator[pa.RecordBatch], items=items, terms=terms, wanted=wanted, counts=counts) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(terms, wanted, counts, best)
            for batch in batches:
                ids = batch.column(1).fill_null(NO_ID).to_numpy()
                for first, texts in textscan.batches_of(batch.column(0), BATCH_BYTES):
                    searcher.add(ids[first: first + len(texts)], texts)
            for item, (score, doc) in zip(items, searcher.best):
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(doc), pa.int64()), pa.array(doc, mask=doc == NO_ID), pa.array(score)],
                                                 ["item_id", "doc_id", "score"])

        docs.mapInArrow(find, FOUND).write.mode("append").parquet(path)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = spark.read.schema(FOUND).parquet(path).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
