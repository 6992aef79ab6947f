"""Score texts by how much better a model of good text predicts them than a
model of all text (cross-entropy difference).

Both are bigram models over every word of the corpus, smoothed by how frequent a
word is overall. Counts of the background are scaled to the target's size before
smoothing, which makes the losses comparable. No text is scored by counts that it
is part of: documents are dealt into two halves, and each half is scored by what
was counted in the other.

The counts grow with the corpus, so they stay spread over the cluster. Texts are taken
in blocks. Each block asks for the counts of its distinct word pairs, which are dealt
into buckets by their second word; a bucket adds up what all blocks have of its pairs
and sends the sums back. Frequent words would fill a bucket alone: their counts, and
those of frequent pairs, are known to every task, and their other pairs are dealt by
both words. That changes no result.

A null text, or one without words, has no tokens and a score of 0. The lower
the score, the more a text is like the target.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from caseledger.llm import textscan
from caseledger.session import materialize, new_work_dir

SMOOTHING = 50.0  # tokens' worth of trust in a word's overall frequency
# Words and pairs that make up this share of the corpus are frequent: at most 2,000 of each.
FREQUENT = 1 / 2000
BUCKET_WORDS = 1_000_000
BATCH_BYTES = 8 << 20
SENT_IDS = 4_000_000  # of the target, about 64 MB, are sent to every executor
BOUNDARY = np.uint64(0)  # stands between texts as a word of its own

# How often something occurs in each half, outside and inside the target.
SIDES = ["n0", "t0", "n1", "t1"]
COUNTS = ", ".join(f"{c} bigint" for c in SIDES)
_PAIR = np.uint64(0xA24BAED4963EE407)
_LOW = np.uint64((1 << 48) - 1)


def half() -> Column:
    """0 or 1, by the document's id."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int")


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word and the one before it, and which text it is in. A text with words
    ends with a boundary, and follows one."""
    words = textscan.find_words(*textscan.text_buffer(texts), textscan.ALNUM)
    n = np.diff(words.bounds)
    word = np.insert(words.hash, words.bounds[1:][n > 0], BOUNDARY)
    return word, np.append(BOUNDARY, word)[:-1], np.repeat(np.arange(len(n)), n + (n > 0))


def place_in(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where each value stands in an ascending array, -1 if it doesn't."""
    if not len(among):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return np.where(among[at] == values, at, -1)


def by_side(which: np.ndarray, side: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(which * 4 + side, minlength=4 * n).reshape(-1, 4)


def pair_hash(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return textscan.mix(word * _PAIR + (before & _LOW))


class Frequent(NamedTuple):
    """Sizes of the corpus, and the counts of what is frequent in it."""

    total: np.ndarray  # of all words, by side
    vocabulary: int
    words: np.ndarray
    word_counts: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray

    def _models(self, counts: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Counts in the other half than ``side``'s and that half's size, for target and background."""
        other = 2 - side // 2 * 2
        row = np.arange(len(side))
        outside, inside = self.total.reshape(2, 2).T.astype(float)
        scale = np.where(inside > 0, inside / np.maximum(outside + inside, 1), 1.0)
        yield counts[row, other + 1], inside[other // 2]
        yield ((counts[row, other] + counts[row, other + 1]) * scale[other // 2],
               ((outside + inside) * scale)[other // 2])

    def after(self, counts: np.ndarray, side: np.ndarray) -> list[np.ndarray]:
        """What a word adds to both losses as the one before another."""
        return [np.log(n + SMOOTHING) for n, _ in self._models(counts, side)]

    def seen(self, pairs: np.ndarray, words: np.ndarray, side: np.ndarray) -> list[np.ndarray]:
        """What a pair adds to both losses, by its counts and its second word's."""
        return [-np.log(pair + SMOOTHING * (word + 0.5) / (size + 0.5 * (self.vocabulary + 1)))
                for (pair, _), (word, size) in zip(self._models(pairs, side), self._models(words, side))]


def count(docs: DataFrame, among: np.ndarray | None = None) -> DataFrame:
    """How often each word occurs on each side, or each pair of the words ``among``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in textscan.batches_of(batch.column(2), BATCH_BYTES):
                word, before, owner = word_pairs(texts)
                side = batch.column(1).slice(first, len(texts)).to_numpy()[owner]
                if among is not None:
                    known = place_in(word, among) >= 0
                    both = known & np.append(len(known) > 0 and place_in(before[:1], among)[0] >= 0, known)[: len(known)]
                    word, side = pair_hash(before[both], word[both]), side[both]
                value, which = np.unique(word, return_inverse=True)
                n = by_side(which, side, len(value))
                yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), *(pa.array(n[:, k]) for k in range(4))],
                                                 ["value", *SIDES])

    return docs.mapInArrow(counted, f"value bigint, {COUNTS}").groupBy("value").agg(*(F.sum(c).alias(c) for c in SIDES))


def most_frequent(counts: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    found = counts.filter(sum(F.col(c) for c in SIDES) >= least).collect()
    table = np.array([tuple(r) for r in found], np.int64).reshape(-1, 5)
    values = table[:, 0].copy().view(np.uint64)
    order = np.argsort(values)
    return values[order], table[order, 1:]


def find_frequent(docs: DataFrame, share: float) -> Frequent:
    words = count(docs).checkpoint()
    vocabulary, *total = words.agg(F.count("*"), *(F.coalesce(F.sum(c), F.lit(0)) for c in SIDES)).first()
    least = share * sum(total)
    frequent = most_frequent(words, least)
    return Frequent(np.array(total), vocabulary, *frequent, *most_frequent(count(docs, frequent[0]), least))


COUNT_BYTES = 5
REQUESTS = "bucket int, block bigint, words binary, runs binary, befores binary, halves binary, outside binary, inside binary"
# Of a block's texts (bucket -1), or of its pairs in a bucket.
BLOCKS = "block bigint, bucket int, ids binary, no_id binary, sides binary, n_words binary, losses binary, entries binary, owners binary, pair_counts binary, word_counts binary"
SCORES = "doc_id bigint, n_tokens bigint, target_loss double, background_loss double"


def planes(values: np.ndarray, width: int) -> bytes:
    """The lowest bytes of all values, then the next ones, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1)[:, :width].T.tobytes()


def from_planes(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return out.view(np.uint64).ravel()


def in_columns(counts: np.ndarray) -> bytes:
    return b"".join(planes(c, COUNT_BYTES) for c in counts.T.copy())


def from_columns(data: bytes, n: int) -> np.ndarray:
    size = len(data) // n
    return np.stack([from_planes(data[k * size: (k + 1) * size], COUNT_BYTES).astype(np.int64) for k in range(n)], 1)


class Block(NamedTuple):
    """Some texts: what frequent words and pairs add to their losses, and their other
    pairs, once for each half, by bucket."""

    number: int
    ids: pa.Array
    sides: np.ndarray
    n_words: np.ndarray
    losses: np.ndarray
    bucket: np.ndarray
    word: np.ndarray
    before: np.ndarray
    half: np.ndarray
    counts: np.ndarray  # outside and inside the target
    runs: np.ndarray  # how often each pair occurs
    owners: np.ndarray  # and in which texts, pair by pair


def blocks_of(batches: Iterator[pa.RecordBatch], frequent: Frequent, buckets: int) -> Iterator[Block]:
    """The texts of a task in blocks. They are the same whenever the task runs."""
    task, number = TaskContext.get().partitionId(), 0
    for batch in batches:
        for first, texts in textscan.batches_of(batch.column(2), BATCH_BYTES):
            ids, sides = batch.column(0).slice(first, len(texts)), batch.column(1).slice(first, len(texts)).to_numpy()
            word, before, owner = word_pairs(texts)
            n_words = np.maximum(np.bincount(owner, minlength=len(ids)) - 1, 0)
            common = place_in(word, frequent.words)
            pair = pair_hash(before, word)
            known = np.full(len(word), -1)
            known[common >= 0] = place_in(pair[common >= 0], frequent.pairs)
            losses = np.zeros((2, len(ids)))
            for chosen, parts in (
                    (common >= 0, lambda c: frequent.after(frequent.word_counts[common[c]], sides[owner[c]])),
                    (known >= 0, lambda c: frequent.seen(frequent.pair_counts[known[c]], frequent.word_counts[common[c]],
                                                         sides[owner[c]]))):
                for k, part in enumerate(parts(chosen)):
                    losses[k] += np.bincount(owner[chosen], part, len(ids))
            rest = known < 0
            bucket = (np.where(common >= 0, pair, textscan.mix(word))[rest] % np.uint64(buckets)).astype(np.int64)
            word, before, owner = word[rest], before[rest] & _LOW, owner[rest]
            half = sides[owner] // 2
            order = np.lexsort((half, before, word, bucket))
            word, before, owner, bucket, half = (x[order] for x in (word, before, owner, bucket, half))
            fresh = np.zeros(len(word), bool)
            fresh[:1] = True
            for x in (word, before, bucket, half):
                fresh[1:] |= x[1:] != x[:-1]
            begin = np.flatnonzero(fresh)
            runs = np.diff(np.append(begin, len(word)))
            inside = np.add.reduceat(sides[owner] % 2, begin) if len(begin) else runs
            yield Block(task << 32 | number, ids, sides, n_words, losses, bucket[begin], word[begin], before[begin], half[begin],
                        np.stack([runs - inside, inside]), runs, owner)
            number += 1


def rows_of(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], list(names))


def ask(docs: DataFrame, frequent: Frequent, buckets: int) -> DataFrame:
    """``REQUESTS``: each block's pairs in a bucket and how often they occur in it."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches, frequent, buckets):
            cuts = np.append(np.flatnonzero(np.diff(block.bucket, prepend=-1)), len(block.bucket)).tolist()
            rows = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                begin = np.flatnonzero(np.append(True, block.word[a + 1: b] != block.word[a: b - 1]))
                rows.append((int(block.bucket[a]), block.number, block.word[a:b][begin].tobytes(), planes(np.diff(np.append(begin, b - a)), 4),
                             planes(block.before[a:b], 6), planes(block.half[a:b], 1), *(planes(c, 4) for c in block.counts[:, a:b].copy())))
            if rows:
                yield rows_of(REQUESTS, rows)

    return docs.mapInArrow(asked, REQUESTS)


def answer(requests: DataFrame, frequent: Frequent) -> DataFrame:
    """``BLOCKS``: how often each pair that a block asks for occurs in the other half,
    outside and inside the target, and how often each second word does on each side."""

    def of_bucket(bucket: int, parts: list[tuple]) -> pa.RecordBatch:
        word, runs, before, half, outside, inside = (np.concatenate([p[k] for p in parts]) for k in range(1, 7))

        def totals(which: np.ndarray, size: int) -> np.ndarray:
            return np.stack([np.bincount(which * 2 + half, n, 2 * size) for n in (outside, inside)], 1).reshape(-1, 4).astype(np.int64)

        words, which = np.unique(word, return_inverse=True)
        of_words = totals(np.repeat(which, runs), len(words))
        common = place_in(words, frequent.words)  # these are spread over buckets
        of_words[common >= 0] = frequent.word_counts[common[common >= 0]]
        of_words = of_words[which]
        pairs, which = np.unique(pair_hash(before, np.repeat(word, runs)), return_inverse=True)
        of_pairs = totals(which, len(pairs)).reshape(-1, 2, 2)[which, 1 - half]
        rows, pair, word = [], 0, 0
        for p in parts:
            rows.append((p[0], bucket, *[b""] * 7, in_columns(of_pairs[pair: pair + len(p[3])]), in_columns(of_words[word: word + len(p[1])])))
            pair, word = pair + len(p[3]), word + len(p[1])
        return rows_of(BLOCKS, rows)

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts = None, []
        for batch in batches:
            for bucket, block, words, runs, befores, halves, *counts in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != now and parts:
                    yield of_bucket(now, parts)
                    textscan.give_back_memory()
                    parts = []
                now = bucket
                parts.append((block, np.frombuffer(words, np.uint64), from_planes(runs, 4).astype(np.int64), from_planes(befores, 6),
                              from_planes(halves, 1).astype(np.int64), *(from_planes(c, 4).astype(np.int64) for c in counts)))
        if parts:
            yield of_bucket(now, parts)

    return requests.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(answered, BLOCKS)


def texts_of_blocks(docs: DataFrame, frequent: Frequent, buckets: int) -> DataFrame:
    """``BLOCKS``: the texts of each block and where its pairs occur."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks_of(batches, frequent, buckets):
            common = place_in(b.word, frequent.words) >= 0
            another = (np.diff(b.bucket, prepend=-1) != 0) | np.append(True, b.word[1:] != b.word[:-1])[: len(b.word)]
            yield rows_of(BLOCKS, [(b.number, -1, b.ids.fill_null(0).to_numpy().tobytes(), b.ids.is_null().to_numpy(zero_copy_only=False).tobytes(),
                                    b.sides.astype(np.uint8).tobytes(), b.n_words.tobytes(), b.losses.tobytes(),
                                    planes(b.runs * 8 + another * 4 + common * 2 + b.half, 5), planes(b.owners, 4), b"", b"")])

    return docs.mapInArrow(found, BLOCKS)


def sum_losses(blocks: DataFrame, frequent: Frequent) -> DataFrame:
    """``SCORES`` of the texts of all blocks, from their texts and the answers to them."""

    def scored(texts: tuple, answers: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, no_id, sides, n_words, losses, entries, owners = texts
        ids, n_words = np.frombuffer(ids, np.int64), np.frombuffer(n_words, np.int64)
        losses, entries = np.frombuffer(losses).reshape(2, -1).copy(), from_planes(entries, 5).astype(np.int64)
        runs, another, common, half = entries >> 3, entries >> 2 & 1, entries >> 1 & 1, entries & 1
        of_pairs, of_words = (np.concatenate(x) for x in zip((np.zeros((0, 2), np.int64), np.zeros((0, 4), np.int64)), *answers))
        if len(of_pairs) != len(runs) or len(of_words) != another.sum():
            raise RuntimeError("the texts of a block changed between two reads")
        pairs, words = np.zeros((len(runs), 4), np.int64), of_words[np.cumsum(another) - 1]
        for k in range(2):  # in the columns of the other half
            pairs[np.arange(len(runs)), 2 * (1 - half) + k] = of_pairs[:, k]
        owner = from_planes(owners, 4).astype(np.int64)
        for k, (seen, after) in enumerate(zip(frequent.seen(pairs, words, 2 * half), frequent.after(words, 2 * half))):
            losses[k] += np.bincount(owner, np.repeat(seen + np.where(common, 0, after), runs), len(ids))
        n = n_words + 1  # the boundary after a text is predicted as well
        return pa.RecordBatch.from_arrays([pa.array(ids, mask=np.frombuffer(no_id, bool)), pa.array(n_words), *(pa.array(x / n) for x in losses)],
                                          [c.split()[0] for c in SCORES.split(", ")])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, answers = None, []
        for batch in batches:
            for _, bucket, *columns, of_pairs, of_words in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket < 0:
                    if texts:
                        yield scored(texts, answers)
                        textscan.give_back_memory()
                    texts, answers = tuple(columns), []
                else:
                    answers.append((from_columns(of_pairs, 2), from_columns(of_words, 4)))
        if texts:
            yield scored(texts, answers)
        textscan.give_back_memory()

    return blocks.repartition("block").sortWithinPartitions("block", "bucket").mapInArrow(summed, SCORES)


def score(docs: DataFrame, target: DataFrame, share: float = FREQUENT, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): ``n_tokens``, and both models' mean
    loss per word as ``target_loss`` and ``background_loss``. The target are the
    texts whose doc_id is in ``target``; the background is all of them."""
    spark = docs.sparkSession
    marks = materialize(target.select("doc_id", F.lit(1).alias("in_target")).distinct())
    if marks.count() <= SENT_IDS:  # a short list is sent to the texts; only a long one is worth moving them
        marks = F.broadcast(marks)
    sided = docs.select("doc_id", "text").join(marks, "doc_id", "left").select(
        F.col("doc_id").cast("bigint"), (2 * half() + F.coalesce("in_target", F.lit(0))).cast("bigint").alias("side"), "text")
    # Read several times, so texts and marks are joined only once.
    path = new_work_dir(spark, "language_model")
    sided.write.option("compression", "zstd").parquet(path)
    sided = spark.read.schema(sided.schema).parquet(path)
    frequent = find_frequent(sided, share)
    buckets = int(frequent.total.sum()) // bucket_words + 1
    answers = answer(ask(sided, frequent, buckets), frequent)
    return sum_losses(texts_of_blocks(sided, frequent, buckets).union(answers), frequent)
