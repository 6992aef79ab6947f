"""Remove every passage of 200 bytes or more that also stands somewhere else.

A window is a string of 200 bytes. Windows are compared in three steps:

1. Each window is led by the smallest hash of a 64-byte string inside it, so equal
   windows have equal leaders wherever they stand. Neighbouring windows with one
   leader form a stretch. Equal stretches repeat as a whole, and a leader of only
   one stretch has no other window to equal; most texts need nothing more.
2. What is left are different stretches with one leader. Their texts are dealt to
   tasks by leader, and each task sorts the suffixes of its texts by the
   difference-cover algorithm: triples at two of three places are sorted and named,
   the string of names is sorted in the same way, and the remaining suffixes are
   merged in. Windows that are equal are then neighbours.
3. A leader with more text than a task should hold has its windows compared one by
   one, spread over the cluster by what they say.

Texts are UTF-8 bytes, so a removed passage may begin or end inside a character,
and what is kept is binary. Null texts are empty. No match crosses from one text to
another; repeated rows are copies of one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from caseledger.llm import textscan
from caseledger.llm.near_duplicates import keyed
from caseledger.session import materialize

LENGTH = 200
LEADER = 64
LONGEST = 4096  # windows of a stretch
TASK_BYTES = 1_000_000  # of texts of one leader that are sorted in one task; three letters must fit into 63 bits

STRETCHES = "leader bigint, stretch bigint, row bigint, start bigint, n int, inner boolean"
HITS = "row bigint, start bigint, n int"
KEPT = "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>"


class Hashes:
    """Hashes of any strings of a buffer."""

    def __init__(self, data: np.ndarray) -> None:
        self.up, self.down = textscan._powers_up_to(len(data) + 1)
        self.sums = np.append(np.uint64(0), np.cumsum(textscan._VALUE[data] * self.up[: len(data)]))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return textscan.mix((self.sums[end] - self.sums[start]) * self.down[start])

    def of_length(self, size: int) -> np.ndarray:
        """Hashes of the strings of ``size`` bytes at every place."""
        return textscan.mix((self.sums[size:] - self.sums[:-size]) * self.down[: len(self.sums) - size])


def smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of each ``reach`` neighbouring values."""
    blocks = np.full(-(-len(values) // reach) * reach, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, reach)
    upto = np.minimum.accumulate(blocks, 1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(values) - reach + 1
    return np.minimum(since[:n], upto[reach - 1: reach - 1 + n])


def find_stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Leader, hash, start and number of windows of every stretch of a text, and
    whether its leader stands in it more than once."""
    parts = []
    for a in range(0, len(data) - LENGTH + 1, textscan.SEGMENT):
        piece = data[a: a + textscan.SEGMENT + LENGTH - 1]
        hashes = Hashes(piece)
        leaders = hashes.of_length(LEADER)
        low = np.uint64((1 << 24) - 1)  # tells places apart, so that of equal ones the first leads
        place = smallest_in_reach(leaders & ~low | np.arange(len(leaders), dtype=np.uint64), LENGTH - LEADER + 1) & low
        leader = leaders[place.astype(np.int64)]
        changes = np.append(True, leader[1:] != leader[:-1])
        begin = np.flatnonzero(changes)
        since = np.arange(len(leader)) - begin[np.cumsum(changes) - 1]
        begin = np.flatnonzero(since % LONGEST == 0)
        end = np.append(begin[1:], len(leader))
        parts.append((leader[begin], hashes.of(begin, end + LENGTH - 1), begin + a, end - begin, place[begin] != place[end - 1]))
    return tuple(np.concatenate(p) for p in zip(*parts))


def stretches(docs: DataFrame) -> DataFrame:
    """``STRETCHES`` of all texts (row, text)."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in STRETCHES.split(", ")]
        for batch in batches:
            for first, texts in textscan.batches_of(batch.column(1)):
                data, bounds = textscan.text_buffer(texts)
                long = np.flatnonzero(np.diff(bounds) >= LENGTH)
                parts = [find_stretches(data[bounds[i]: bounds[i + 1]]) for i in long.tolist()]
                if parts:
                    leader, stretch, start, n, inner = (np.concatenate(p) for p in zip(*parts))
                    row = np.repeat(batch.column(0).slice(first, len(texts)).to_numpy()[long], [len(p[0]) for p in parts])
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
                        leader.view(np.int64), stretch.view(np.int64), row, start, n.astype(np.int32), inner)], names)

    return docs.select("row", "text").mapInArrow(found, STRETCHES)


def suffix_order(letters: np.ndarray) -> np.ndarray:
    """Where the suffixes of a string of fewer than 2**21 letters begin, in
    ascending order. Letters are numbers from 1 up to the length or 256."""
    n = len(letters)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: letters[i:].tolist()), np.int64)
    s = np.append(letters, [0, 0, 0]).astype(np.int64)
    bits = int(max(n + 1, s.max())).bit_length()
    sampled = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])  # a last empty one parts the two runs
    triple = (s[sampled] << 2 * bits) | (s[sampled + 1] << bits) | s[sampled + 2]
    names, name = np.unique(triple, return_inverse=True)
    order = np.argsort(name) if len(names) == len(sampled) else suffix_order(name + 1)
    rank = np.zeros(n + 3, np.int64)
    rank[sampled[order]] = np.arange(1, len(sampled) + 1)
    order = sampled[order]
    order = order[order < n]

    def after_one(i: np.ndarray) -> np.ndarray:
        return s[i] << bits | rank[i + 1]

    def after_two(i: np.ndarray) -> np.ndarray:
        return s[i] << 2 * bits | s[i + 1] << bits | rank[i + 2]

    others = np.arange(0, n, 3)
    others = others[np.argsort(after_one(others))]
    first, second = order[order % 3 == 1], order[order % 3 == 2]
    place = np.searchsorted(after_one(first), after_one(others)) + np.searchsorted(after_two(second), after_two(others))
    return np.insert(order, place, others)


def repeated_windows(texts: list[bytes]) -> list[np.ndarray]:
    """Which windows of each text also stand elsewhere in these texts."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    is_window = np.zeros(len(data), bool)
    for a, b in zip(bounds[:-1], bounds[1:]):
        is_window[a: max(b - LENGTH + 1, a)] = True
    order = suffix_order(data.astype(np.int64) + 1)
    order = order[is_window[order]]
    eight = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8").ravel() if len(data) >= 8 else data
    same = np.arange(len(order) - 1)  # neighbours that agree so far
    for k in range(0, LENGTH, 8):
        same = same[eight[order[same] + k] == eight[order[same + 1] + k]]
    hit = np.zeros(len(data), bool)
    hit[order[same]] = hit[order[same + 1]] = True
    return [hit[a: max(b - LENGTH + 1, a)] for a, b in zip(bounds[:-1], bounds[1:])]


def places(texts: DataFrame) -> DataFrame:
    """``HITS`` among the texts of each leader (leader, row, start, bytes)."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, here, size = [], [], 0

        def hits() -> pa.RecordBatch:
            row, start, n = [], [], []
            for (_, r, s), hit in zip(at, repeated_windows(here)):
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8))).reshape(-1, 2)
                row += [r] * len(edges)
                start += (edges[:, 0] + s).tolist()
                n += np.diff(edges).ravel().tolist()
            return pa.RecordBatch.from_arrays([pa.array(row, pa.int64()), pa.array(start, pa.int64()), pa.array(n, pa.int32())],
                                              ["row", "start", "n"])

        for batch in batches:
            for *place, text in zip(*(c.to_pylist() for c in batch.columns)):
                if at and at[-1] == place:  # a repeated row
                    continue
                if size >= TASK_BYTES and at[-1][0] != place[0]:
                    yield hits()
                    at, here, size = [], [], 0
                at.append(place)
                here.append(text)
                size += len(text)
        if at:
            yield hits()
        textscan.give_back_memory()

    dealt = texts.select("leader", "row", "start", "bytes").repartition("leader").sortWithinPartitions("leader", "row", "start")
    return dealt.mapInArrow(compared, HITS)


def single_windows(texts: DataFrame) -> DataFrame:
    """Each window of some texts (row, start, bytes) as a stretch of its own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, text in zip(*(c.to_pylist() for c in batch.columns)):
                windows = Hashes(np.frombuffer(text, np.uint8)).of_length(LENGTH)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(windows.view(np.int64)), pa.array(np.full(len(windows), row)), pa.array(np.arange(len(windows)) + start)],
                    ["stretch", "row", "start"])

    return texts.select("row", "start", "bytes").mapInArrow(cut, "stretch bigint, row bigint, start bigint").withColumn("n", F.lit(1))


def in_several_places(found: DataFrame, *key: str) -> DataFrame:
    """``HITS`` of the stretches that are equal in ``key`` to others."""
    often = found.groupBy(*key).count().filter("count > 1").select(*key)
    return found.join(often, [*key]).select("row", "start", "n")


def repeated_places(docs: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """``HITS``: runs of windows of ``docs`` (row, text) that also stand elsewhere."""
    found = materialize(stretches(docs))
    kinds = found.groupBy("leader", "stretch").agg(*(F.first(c).alias(c) for c in ("row", "start", "n")), F.max("inner").alias("inner"))
    leaders = (kinds.groupBy("leader").agg(F.count("*").alias("kinds"), F.max("inner").alias("inner"), F.sum(F.col("n") + LENGTH - 1).alias("size"))
               .filter("kinds > 1 or inner").select("leader", (F.col("size") > task_bytes).alias("large")))
    # Written, so that Spark knows its size: it need not move all texts to join them with a short list.
    wanted = materialize(kinds.join(leaders, "leader").groupBy("row").agg(
        F.collect_list(F.struct("leader", "large", "start", "n")).alias("wanted")))
    text = F.encode("text", "UTF-8")
    cut = F.transform("wanted", lambda w: w.withField("bytes", F.substring(text, w.start.cast("int") + 1, w.n + LENGTH - 1)))
    unequal = materialize(docs.join(wanted, "row").select("row", F.explode(cut).alias("w")).select("row", "w.*"))
    return (in_several_places(found, "leader", "stretch").union(places(unequal.filter("not large")))
            .union(in_several_places(single_windows(unequal.filter("large")), "stretch")))


def _runs(hits: pa.Array) -> pa.Array:
    """Hits of each text as the fewest runs of bytes, each from one place up to another."""
    starts, lengths = (hits.values.field(k).to_numpy() for k in (0, 1))
    out = []
    for a, b in zip(hits.offsets.to_numpy()[:-1].tolist(), hits.offsets.to_numpy()[1:].tolist()):
        order = np.argsort(starts[a:b])
        begin = starts[a:b][order]
        upto = np.maximum.accumulate(begin + lengths[a:b][order] + LENGTH - 1)
        cut = np.flatnonzero(begin[1:] > upto[:-1])
        out.append(np.stack([begin[np.append(0, cut + 1)], upto[np.append(cut, len(upto) - 1)]], 1).ravel())
    return pa.array(out, pa.list_(pa.int64()))


def _without(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """``KEPT`` of every text, without its runs."""
    out = []
    for text, edges in zip(texts, runs.to_pylist()):
        raw, at, kept = (text.as_py() or "").encode(), 0, []
        edges = edges or []
        for a, b in zip(edges[::2], edges[1::2]):
            kept.append(raw[at:a])
            at = b
        kept = b"".join([*kept, raw[at:]])
        out.append((len(raw), len(raw) - len(kept), len(edges) // 2, kept))
    columns = list(zip(*out)) or [()] * 4
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(),) * 3 + (pa.binary(),))],
                                      ["n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, name: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """``docs`` (doc_id, text) with a column ``name`` (see ``KEPT``): the bytes that
    each text has and loses, in how many runs, and what is left of it."""
    rows = keyed(docs)
    hits = repeated_places(rows.select(F.col("__row").alias("row"), "text"), task_bytes)
    runs = materialize(hits.groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("hits")).select(
        F.col("row").alias("__row"), F.arrow_udf(_runs, "array<bigint>")("hits").alias("__runs")))
    kept: Column = F.arrow_udf(_without, KEPT)("text", "__runs")
    return rows.join(runs, "__row", "left").withColumn(name, kept).drop("__row", "__runs")
