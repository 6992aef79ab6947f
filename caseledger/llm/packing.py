"""Pack token sequences of fixed length with as little padding as possible.

Which lengths share a sequence depends on how many pieces there are of each
length, not on the pieces. So the driver sees only that histogram, which has at
most as many entries as a sequence has tokens:

1. The configuration linear program (how often to use each way of filling a
   sequence, so that every length is covered) is solved by multiplicative
   weights: lengths that are covered late weigh more, and a knapsack over the
   weights finds the next filling.
2. The solution is rounded down; what is left over is filled best-fit.
3. Each filling says where the n-th piece of a length goes; Spark numbers the
   pieces of each length and looks that up.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from caseledger.llm import textscan
from caseledger.llm.tokens import shared_tokenizer
from caseledger.session import checkpoint_root

CAPACITY = 2048
END_ID = 0
ROUNDS = 300

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def knapsack(lengths: np.ndarray, weights: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each length so that the weight is greatest and the sum
    of lengths fits (any number of each). ``lengths`` ascend."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for c in range(int(lengths[0]), capacity + 1):
        fit = int(np.searchsorted(lengths, c, "right"))
        value = weights[:fit] + best[c - lengths[:fit]]
        k = int(value.argmax())
        if value[k] > best[c - 1]:
            best[c], choice[c] = value[k], k
        else:
            best[c] = best[c - 1]
    counts = np.zeros(len(lengths), np.int64)
    c = capacity
    while c >= lengths[0]:
        if choice[c] < 0:
            c -= 1
        else:
            counts[choice[c]] += 1
            c -= int(lengths[choice[c]])
    return counts


def top_up(filling: np.ndarray, lengths: np.ndarray, left: np.ndarray, capacity: int) -> np.ndarray:
    """Fill what room ``filling`` leaves, always with the longest piece that fits."""
    room = capacity - int((filling * lengths).sum())
    while room >= lengths[0]:
        spare = np.flatnonzero((left > filling) & (lengths <= room))
        if not len(spare):
            break
        k = int(spare[-1])
        n = min(int(left[k] - filling[k]), room // int(lengths[k]))
        filling[k] += n
        room -= n * int(lengths[k])
    return filling


def times_possible(filling: np.ndarray, left: np.ndarray) -> int:
    return int((left[filling > 0] // filling[filling > 0]).min())


def fractional_fillings(lengths: np.ndarray, demand: np.ndarray, capacity: int,
                        rounds: int = ROUNDS) -> list[tuple[np.ndarray, float]]:
    """Fillings and how often to use each, near the optimum of the linear program."""
    covered = np.zeros(len(lengths))
    used: dict[bytes, list] = {}
    for _ in range(rounds):
        share = covered / demand
        weights = lengths * np.exp(share.min() - share)
        filling = top_up(np.minimum(knapsack(lengths, weights, capacity), demand), lengths, demand, capacity)
        step = times_possible(filling, demand) / 4
        covered += step * filling
        used.setdefault(filling.tobytes(), [filling, 0.0])[1] += step
    scale = float((demand * lengths).sum() / (covered * lengths).sum())
    return [(filling, times * scale) for filling, times in used.values()]


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY,
                   rounds: int = ROUNDS) -> list[tuple[dict[int, int], int]]:
    """Fillings ({length: pieces}) and how many sequences to fill in each way,
    which together hold every piece of ``histogram`` ({length: pieces}) once."""
    plan = [({capacity: 1}, histogram[capacity])] if histogram.get(capacity) else []
    lengths = np.array(sorted(k for k, n in histogram.items() if n and k < capacity), np.int64)
    if not len(lengths):
        return plan
    left = np.array([histogram[int(k)] for k in lengths], np.int64)

    def use(filling: np.ndarray, times: int) -> None:
        left[:] -= times * filling
        plan.append(({int(lengths[k]): int(filling[k]) for k in np.flatnonzero(filling)}, times))

    for filling, share in sorted(fractional_fillings(lengths, left, capacity, rounds), key=lambda x: -x[1]):
        if times := min(int(share), times_possible(filling, left)):
            use(filling, times)
    while left.any():  # every turn uses up a length, or all but a few of its pieces
        filling = top_up(np.zeros(len(lengths), np.int64), lengths, left, capacity)
        use(filling, times_possible(filling, left))
    return plan


def places(plan: list[tuple[dict[int, int], int]]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, as runs: from the ``number``-th piece
    of ``length`` on, pieces lie at ``offset`` of sequence ``sequence`` and the
    following ones. The runs ascend in length and number."""
    runs, given, sequence = [], {}, 0
    for filling, times in plan:
        offset = 0
        for length, count in sorted(filling.items(), reverse=True):
            for _ in range(count):
                number = given.get(length, 0)
                runs.append((length, number, sequence, offset))
                given[length] = number + times
                offset += length
        sequence += times
    columns = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return dict(zip(("length", "number", "sequence", "offset"), columns))


def cut_documents(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts, each followed by ``end_id``, and cut only those
    longer than ``capacity``. One row per piece, with the CRC-32 of its ids.
    A null or empty text is one piece: the end id."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_tokenizer(tokenizer_json, end_id)
        for batch in batches:
            for first, texts in textscan.batches_of(batch.column(1)):
                ids, bounds = encoder.encode(texts)
                counts = np.diff(bounds)
                pieces = -(-counts // capacity)
                doc = np.repeat(np.arange(len(counts)), pieces)
                number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = number * capacity
                length = np.minimum(counts[doc] - start, capacity)
                raw, at = memoryview(ids.astype("<u4", copy=False)).cast("B"), bounds[doc] + start
                crc = [zlib.crc32(raw[4 * a: 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + doc)), pa.array(number, pa.int32()), pa.array(start),
                     pa.array(length), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, capacity: int = CAPACITY, rounds: int = ROUNDS) -> DataFrame:
    """Give every row of ``pieces`` (doc_id, piece, length, ...) a ``sequence_id``
    and an ``offset`` in it. No sequence holds more than ``capacity`` tokens, and
    its pieces lie without gaps from 0. Rows must be up to ``capacity`` long."""
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()  # the plan below holds for exactly these rows
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    runs = places(plan_sequences(histogram, capacity, rounds))
    shift = np.int64(40)
    keys = (runs["length"] << shift) + runs["number"]

    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        n = number.to_numpy()
        run = np.searchsorted(keys, (length.to_numpy() << shift) + n, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(runs["sequence"][run] + n - runs["number"][run]), pa.array(runs["offset"][run])],
            ["sequence_id", "offset"])

    # Pieces of a length are numbered in groups, so that no task numbers all of a
    # length that many pieces share.
    groups = min(4096, max(16, sum(histogram.values()) // 500_000))
    pieces = pieces.withColumn("__group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    earlier = Window.partitionBy("length").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    begin = (pieces.groupBy("length", "__group").agg(F.count("*").alias("n"))
             .select("length", "__group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__begin")))
    inside = F.row_number().over(Window.partitionBy("length", "__group").orderBy("doc_id", "piece"))
    numbered = (pieces.withColumn("__number", inside - F.lit(1)).join(begin, ["length", "__group"])
                .withColumn("__place", F.arrow_udf(place, "struct<sequence_id:bigint,offset:bigint>")(
                    F.col("length"), F.col("__begin") + F.col("__number"))))
    own = [c for c in pieces.columns if c != "__group"]
    return numbered.select(*own, "__place.sequence_id", "__place.offset")
