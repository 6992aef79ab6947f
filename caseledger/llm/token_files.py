"""Token files: the ids of a corpus in document order, in few bytes.

A file is Parquet; each row is a block of whole documents. Inside a block the
ids are numbered by frequency, so the 256 most frequent take one byte, the next
65,280 two, and so on. The lengths stand apart from the data, four to a control
byte, so a block is decoded by one table lookup and a few array operations.

| column | holds |
| --- | --- |
| part, block | place of the block: parts ascend in doc_id, blocks within a part |
| start | ids before the block in its part |
| doc_ids, counts | the documents and how many ids each has |
| ranked | the block's distinct ids, most frequent first (little-endian 32-bit) |
| control, data | the coded ids |

Any block can be decoded alone, and a lost task writes its part again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from caseledger.llm import textscan
from caseledger.llm.tokens import shared_tokenizer

END_ID = 2
BLOCK_BYTES = 4 << 20  # of text

BLOCKS = ("part int, block bigint, start bigint, doc_ids array<bigint>, counts array<int>, "
          "ranked binary, control binary, data binary")
# The four lengths that each control byte stands for.
_LENGTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3).astype(np.uint8) + 1


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ranked ids, control bytes and data bytes of some ids."""
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[ranked] = np.arange(len(ranked))
    code = rank[ids]
    length = 1 + (code >= 1 << 8).astype(np.uint8) + (code >= 1 << 16) + (code >= 1 << 24)
    at = np.cumsum(length, dtype=np.int64) - length
    data = np.empty(int(length.sum(dtype=np.int64)), np.uint8)
    for k in range(4):
        has = length > k
        data[at[has] + k] = (code[has] >> np.uint32(8 * k)) & np.uint32(255)
    control = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    control[: len(ids)] = length - 1
    control = (control.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    return ranked.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_ids(n: int, ranked: bytes, control: bytes, data: bytes) -> np.ndarray:
    """The ``n`` ids that ``encode_ids`` was given."""
    length = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    at = np.cumsum(length, dtype=np.int64) - length
    raw = np.frombuffer(data, np.uint8)
    code = raw[at].astype(np.uint32)
    for k in range(1, int(length.max(initial=1))):
        has = length > k
        code[has] |= raw[at[has] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(ranked, "<u4")[code]


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Tokenise every text of ``docs`` (doc_id, text) and write the ids to
    ``path``, ascending in doc_id. A null text is empty; every document ends
    with ``end_id``, so an empty one has that id alone."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_tokenizer(tokenizer_json, end_id)
        part, block, start = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for first, texts in textscan.batches_of(batch.column(1), BLOCK_BYTES):
                ids, bounds = encoder.encode(texts)
                ranked, control, data = encode_ids(ids)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "block": [block], "start": [start],
                    "doc_ids": pa.array([batch.column(0).slice(first, len(texts)).to_pylist()], pa.list_(pa.int64())),
                    "counts": pa.array([np.diff(bounds)], pa.list_(pa.int32())),
                    "ranked": [ranked], "control": [control], "data": [data]})
                block, start = block + 1, start + len(ids)

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(blocks, BLOCKS).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            b = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            ids = decode_ids(sum(b["counts"]), b["ranked"], b["control"], b["data"])
            bounds = np.append(0, np.cumsum(b["counts"], dtype=np.int64))
            raw = memoryview(ids.astype("<u4").tobytes())
            cut = [raw[4 * x: 4 * y] for x, y in zip(bounds.tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([b["part"]] * len(cut), pa.int32()), "doc_id": pa.array(b["doc_ids"], pa.int64()),
                "start": b["start"] + bounds[:-1], "n_tokens": np.diff(bounds),
                "ids_crc32": pa.array([zlib.crc32(x) for x in cut], pa.int64())})


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: per document its place in the whole sequence of ids
    (``start``), its length and the CRC-32 of its ids."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.select("part", F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part that was written, however many documents there are.
    parts = (sizes.groupBy("part").agg(F.sum("n").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    docs = blocks.mapInArrow(_documents, "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return (docs.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("start") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32"))
