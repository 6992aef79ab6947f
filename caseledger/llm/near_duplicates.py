"""Groups of texts that share most of their five-word shingles.

1. Every text is signed: one hash function deals its distinct shingles into bins
   and each bin keeps the smallest (one-permutation hashing). Empty bins borrow
   from bins drawn by a fixed rule (optimal densification), so that each bin
   agrees between two texts as often as their shingles do.
2. Texts with equal sets of shingles form a class, and only its first goes on.
3. Bins are joined into bands. Texts that agree in a band are candidates; each
   is tied only to the first of them, so that n texts give n - 1 edges.
4. The candidates' whole texts meet in one task for each connected group, which
   compares full sets. Groups too large for a task are split into chunks, and a few
   texts of the group meet every chunk. That links most copies of one text. Only
   what stays outside the largest set of linked texts then meets all chunks.

Two texts of exactly the required similarity are missed with a chance of about
3 in a million, whatever that similarity is. Texts without words are linked with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from caseledger.llm import textscan
from caseledger.llm.components import components
from caseledger.session import checkpoint_root, materialize

SHINGLE_WORDS = 5
SIMILARITY = 85  # percent of the shingles of both texts
MISSED = 3e-6  # chance that two texts of just this similarity share no band
BAND_AGREES = 0.27  # about how often one band of theirs agrees
# Shingles of a candidate group that are compared in one task.
TASK_SHINGLES = 400_000
# Texts of a split group that meet all of its chunks at first.
GUESTS = 8
# Rows of a list of texts, about 150 MB, that are sent to every executor.
SENT_ROWS = 2_000_000

SIGNATURES = "row bigint, doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"
_ODD = np.uint64(0xA24BAED4963EE407)


def banding(similarity: int) -> tuple[int, int]:
    """How many bands of how many rows find texts of ``similarity`` percent."""
    rows = max(1, round(math.log(BAND_AGREES) / math.log(similarity / 100)))
    return math.ceil(math.log(MISSED) / math.log(1 - (similarity / 100) ** rows)), rows


BANDS, ROWS = banding(SIMILARITY)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = textscan.find_words(*textscan.text_buffer(texts), textscan.NON_SPACE)
    return textscan.shingles(words, SHINGLE_WORDS)


def band_keys(hashes: np.ndarray, bounds: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """Keys of the bands of each set of hashes (ascending, not empty)."""
    size, sets = bands * rows, len(bounds) - 1
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    place = owner * size + ((hashes >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
    first = np.append(True, place[1:] != place[:-1])  # hashes ascend, and so do the bins
    bins = np.zeros(sets * size, np.uint64)
    filled = np.zeros(sets * size, bool)
    bins[place[first]], filled[place[first]] = hashes[first], True
    had = filled.copy()
    empty, draw = np.flatnonzero(~filled), 0
    while len(empty):
        draw += 1
        drawn = textscan.mix((empty % size).astype(np.uint64) * _ODD + np.uint64(draw))
        source = empty // size * size + (drawn % np.uint64(size)).astype(np.int64)
        found = had[source]
        bins[empty[found]] = bins[source[found]]
        empty = empty[~found]
    bins = bins.reshape(sets, bands, rows)
    key = np.tile(np.arange(bands, dtype=np.uint64), (sets, 1))
    for k in range(rows):
        key = textscan.mix(key * np.uint64(31) + bins[:, :, k])
    return key


def sign(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``SIGNATURES`` of every text: how many distinct shingles it has, two hashes
    of the whole set, and its bands. Sets so small that one different shingle is
    too much have no bands, as they can only be like equal ones."""
    least = similarity / (100 - similarity)
    bands, rows = banding(similarity)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in textscan.batches_of(batch.column(2)):
                hashes, bounds = shingle_sets(texts)
                n = np.diff(bounds)
                sums = [np.diff(np.append(np.uint64(0), np.cumsum(textscan.mix(hashes ^ salt)))[bounds]).view(np.int64)
                        for salt in (np.uint64(1), _ODD)]
                large = n >= least
                inside = np.repeat(large, n)
                keys = band_keys(hashes[inside], np.append(0, np.cumsum(n[large])), bands, rows)
                at = np.append(0, np.cumsum(large * bands)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(first, len(texts)) for k in (0, 1)), pa.array(n), *map(pa.array, sums),
                     pa.ListArray.from_arrays(pa.array(at), pa.array(keys.ravel().view(np.int64)))],
                    ["row", "doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select("row", "doc_id", "text").mapInArrow(signatures, SIGNATURES)


def candidate_edges(signed: DataFrame) -> DataFrame:
    """Edges (a, b) from each text to the first one in each of its bands."""
    rows = signed.select("row", F.explode("bands").alias("band"))
    shared = (rows.groupBy("band").agg(F.min("row").alias("b"), F.max("row").alias("last"))
              .filter("b < last").select("band", "b"))
    return rows.join(shared, "band").filter("row > b").select(F.col("row").alias("a"), "b").distinct()


def similar_pairs(ids: np.ndarray, hashes: np.ndarray, bounds: np.ndarray, similarity: int) -> list[tuple[int, int]]:
    """Enough of the similar pairs among some sets to connect all that are."""
    n = np.diff(bounds)
    _, word = np.unique(hashes, return_inverse=True)
    owner = np.repeat(np.arange(len(n)), n)
    order = np.argsort(word, kind="stable")
    holders = owner[order]  # the sets that hold each shingle, one shingle after another
    begin = np.searchsorted(word[order], np.arange(word.max(initial=-1) + 2))
    group = np.arange(len(n))
    found = []
    # A text that shares much with many is likely what they were copied from. What
    # is linked with the first such text needs no comparison of its own, as all
    # other texts are compared with everything.
    shared = np.add.reduceat(np.diff(begin)[word], bounds[:-1])
    turn = np.argsort(-shared, kind="stable").tolist()
    for k in turn:
        if k != turn[0] and group[k] == group[turn[0]]:
            continue
        mine = word[bounds[k]: bounds[k + 1]]
        counts = begin[mine + 1] - begin[mine]
        at = np.repeat(begin[mine] - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
        both = np.bincount(holders[at], minlength=len(n))
        like = 100 * both >= similarity * (n + n[k] - both)
        like &= group != group[k]
        for g in np.unique(group[like]).tolist():
            found.append((int(ids[k]), int(ids[np.flatnonzero(like & (group == g))[0]])))
        group[np.isin(group, group[like])] = group[k]
    return found


def chunked(groups: DataFrame, task_shingles: int) -> DataFrame:
    """``groups`` (row, n_shingles, group) with the number of ``chunks`` of the group, of
    half a task each, and the row's ``own``. A group that fits into a task is one chunk."""
    sizes = groups.groupBy("group").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("texts"))
    chunks = F.ceil(2 * F.col("total") / F.lit(task_shingles)).cast("int")
    return (groups.join(sizes.select("group", "texts", F.when(chunks > 2, chunks).otherwise(1).alias("chunks")), "group")
            .withColumn("own", F.pmod(F.xxhash64("row"), F.col("chunks")).cast("int")))


def first_meetings(dealt: DataFrame) -> DataFrame:
    """Which texts meet first (row, group, x, y): those of a chunk, and with each
    chunk about ``GUESTS`` texts from anywhere in the group."""
    guest = (F.col("chunks") > 1) & (F.pmod(F.xxhash64("row", F.lit("guest")), F.col("texts")) < GUESTS)
    places = F.when(guest, F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(F.array("own"))
    return dealt.select("row", "group", F.explode(places).alias("x"), F.lit(0).alias("y"))


def last_meetings(dealt: DataFrame, linked: DataFrame, task_shingles: int) -> DataFrame:
    """Which texts of split groups still have to meet, given the components (node,
    component) of what is linked: all that aren't in the group's largest component
    meet every chunk."""
    rows = (dealt.filter("chunks > 1").join(linked.withColumnRenamed("node", "row"), "row", "left")
            .withColumn("component", F.coalesce("component", "row")))
    parts = rows.groupBy("group", "component").agg(F.sum("n_shingles").alias("size"))
    rest = parts.groupBy("group").agg(F.max_by("component", F.struct("size", "component")).alias("largest"),
                                      (F.sum("size") - F.max("size")).alias("rest")).filter("rest > 0")
    rows = rows.join(rest.select("group", "largest", F.ceil(2 * F.col("rest") / F.lit(task_shingles)).cast("int").alias("shares")),
                     "group")
    hosts = rows.select("row", "group", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("x"), F.col("own").alias("y"))
    others = rows.filter("component != largest").select(
        "row", "group", F.pmod(F.xxhash64("row", F.lit("share")), F.col("shares")).cast("int").alias("x"),
        F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("y"))
    return hosts.union(others)


def sent(rows: DataFrame) -> DataFrame:
    """``rows``, a list of texts, stored and marked to be sent to the texts it is joined
    with. Only a list of more than ``SENT_ROWS`` is worth moving all texts."""
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows


def met_edges(docs: DataFrame, meetings: DataFrame, similarity: int) -> DataFrame:
    """Compare the texts of each meeting (group, x, y) on their full sets. Returns
    edges (a, b) that connect what is similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting, ids, sets = None, [], []

        def result() -> pa.RecordBatch:
            bounds = np.append(0, np.cumsum([len(s) for s in sets]))
            pairs = similar_pairs(np.array(ids), np.concatenate(sets), bounds, similarity) if len(ids) > 1 else []
            return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in pairs], pa.int64()),
                                               "b": pa.array([b for _, b in pairs], pa.int64())})

        for batch in batches:
            for first, texts in textscan.batches_of(batch.column("text")):
                hashes, bounds = shingle_sets(texts)
                here = zip(*(batch.column(c).slice(first, len(texts)).to_pylist() for c in ("group", "x", "y")))
                docs_here = batch.column("row").slice(first, len(texts)).to_pylist()
                for k, (doc, now) in enumerate(zip(docs_here, here)):
                    if now != meeting:
                        if ids:
                            yield result()
                        meeting, ids, sets = now, [], []
                    if ids and ids[-1] == doc:  # a repeated row
                        continue
                    ids.append(doc)
                    sets.append(hashes[bounds[k]: bounds[k + 1]])
        if ids:
            yield result()

    texts = docs.select("row", "text").join(sent(meetings), "row")
    return (texts.repartition("group", "x", "y").sortWithinPartitions("group", "x", "y", "row")
            .mapInArrow(compare, "a bigint, b bigint"))


def confirmed_edges(docs: DataFrame, groups: DataFrame, similarity: int, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """Edges (a, b) that connect the similar texts of each candidate group (row,
    n_shingles, group)."""
    dealt = chunked(groups, task_shingles).checkpoint()
    edges = met_edges(docs, first_meetings(dealt), similarity).checkpoint()
    if dealt.filter("chunks > 1").isEmpty():
        return edges
    return edges.union(met_edges(docs, last_meetings(dealt, components(edges), task_shingles), similarity))


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``__row`` that tells rows apart by id and text, as ids can be
    missing or repeated."""
    return docs.withColumn("__row", F.xxhash64("doc_id", "text"))


def linked_rows(docs: DataFrame, similarity: int, task_shingles: int) -> DataFrame:
    """For each text: ``row``, ``doc_id``, ``n_shingles``, and as ``first`` the
    (no_id, doc_id, row) of the first row of its group, null for texts without words.
    Rows without an id come last."""
    checkpoint_root(docs.sparkSession)
    docs = keyed(docs).select(F.col("__row").alias("row"), F.col("doc_id").cast("bigint"), "text")
    signed = sign(docs, similarity).checkpoint()
    same = ["n_shingles", "set_a", "set_b"]
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    classes = (signed.filter("n_shingles > 0").groupBy(*same).agg(F.min(F.struct(place.alias("first"), "bands")).alias("m"))
               .select(*same, "m.first", "m.first.row", "m.bands"))
    classes = classes.checkpoint()
    groups = components(candidate_edges(classes)).withColumnRenamed("node", "row")
    sized = groups.join(classes.select("row", "n_shingles"), "row").withColumnRenamed("component", "group")
    linked = components(confirmed_edges(docs, sized, similarity, task_shingles)).withColumnRenamed("node", "row")
    firsts = linked.join(classes.select("row", "first"), "row").groupBy("component").agg(F.min("first").alias("group_first"))
    named = (classes.select(*same, "row", "first").join(linked.join(firsts, "component").select("row", "group_first"), "row", "left")
             .select(*same, F.coalesce("group_first", "first").alias("first")))
    return signed.select("row", "doc_id", *same).join(named, same, "left").select("row", "doc_id", "n_shingles", "first")


def duplicate_groups(docs: DataFrame, similarity: int = SIMILARITY, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """For each text of ``docs`` (doc_id, text): ``n_shingles``, and as
    ``component_id`` the smallest doc_id it is linked with, directly or through
    others. Two texts are linked if ``similarity`` percent of all their distinct
    shingles are in both."""
    return linked_rows(docs, similarity, task_shingles).select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def keep_first(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One row of ``docs`` for each group of linked texts, that of the smallest
    doc_id, and all texts without words."""
    rows = linked_rows(docs, similarity, TASK_SHINGLES).filter("first is not null").select(
        "row", (F.col("row") == F.col("first.row")).alias("kept")).checkpoint()
    repeated = rows.filter("kept").groupBy("row").count().filter("count > 1").select(F.col("row").alias("__row"))
    others = rows.filter("not kept").select(F.col("row").alias("__row"))
    if repeated.isEmpty():
        return keyed(docs).join(sent(others), "__row", "left_anti").select(*docs.columns)
    once = keyed(docs).join(sent(others.union(repeated)), "__row", "left_anti")
    again = keyed(docs).join(sent(repeated), "__row", "left_semi").dropDuplicates(["__row"])
    return once.select(*docs.columns).union(again.select(*docs.columns))
