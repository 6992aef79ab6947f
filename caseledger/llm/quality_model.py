"""A text quality classifier that learns which passages matter.

Only whole documents are labelled, but a bad passage or two can spoil one. So a
document is a bag of passages: each is encoded, a gated attention network says
how much it counts, and the weighted sum of the encodings is scored. All of it
is learned together from the document labels.

Passages are described by how they are written (letters, capitals, signs, word
lengths, repetition, common words), not by what they are about.

A null or empty text is one passage without words and gets a score like any other.
Where no document is labelled, nothing is known to be bad: every text scores 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from caseledger.llm import textscan

PASSAGE_WORDS = 100
TRAINING_DOCS = 6000  # about so many labelled documents are learned from,
TRAINING_BYTES = 256 << 20  # or fewer, if their texts are longer than this together
STEPS = 500
UNITS = 16

_bytes = np.arange(256)
# What share of a passage's bytes falls into each of these classes.
CLASSES = np.stack([
    (_bytes >= 97) & (_bytes <= 122), (_bytes >= 65) & (_bytes <= 90), (_bytes >= 48) & (_bytes <= 57), _bytes >= 128,
    np.isin(_bytes, list(b".,;:")), np.isin(_bytes, list(b"!?")), np.isin(_bytes, list(b"#*$%&<>|")),
    _bytes == 10])


def describe_passages(texts: pa.Array, width: int = PASSAGE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """One row of numbers for each run of ``width`` words, and where each text's
    passages begin."""
    rows, counts = [], []
    for _, part in textscan.batches_of(texts, 1 << 18):
        data, bounds = textscan.text_buffer(part)
        words = textscan.find_words(data, bounds, textscan.NON_SPACE)
        per_text = np.diff(words.bounds)
        passages = np.maximum(-(-per_text // width), 1)
        owner = np.repeat(np.arange(len(per_text)), passages)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(passages) - passages, passages)
        first = words.bounds[owner] + number * width
        last = np.minimum(first + width, words.bounds[owner + 1])
        n = np.maximum(last - first, 1)[:, None]

        def total(per_word: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(per_word))[np.stack([first, last])], axis=0)[0]

        from_byte = np.append(words.start, len(data))[first]
        to_byte = np.where(last > first, np.append(words.end, 0)[last - 1], from_byte)
        size = np.maximum(to_byte - from_byte, 1)[:, None]
        shares = np.stack([np.diff(np.append(0, np.cumsum(c[data]))[np.stack([from_byte, to_byte])], axis=0)[0]
                           for c in CLASSES], axis=1) / size
        length = (words.end - words.start).astype(float)
        again = np.append(False, words.hash[1:] == words.hash[:-1]) if len(length) else np.zeros(0, bool)
        passage = np.repeat(np.arange(len(owner)), last - first)
        order = np.lexsort((words.hash, passage))
        same = (words.hash[order][1:] == words.hash[order][:-1]) & (passage[order][1:] == passage[order][:-1])
        repeats = np.bincount(passage[order][1:][same], minlength=len(owner))
        mean = total(length)[:, None] / n
        spread = np.sqrt(np.maximum(total(length ** 2)[:, None] / n - mean ** 2, 0))
        rows.append(np.hstack([
            shares, np.log1p(mean), np.log1p(spread), total(again)[:, None] / n, repeats[:, None] / n,
            total(length <= 3)[:, None] / n, np.log1p(last - first)[:, None] / 5, (last == first)[:, None]]))
        counts.append(passages)
    if not rows:
        return np.zeros((0, len(CLASSES) + 7)), np.zeros(1, np.int64)
    return np.concatenate(rows), np.append(0, np.cumsum(np.concatenate(counts)))


class AttentionModel:
    """Gated attention over passages, in numpy."""

    def __init__(self, weights: dict[str, np.ndarray], mean: np.ndarray, scale: np.ndarray) -> None:
        self.weights, self.mean, self.scale = weights, mean, scale

    @classmethod
    def fit(cls, passages: np.ndarray, bounds: np.ndarray, labels: np.ndarray, units: int = UNITS,
            steps: int = STEPS, rate: float = 0.02, decay: float = 1e-3, seed: int = 7) -> AttentionModel:
        rng = np.random.default_rng(seed)
        size = passages.shape[1]
        shapes = {"encode": (size, units), "encode0": (units,), "attend": (units, units), "gate": (units, units),
                  "attention": (units,), "score": (units,), "score0": ()}
        weights = {k: rng.normal(0, 1 / np.sqrt(s[0] if s else 1), s) * (not k.endswith("0")) for k, s in shapes.items()}
        model = cls(weights, passages.mean(0), passages.std(0) + 1e-3)
        moment = {k: (np.zeros(s), np.zeros(s)) for k, s in shapes.items()}
        for step in range(1, steps + 1):
            for k, slope in model._slopes(passages, bounds, labels).items():
                slope = slope + decay * weights[k]
                m, v = moment[k]
                m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
                moment[k] = m, v
                weights[k] = weights[k] - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        return model

    @classmethod
    def without_labels(cls) -> AttentionModel:
        """Finds every text good."""
        size = len(CLASSES) + 7
        shapes = {"encode": (size, 1), "encode0": 1, "attend": (1, 1), "gate": (1, 1), "attention": 1, "score": 1}
        return cls({k: np.zeros(s) for k, s in shapes.items()} | {"score0": np.array(np.inf)}, np.zeros(size), np.ones(size))

    def _forward(self, passages: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = np.clip((passages - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ w["encode"] + w["encode0"])
        t, g = np.tanh(h @ w["attend"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = np.exp(np.clip((t * g) @ w["attention"], -30, 30))
        doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        a = raw / np.add.reduceat(raw, bounds[:-1])[doc]
        z = np.add.reduceat(a[:, None] * h, bounds[:-1], axis=0)
        p = 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["score0"], -30, 30)))
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "p": p, "doc": doc}

    def _slopes(self, passages: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """How the mean loss changes with each weight."""
        w, f = self.weights, self._forward(passages, bounds)
        off = (f["p"] - labels) / len(labels)
        dz = off[:, None] * w["score"]
        da = (f["h"] * dz[f["doc"]]).sum(1)
        ds = f["a"] * (da - np.add.reduceat(f["a"] * da, bounds[:-1])[f["doc"]])
        gated = ds[:, None] * w["attention"]
        dt = gated * f["g"] * (1 - f["t"] ** 2)
        dg = gated * f["t"] * f["g"] * (1 - f["g"])
        dh = f["a"][:, None] * dz[f["doc"]] + dt @ w["attend"].T + dg @ w["gate"].T
        dx = dh * (1 - f["h"] ** 2)
        return {"encode": f["x"].T @ dx, "encode0": dx.sum(0), "attend": f["h"].T @ dt, "gate": f["h"].T @ dg,
                "attention": (f["t"] * f["g"]).T @ ds, "score": f["z"].T @ off, "score0": off.sum()}

    def score(self, texts: pa.Array) -> np.ndarray:
        passages, bounds = describe_passages(texts)
        return self._forward(passages, bounds)["p"] if len(texts) else np.zeros(0)


def learn_quality(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCS, text_bytes: int = TRAINING_BYTES) -> AttentionModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) and the texts of ``docs``.
    About ``size`` labelled documents are used, picked by a hash of their id, or as
    many as have about ``text_bytes`` of text; only the numbers that describe their
    passages come to the driver."""
    known = labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    share = size / max(known.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    bytes_of = docs.join(F.broadcast(known.filter(draw < share).select("doc_id")), "doc_id").agg(F.sum(F.octet_length("text"))).first()[0]
    picked = known.filter(draw < share * min(1, text_bytes / max(bytes_of or 0, 1)))

    def describe(batches):
        for batch in batches:
            passages, bounds = describe_passages(batch.column("text"))
            flat = pa.ListArray.from_arrays(pa.array(bounds * passages.shape[1], pa.int32()),
                                            pa.array(passages.ravel(), pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), flat],
                                             ["doc_id", "quality", "passages"])

    found = (docs.select(F.col("doc_id").cast("bigint"), "text")
             .join(F.broadcast(picked.select(F.col("doc_id").cast("bigint"), F.col("quality").cast("int"))), "doc_id")
             .mapInArrow(describe, "doc_id bigint, quality int, passages array<double>")
             .orderBy("doc_id", "quality").collect())
    if not found:
        return AttentionModel.without_labels()
    bags = [np.array(r[2]).reshape(-1, len(CLASSES) + 7) for r in found]
    bounds = np.append(0, np.cumsum([len(b) for b in bags]))
    return AttentionModel.fit(np.concatenate(bags), bounds, np.array([r[1] for r in found], float))


def quality_of(text: Column, model: AttentionModel) -> Column:
    """How likely each whole text is of good quality (0 to 1)."""
    return F.arrow_udf(lambda texts: pa.array(model.score(texts), pa.float64()), "double")(text)


def keep_good(docs: DataFrame, model: AttentionModel, least: float) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with their own columns."""
    return docs.withColumn("__score", quality_of(F.col("text"), model)).filter(F.col("__score") >= least).select(*docs.columns)
