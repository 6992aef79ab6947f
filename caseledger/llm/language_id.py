"""Tell a text's language by which language's sample helps most to compress it.

For every language a zstandard raw-content dictionary is made of sample texts.
A text is compressed piece by piece with each dictionary; the language with the
fewest bytes wins. When the runner-up is nearly as good, the text is marked as
undecided.

Case doesn't count. A null text, or one without a letter, is ``und`` with a score
of 0. Ties, as of very short texts, go to the language with more documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

SAMPLE_DOCS = 300  # about so many sample texts for each language
SAMPLE_CHARS = 20_000  # of which so much is used
DICTIONARY_BYTES = 110 << 10
PIECE_BYTES = 4 << 10
LEVEL = 9
# Least saving over the runner-up, as a share of its bytes.
MARGIN = 0.01

LANGUAGE = "struct<lang:string,score:double,decided:boolean>"


def sample_dictionaries(labelled: DataFrame, docs: int = SAMPLE_DOCS, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Dictionary contents by language, the most frequent one first, from rows
    (doc_id, text, lang). About ``docs`` texts of a language are looked at, picked by
    a hash of their id."""
    usable = labelled.filter("lang is not null and text != ''").withColumn("text", F.substring("text", 1, SAMPLE_CHARS))
    counts = {r[0]: r[1] for r in usable.groupBy("lang").count().collect()}  # one row for each language
    if not counts:
        return {}
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(docs / n)) for k, n in counts.items()])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    found: dict[str, list[bytes]] = {k: [] for k in sorted(counts, key=lambda k: (-counts[k], k))}
    for lang, text in usable.filter(draw < share).select("lang", "text").orderBy("lang", F.xxhash64("text")).collect():
        found[lang].append(text.lower().encode())
    return {lang: b"\n".join(texts)[:size] for lang, texts in found.items() if texts}


class Compressors:
    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.languages = list(dictionaries)
        self.tools = []
        for lang in self.languages:
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self.tools.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=content, write_content_size=False, write_checksum=False, write_dict_id=False))

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        if not text or not any(map(str.isalpha, text)) or not self.tools:
            return "und", 0.0, False
        raw = text.lower().encode()
        pieces = [raw[i: i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
        sizes = np.array([sum(len(tool.compress(p)) for p in pieces) for tool in self.tools], float)
        best = int(sizes.argmin())
        # As if each bit that is saved in 100 bytes of text doubled the odds.
        odds = np.exp2(np.maximum((sizes[best] - sizes) * 8 * 100 / max(len(raw), 100), -1000))
        others = np.delete(sizes, best)
        decided = not len(others) or sizes[best] <= (1 - MARGIN) * others.min()
        return self.languages[best], float(odds[best] / odds.sum()), bool(decided)


def language_of(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """``LANGUAGE`` of each whole text: the most likely of the sampled languages,
    how sure that is (0 to 1), and whether the margin was wide enough."""
    made: list[Compressors] = []

    def classify(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Compressors(dictionaries))
        found = [made[0].classify(t.as_py()) for t in texts]
        columns = zip(*found) if found else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()))],
            ["lang", "score", "decided"])

    return F.arrow_udf(classify, LANGUAGE)(text)
