"""Tokenise whole Arrow batches with the ``tokenizers`` library.

Text is cut where the tokenizer itself cuts before it looks up merges: at white
space, and between ASCII letters, digits and punctuation. The pieces repeat a
lot, so a fixed-size table remembers the ids of recent ones and the library
sees only the rest. The ids are those of encoding each text whole.

This holds for tokenizers that drop white space, lower-case, and split letters,
single digits and other signs from one another; ``whole=True`` turns it off.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from caseledger.llm import textscan

_all = np.arange(256)
_SPACE, _LETTER, _DIGIT, _SIGN, _OTHER = range(5)
# Apostrophes start contractions and non-ASCII characters may combine with
# what stands before them, so there is never a cut next to either.
_CLASS = np.full(256, _SIGN, np.uint8)
_CLASS[~textscan.NON_SPACE] = _SPACE
_CLASS[textscan.ALNUM & (_all < 128)] = _LETTER
_CLASS[48:58] = _DIGIT
_CLASS[128:] = _OTHER
_CLASS[ord("'")] = _OTHER

_SLOT_BITS = 20
_PORTION = 2000
_KEPT_IDS = 6  # pieces with more ids are not remembered


def read_tokenizer(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer's JSON text, to be sent to the tasks. ``path`` is its file;
    by default ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def shared_tokenizer(tokenizer_json: str, end_id: int) -> BatchTokenizer:
    """One tokenizer for all tasks that a Python worker runs, one after another."""
    return BatchTokenizer(tokenizer_json, end_id)


class BatchTokenizer:
    """Ids of many texts at once, each followed by ``end_id``."""

    def __init__(self, tokenizer_json: str, end_id: int, whole: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end_id = end_id
        self.whole = whole
        self.keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        self.counts = np.zeros(1 << _SLOT_BITS, np.uint8)
        self.ids = np.zeros((1 << _SLOT_BITS, _KEPT_IDS), np.uint32)

    def _library(self, texts: list[str]) -> list[list[int]]:
        # In portions, as the library's results take far more memory than their ids.
        return [e.ids for at in range(0, len(texts), _PORTION)
                for e in self.tokenizer.encode_batch_fast(texts[at: at + _PORTION], add_special_tokens=False)]

    def _pieces(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        kind = _CLASS[data]
        follows = np.append(data[1:], 0) >= 128
        folded = np.where((data >= 65) & (data <= 90) & ~follows, data + 32, data).astype(np.uint8)
        ink = kind != _SPACE
        cut = (kind[1:] != kind[:-1]) & (kind[1:] != _OTHER) & (kind[:-1] != _OTHER)
        cut |= (kind[1:] == _DIGIT) & (kind[:-1] == _DIGIT)
        first, last = ink.copy(), ink.copy()
        first[1:] &= ~ink[:-1] | cut
        last[:-1] &= ~ink[1:] | cut
        edge = bounds[(bounds > 0) & (bounds < len(data))]
        first[edge] = ink[edge]
        last[edge - 1] = ink[edge - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        return folded, start, end, textscan.hash_ranges(textscan._VALUE[folded], start, end)

    def _encode_pieces(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a buffer of texts and how many each text has."""
        folded, start, end, key = self._pieces(data, bounds)
        slot = (key >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        known = self.keys[slot] == key
        new, which = np.unique(key[~known], return_index=True)
        spot = np.flatnonzero(~known)[which]
        raw = folded.tobytes()
        lists = self._library([raw[a:b].decode() for a, b in zip(start[spot].tolist(), end[spot].tolist())])
        new_counts = np.fromiter(map(len, lists), np.int64, len(lists))
        new_ids = np.fromiter((i for ids in lists for i in ids), np.uint32, int(new_counts.sum()))
        new_at = np.cumsum(new_counts) - new_counts

        counts = self.counts[slot].astype(np.int64)
        miss = np.searchsorted(new, key[~known])
        counts[~known] = new_counts[miss]
        begin = np.cumsum(counts) - counts
        out = np.empty(int(counts.sum()), np.uint32)
        for k in range(_KEPT_IDS):
            has = np.flatnonzero(known & (counts > k))
            out[begin[has] + k] = self.ids[slot[has], k]
        lengths = new_counts[miss]
        inner = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        out[np.repeat(begin[~known], lengths) + inner] = new_ids[np.repeat(new_at[miss], lengths) + inner]

        short = np.flatnonzero(new_counts <= _KEPT_IDS)
        home = slot[spot[short]]
        self.keys[home], self.counts[home] = new[short], new_counts[short]
        for k in range(_KEPT_IDS):
            has = new_counts[short] > k
            self.ids[home[has], k] = new_ids[new_at[short[has]] + k]
        total = np.append(0, np.cumsum(counts))
        return out, np.diff(total[np.searchsorted(start, bounds)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's begin
        (one more entry than texts). A null text is empty: it has the end id only."""
        ids, counts = [], []
        for _, part in textscan.batches_of(texts, 1 << 20):
            data, bounds = textscan.text_buffer(part)
            special = self.whole or bool(np.any((data[:-1] == ord("<")) & (data[1:] == ord("|"))))
            if special or not len(data):  # may hold the name of a special token
                lists = self._library([t or "" for t in part.to_pylist()])
                sizes = np.fromiter(map(len, lists), np.int64, len(lists))
                found = np.fromiter((i for x in lists for i in x), np.uint32, int(sizes.sum()))
            else:
                found, sizes = self._encode_pieces(data, bounds)
            ids.append(np.insert(found, np.cumsum(sizes), self.end_id))
            counts.append(sizes + 1)
        if not counts:
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        return np.concatenate(ids), np.append(0, np.cumsum(np.concatenate(counts)))
