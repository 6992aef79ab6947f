"""Find and hash the words of whole Arrow batches with numpy.

A batch's texts lie one after another in one byte buffer. Words are maximal
runs of bytes of a class; both classes treat every non-ASCII byte as part of
a word, so working on UTF-8 bytes gives the same words as working on code
points. Every word gets a 64-bit polynomial hash of its bytes (A-Z folded to
a-z), so that comparing words means comparing integers.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes looked at in one go: bounds the scratch arrays, whatever a text's length.
SEGMENT = 1 << 19

_all = np.arange(256)
_letter = ((_all >= 65) & (_all <= 90)) | ((_all >= 97) & (_all <= 122))
_digit = (_all >= 48) & (_all <= 57)
# Letters, digits and everything beyond ASCII.
ALNUM = _letter | _digit | (_all >= 128)
# Everything but the six ASCII white-space characters.
NON_SPACE = ~((_all == 32) | ((_all >= 9) & (_all <= 13)))

_FOLD = np.where((_all >= 65) & (_all <= 90), _all + 32, _all).astype(np.uint8)
_VALUE = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Words of some texts: byte range and hash of each; the words of text
    ``i`` are ``bounds[i]:bounds[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def hash_ranges(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for each of many ranges."""
    up, down = _powers_up_to(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and where each text begins (one more entry
    than texts). A null text has no bytes."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    bounds = offsets[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    if not len(bounds):
        bounds = np.zeros(1, np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]: bounds[-1]], bounds - bounds[0]


def segments(data: np.ndarray, is_word: np.ndarray, size: int = SEGMENT) -> Iterator[tuple[int, int]]:
    """Cut a buffer into pieces of about ``size`` bytes that end between words."""
    a = 0
    while a < len(data):
        b = min(a + size, len(data))
        while b < len(data):
            tail = np.flatnonzero(~is_word[data[a:b]])
            if len(tail):
                b = a + int(tail[-1]) + 1
                break
            b = min(b + size, len(data))  # one word longer than a segment
        yield a, b
        a = b


def find_words(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> Words:
    """All words of the texts in a buffer; no word crosses from one text to the next."""
    parts = []
    for a, b in segments(data, is_word):
        piece = data[a:b]
        inside = is_word[piece]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cut = bounds[np.searchsorted(bounds, a, "right"): np.searchsorted(bounds, b)] - a
        first[cut] = inside[cut]
        last[cut - 1] = inside[cut - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        parts.append((start + a, end + a, hash_ranges(_VALUE[_FOLD[piece]], start, end)))
    if not parts:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    start, end, value = (np.concatenate(x) for x in zip(*parts))
    return Words(start, end, value, np.searchsorted(start, bounds))


def give_back_memory() -> None:
    """Return freed memory to the system, as a Python worker outlives its task and
    the executor's other processes need the room."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def batches_of(texts: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about ``size`` bytes (a longer text comes alone),
    each with the index of its first text."""
    _, bounds = text_buffer(texts)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + size, "right")) - 1)
        yield a, texts.slice(a, b - a)
        a = b
    give_back_memory()


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles of each text as hashes, ascending within
    a text; a text with fewer words has its whole sequence as the only one.
    Returns the hashes and where each text's begin."""
    counts = np.diff(words.bounds)
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), per_text)
    begin = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(per_text, out=begin[1:])
    at = words.bounds[owner] + np.arange(begin[-1]) - begin[owner]
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        there = at + k < words.bounds[owner + 1]
        value = words.hash[np.minimum(at + k, len(words.hash) - 1)] if len(at) else total
        total = mix(total * np.uint64(31) + np.where(there, value, np.uint64(k + 1)))
    order = np.lexsort((total, owner))
    owner, total = owner[order], total[order]
    fresh = np.ones(len(total), bool)
    fresh[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    return total[fresh], np.searchsorted(owner[fresh], np.arange(len(counts) + 1))
