"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut between units, which are runs of ASCII letters and single other
characters, into prefix, middle and suffix. What is known comes first and the
middle last, each part behind a marker of its own.

Units are found in eight bytes at once: the texts of a batch are seen as 64-bit
integers, in which arithmetic sets the top bit of every byte that ends a unit.
Counting these bits and adding up the counts says how many units end before any
place. The end of the k-th unit is found by a search among the sums, then within
one integer.

A null text is treated as an empty one, and an empty text stays as it is. So does
a text that holds a marker, since its parts could not be told apart again. A null
id draws its cuts like the text "null".
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from caseledger.llm import textscan

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10  # of all texts stay as they are
SUFFIX_FIRST_PERCENT = 20  # of the others begin with the suffix
DRAWS = 4

REARRANGED = "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>"

_EACH = np.uint64(0x0101010101010101)
_TOP = np.uint64(0x8080808080808080)
_ONE, _SEVEN, _EIGHT = np.uint64(1), np.uint64(7), np.uint64(8)


class Marks:
    """Marked bytes of a buffer, as the top bits of the bytes of 64-bit integers."""

    def __init__(self, marks: np.ndarray) -> None:
        self.marks = marks
        self.before = np.append(0, np.cumsum(np.bitwise_count(marks), dtype=np.int64))

    def rank(self, place: np.ndarray) -> np.ndarray:
        """How many marked bytes stand before each place."""
        word, byte = place >> 3, (place & 7).astype(np.uint64)
        lower = (_ONE << (byte * _EIGHT)) - _ONE
        return self.before[word] + np.bitwise_count(self.marks[word] & lower)

    def select(self, number: np.ndarray) -> np.ndarray:
        """The place right after the marked byte of each number, counted from 1."""
        word = np.searchsorted(self.before, number, "left") - 1
        left = (number - self.before[word]).astype(np.uint64)
        upto = (self.marks[word] >> _SEVEN) * _EACH  # in each byte, the marks up to it
        fewer = ((left - _ONE) * _EACH | _TOP) - upto & _TOP
        return word * 8 + np.bitwise_count(fewer) + 1


def _next_byte(marks: np.ndarray) -> np.ndarray:
    """Each byte's mark moved to the byte before it."""
    return marks >> _EIGHT | np.append(marks[1:], np.uint64(0)) << np.uint64(56)


def find_units(data: np.ndarray, bounds: np.ndarray) -> tuple[Marks, Marks]:
    """The last byte of every unit, and the first byte of every character, of the
    texts in a buffer (see ``textscan.text_buffer``)."""
    words = np.zeros(len(data) // 8 + 1, "<u8")
    words.view(np.uint8)[: len(data)] = data
    lower = (words | np.uint64(0x20) * _EACH) & ~_TOP
    letter = lower + np.uint64(0x80 - ord("a")) * _EACH & ~(lower + np.uint64(0x7F - ord("z")) * _EACH) & ~words & _TOP
    inner = words & ~(words << _ONE) & _TOP  # bytes of a character after its first
    ends = (letter & ~_next_byte(letter) | ~letter & ~_next_byte(inner)) & _TOP
    last = bounds[1:][np.diff(bounds) > 0] - 1
    np.bitwise_or.at(ends, last >> 3, np.uint64(0x80) << ((last & 7) * 8).astype(np.uint64))
    return Marks(ends), Marks(~inner & _TOP)


def _rearrange(texts: pa.Array, draws: list[np.ndarray]) -> pa.Array:
    data, bounds = textscan.text_buffer(texts)
    units, chars = find_units(data, bounds)
    first = units.rank(bounds[:-1])
    n = units.rank(bounds[1:]) - first
    cuts = []
    for k in (np.minimum(draws[0] % (n + 1), draws[1] % (n + 1)), np.maximum(draws[0] % (n + 1), draws[1] % (n + 1))):
        cut = bounds[:-1].copy()
        cut[k > 0] = units.select((first + k)[k > 0])
        cuts.append(cut)
    prefix_chars = chars.rank(cuts[0]) - chars.rank(bounds[:-1])
    middle_chars = chars.rank(cuts[1]) - chars.rank(cuts[0])
    plain = (n == 0) | (draws[2] % 100 >= 100 - PLAIN_PERCENT)
    suffix_first = draws[3] % 100 < SUFFIX_FIRST_PERCENT
    raw, forms, outputs = data.tobytes(), [], []
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    for a, b, c, d, as_is, turned in zip(bounds[:-1].tolist(), cuts[0].tolist(), cuts[1].tolist(), bounds[1:].tolist(),
                                         plain.tolist(), suffix_first.tolist()):
        text = raw[a:d]
        if as_is or p in text or s in text or m in text:
            forms.append("plain")
            outputs.append(text)
        elif turned:
            forms.append("spm")
            outputs.append(b"".join((s, raw[c:d], p, raw[a:b], m, raw[b:c])))
        else:
            forms.append("psm")
            outputs.append(b"".join((p, raw[a:b], s, raw[c:d], m, raw[b:c])))
    form = pa.array(forms, pa.string())
    kept = np.array([f == "plain" for f in forms], bool)
    return pa.StructArray.from_arrays(
        [pa.array(n), form, pa.array(prefix_chars, mask=kept), pa.array(middle_chars, mask=kept),
         pa.array(outputs, pa.binary()).cast(pa.string())], ["n", "form", "prefix_chars", "middle_chars", "output"])


def rearrange(texts: pa.Array, *draws: pa.Array) -> pa.Array:
    """``REARRANGED`` of every text, by four numbers drawn for each: two for the cuts,
    then whether it stays as it is, and whether the suffix comes first."""
    numbers = [d.to_numpy(zero_copy_only=False) for d in draws]
    parts = [_rearrange(part, [d[first: first + len(part)] for d in numbers]) for first, part in textscan.batches_of(texts)]
    return pa.concat_arrays(parts) if parts else _rearrange(texts, numbers)


def drawn(key: Column, seed: int = 1) -> list[Column]:
    """Four numbers below 2**32 that depend on ``key`` and ``seed`` only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("null"))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(DRAWS)]


def rearranged(text: Column, key: Column, seed: int = 1) -> Column:
    """``REARRANGED`` of a text: its number of units, its form ('plain', 'psm' with
    the prefix first or 'spm' with the suffix first), the characters of prefix and
    middle (null if plain), and the text to train on."""
    return F.arrow_udf(rearrange, REARRANGED)(text, *drawn(key, seed))


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearranged`` made ``output`` from."""
    parts = F.split(F.substr(output, F.lit(len(PREFIX) + 1)), f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[0], parts[2], parts[1]))
            .when(form == "spm", F.concat(parts[1], parts[2], parts[0])).otherwise(output))
