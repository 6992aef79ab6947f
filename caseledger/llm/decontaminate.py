"""Find and remove passages of test items inside training texts.

The items' words form one generalised suffix automaton. A text's words are
streamed through it while the length of the longest item passage ending at
the current word is tracked; where it reaches the window length, the window's
words are hit. An item shorter than a window is a window of its own.

Before that walk, numpy keeps only stretches of a text in which every pair of
neighbouring words also stands side by side in some item, since a window can
lie nowhere else. Most texts never reach the automaton.

Nulls and texts without words have no hits. Items without words never occur.
Repeated items are reported under each of their distinct ids. Passages of items
without an id are hit as well, but there is no id to report.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from caseledger.llm import textscan
from caseledger.session import new_work_dir

WINDOW = 10
# Most bytes of item texts that one automaton holds (about 100 bytes of memory each).
# More items are taken in turn, by as many passes over the texts, so memory stays level.
ITEM_BYTES = 4 << 20

MATCHES = ("struct<n_words:bigint,n_hit:bigint,items:array<bigint>,"
           "spans:array<struct<from_word:bigint,to_word:bigint,from_byte:bigint,to_byte:bigint>>>")
CLEAN = "struct<text:string,covered:double>"


class SuffixAutomaton:
    """All passages of a set of word sequences. State 0 is the empty passage."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state for exactly ``parent``'s longest passage plus ``word``."""
        old = self.next[parent][word]
        if self.length[old] == self.length[parent] + 1:
            return old
        copy = self._state(self.length[parent] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = copy
        while parent >= 0 and self.next[parent].get(word) == old:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def extend(self, last: int, word: int) -> int:
        """Append ``word`` to a sequence that has reached state ``last``."""
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def step(self, state: int, length: int, word: int, enough: int) -> tuple[int, int]:
        """Longest known passage that ends with ``word``, after one of ``length``; if
        it is longer, only as much of it as has ``enough`` words."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        if word not in self.next[state]:
            return 0, 0
        state, length = self.next[state][word], length + 1
        while self.length[self.link[state]] >= enough:
            state = self.link[state]
            length = self.length[state]
        return state, length


class ItemIndex:
    """The automaton of some items and what each window in it stands for."""

    def __init__(self, items: list[tuple[int | None, str]], window: int = WINDOW) -> None:
        self.window = window
        data, bounds = textscan.text_buffer(pa.array([t for _, t in items], pa.string()))
        words = textscan.find_words(data, bounds, textscan.ALNUM)
        self.vocabulary, ids = np.unique(words.hash, return_inverse=True)
        same_item = np.ones(len(ids), bool)
        same_item[words.bounds[1:-1][words.bounds[1:-1] < len(ids)]] = False
        pair = ids[:-1] * np.int64(len(self.vocabulary)) + ids[1:]
        self.pairs = np.unique(pair[same_item[1:]]) if len(ids) > 1 else np.zeros(0, np.int64)
        self.automaton = SuffixAutomaton()
        # window length -> state of the window -> items that hold it
        self.owners: dict[int, dict[int, set[int | None]]] = {}
        paths = []
        for k, (item, _) in enumerate(items):
            path = ids[words.bounds[k]: words.bounds[k + 1]].tolist()
            state = 0
            for word in path:
                state = self.automaton.extend(state, word)
            if path:
                paths.append((item, path))
        for item, path in paths:  # states are final only now
            size, state, length = min(window, len(path)), 0, 0
            for word in path:
                state, length = self.automaton.step(state, length, word, window)
                if length >= size:
                    self.owners.setdefault(size, {}).setdefault(self._ancestor(state, size), set()).add(item)
        self.shortest = min(self.owners, default=0)

    def _ancestor(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of ``state``'s passages."""
        while self.automaton.length[self.automaton.link[state]] >= size:
            state = self.automaton.link[state]
        return state

    def _stretches(self, words: textscan.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word ids, and the ranges of words that may hold a window."""
        at = np.minimum(np.searchsorted(self.vocabulary, words.hash), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words.hash
        joined = np.zeros(len(at) + 1, bool)  # a word and the one before it
        pair = at[:-1] * np.int64(len(self.vocabulary)) + at[1:]
        both = np.flatnonzero(known[:-1] & known[1:])
        if len(self.pairs) and len(both):
            spot = np.minimum(np.searchsorted(self.pairs, pair[both]), len(self.pairs) - 1)
            joined[both[self.pairs[spot] == pair[both]] + 1] = True
        joined[words.bounds] = False
        begin = np.flatnonzero(known & ~joined[:-1])
        end = np.flatnonzero(known & ~joined[1:]) + 1
        long_enough = end - begin >= self.shortest
        return at, begin[long_enough], end[long_enough]

    def search(self, words: textscan.Words) -> dict[int, tuple[np.ndarray, set[int]]]:
        """For each text with a hit: the first and last word of every stretch of
        hit words (as word numbers of the batch), and the items found."""
        found: dict[int, tuple[list[list[int]], set[int]]] = {}
        if not self.owners or not len(words.hash):
            return {}
        ids, begin, end = self._stretches(words)
        text_of = np.searchsorted(words.bounds, begin, "right") - 1
        for text, a, b in zip(text_of.tolist(), begin.tolist(), end.tolist()):
            state = length = 0
            for i, word in enumerate(ids[a:b].tolist(), a):
                state, length = self.automaton.step(state, length, word, self.window)
                for size, states in self.owners.items():
                    if length >= size and (items := states.get(self._ancestor(state, size))):
                        spans, seen = found.setdefault(text, ([], set()))
                        seen |= items
                        first = i - size + 1
                        while spans and spans[-1][1] >= first - 1:
                            first = min(first, spans.pop()[0])
                        spans.append([first, i])
        return {k: (np.array(spans), seen) for k, (spans, seen) in found.items()}

    def match(self, texts: pa.Array) -> pa.Array:
        """``MATCHES`` of every text."""
        out = []
        for _, part in textscan.batches_of(texts):
            data, bounds = textscan.text_buffer(part)
            words = textscan.find_words(data, bounds, textscan.ALNUM)
            found = self.search(words)
            for i, count in enumerate(np.diff(words.bounds).tolist()):
                spans, items = found.get(i, ((), ()))
                out.append({
                    "n_words": count, "n_hit": int(sum(b - a + 1 for a, b in spans)), "items": sorted(i for i in items if i is not None),
                    "spans": [{"from_word": int(a - words.bounds[i]), "to_word": int(b - words.bounds[i]),
                               "from_byte": int(words.start[a] - bounds[i]), "to_byte": int(words.end[b] - bounds[i])}
                              for a, b in spans]})
        span = pa.struct([(k, pa.int64()) for k in ("from_word", "to_word", "from_byte", "to_byte")])
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                                        ("items", pa.list_(pa.int64())), ("spans", pa.list_(span))]))


def _merged(parts: pa.Array) -> pa.Array:
    """One ``MATCHES`` of several for the same text (one for each share of the items)."""
    out = []
    for row in parts.to_pylist():
        spans: list[dict] = []
        for s in sorted((s for m in row for s in m["spans"]), key=lambda s: s["from_word"]):
            if spans and s["from_word"] <= spans[-1]["to_word"] + 1:
                last = spans[-1]
                last.update({k: max(last[k], s[k]) for k in ("to_word", "to_byte")})
            else:
                spans.append(dict(s))
        out.append({"n_words": row[0]["n_words"], "spans": spans,
                    "n_hit": sum(s["to_word"] - s["from_word"] + 1 for s in spans),
                    "items": sorted({i for m in row for i in m["items"]})})
    return pa.array(out, parts.type.value_type)


def _index_of(items: list[tuple[int | None, str]], window: int) -> Callable[[], ItemIndex]:
    """The index of ``items``, which each task builds when it first needs it."""
    made: list[ItemIndex] = []

    def index() -> ItemIndex:
        if not made:
            made.append(ItemIndex(items, window))
        return made[0]

    return index


def _matches(items: list[tuple[int | None, str]], window: int) -> Column:
    """``MATCHES`` of the column ``text`` for some items."""
    index = _index_of(items, window)
    return F.arrow_udf(lambda texts: index().match(texts), MATCHES)(F.col("text"))


def _word_counts(texts: pa.Array) -> pa.Array:
    """The number of words of each text."""
    counts = [np.diff(textscan.find_words(*textscan.text_buffer(part), textscan.ALNUM).bounds)
              for _, part in textscan.batches_of(texts)]
    return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64())


def item_shares(benchmark: DataFrame, item_bytes: int = ITEM_BYTES) -> list[DataFrame]:
    """The distinct items in shares of about ``item_bytes``, each small enough for every task."""
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").filter("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // item_bytes)
    if n <= 1:
        return [items]
    path = f"{new_work_dir(benchmark.sparkSession, 'items')}/items"
    items.withColumn("share", F.pmod(F.xxhash64("item_id", "text"), F.lit(n))).repartition("share").write.partitionBy("share").parquet(path)
    stored = items.sparkSession.read.parquet(path)
    return [stored.filter(F.col("share") == k).select("item_id", "text") for k in range(n)]


def _rows(items: DataFrame) -> list[tuple[int | None, str]]:
    return [tuple(r) for r in items.collect()]


def _matches_in_turn(docs: DataFrame, shares: list[DataFrame], name: str, window: int) -> DataFrame:
    """``docs`` with ``MATCHES``, found by one pass over the texts for each share. Passes
    write only texts with a hit, as a hash and its matches."""
    path = f"{new_work_dir(docs.sparkSession, 'passages')}/hits"
    text_key = F.sha2("text", 256)
    for k, items in enumerate(shares):
        hits = docs.filter("text is not null").select(text_key.alias("__key"), _matches(_rows(items), window).alias("m"))
        hits.filter("m.n_hit > 0").dropDuplicates(["__key"]).write.parquet(f"{path}/pass={k}")
    found = docs.sparkSession.read.schema(f"__key string, m {MATCHES}").parquet(path)
    found = found.groupBy("__key").agg(F.collect_list("m").alias("parts"))  # at most one for each share
    found = found.select("__key", F.arrow_udf(_merged, MATCHES)("parts").alias(name))
    none = F.struct(F.arrow_udf(_word_counts, "bigint")(F.col("text")), F.lit(0), F.array(), F.array()).cast(MATCHES)
    columns = [c for c in docs.columns if c != name]
    joined = docs.select(*columns, text_key.alias("__key")).join(found, "__key", "left")
    return joined.select(*columns, F.coalesce(name, none).alias(name))


def with_matches(docs: DataFrame, benchmark: DataFrame, name: str, window: int = WINDOW,
                 item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``docs`` with a column ``name`` (see ``MATCHES``): how many words the text
    has, how many of them lie in a window of an item, which items, and where
    (byte positions in UTF-8)."""
    shares = item_shares(benchmark, item_bytes)
    if len(shares) > 1:
        return _matches_in_turn(docs, shares, name, window)
    return docs.withColumn(name, _matches(_rows(shares[0]), window))


def _without_spans(texts: pa.Array, matches: pa.Array) -> pa.Array:
    """Each text without its hit words, and what share of its words they were."""
    out = []
    for text, match in zip(texts.to_pylist(), matches.to_pylist()):
        if match["spans"]:
            raw, at, kept = text.encode(), 0, []
            for s in match["spans"]:
                kept.append(raw[at: s["from_byte"]])
                at = s["to_byte"]
            text = b"".join([*kept, raw[at:]]).decode()
        out.append({"text": text, "covered": match["n_hit"] / max(match["n_words"], 1)})
    return pa.array(out, pa.struct([("text", pa.string()), ("covered", pa.float64())]))


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                    max_coverage: float = 0.5, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """``docs`` without the words that lie in windows of test items. A text of
    which they make up more than ``max_coverage`` is dropped. All columns stay;
    texts without a hit, nulls included, are returned as they are."""
    shares = item_shares(benchmark, item_bytes)
    # Called nondeterministic, or Spark would compute it again for the filter.
    if len(shares) == 1:  # found and cut in one step, so that a task needs one Python worker
        match = _index_of(_rows(shares[0]), window)
        found, clean = docs, F.arrow_udf(lambda texts: _without_spans(texts, match().match(texts)), CLEAN).asNondeterministic()(F.col("text"))
    else:
        found = _matches_in_turn(docs, shares, "__matches", window)
        clean = F.arrow_udf(_without_spans, CLEAN).asNondeterministic()(F.col("text"), F.col("__matches"))
    found = found.withColumn("__clean", clean).filter(F.col("__clean.covered") <= max_coverage)
    return found.withColumn("text", F.col("__clean.text")).select(*docs.columns)
