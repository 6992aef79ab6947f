"""Rule-based text quality, as one projection of built-in Spark functions.

``measures`` counts what rules refer to; ``RULES`` is the table of
what a good text keeps to; ``verdict`` compiles the table into one condition.
Nothing is shuffled and no Python runs on the executors.

A null text counts as empty: all its measures are 0 and it fails.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

SPACE = " \t\n\x0b\f\r"
WINDOW = 5

# Other languages have short ones too: words of up to this many letters count as well.
SHORT_WORD = 3
STOP_WORDS = {
    "en": "the of and to in a is that for it was with as on be by at this are or an from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas avec",
    "es": "de la que el en y a los se del las un por con no una su para es al lo",
}

# What a good text keeps to: (count, per which other count, least, most).
RULES: tuple[tuple[str, str, float, float], ...] = (
    ("word_chars", "n_words", 2, 15),
    ("n_symbols", "n_words", 0, 0.1),
    ("n_capitals", "word_chars", 0, 0.3),
    ("n_echoes", "n_words", 0, 0.2),
    ("n_dup_lines", "n_lines", 0, 0.5),
    ("n_stop_words", "n_words", 0.02, 1),
)
# Below this many words a text may have no stop word by chance.
STOP_WORDS_FROM = 50


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or
    more in the list."""

    def covered(starts: Column) -> Column:  # ascending first words of such windows
        gaps = F.transform(starts, lambda x, i: F.least(F.lit(width), F.get(starts, i + 1) - x))  # null after the last
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeated(windows: Column) -> Column:
        # Equal windows stand side by side once sorted.
        marked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(marked, lambda m: F.filter(m, lambda x, k: (
            F.get(m, k + 1)["h"].eqNullSafe(x["h"]) | F.get(m, k - 1)["h"].eqNullSafe(x["h"]))))
        return let(F.sort_array(F.transform(again, lambda x: x["i"])), covered)

    def count(hashes: Column) -> Column:
        windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0))),
                              lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, width)]))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(repeated(w)))

    return let(F.transform(words, lambda w: F.xxhash64(w)), count)


def measures(text: Column) -> Column:
    """The counts that rules refer to, as a struct. A word is a run of characters
    other than ASCII white space. It is one expression, so a filter on it costs no
    more than a column."""
    text = F.coalesce(text, F.lit(""))
    inked = F.trim(text, F.lit(SPACE))
    words = F.when(inked == "", F.array().cast("array<string>")).otherwise(F.split(inked, "[\\x20\\x09-\\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(SPACE)) != "")
    stop = sorted({w for ws in STOP_WORDS.values() for w in ws.split() if len(w) > SHORT_WORD})

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
            "n_echoes": F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))),
            "n_stop_words": F.size(F.filter(words, lambda w: w.rlike(f"^\\p{{L}}{{1,{SHORT_WORD}}}$") | w.isin(stop))),
        }
        return F.struct(*[count.cast("bigint").alias(name) for name, count in named.items()])

    return let(words, lambda w: let(lines, lambda x: counts(w, x)))


def base_failed(m: Column) -> Column:
    """Too short, or too much of it repeats."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def verdict(m: Column, rules: tuple[tuple[str, str, float, float], ...] = RULES) -> Column:
    """``rules`` compiled into one condition on the counts ``m``; false if
    ``base_failed``. It is never null."""
    kept = ~base_failed(m)
    for count, per, least, most in rules:
        held = (m[count] / F.greatest(m[per], F.lit(1))).between(least, most)
        kept = kept & (held | (m["n_words"] < STOP_WORDS_FROM) if count == "n_stop_words" else held)
    return kept


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text keeps to the rules."""
    return docs.filter(let(measures(F.col("text")), lambda m: verdict(m)))
