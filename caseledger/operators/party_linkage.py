"""Recognise the same party in spite of misspelt names (probabilistic record linkage).

Names are compared only if one slip turns them into one another: they are equal after
a letter is left out of one or both, or have the same words. Such names share a key, so
they find each other by a join, and no group of names is compared in one task.

Each pair is described by how it agrees. How often names of different parties agree by
chance is seen from random pairs; how often those of one party do is fitted to the found
pairs by expectation maximisation. The ratio of the two is the weight of a pair.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from caseledger.session import materialize

LIKELY = 0.5  # least chance that two names are of one party
ROUNDS = 50
# What is compared: letters that differ (words in any order), first and last word, length.
LEVELS = {"letters": 4, "first_word": 2, "last_word": 2, "length": 3}


def standard_name(name: Column) -> Column:
    """Upper case, with one space for whatever is neither letter nor digit."""
    return F.trim(F.regexp_replace(F.upper(name), r"[^\p{L}\p{Nd}]+", " "))


def party_rows(case_plaintiffs: DataFrame, case_defendants: DataFrame) -> DataFrame:
    """Every stored party with its ``role``, ``standard`` name and ``party_id``. Names
    that differ only in case, punctuation or spacing have one id."""
    rows = case_plaintiffs.select("case_number", F.lit("plaintiff").alias("role"), F.col("plaintiff").alias("name")).union(
        case_defendants.select("case_number", F.lit("defendant"), "defendant"))
    named = rows.withColumn("standard", standard_name(F.col("name")))
    return named.withColumn("party_id", F.xxhash64(F.replace("standard", F.lit(" "), F.lit(""))))


def _words(name: str) -> Column:
    return F.array_join(F.array_sort(F.split(name, " ")), " ")


def _keys(name: str) -> Column:
    """What a name shares with those that one slip turns into it."""
    text = F.col(name)
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)),
                          lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text), F.xxhash64(F.lit("words"), _words(name))), shorter))


def one_slip_apart(misspelt: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs (misspelt, name) that share a key. Each name stands once for each of its
    letters here, which Spark's estimate of a table's size leaves out. So the join is
    always one by shuffle, as no table of keys may pass through the driver."""
    keyed = [t.select(c, F.explode(_keys(c)).alias("key")) for t, c in ((misspelt, "misspelt"), (known, "name"))]
    return keyed[0].join(keyed[1].hint("merge"), "key").select("misspelt", "name").distinct()


def _agreement(pairs: DataFrame) -> DataFrame:
    """``pairs`` (misspelt, name) with a number for each of ``LEVELS``, 0 if they agree."""
    letters = F.least(F.levenshtein("misspelt", "name"), F.levenshtein(_words("misspelt"), _words("name")), F.lit(3))

    def differ(at: int) -> Column:
        return (F.element_at(F.split("misspelt", " "), at) != F.element_at(F.split("name", " "), at)).cast("int")

    return pairs.withColumns({"letters": letters, "first_word": differ(1), "last_word": differ(-1),
                              "length": F.least(F.abs(F.length("misspelt") - F.length("name")), F.lit(2))})


def _shares(counts: dict[tuple, float]) -> list[list[float]]:
    """How often each level of each comparison is seen; none is impossible."""
    total = sum(counts.values())
    return [[(sum(n for p, n in counts.items() if p[k] == level) + 0.5) / (total + 0.5 * size) for level in range(size)]
            for k, size in enumerate(LEVELS.values())]


def match_chances(found: dict[tuple, int], by_chance: dict[tuple, int]) -> dict[tuple, float]:
    """The chance that a pair is of one party, for each pattern of agreement among the
    ``found`` pairs."""
    def likelihood(shares: list[list[float]], pattern: tuple) -> float:
        return math.prod(s[level] for s, level in zip(shares, pattern))

    different, chances = _shares(by_chance), {p: 0.9 for p in found}
    for _ in range(ROUNDS):
        matched = {p: n * chances[p] for p, n in found.items()}
        same, share = _shares(matched), sum(matched.values()) / max(sum(found.values()), 1)
        for p in found:
            one, two = share * likelihood(same, p), (1 - share) * likelihood(different, p)
            chances[p] = one / (one + two) if one + two else 0.0
    return chances


def link_names(misspelt: DataFrame, known: DataFrame) -> DataFrame:
    """For each distinct ``misspelt`` name the known ``name`` that it is taken for, as
    ``matched``: the likeliest one, or null if none is likely. Both are standard names."""
    misspelt, known = misspelt.select("misspelt").distinct(), known.select("name").distinct()
    found = materialize(_agreement(one_slip_apart(misspelt, known)))
    places = F.lit(max(known.count(), 1))
    chance = _agreement(misspelt.withColumn("place", F.pmod(F.xxhash64("misspelt"), places)).join(
        known.withColumn("place", F.pmod(F.xxhash64(F.lit("other"), "name"), places)), "place"))

    def patterns(pairs: DataFrame) -> dict[tuple, int]:
        return {tuple(r)[:-1]: r[-1] for r in pairs.groupBy(*LEVELS).count().collect()}  # at most 48 rows

    chances = match_chances(patterns(found), patterns(chance))
    spark = misspelt.sparkSession
    table = spark.createDataFrame([(*p, c) for p, c in chances.items()], ", ".join(f"{c} int" for c in LEVELS) + ", chance double")
    likely = found.join(F.broadcast(table), [*LEVELS]).filter(F.col("chance") >= LIKELY)
    best = likely.groupBy("misspelt").agg(F.min_by("name", F.struct(-F.col("chance"), "letters", "name")).alias("matched"))
    return misspelt.join(best, "misspelt", "left")
