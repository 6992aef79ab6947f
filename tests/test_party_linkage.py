"""Linking of misspelt party names. All names are made up."""

import random

from pyspark.sql import functions as F

from caseledger.operators import party_linkage


def test_one_slip_is_recognised(spark):
    rng = random.Random(8)
    syllables = ["ba", "ken", "dor", "mi", "lath", "su", "vor", "pel", "qui", "zan", "ro", "tem"]

    def word():
        return "".join(rng.choice(syllables) for _ in range(rng.randrange(2, 4))).upper()

    names = sorted({f"{word()} {word()}" for _ in range(400)})
    slips = {}
    for k, name in enumerate(names):
        at = rng.randrange(1, len(name) - 2)
        slips[name] = [name[:at] + name[at + 1:], name[:at] + name[at + 1] + name[at] + name[at + 2:], " ".join(reversed(name.split()))][k % 3]
    known = spark.createDataFrame([(n,) for n in names], "name string")
    copies = spark.createDataFrame([(c,) for c in slips.values()] + [("NOBODY OF THAT NAME",)], "misspelt string")
    found = dict(party_linkage.link_names(copies, known).collect())
    assert found["NOBODY OF THAT NAME"] is None
    assert sum(found[c] == n for n, c in slips.items()) >= 0.95 * len(names)


def test_spelling_of_an_id(spark):
    rows = [("1", "O'Neil,  Ana-Ñ"), ("2", "O NEIL ANA ñ"), ("3", "ONEIL ANA Ñ."), ("4", "O'Neil, Anna Ñ"), ("5", "")]
    found = party_linkage.party_rows(spark.createDataFrame(rows[:3], "case_number string, plaintiff string"),
                                     spark.createDataFrame(rows[3:], "case_number string, defendant string")).collect()
    ids = {r.case_number: r.party_id for r in found}
    assert ids["1"] == ids["2"] == ids["3"] != ids["4"] and {r.case_number: r.standard for r in found}["1"] == "O NEIL ANA Ñ"


def test_no_names(spark):
    none = spark.createDataFrame([], "misspelt string, name string")
    assert party_linkage.link_names(none, none).collect() == []
    one = spark.createDataFrame([("AB",)], "misspelt string")
    assert party_linkage.link_names(one, none).select(F.col("matched")).collect() == [(None,)]


def test_keys_of_names_are_never_sent_whole(spark):
    names = spark.createDataFrame([("ANA ONEIL",), ("ANNA ONEIL",)], "name string")
    pairs = party_linkage.one_slip_apart(names.withColumnRenamed("name", "misspelt"), names)
    assert pairs.count() == 4
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
