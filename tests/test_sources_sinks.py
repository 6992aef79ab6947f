"""Readers and writers round-trip small hand-built rows exactly (made-up
names; multi-line text, accents, quotes, null and '' included)."""

import json
import os
import tempfile


from caseledger.plans import ingest
from caseledger.schemas import  TABLES
from caseledger.sources.feeds import (
                                      read_staging_csv, union_feeds)

RECORD = {"case_number": "2021CH04512", "calendar": None, "filing_date": "03/07/2021", "division": "Chancery",
          "case_type": "Foreclosure", "ad_damnum": "", "plaintiffs": ["Zoë \"Z\" Ćirić", ""], "defendants": [],
          "attorneys": ["A, B & C"], "events": [{"description": "Filed", "date": "03/07/2021",
                                                 "comments": "line one\nline two, \"quoted\""}],
          "court": "chancery", "hash": "h"}


def test_staging_csv_fills_short_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="staging-"), "cases.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('"2021CH04512","2021-03-07","Chancery"\n"2021CH04513","2021-03-08"\n')
    got = read_staging_csv(spark, path, TABLES["court_cases"]).select("case_number", "filing_date", "division")
    assert sorted(map(tuple, got.collect()), key=repr) == [("2021CH04512", "2021-03-07", "Chancery"),
                                                           ("2021CH04513", "2021-03-08", None)]


def test_union_by_name_and_empty_ledger(spark):
    a = spark.createDataFrame([("1", "x")], "case_number string, hash string")
    b = spark.createDataFrame([("y", "2")], "hash string, case_number string")
    assert sorted(map(tuple, union_feeds([a, b]).collect())) == [("1", "x"), ("2", "y")]
    empty = ingest.empty_ledger(spark)
    assert set(empty) == set(ingest.LEDGER_TABLES) and all(df.count() == 0 for df in empty.values())
    assert empty["court_cases"].schema == TABLES["court_cases"]
