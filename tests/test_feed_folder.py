"""Loading folders of delivered feed files. All records are made up."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from caseledger.plans import deliveries, ingest
from caseledger.sources.feeds import read_feed_folder

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def record(number, at="2025-01-02T03:04:05.123456Z", **other):
    return {"case_number": number, "calendar": None, "filing_date": "01/02/2025", "division": "d", "case_type": "t", "ad_damnum": "",
            "plaintiffs": ["é \"x\"\n"], "defendants": [], "attorneys": [], "events": [], "court": "civil", "hash": "h", "fetched_at": at, **other}


def folder_of(files):
    folder = tempfile.mkdtemp(prefix="delivered-")
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    return folder


def test_lines_and_arrays_are_loaded_alike(spark):
    old, new, bad = record("1", "2025-01-01T00:00:00Z"), record("1"), record("2", division=" ")
    plain = folder_of({"civil 1.jl": "\n".join(json.dumps(r) for r in (old, old, record("3"))) + "\n",
                       "b%20.json": "\n [\n" + ",\n".join(json.dumps(r, indent=1) for r in (new, bad, record("3"))) + "]"})
    named = folder_of({"source_file=007%2F x/part-1": json.dumps([record("4")], ensure_ascii=False), "source_file=b/part-1": json.dumps(record("4"))})
    for folder, wanted, cases in ((plain, {"civil 1.jl": ("lines", 3, 0, 0), "b%20.json": ("array", 3, 1, 2)}, ["1", "3"]),
                                  (plain, {"civil 1.jl": ("lines", 3, 0, 0), "b%20.json": ("array", 3, 1, 2)}, ["1", "3"]),
                                  (named, {"007/ x": ("array", 1, 0, 1), "b": ("lines", 1, 0, 0)}, ["4"])):
        out = tempfile.mkdtemp(prefix="loaded-")
        tables, report = deliveries.load_feed_folder(spark, folder, ingest.empty_ledger(spark), F.lit(T0), out)
        rows = report.select("source_file", "form", "records", "quarantined", "kept").collect()
        assert {r.source_file: tuple(r)[1:] for r in rows} == wanted
        assert sorted(r[0] for r in tables["court_cases"].select("case_number").collect()) == cases
    found = read_feed_folder(spark, plain).filter("case_number = '1' and form = 'array'").first()
    assert found.plaintiffs == ["é \"x\"\n"] and found.defendants == [] and found.calendar is None and found.fetched_at.microsecond == 123456
