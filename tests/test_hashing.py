"""Content hashes equal a plain Python canonical-JSON MD5 of the same record."""

import hashlib
import json

from pyspark.sql import functions as F

from caseledger.functions.hashing import call_hash, record_hash
from caseledger.schemas import CASE_RECORD


def python_hash(obj) -> str:
    return hashlib.md5(json.dumps(obj, sort_keys=True).encode("utf-8")).hexdigest()


# Made-up records with odd text: accents, a character above U+FFFF, quotes,
# backslashes, control characters, DEL, nulls, empty arrays and ''.
RECORDS = [
    {"case_number": "20192001234", "calendar": None, "filing_date": "3/7/2019", "division": "Municipal District 2",
     "case_type": "Contract", "ad_damnum": "$1,234.50", "plaintiffs": ["José Ñúñez", ""], "defendants": [],
     "attorneys": ["O'Brien \"Law\" \\ Co"], "events": [
         {"description": "Filed\tnote\n", "date": "03/07/2019", "comments": None},
         {"description": "\u007fdel \U0001F600 emoji", "date": "03/08/2019", "comments": ""}],
     "court": "civil", "hash": "ignored"},
    {"case_number": "2021CH04512", "calendar": "Calendar K", "filing_date": "N/A", "division": "Chancery",
     "case_type": "Foreclosure", "ad_damnum": None, "plaintiffs": [], "defendants": ["Ćirić Öberg"],
     "attorneys": [], "events": [], "court": "chancery", "hash": None},
]


def test_record_hash_matches_python(spark):
    df = spark.createDataFrame(RECORDS, CASE_RECORD)
    got = [r[0] for r in df.select(record_hash()).collect()]
    expected = [python_hash({k: v for k, v in r.items() if k != "hash"}) for r in RECORDS]
    assert got == expected


def test_call_hash_matches_python_and_ignores_key_order(spark):
    fields = [{"Case Number": "2024M1000001", "Room": "1 ", "Plaintiff": "Müller"},
              {"Plaintiff": "Müller", "Room": "1 ", "Case Number": "2024M1000001", "Calendar": "stale"}]
    df = spark.createDataFrame([(fields[0], "Calendar Z"), (fields[1], "Calendar Z"), (fields[0], None)],
                               "fields map<string,string>, calendar string")
    got = [r[0] for r in df.select(call_hash(F.col("fields"), F.col("calendar"))).collect()]
    base = {"Case Number": "2024M1000001", "Room": "1 ", "Plaintiff": "Müller"}
    assert got[0] == got[1] == python_hash({**base, "Calendar": "Calendar Z"})
    assert got[2] == python_hash({**base, "Calendar": None})


def _plain(value):
    """pyarrow values to plain JSON-able Python (struct lists as dicts)."""
    if isinstance(value, list):
        return [_plain(v) for v in value]
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    return value


def test_whole_feed_hashes_match_python(spark, sf001):
    import pyarrow.parquet as pq

    from caseledger.plans import jobs

    table = pq.read_table(f"{sf001}/case_feed.parquet").to_pylist()
    keys = [c for c in CASE_RECORD.fieldNames() if c != "hash"]
    expected = sorted((r["case_number"], python_hash({k: _plain(r[k]) for k in keys})) for r in table)
    got = sorted((r.case_number, r.hash) for r in jobs.record_hash_job(spark, sf001).collect())
    assert got == expected


def test_whole_call_feed_hashes_match_python(spark, sf001):
    import pyarrow.parquet as pq

    from caseledger.plans import jobs

    rows = pq.read_table(f"{sf001}/call_feed.parquet").to_pylist()
    expected = sorted(python_hash({**dict(r["fields"]), "Calendar": r["calendar"]}) for r in rows)
    got = sorted(r.hash for r in jobs.call_record_hash(spark, sf001).collect())
    assert got == expected
