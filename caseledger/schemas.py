"""Explicit schemas of the ledger, its inputs and its staging forms.

Everything textual stays text: case numbers keep their leading zeros and raw
dates keep their original spelling until a rule rewrites them.
"""

from pyspark.sql import types as T

S = T.StringType()

EVENT = T.StructType([
    T.StructField("description", S),
    T.StructField("date", S),
    T.StructField("comments", S),
])

SUBDIVISIONS = T.StructType([
    T.StructField("court", S),
    T.StructField("subdivision", S),
    T.StructField("prefix", S),
    T.StructField("first_serial", T.LongType()),
    T.StructField("last_serial", T.LongType()),
    T.StructField("serial_width", T.IntegerType()),
])

COURT_CASES = T.StructType([
    T.StructField("case_number", S),
    T.StructField("filing_date", S),
    T.StructField("division", S),
    T.StructField("subdivision", S),
    T.StructField("case_type", S),
    T.StructField("calendar", S),
    T.StructField("ad_damnum", S),
    T.StructField("court", S),
    T.StructField("hash", S),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])
CASE_COLUMNS = [f.name for f in COURT_CASES.fields]

CASE_PLAINTIFFS = T.StructType([T.StructField("case_number", S), T.StructField("plaintiff", S)])
CASE_DEFENDANTS = T.StructType([T.StructField("case_number", S), T.StructField("defendant", S)])
CASE_ATTORNEYS = T.StructType([T.StructField("case_number", S), T.StructField("attorney", S)])
CASE_ACTIVITIES = T.StructType([
    T.StructField("case_number", S),
    T.StructField("date", S),
    T.StructField("description", S),
    T.StructField("comments", S),
])

# The extracted case record (one JSON object per fetched page).
CASE_RECORD = T.StructType([
    T.StructField("case_number", S),
    T.StructField("calendar", S),
    T.StructField("filing_date", S),
    T.StructField("division", S),
    T.StructField("case_type", S),
    T.StructField("ad_damnum", S),
    T.StructField("plaintiffs", T.ArrayType(S)),
    T.StructField("defendants", T.ArrayType(S)),
    T.StructField("attorneys", T.ArrayType(S)),
    T.StructField("events", T.ArrayType(EVENT)),
    T.StructField("court", S),
    T.StructField("hash", S),
])
RECORD_COLUMNS = [f.name for f in CASE_RECORD.fields]

# A delivered record also names its feed file and fetch time.
CASE_FEED = T.StructType(CASE_RECORD.fields + [
    T.StructField("source_file", S),
    T.StructField("fetched_at", T.TimestampType()),
])

CASE_PAGES = T.StructType([
    T.StructField("url", S),
    T.StructField("case_number", S),
    T.StructField("html", S),
    T.StructField("from_cache", T.BooleanType()),
    T.StructField("actions", T.ArrayType(T.MapType(S, S))),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])

CALL_FEED = T.StructType([
    T.StructField("fields", T.MapType(S, S)),
    T.StructField("calendar", S),
    T.StructField("hash", S),
    T.StructField("fetched_at", T.TimestampType()),
])

# Stored hearing schedule, in stored column order.
COURT_CALLS = T.StructType([T.StructField(c, S) for c in (
    "case_number", "division", "plaintiff", "defendant", "court_date", "room",
    "district", "sequence", "calendar", "time", "call_type", "hash")])
CALL_COLUMNS = [f.name for f in COURT_CALLS.fields]

FETCH_LOG = T.StructType([
    T.StructField("crawl", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("case_number", S),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("live", T.BooleanType()),
])

# Result pages of the hearing schedule, as fetched.
CALL_PAGES = T.StructType([
    T.StructField("division", S),
    T.StructField("court_date", S),
    T.StructField("page_num", T.IntegerType()),
    T.StructField("html", S),
    T.StructField("fetched_at", T.TimestampType()),
])

# Feed files as delivered: one JSON object for each line.
FEED_LINES = T.StructType([T.StructField("source_file", S), T.StructField("line", S)])

TABLES = {
    "subdivisions": SUBDIVISIONS,
    "court_cases": COURT_CASES,
    "case_plaintiffs": CASE_PLAINTIFFS,
    "case_defendants": CASE_DEFENDANTS,
    "case_attorneys": CASE_ATTORNEYS,
    "case_activities": CASE_ACTIVITIES,
    "case_feed": CASE_FEED,
    "case_pages": CASE_PAGES,
    "call_feed": CALL_FEED,
    "court_calls": COURT_CALLS,
    "fetch_log": FETCH_LOG,
    "call_pages": CALL_PAGES,
    "feed_lines": FEED_LINES,
}

# The four child tables of a case: table, its value column, and the record
# array it is loaded from.
CHILD_TABLES = {
    "case_plaintiffs": ("plaintiff", "plaintiffs"),
    "case_defendants": ("defendant", "defendants"),
    "case_attorneys": ("attorney", "attorneys"),
}
