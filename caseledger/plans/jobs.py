"""Jobs over a ledger folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the stored tables as ``<root>/<table>.parquet``. Jobs that
write (snapshots, exports, streams) put their output in a fresh folder under
the session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from caseledger.functions.case_numbers import derive_subdivision
from caseledger.functions.dates import parse_date_lenient, rewrite_slash_date
from caseledger.functions.hashing import call_hash, record_hash
from caseledger.functions.text import strip_label, strip_ws
from caseledger.operators import calls as calls_ops
from caseledger.operators import crawl_health, dedup, flatten, frontier, ledger, quality, revisit, shaping
from caseledger.operators.reconcile import rescrape_status as _status
from caseledger.plans import params
from caseledger.session import materialize, new_work_dir
from caseledger.sinks.snapshot import write_parquet
from caseledger.sources.tables import read_table


# -- dates, numbers and text -------------------------------------------------

def filing_date_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """Strict MM/DD/YYYY -> YYYY-MM-DD rewrite of every incoming filing date."""
    feed = read_table(spark, root, "case_feed")
    return feed.select("case_number", "filing_date",
                       rewrite_slash_date(F.col("filing_date")).alias("rewritten"))


def activity_date_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """The same strict rewrite over stored activity dates (idempotent)."""
    acts = read_table(spark, root, "case_activities")
    return acts.select("case_number", "date", rewrite_slash_date(F.col("date")).alias("rewritten"))


def lenient_date_parse(spark: SparkSession, root: str) -> DataFrame:
    """Filing and activity dates read leniently, unreadable values flagged."""
    cases = read_table(spark, root, "court_cases").select(
        F.lit("filing").alias("source"), "case_number", F.col("filing_date").alias("raw"))
    acts = read_table(spark, root, "case_activities").select(
        F.lit("activity").alias("source"), "case_number", F.col("date").alias("raw"))
    both = cases.unionByName(acts)
    parsed = parse_date_lenient(F.col("raw"))
    return both.select("source", "case_number", strip_ws(F.col("raw")).alias("value"),
                       parsed.alias("parsed"), parsed.isNull().alias("bad"))


def subdivision_derivation(spark: SparkSession, root: str) -> DataFrame:
    """Derived subdivision of each stored case and the filled column."""
    cases = read_table(spark, root, "court_cases")
    derived = derive_subdivision(F.col("case_number"))
    return cases.select("case_number", derived.alias("derived"),
                        F.coalesce(F.col("subdivision"), derived).alias("subdivision"))


def serial_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Year, serial text and numeric serial of every stored case number."""
    return frontier.case_serials(read_table(spark, root, "court_cases"))


def text_strip(spark: SparkSession, root: str) -> DataFrame:
    """Every header/cell pair of the scraped hearing rows, label and value stripped."""
    feed = read_table(spark, root, "call_feed")
    pairs = feed.select(F.explode("fields").alias("key", "value_raw"))
    return pairs.select("key", strip_label(F.col("key")).alias("label"), "value_raw",
                        strip_ws(F.col("value_raw")).alias("value"))


# -- revisit planning --------------------------------------------------------

def change_rate_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Overall change rate of stored cases (one row)."""
    return revisit.change_rate(read_table(spark, root, "court_cases"))


def revisit_priority_scores(spark: SparkSession, root: str, now: datetime | None = None,
                            w: float = revisit.PRIOR_WEIGHT) -> DataFrame:
    """Staleness score of every stored case."""
    return revisit.priority_scores(read_table(spark, root, "court_cases"), params.ts(now), w)


def revisit_ranking(spark: SparkSession, root: str, court: str = "civil",
                    k: int = revisit.REVISIT_BATCH, now: datetime | None = None,
                    w: float = revisit.PRIOR_WEIGHT) -> DataFrame:
    """Top-k most stale cases of one court (default civil), ranked."""
    return revisit.top_k(revisit_priority_scores(spark, root, now, w), court, k)


def revisit_topk_per_court(spark: SparkSession, root: str,
                           k: int = revisit.REVISIT_BATCH, now: datetime | None = None,
                           w: float = revisit.PRIOR_WEIGHT) -> DataFrame:
    """Top-k most stale cases of every court in one pass."""
    return revisit.top_k_per_court(revisit_priority_scores(spark, root, now, w), k)


# -- frontier and candidates -------------------------------------------------

def run_set_selection(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Subdivisions of a run selected by prefix (default: all)."""
    return frontier.select_run_set(read_table(spark, root, "subdivisions"), names)


def serial_frontier(spark: SparkSession, root: str, year: str = params.RUN_YEAR) -> DataFrame:
    """Highest stored serial per subdivision for one year."""
    f = frontier.serial_frontier(read_table(spark, root, "subdivisions"),
                                 read_table(spark, root, "court_cases"), year)
    return f.select("court", "prefix", "year", "last_serial")


def candidate_numbers(spark: SparkSession, root: str, year: str = params.RUN_YEAR,
                      n: int = params.CANDIDATES_PER_SUBDIVISION,
                      prefixes: list[str] | None = None) -> DataFrame:
    """The next n candidate case numbers of every (selected) subdivision."""
    dims = frontier.select_run_set(read_table(spark, root, "subdivisions"), prefixes)
    f = frontier.serial_frontier(dims, read_table(spark, root, "court_cases"), year)
    return frontier.candidate_numbers(f, n, year)


# -- feed records ------------------------------------------------------------

def keep_first_per_case(spark: SparkSession, root: str) -> DataFrame:
    """One feed record per case number: latest fetch, ties by smallest hash."""
    feed = read_table(spark, root, "case_feed")
    return dedup.keep_latest(feed).select("case_number", "hash", "fetched_at", "source_file",
                                          "filing_date", "calendar")


def stale_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows older than the newest fetch of their case."""
    return dedup.stale_records(read_table(spark, root, "case_feed"))


def flatten_parties(spark: SparkSession, root: str) -> DataFrame:
    """One row per party of every feed record."""
    return flatten.flatten_parties(read_table(spark, root, "case_feed"))


def flatten_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per activity of every feed record."""
    return flatten.flatten_events(read_table(spark, root, "case_feed"))


def events_oldest_first(spark: SparkSession, root: str) -> DataFrame:
    """Each record's activity list, oldest first."""
    return flatten.events_oldest_first(read_table(spark, root, "case_feed"))


def record_hash_job(spark: SparkSession, root: str) -> DataFrame:
    """Content hash of every feed record, recomputed from its fields."""
    feed = read_table(spark, root, "case_feed")
    return feed.select("case_number", "fetched_at", record_hash().alias("hash"))


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Feed records that cannot be loaded (or carry a bad date), with the reason.
    All that can be loaded, a bad date or not, are written beside them."""
    feed, out = read_table(spark, root, "case_feed"), new_work_dir(spark, "feed_quarantine")
    write_parquet(feed.filter(~ledger.missing_required()), f"{out}/loadable")
    return write_parquet(quality.feed_quarantine(feed), f"{out}/quarantined")


# -- hearing schedule --------------------------------------------------------

def call_record_hash(spark: SparkSession, root: str) -> DataFrame:
    """Content hash of every scraped hearing row (its map plus 'Calendar')."""
    feed = read_table(spark, root, "call_feed")
    return feed.select(F.element_at("fields", F.lit("Case Number")).alias("case_number"),
                       "fetched_at", call_hash(F.col("fields"), F.col("calendar")).alias("hash"))


def append_unseen_null_aware(spark: SparkSession, root: str) -> DataFrame:
    """Unseen hearing rows under the strict NOT IN rule."""
    calls = calls_ops.project_calls(read_table(spark, root, "call_feed"))
    return calls_ops.append_unseen_strict(calls, read_table(spark, root, "court_calls"))


def call_calendar_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every scraped hearing row with its case's stored calendar."""
    feed = read_table(spark, root, "call_feed").select(
        F.element_at("fields", F.lit("Case Number")).alias("case_number"), "calendar", "hash")
    return calls_ops.lookup_calendars(feed, read_table(spark, root, "court_cases")) \
        .select("case_number", "calendar", "hash")


def call_worklist(spark: SparkSession, root: str) -> DataFrame:
    """For every day on which hearing rows were fetched, the pages a run that
    day requests (divisions x the day and the next business days) and how
    many scraped rows each produced."""
    feed = read_table(spark, root, "call_feed")
    days = feed.select(F.to_date("fetched_at").alias("run_day")).distinct()
    return calls_ops.call_worklist(days, feed)


# -- reconcile status --------------------------------------------------------

def _incoming(spark: SparkSession, root: str) -> DataFrame:
    return materialize(dedup.keep_latest(read_table(spark, root, "case_feed").select("case_number", "fetched_at", "hash")))


def rescrape_status(spark: SparkSession, root: str) -> DataFrame:
    """Changed / unchanged / unknown for every re-fetched case."""
    return _status(_incoming(spark, root), read_table(spark, root, "court_cases"))


def rescrape_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of re-fetched cases per status."""
    st = rescrape_status(spark, root)
    return st.groupBy("status").agg(F.count(F.lit(1)).cast("long").alias("n"))


# -- quality -----------------------------------------------------------------

_CHILDREN = ("case_plaintiffs", "case_defendants", "case_attorneys", "case_activities")


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Required ledger columns holding null or blank values."""
    names = ("court_cases",) + _CHILDREN + ("court_calls",)
    return quality.not_null_report({n: read_table(spark, root, n) for n in names})


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Case numbers on more than one row of the ledger or of the feed."""
    return quality.duplicate_keys({"court_cases": read_table(spark, root, "court_cases"),
                                   "case_feed": read_table(spark, root, "case_feed")})


def orphan_children(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose case number has no stored case."""
    kids = {n: read_table(spark, root, n) for n in _CHILDREN + ("court_calls",)}
    return quality.orphan_children(read_table(spark, root, "court_cases"), kids)


# -- crawl health --------------------------------------------------------------

def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Running largest successful case number of each crawl, per fetch."""
    return crawl_health.high_water_marks(read_table(spark, root, "fetch_log"))


def miss_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Outstanding missing numbers past the high-water mark after each fetch."""
    return crawl_health.replay(read_table(spark, root, "fetch_log"), failures=False) \
        .select("crawl", "seq", "case_number", "misses", "last")


def failure_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Failing numbers since the last live success at the mark, after each fetch."""
    return crawl_health.replay(read_table(spark, root, "fetch_log"), misses=False) \
        .select("crawl", "seq", "case_number", "failures")


def crawl_alarms(spark: SparkSession, root: str, miss_limit: int = params.MISS_LIMIT,
                 failure_limit: int = params.FAILURE_LIMIT) -> DataFrame:
    """Where each crawl's run of misses or failures would stop it, and peaks."""
    replayed = crawl_health.replay(read_table(spark, root, "fetch_log"))
    return crawl_health.crawl_alarms(replayed, miss_limit, failure_limit)


def error_routing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fetch outcomes per crawl by alarm class."""
    return crawl_health.error_routing_counts(read_table(spark, root, "fetch_log"))


def time_budget_filter(spark: SparkSession, root: str, seconds: int = params.TIME_LIMIT_S) -> DataFrame:
    """Fetches of each crawl within the time budget from its first fetch."""
    return crawl_health.within_budget(read_table(spark, root, "fetch_log"), seconds)


def rescrape_table_shaping(spark: SparkSession, root: str) -> DataFrame:
    """Nested feed records split into tables through a surrogate key and
    resolved back to case numbers; returns every child row by kind."""
    return shaping.child_union(shaping.shape_tables(read_table(spark, root, "case_feed")))
