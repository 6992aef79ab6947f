"""Change rates, revisit plans, backtests and ledger comparison against plain Python."""

import datetime as dt
import math
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from caseledger.operators import change_model, crawl_health, ledger_digest, outcomes
from caseledger.plans import ingest, jobs
from caseledger.schemas import CASE_ACTIVITIES, COURT_CALLS
from caseledger.sources.tables import read_table

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 1, 1, tzinfo=UTC)
LOG = "crawl long, seq long, fetched_at timestamp, case_number string, http_status int, live boolean"


def day(days):
    return T0 + dt.timedelta(days=days)


def likeliest(intervals):
    """Rate of (days, changed) pairs by bisection."""
    changed, same = ([d for d, c in intervals if c == x] for x in (True, False))
    if not changed or not same:
        return 0.0 if same else None
    low, high = 0.0, 1e9
    for _ in range(300):
        mid = (low + high) / 2
        if sum(d / math.expm1(mid * d) if mid * d < 700 else 0 for d in changed) > sum(same):
            low = mid
        else:
            high = mid
    return low


def test_known_rates_are_recovered(spark):
    """Simulated fetches at irregular intervals of cases that change at known rates."""
    rng = random.Random(1)
    rows = []
    for court, rate in (("civil", 0.02), ("law", 0.5), ("still", 0.0), ("busy", 1e4)):
        for _ in range(4000):
            days = rng.expovariate(0.2) + 1e-3
            rows.append((court, days, rng.random() < -math.expm1(-rate * days)))
    found = {r.court: r.rate for r in change_model.likeliest_rates(spark.createDataFrame(rows, "court string, days double, changed boolean")).collect()}
    assert found["civil"] == pytest.approx(0.02, rel=0.1) and found["law"] == pytest.approx(0.5, rel=0.1)
    assert found["still"] == 0 and (found["busy"] is None or found["busy"] > 100)
    assert change_model.likeliest_rates(spark.createDataFrame([], "court string, days double, changed boolean")).collect() == []


def up_to_date(rate, visits):
    return visits / rate * -math.expm1(-rate / visits) if visits else 0.0


def replayed(log, limit):
    """Crawls stopped, rows fetched, missing, found and lost numbers under a limit."""
    stopped = fetches = missing = 0
    found, every = set(), set()
    for crawl in {r[0] for r in log}:
        last, misses, open_ = None, set(), True
        for _, _, _, number, status, _ in sorted({r for r in log if r[0] == crawl}, key=lambda r: (r[1], r[2], r[3], r[4], r[5])):
            if status == 200:
                every.add((crawl, number))
            if not open_:
                continue
            fetches += 1
            missing += status == 404
            if status == 200:
                found.add((crawl, number))
                if last is None or number >= last:
                    last = number
                    misses = {m for m in misses if m > last}
            elif status == 404 and (last is None or number > last):
                misses.add(number)
            if len(misses) > limit:
                stopped, open_ = stopped + 1, False
    return stopped, fetches, missing, len(found), len(every - found)


def test_rows_of_one_seq_see_each_others_successes(spark):
    log = spark.createDataFrame([(1, 1, T0, "20250001", 404, True), (1, 2, T0, "20250003", 200, True), (1, 2, day(1), "20250002", 404, True),
                                 (1, 2, day(-1), "20250004", 404, True), (1, 3, T0, "20250001", 200, True), (2, 1, T0, "20250009", 200, True)], LOG)
    assert sorted(map(str, map(tuple, crawl_health.high_water_marks(log, chunk=2).collect()))) == sorted(map(str, [
        (1, 1, None), (1, 2, "20250003"), (1, 2, "20250003"), (1, 2, "20250003"), (1, 3, "20250003"), (2, 1, "20250009")]))


def test_outcomes_of_hearings(spark):
    def calls(*rows):
        return spark.createDataFrame([(n, *[None] * 3, d, *[None] * 6, h) for n, d, h in rows], COURT_CALLS)

    docket = spark.createDataFrame([("1", "2025-01-05", "b", None), ("1", "01/05/2025", "a", ""), ("1", "1/5/2025", None, ""), ("1", "2025-01-03", "early", ""),
                                    ("1", "N/A", "never", ""), ("2", "2025-02-01", None, "")], CASE_ACTIVITIES)
    found = outcomes.hearing_outcomes(calls(("1", "1/4/2025", "h"), ("1", "1/4/2025", "h"), ("1", "1/3/2025", "i"), ("1", "1/6/2025", "j"), ("1", "soon", "k"),
                                            ("2", " 1/31/2025", "l"), ("3", None, "m")), docket).collect()
    d = dt.date
    assert sorted(((r.hash, r.hearing_date, r.outcome_date, r.days, r.entries, r.descriptions) for r in found), key=str) == sorted([
        ("h", d(2025, 1, 4), d(2025, 1, 5), 1, 3, ["a", "b"]), ("h", d(2025, 1, 4), d(2025, 1, 5), 1, 3, ["a", "b"]),
        ("i", d(2025, 1, 3), d(2025, 1, 3), 0, 1, ["early"]), ("j", d(2025, 1, 6), None, None, 0, []), ("k", None, None, None, 0, []),
        ("l", d(2025, 1, 31), d(2025, 2, 1), 1, 1, []), ("m", None, None, None, 0, [])], key=str)


def contents(tables):
    """Each case's rows in each table, without the times of fetches."""
    out = defaultdict(Counter)
    for name, rows in tables.items():
        columns = [c for c in sorted(rows.columns) if c not in ledger_digest.LEFT_OUT]
        for r in rows.collect():
            out[r.case_number][(name, *((r[c] or "") for c in columns))] += 1
    return out


def test_only_ranges_with_a_difference_are_read(spark, sf001):
    old = ingest.read_ledger(spark, sf001)
    out = tempfile.mkdtemp(prefix="digests-")
    number = old["court_cases"].agg(F.min("case_number")).first()[0]
    new = {**old, "court_cases": old["court_cases"].withColumn("division", F.when(F.col("case_number") == number, "other").otherwise(F.col("division")))}
    for name, tables in (("old", old), ("new", new)):
        ledger_digest.write_digests(tables, f"{out}/{name}", 16)
    assert len(ledger_digest.differing_ranges(spark, f"{out}/old", f"{out}/new")) == 1
    assert ledger_digest.differences(spark, f"{out}/old", f"{out}/new").collect() == [(number, "changed", ["court_cases"])]
    assert ledger_digest.differences(spark, f"{out}/old", f"{out}/old").collect() == []


def test_records_with_a_bad_date_are_loadable(spark, odd_dir):
    held_back = {"missing_case_number", "missing_field"}
    reasons = Counter(r.reason for r in jobs.feed_quarantine(spark, odd_dir).collect())
    good, _ = ingest.split_quarantine(feed := read_table(spark, odd_dir, "case_feed"))
    assert good.count() == feed.count() - sum(n for r, n in reasons.items() if r in held_back)
