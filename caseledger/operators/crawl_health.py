"""Replaying crawl fetch logs: high-water mark, runs of misses and failures.

Per crawl, in fetch order, the crawler keeps
  last     - the largest successfully fetched case number (text order);
  misses   - numbers answered 404 beyond ``last``; a success at or above
             ``last`` drops the misses at or below it;
  failures - numbers answered 500; a live success at or above ``last``
             empties the set.
A crawl stops when more than 50 misses or 20 failures are outstanding.

The sets never need to be materialised:
  last(r)     = running max of successful numbers
  misses(r)   = born(r) - killed(r): a number is *born* at its first 404 when it
                is above ``last``; it dies once ``last`` reaches it, so
                killed(r) = #born numbers <= last(r)
  failures(r) = first failures of a number since the latest reset, i.e.
                E(r) - E(latest reset), E = running count of first failures.
Every running value is a prefix max or prefix sum, computed in two levels so
that no task ever holds a whole crawl: a window inside fixed seq-range
chunks, plus a carry from a small per-chunk table joined on the keys the
chunk window is already partitioned by. Placing born numbers into value
ranges probes the per-chunk bounds table (one row per chunk: total rows /
chunk size plus one per crawl). Exact repeated rows count
once; rows sharing a seq are ordered by fetch time, number, status, liveness.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from caseledger.session import materialize

# Rows of one crawl handled by one window task (a seq range).
DEFAULT_CHUNK = 1 << 20
# Length, in seq, of the stretches of a crawl that are condensed on their own.
DEFAULT_STRETCH = 1 << 16
ROW_KEY = ["crawl", "seq", "fetched_at", "case_number", "http_status", "live"]
_ORDER = ["seq", "fetched_at", "case_number", "http_status", "live"]
_UNB = Window.unboundedPreceding


def outcome(status: Column) -> Column:
    """Alarm class of a fetch: 200 ok, 404 miss, 500 failure, else logged."""
    return (F.when(status == 200, F.lit("ok")).when(status == 404, F.lit("miss"))
            .when(status == 500, F.lit("failure")).otherwise(F.lit("logged")))


def _prefix(df: DataFrame, specs: dict[str, tuple[str, Column]], upto: int = 0) -> DataFrame:
    """Add running aggregates over each crawl in fetch order, up to the row itself
    or, with ``upto`` -1, the one before it.

    ``specs`` maps output name -> ('max' | 'sum', value column).
    """
    w_local = Window.partitionBy("crawl", "chunk").orderBy(*_ORDER).rowsBetween(_UNB, upto)
    w_prev = Window.partitionBy("crawl").orderBy("chunk").rowsBetween(_UNB, -1)
    agg = {"max": F.max, "sum": F.sum}
    local = df
    totals = []
    carries = []
    for name, (how, value) in specs.items():
        local = local.withColumn(f"_v_{name}", value)
        local = local.withColumn(f"_l_{name}", agg[how](F.col(f"_v_{name}")).over(w_local))
        totals.append(agg[how](F.col(f"_v_{name}")).alias(f"_t_{name}"))
        carries.append(agg[how](F.col(f"_t_{name}")).over(w_prev).alias(f"_c_{name}"))
    per_chunk = local.groupBy("crawl", "chunk").agg(*totals).select("crawl", "chunk", *carries)
    out = local.join(per_chunk, ["crawl", "chunk"], "left")
    for name, (how, _) in specs.items():
        if how == "max":
            combined = F.greatest(F.col(f"_l_{name}"), F.col(f"_c_{name}"))
        else:
            combined = F.coalesce(F.col(f"_l_{name}"), F.lit(0)) + F.coalesce(F.col(f"_c_{name}"), F.lit(0))
        out = out.withColumn(name, combined)
    drop = [c for c in out.columns if c.startswith(("_v_", "_l_", "_c_"))]
    return out.drop(*drop)


def _first_rows(rows: DataFrame, keys: list[str], flag: Column | None, name: str) -> DataFrame:
    """Mark with ``name`` = 1 the first row (fetch order) of every ``keys``
    group among ``rows`` (when ``flag`` holds at that first row). A grouped
    min plus a join on the row identity: no group is ever held by one task."""
    order = F.struct(*[F.col(c) for c in _ORDER] + [F.col(c) for c in ROW_KEY if c not in _ORDER and c not in keys])
    firsts = rows.groupBy(*keys).agg(F.min(F.struct(order.alias("o"), (flag if flag is not None else F.lit(True)).alias("f"))).alias("m"))
    firsts = firsts.filter(F.col("m.f")).select(
        *keys, *[F.col("m.o")[c].alias(c) for c in ROW_KEY if c not in keys], F.lit(1).alias(name))
    return firsts.select(*ROW_KEY, name)


def running_max_success(fetch_log: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """One row per distinct fetch with ``last``, the running largest
    successfully fetched number of its crawl (text order), plus ``chunk``."""
    rows = fetch_log.select(*ROW_KEY).distinct().withColumn("chunk", F.floor(F.col("seq") / F.lit(chunk)))
    ok = F.col("http_status") == 200
    return _prefix(rows, {"last": ("max", F.when(ok, F.col("case_number")))})


def high_water_marks(fetch_log: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """One row per distinct fetch with ``last``, the largest successfully fetched
    number of its crawl up to its ``seq``. Rows that share a seq see one another."""
    together = Window.partitionBy("crawl", "seq")
    return running_max_success(fetch_log, chunk).select("crawl", "seq", F.max("last").over(together).alias("last"))


def replay(fetch_log: DataFrame, chunk: int = DEFAULT_CHUNK, misses: bool = True,
           failures: bool = True) -> DataFrame:
    """One row per distinct fetch with ``last``, ``misses`` and ``failures``
    after it (plus the row's own columns). A count that is not asked for is
    not computed (its column is null)."""
    rows = running_max_success(fetch_log, chunk)
    ok = F.col("http_status") == 200
    is_record = ok & (F.col("case_number") == F.col("last"))
    reset = is_record & F.col("live")
    if failures:
        rows = materialize(_prefix(rows, {"sess": ("sum", reset.cast("long"))}))
        # First failure of a number within a reset session.
        first_fail = _first_rows(rows.filter(F.col("http_status") == 500),
                                 ["crawl", "sess", "case_number"], None, "ff")
        rows = rows.join(first_fail, ROW_KEY, "left").fillna(0, ["ff"])
    elif misses:
        rows = materialize(rows)
    if misses:
        # First miss of a number in the crawl, born when it lies beyond the
        # high-water mark.
        born = _first_rows(rows.filter(F.col("http_status") == 404), ["crawl", "case_number"],
                           F.col("last").isNull() | (F.col("case_number") > F.col("last")), "born")
        rows = rows.join(born, ROW_KEY, "left").fillna(0, ["born"])
    sums = {}
    if failures:
        sums["e"] = ("sum", F.col("ff").cast("long"))
    if misses:
        sums["b"] = ("sum", F.col("born").cast("long"))
    if sums:
        rows = materialize(_prefix(rows, sums))

    final = {}
    if misses:
        # killed(record) = #born numbers <= the record's number, resolved per
        # value range: chunk k's records span (cm(k-1), cm(k)], cm = running
        # max at the end of chunk k.
        bounds = rows.groupBy("crawl", "chunk").agg(F.max("last").alias("cm"))
        w_prev = Window.partitionBy("crawl").orderBy("chunk").rowsBetween(_UNB, -1)
        bounds = bounds.select("crawl", "chunk", "cm", F.max("cm").over(w_prev).alias("cm_prev"))
        born_vals = rows.filter(F.col("born") == 1).select("crawl", F.col("case_number").alias("v"))
        b = bounds.filter("cm is not null").select(F.col("crawl").alias("b_crawl"), "chunk", "cm", "cm_prev")
        placed = (born_vals.join(b, (F.col("crawl") == F.col("b_crawl")) & (F.col("cm") >= F.col("v"))
                                 & (F.col("cm_prev").isNull() | (F.col("cm_prev") < F.col("v"))), "inner")
                  .select("crawl", "chunk", "v"))
        per_chunk = placed.groupBy("crawl", "chunk").agg(F.count(F.lit(1)).alias("n"))
        before = per_chunk.select("crawl", "chunk", F.sum("n").over(w_prev).alias("n_before"))
        records = rows.filter(is_record).select(*ROW_KEY, "chunk", F.col("case_number").alias("v"))
        mixed = (records.select("crawl", "chunk", "v",
                                *[F.col(c).alias("r_" + c) for c in ROW_KEY if c != "crawl"],
                                F.lit(1).alias("kind"))
                 .unionByName(placed.select("crawl", "chunk", "v", F.lit(0).alias("kind")),
                              allowMissingColumns=True))
        w_val = Window.partitionBy("crawl", "chunk").orderBy("v", "kind").rowsBetween(_UNB, 0)
        counted = (mixed.withColumn("k_in", F.sum(1 - F.col("kind")).over(w_val))
                   .filter(F.col("kind") == 1)
                   .join(before, ["crawl", "chunk"], "left")
                   .select("crawl", *[F.col("r_" + c).alias(c) for c in ROW_KEY if c != "crawl"],
                           (F.col("k_in") + F.coalesce(F.col("n_before"), F.lit(0))).alias("kc")))
        rows = rows.join(counted, ROW_KEY, "left")
        final["killed"] = ("max", F.col("kc"))
    if failures:
        final["e_reset"] = ("max", F.when(reset, F.col("e")))
    if final:
        rows = _prefix(rows, final)
    miss_col = ((F.col("b") - F.coalesce(F.col("killed"), F.lit(0))).cast("long") if misses
                else F.lit(None).cast("long"))
    fail_col = ((F.col("e") - F.coalesce(F.col("e_reset"), F.lit(0))).cast("long") if failures
                else F.lit(None).cast("long"))
    return rows.select(*ROW_KEY, "last", miss_col.alias("misses"), fail_col.alias("failures"))


def stretch_of(length: int = DEFAULT_STRETCH) -> Column:
    """The stretch of its crawl that a fetch belongs to."""
    return F.floor(F.col("seq") / F.lit(length)).alias("stretch")


def condense(fetch_log: DataFrame, length: int = DEFAULT_STRETCH) -> DataFrame:
    """The fetches that can matter to the alarms and peaks of their crawl, whatever
    was fetched before or after their stretch. Their replay gives the same alarms.

    Left out are, within a stretch: successes below an earlier one, and those that the
    next remaining fetch outdoes; misses at or below an earlier success, and repeated
    ones; failures repeated since the last success that may empty the set. A stretch
    keeps its first fetch, so that every crawl stays. Condensed stretches may be put
    together and condensed again as longer ones. A late fetch needs its own stretch
    condensed again from all fetches of it, since it can revive one left out."""
    stretch = ["crawl", "stretch"]
    in_order = Window.partitionBy(*stretch).orderBy(*_ORDER)
    so_far = in_order.rowsBetween(_UNB, 0)
    status, number = F.col("http_status"), F.col("case_number")
    rows = fetch_log.select(*ROW_KEY, stretch_of(length)).distinct()
    rows = rows.withColumn("top", F.max(F.when(status == 200, number)).over(so_far))
    rows = rows.withColumn("leads", F.coalesce((status == 200) & (number == F.col("top")), F.lit(False)))
    rows = rows.withColumn("resets", F.sum((F.col("leads") & F.col("live")).cast("int")).over(so_far))
    repeats = Window.partitionBy(*stretch, "http_status", "case_number", F.when(status == 500, F.col("resets"))).orderBy(*_ORDER)
    rows = rows.select("*", F.row_number().over(in_order).alias("place"), F.row_number().over(repeats).alias("time"))
    missed = (status == 404) & (F.col("top").isNull() | (number > F.col("top")))
    rows = rows.filter((F.col("place") == 1) | F.col("leads") | ((F.col("time") == 1) & (missed | (status == 500))))
    outdone = F.lead(F.col("leads") & F.col("live")).over(in_order) | (F.lead("leads").over(in_order) & ~F.col("live"))
    rows = rows.withColumn("outdone", F.col("leads") & F.coalesce(outdone, F.lit(False)))
    return rows.filter(~F.col("outdone")).select(*ROW_KEY, "stretch")


def crawl_alarms(replayed: DataFrame, miss_limit: int = 50, failure_limit: int = 20) -> DataFrame:
    """Per crawl: the first seq after which misses > miss_limit or failures >
    failure_limit, which alarm it was, and the peak set sizes over the crawl."""
    over = (F.col("misses") > miss_limit) | (F.col("failures") > failure_limit)
    kind = F.when(F.col("misses") > miss_limit, F.lit("misses")).otherwise(F.lit("failures"))
    first = F.min(F.when(over, F.struct(*[F.col(c) for c in _ORDER], kind.alias("alarm"))))
    per = replayed.groupBy("crawl").agg(
        first.alias("f"), F.max("misses").alias("peak_misses"), F.max("failures").alias("peak_failures"))
    return per.select("crawl", F.col("f.seq").alias("alarm_seq"), F.col("f.alarm").alias("alarm"),
                      F.col("peak_misses").cast("long").alias("peak_misses"),
                      F.col("peak_failures").cast("long").alias("peak_failures"))


def backtest_miss_limits(fetch_log: DataFrame, highest: int, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """What each limit of outstanding misses from 1 to ``highest`` would have cost and
    found: crawls ``stopped``, ``fetches``, ``missing`` ones, numbers ``found`` and ``lost``.

    A crawl gets to a row under every limit that no row before it exceeds. So one
    replay tells the least limit that each row and each found number need, and
    counting these gives the result of all limits."""
    rows = replay(fetch_log, chunk, failures=False).withColumn("chunk", F.floor(F.col("seq") / F.lit(chunk)))
    rows = materialize(_prefix(rows, {"needs": ("max", F.col("misses"))}, -1).select(
        "crawl", "case_number", "http_status", "misses", F.coalesce("needs", F.lit(0)).alias("needs")))
    parts = (rows.select("needs", F.lit(1).alias("fetches"), (F.col("http_status") == 404).cast("int").alias("missing")),
             rows.filter("http_status = 200").groupBy("crawl", "case_number").agg(F.min("needs").alias("needs")).select(
                 "needs", F.lit(1).alias("found")),
             rows.groupBy("crawl").agg(F.max("misses").alias("needs")).select("needs", F.lit(1).alias("crawls")))
    counts = ("fetches", "missing", "found", "crawls")
    # At most ``highest`` + 2 rows.
    needs = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (
        p.groupBy(F.least("needs", F.lit(highest + 1)).alias("needs")).agg(*(F.sum(c).alias(c) for c in p.columns[1:])) for p in parts))
    limits = fetch_log.sparkSession.range(1, highest + 1).select(F.col("id").cast("int").alias("miss_limit"))
    within = F.col("needs") <= F.col("miss_limit")
    kept = {c: F.coalesce(F.sum(F.when(within, F.col(c))), F.lit(0)).cast("bigint") for c in counts}
    every = {c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint") for c in counts}
    return limits.join(F.broadcast(needs), F.lit(True), "left").groupBy("miss_limit").agg(
        (every["crawls"] - kept["crawls"]).alias("stopped"), kept["fetches"].alias("fetches"), kept["missing"].alias("missing"),
        kept["found"].alias("found"), (every["found"] - kept["found"]).alias("lost"))


def error_routing_counts(fetch_log: DataFrame) -> DataFrame:
    """Rows and distinct numbers per (crawl, outcome class)."""
    return (fetch_log.withColumn("outcome", outcome(F.col("http_status")))
            .groupBy("crawl", "outcome")
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.count_distinct("case_number").cast("long").alias("keys")))


def within_budget(fetch_log: DataFrame, limit_s: int, start: Column | None = None) -> DataFrame:
    """Fetches before start + limit_s seconds; start = the crawl's first
    fetch unless given. The per-crawl start is an aggregate joined back."""
    if start is None:
        starts = fetch_log.groupBy("crawl").agg(F.min("fetched_at").alias("_start"))
        joined = fetch_log.join(starts, "crawl", "inner")
    else:
        joined = fetch_log.withColumn("_start", start)
    deadline = F.col("_start") + F.make_interval(secs=F.lit(limit_s))
    return joined.filter(F.col("fetched_at") < deadline).select(*fetch_log.columns)
