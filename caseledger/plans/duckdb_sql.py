"""DuckDB statements of what the jobs return, over the stored tables
registered as views under their own names. They state each result the plain
way (whole-crawl windows, full joins) and serve as an independent check of
the distributed implementations. Parameters are the jobs' defaults
(caseledger.plans.params)."""

# Default run stamp / "now", year, candidates per subdivision, top-k.
RUN_TS = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"
YEAR = "2025"
N_CANDIDATES = 1000
K = 3000

# Python's str.strip() white space, as an RE2 class.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _blank(x: str) -> str:
    return f"({x} is null or {_strip(x)} = '')"


def _rewrite(x: str) -> str:
    return (f"case when {x} like '__/__/____' then substr({x},7,4)||'-'||substr({x},1,2)||'-'||substr({x},4,2) "
            f"else {x} end")


def _lenient(x: str) -> str:
    v = _strip(x)
    d = (f"(case when regexp_full_match({v}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') then try_strptime({v}, '%m/%d/%Y') "
         f"when regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') then try_strptime({v}, '%Y-%m-%d') end)")
    return f"(case when year({d}) >= 1 then cast({d} as date) end)"


def _iso_lenient(x: str) -> str:
    return f"coalesce(strftime({_lenient(x)}, '%Y-%m-%d'), {x})"


def _sub(x: str) -> str:
    return (f"(case when substr({x},5,1)='1' then case when substr({x},5,2)='10' then substr({x},5,3) "
            f"else substr({x},5,2) end when substr({x},5,1)<>'C' then substr({x},5,1) end)")


def _serial_text(x: str, sub: str) -> str:
    return f"(case when {sub} is not null then substr({x}, 5+length({sub}), 7-length({sub})) else substr({x}, 7) end)"


def _serial(text: str) -> str:
    return f"(case when regexp_full_match({text}, '[0-9]+') then try_cast({text} as bigint) end)"


_DAYS = "86400000000.0"
_GAP = f"(epoch_us(scraped_at) - epoch_us(updated_at)) / {_DAYS}"
_RATE = (f"(select case when count(*) filter (where g > 0) > 0 then sum(case when g <> 0 then 1.0 / g end) "
         f"/ count(*) filter (where g > 0) end from (select {_GAP} as g from court_cases))")
_SCORES = (f"with g as (select case_number, court, {_GAP} as gap, "
           f"(epoch_us({RUN_TS}) - epoch_us(scraped_at)) / {_DAYS} as age from court_cases), "
           f"r as (select {_RATE} as rate) "
           f"select case_number, court, gap, age, case when r.rate is not null and r.rate <> 0 "
           f"and 3.0 / r.rate + gap <> 0 then 4.0 / (3.0 / r.rate + gap) * age end as score from g, r")
# Order that picks the kept record of a case: latest fetch, smallest hash,
# then every other field (nulls first) so that full ties resolve the same way
# as the library's ordering struct.
LATEST_ORDER = ("fetched_at desc, hash asc nulls last, calendar nulls first, filing_date nulls first, "
                "division nulls first, case_type nulls first, ad_damnum nulls first, plaintiffs nulls first, "
                "defendants nulls first, attorneys nulls first, events nulls first, court nulls first, "
                "source_file nulls first")
_KEPT = ("(select * from case_feed qualify row_number() over (partition by case_number "
         "order by " + LATEST_ORDER + ") = 1)")
_CALLS = ("fields['Case Number'] as case_number, fields['Division'] as division, fields['Plaintiff'] as plaintiff, "
          "fields['Defendant'] as defendant, fields['Court Date'] as court_date, fields['Room'] as room, "
          "fields['District'] as district, fields['Sequence #'] as sequence, calendar, fields['Time'] as time, "
          "fields['Call Type'] as call_type, hash")

FILING_DATE_REWRITE = f"select case_number, filing_date, {_rewrite('filing_date')} as rewritten from case_feed"
ACTIVITY_DATE_REWRITE = f"select case_number, date, {_rewrite('date')} as rewritten from case_activities"
LENIENT_DATE_PARSE = (
    f"select 'filing' as source, case_number, {_strip('filing_date')} as value, {_lenient('filing_date')} as parsed, "
    f"{_lenient('filing_date')} is null as bad from court_cases union all "
    f"select 'activity', case_number, {_strip('date')}, {_lenient('date')}, {_lenient('date')} is null from case_activities")
SUBDIVISION_DERIVATION = (f"select case_number, {_sub('case_number')} as derived, "
                          f"coalesce(subdivision, {_sub('case_number')}) as subdivision from court_cases")
SERIAL_EXTRACTION = (
    f"select case_number, year, serial_text, {_serial('serial_text')} as serial from ("
    f"select case_number, substr(case_number,1,4) as year, {_serial_text('case_number', _sub('case_number'))} "
    f"as serial_text from court_cases)")
TEXT_STRIP = (f"select e.key as key, regexp_replace(e.key, '^[: \\n]+|[: \\n]+$', '', 'g') as label, "
              f"e.value as value_raw, {_strip('e.value')} as value "
              f"from (select unnest(map_entries(fields)) as e from call_feed)")
CHANGE_RATE_ESTIMATE = (
    f"select case when count(*) filter (where g > 0) > 0 then sum(case when g <> 0 then 1.0 / g end) "
    f"/ count(*) filter (where g > 0) end as rate, count(*) filter (where g > 0) as n_positive, "
    f"count(*) filter (where g <> 0) as n_nonzero from (select {_GAP} as g from court_cases)")
REVISIT_PRIORITY_SCORES = _SCORES
REVISIT_RANKING = (f"select cast(row_number() over (order by score desc nulls last, case_number) as int) as rank, "
                   f"case_number, score from ({_SCORES}) s where court = 'civil' "
                   f"order by score desc nulls last, case_number limit {K}")
REVISIT_TOPK_PER_COURT = (
    f"select court, rank, case_number, score from (select court, cast(row_number() over (partition by court "
    f"order by score desc nulls last, case_number) as int) as rank, case_number, score from ({_SCORES}) s) "
    f"where rank <= {K}")
REVISIT_KEY_EXPORT = (f"select court, case_number from ({REVISIT_TOPK_PER_COURT}) "
                      f"where court in ('civil', 'chancery')")
RUN_SET_SELECTION = "select distinct * from subdivisions"
_FRONTIER = (
    f"with c as (select court, case_number, {_sub('case_number')} as sub from court_cases "
    f"where starts_with(case_number, '{YEAR}')), "
    f"s as (select court, case when court in ('civil','probate') then sub end as k, "
    f"{_serial(_serial_text('case_number', 'sub'))} as serial from c), "
    f"b as (select court, k, max(serial) as m from s group by all), "
    f"d as (select distinct * from subdivisions) "
    f"select d.court, d.subdivision, d.prefix, '{YEAR}' as year, cast(coalesce(b.m, 0) as bigint) as last, "
    f"d.first_serial, d.last_serial as end_serial, d.serial_width from d left join b on d.court = b.court "
    f"and (case when d.court in ('civil','probate') then d.subdivision end) is not distinct from b.k")
SERIAL_FRONTIER = f"select court, prefix, year, last as last_serial from ({_FRONTIER})"
CANDIDATE_NUMBERS = (
    f"with r as (select court, subdivision, prefix, serial_width, end_serial, "
    f"case when last > 0 then last else first_serial end as st from ({_FRONTIER})) "
    f"select court, subdivision, serial, '{YEAR}' || prefix || case when length(cast(serial as varchar)) >= serial_width "
    f"then cast(serial as varchar) else lpad(cast(serial as varchar), serial_width, '0') end as case_number "
    f"from (select *, unnest(generate_series(st + 1, least(end_serial, st + {N_CANDIDATES}))) as serial from r)")
KEEP_FIRST_PER_CASE = f"select case_number, hash, fetched_at, source_file, filing_date, calendar from {_KEPT}"
STALE_FEED_RECORDS = (
    f"select f.case_number, f.fetched_at, k.fetched_at as newest, f.hash is not distinct from k.hash as same_hash "
    f"from case_feed f join {_KEPT} k using (case_number) where f.fetched_at < k.fetched_at")
FLATTEN_PARTIES = " union all ".join(
    f"select case_number, fetched_at, '{role}' as role, cast(unnest(generate_series(1, len({arr}))) as int) as pos, "
    f"unnest({arr}) as name from case_feed"
    for role, arr in (("plaintiff", "plaintiffs"), ("defendant", "defendants"), ("attorney", "attorneys")))
FLATTEN_EVENTS = (
    "select case_number, fetched_at, pos, e.description as description, e.date as date, e.comments as comments "
    "from (select case_number, fetched_at, cast(unnest(generate_series(1, len(events))) as int) as pos, "
    "unnest(events) as e from case_feed)")
EVENTS_OLDEST_FIRST = "select case_number, fetched_at, list_reverse(events) as events_oldest_first from case_feed"
_REASON = (f"case when {_blank('case_number')} then 'missing_case_number' "
           f"when {_blank('filing_date')} or {_blank('division')} or {_blank('case_type')} or {_blank('court')} "
           f"then 'missing_field' when {_lenient('filing_date')} is null then 'bad_filing_date' "
           f"when court not in ('civil','chancery','probate','law') then 'unknown_court' end")
FEED_QUARANTINE = (f"select case_number, fetched_at, source_file, reason from "
                   f"(select *, {_REASON} as reason from case_feed) where reason is not null")
COURT_CALL_IMPORT = (f"select {_CALLS} from call_feed r where not exists "
                     f"(select 1 from court_calls t where t.hash = r.hash)")
APPEND_UNSEEN_NULL_AWARE = (f"select {_CALLS} from call_feed where hash is not null "
                            f"and hash not in (select hash from court_calls)")
COURT_CALL_IMPORT_STREAM = (
    f"select {_CALLS} from (select * from call_feed where hash is not null qualify row_number() over "
    f"(partition by hash order by fetched_at) = 1) r where not exists "
    f"(select 1 from court_calls t where t.hash = r.hash)")
CALL_CALENDAR_LOOKUP = (
    "select f.case_number, coalesce(c.calendar, f.calendar) as calendar, f.hash from "
    "(select fields['Case Number'] as case_number, calendar, hash from call_feed) f left join "
    "(select case_number, calendar from court_cases where calendar is not null and calendar <> '') c "
    "on f.case_number = c.case_number")
_STATUS = ("select a.case_number, case when b.case_number is null or a.hash is null or b.hash is null then 'unknown' "
           f"when a.hash <> b.hash then 'changed' else 'unchanged' end as status from {_KEPT} a "
           "left join court_cases b on a.case_number = b.case_number")
RESCRAPE_STATUS = _STATUS
RESCRAPE_STATUS_COUNTS = f"select status, count(*) as n from ({_STATUS}) group by status"
CASE_UPSERT = (
    f"with n as (select case_number, filing_date, division, case_type, coalesce(calendar, '') as calendar, "
    f"coalesce(ad_damnum, '') as ad_damnum, court, hash from {_KEPT}) "
    "select coalesce(n.case_number, o.case_number) as case_number, "
    + ", ".join(f"case when n.case_number is not null then n.{c} else o.{c} end as {c}" if c != "subdivision"
                else "o.subdivision"
                for c in ("filing_date", "division", "subdivision", "case_type", "calendar", "ad_damnum", "court", "hash"))
    + f", case when o.case_number is not null then o.scraped_at else {RUN_TS} end as scraped_at, "
    f"case when n.case_number is not null then {RUN_TS} else o.updated_at end as updated_at "
    "from court_cases o full outer join n on o.case_number = n.case_number")
CHILDREN_REPLACE = (f"select case_number, defendant from case_defendants where case_number not in "
                    f"(select case_number from {_KEPT}) union all "
                    f"select case_number, unnest(defendants) as defendant from {_KEPT}")


def _nightly(feed: str, run_ts: str) -> str:
    missing = " or ".join(_blank(c) for c in ("case_number", "filing_date", "division", "case_type", "court"))
    kept = (f"(select * from (select * from {feed}) where not ({missing}) qualify row_number() over "
            f"(partition by case_number order by {LATEST_ORDER}) = 1)")
    return (
        f"with n as (select case_number, {_rewrite('filing_date')} as filing_date, division, case_type, "
        f"coalesce(calendar, '') as calendar, coalesce(ad_damnum, '') as ad_damnum, court, hash from {kept}), "
        "u as (select coalesce(n.case_number, o.case_number) as case_number, "
        + ", ".join(f"case when n.case_number is not null then n.{c} else o.{c} end as {c}"
                    for c in ("filing_date", "division", "case_type", "calendar", "ad_damnum", "court", "hash"))
        + f", o.subdivision, case when o.case_number is not null then o.scraped_at else {run_ts} end as scraped_at, "
        f"case when n.case_number is not null then {run_ts} else o.updated_at end as updated_at "
        "from court_cases o full outer join n on o.case_number = n.case_number) "
        f"select case_number, filing_date, division, coalesce(subdivision, {_sub('case_number')}) as subdivision, "
        "case_type, calendar, ad_damnum, court, hash, scraped_at, updated_at from u")


NIGHTLY_INGEST = _nightly("case_feed", RUN_TS)
FEED_INGEST_STREAM = _nightly("case_feed", "(select max(fetched_at) from case_feed)")
TARGETED_INGEST = _nightly(
    f"(select * from case_feed where case_number in (select case_number from ({REVISIT_KEY_EXPORT})))", RUN_TS)
RESCRAPE_RECONCILE = (
    f"with k as (select * from (select * from case_feed where not ("
    + " or ".join(_blank(c) for c in ("case_number", "filing_date", "division", "case_type", "court"))
    + ")) qualify row_number() over (partition by case_number order by "
    + LATEST_ORDER + ") = 1), s as (select k.*, case when o.case_number is null or k.hash is null or o.hash is null "
    f"then 'unknown' when k.hash <> o.hash then 'changed' else 'unchanged' end as status from k "
    f"left join court_cases o on k.case_number = o.case_number) "
    "select o.case_number, "
    + ", ".join(f"case when s.status = 'changed' then {expr} else o.{c} end as {c}" if c != "subdivision"
                else "o.subdivision"
                for c, expr in (("filing_date", _iso_lenient("s.filing_date")), ("division", "s.division"),
                                ("subdivision", ""), ("case_type", "s.case_type"),
                                ("calendar", "coalesce(s.calendar, '')"), ("ad_damnum", "coalesce(s.ad_damnum, '')"),
                                ("court", "s.court"), ("hash", "s.hash")))
    + f", case when s.status in ('changed', 'unchanged') then {RUN_TS} else o.scraped_at end as scraped_at, "
    f"case when s.status = 'changed' then {RUN_TS} else o.updated_at end as updated_at "
    "from court_cases o left join s on o.case_number = s.case_number")

_REQUIRED = {"court_cases": ("case_number", "filing_date", "division", "calendar", "ad_damnum", "court"),
             "case_plaintiffs": ("case_number", "plaintiff"), "case_defendants": ("case_number", "defendant"),
             "case_attorneys": ("case_number", "attorney"), "case_activities": ("case_number", "date"),
             "court_calls": ("case_number",)}
NOT_NULL_VIOLATIONS = "select * from (" + " union all ".join(
    f"select '{t}' as table_name, '{c}' as column_name, count(*) filter (where {c} is null) as nulls, "
    f"count(*) filter (where {c} is not null and {_strip(c)} = '') as blanks from {t}"
    for t, cols in _REQUIRED.items() for c in cols) + ") where nulls > 0 or blanks > 0"
DUPLICATE_KEY_REPORT = " union all ".join(
    f"select '{t}' as table_name, case_number, count(*) as n, count(distinct hash) + "
    f"max(case when hash is null then 1 else 0 end) as variants from {t} group by case_number having count(*) > 1"
    for t in ("court_cases", "case_feed"))
ORPHAN_CHILDREN = " union all ".join(
    f"select '{t}' as table_name, case_number, count(*) as rows from {t} c where not exists "
    f"(select 1 from court_cases p where p.case_number = c.case_number) group by case_number"
    for t in ("case_plaintiffs", "case_defendants", "case_attorneys", "case_activities", "court_calls"))
LEDGER_EXPORT = " union all ".join(f"select '{t}' as table_name, count(*) as row_count from {t}"
                                   for t in ("court_cases", "case_plaintiffs", "case_defendants",
                                             "case_attorneys", "case_activities"))
FEED_JSON_LINES_EXPORT = (f"select case_number, calendar, filing_date, division, case_type, ad_damnum, plaintiffs, "
                          f"defendants, attorneys, events, court, hash from {_KEPT}")
STAGING_CSV_PROJECTION = (
    f"with k as {_KEPT} select 'cases' as projection, count(*) as row_count from k union all "
    + " union all ".join(f"select '{a}', coalesce(sum(len({a})), 0) from k"
                         for a in ("plaintiffs", "defendants", "attorneys", "events")))
RESCRAPE_TABLE_SHAPING = " union all ".join(
    [f"select '{t}' as kind, case_number, unnest({a}) as value, null::varchar as date, null::varchar as comments "
     f"from case_feed" for t, a in (("plaintiff", "plaintiffs"), ("defendant", "defendants"), ("attorney", "attorneys"))]
    + ["select 'event', case_number, e.description, e.date, e.comments from "
       "(select case_number, unnest(events) as e from case_feed)"])
ERROR_ROUTING_COUNTS = (
    "select crawl, outcome, count(*) as rows, count(distinct case_number) as keys from (select *, "
    "case http_status when 200 then 'ok' when 404 then 'miss' when 500 then 'failure' else 'logged' end as outcome "
    "from fetch_log) group by crawl, outcome")
TIME_BUDGET_FILTER = (
    "select l.* from fetch_log l join (select crawl, min(fetched_at) as st from fetch_log group by crawl) s "
    "using (crawl) where l.fetched_at < s.st + interval 21600 second")

_ORD = "seq, fetched_at, c, http_status, live"
_W = f"partition by crawl order by {_ORD} rows between unbounded preceding and current row"
_REPLAY = (
    "with log as (select distinct crawl, seq, fetched_at, case_number as c, http_status, live from fetch_log), "
    f"a as (select *, max(case when http_status = 200 then c end) over ({_W}) as maxs from log), "
    f"b as (select *, sum(case when http_status = 200 and live and c = maxs then 1 else 0 end) over ({_W}) "
    "as sess from a), "
    f"f as (select *, case when http_status = 404 and row_number() over (partition by crawl, c, http_status "
    f"order by {_ORD}) = 1 and (maxs is null or c > maxs) then 1 else 0 end as born, "
    f"case when http_status = 500 and row_number() over (partition by crawl, sess, c, http_status "
    f"order by {_ORD}) = 1 then 1 else 0 end as ff from b), "
    "bb as (select crawl, c as v from f where born = 1), "
    f"m as (select f.*, sum(born) over ({_W}) - coalesce((select count(*) from bb where bb.crawl = f.crawl "
    "and bb.v <= f.maxs), 0) as misses, "
    f"sum(ff) over (partition by crawl, sess order by {_ORD} rows between unbounded preceding and current row) "
    "as failures from f) ")
HIGH_WATER_MARK = (
    "select crawl, seq, max(case when http_status = 200 then case_number end) over (partition by crawl order by seq "
    "range between unbounded preceding and current row) as last from (select distinct * from fetch_log)")
MISS_RUN_COUNTS = _REPLAY + "select crawl, seq, c as case_number, misses, maxs as last from m"
FAILURE_RUN_COUNTS = _REPLAY + "select crawl, seq, c as case_number, failures from m"
CRAWL_ALARMS = _REPLAY + (
    ", al as (select crawl, seq as alarm_seq, case when misses > 50 then 'misses' else 'failures' end as alarm "
    f"from m where misses > 50 or failures > 20 qualify row_number() over (partition by crawl order by {_ORD}) = 1) "
    "select p.crawl, al.alarm_seq, al.alarm, p.peak_misses, p.peak_failures from (select crawl, "
    "max(misses) as peak_misses, max(failures) as peak_failures from m group by crawl) p left join al using (crawl)")
CRAWL_ALARMS_STREAM = CRAWL_ALARMS
_CALL_DIVISION = _strip("fields['Division']")
_CALL_DATE = _strip("fields['Court Date']")
CALL_WORKLIST = (
    "with d as (select distinct cast(fetched_at as date) as run_day from call_feed), "
    "v as (select * from (values ('CV'), ('CH'), ('PB')) t(division)), "
    "s as (select run_day, cast(x as date) as day from d, unnest(generate_series(cast(run_day as timestamp), "
    "cast(run_day as timestamp) + interval 14 day, interval 1 day)) t(x)), "
    "k as (select run_day, day, row_number() over (partition by run_day order by day) as position from s "
    "where day = run_day or isodow(day) <= 5), "
    f"c as (select {_CALL_DIVISION} as division, {_CALL_DATE} as court_date, "
    "count(*) as n from call_feed group by all) "
    "select k.run_day, v.division, cast(k.position as int) as position, strftime(k.day, '%-m/%-d/%Y') as court_date, "
    "coalesce(c.n, 0) as scraped_rows from k cross join v left join c on c.division = v.division "
    "and c.court_date = strftime(k.day, '%-m/%-d/%Y') where k.position <= 6")
