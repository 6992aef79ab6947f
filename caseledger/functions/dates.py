"""Date rules: the strict positional rewrite used at load and a lenient parser."""

from pyspark.sql import Column, functions as F

from caseledger.functions.text import strip_ws


def rewrite_slash_date(col: Column) -> Column:
    """MM/DD/YYYY -> YYYY-MM-DD by position.

    Applies only when the value is exactly ten characters with '/' third and
    sixth; digits are not checked ('ab/cd/efgh' -> 'efgh-ab-cd'). Any other
    value, including '3/7/2019' and ISO dates, is returned unchanged, so the
    rewrite is idempotent.
    """
    return F.when(
        col.like("__/__/____"),
        F.concat(F.substring(col, 7, 4), F.lit("-"), F.substring(col, 1, 2),
                 F.lit("-"), F.substring(col, 4, 2)),
    ).otherwise(col)


def parse_date_lenient(col: Column) -> Column:
    """Calendar date named by M/D/YYYY (one or two digit month and day) or
    YYYY-MM-DD after stripping white space; null when not a real date."""
    v = strip_ws(col)
    parsed = (
        F.when(v.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(v, "M/d/yyyy"))
        .when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(v, "yyyy-MM-dd"))
    )
    # Year zero is not a calendar year.
    return F.when(F.year(parsed) >= 1, parsed)


def iso_date_lenient(col: Column) -> Column:
    """Lenient date written as YYYY-MM-DD; unreadable text is kept as it is."""
    parsed = parse_date_lenient(col)
    return F.when(parsed.isNotNull(), F.date_format(parsed, "yyyy-MM-dd")).otherwise(col)


def days_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in fractional days, microsecond exact."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(86_400_000_000.0)


def business_days(day: Column, n: int) -> Column:
    """``day`` itself (even on a weekend) followed by the next ``n`` weekdays:
    an array of n + 1 dates. Two weeks plus a weekend always hold n weekdays
    for n <= 5; the window grows with n."""
    span = F.sequence(day, F.date_add(day, 2 * n + 4))
    keep = F.filter(span, lambda d: (d == day) | (F.weekday(d) < 5))
    return F.slice(keep, 1, n + 1)


def slash_date(day: Column) -> Column:
    """A date as M/D/YYYY without zero padding (the schedule's own form)."""
    return F.date_format(day, "M/d/yyyy")
