"""White-space and label stripping as the page extractor applies it."""

from pyspark.sql import Column, functions as F

# The characters Python's str.strip() removes: tab, newline, vertical tab,
# form feed, carriage return, the file/group/record/unit separators 0x1C-0x1F,
# space, next line, no-break space, Ogham space mark, en quad .. hair space,
# line separator, paragraph separator, narrow no-break space, medium
# mathematical space, ideographic space.
WHITESPACE_CLASS = (r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A"
                    r"\u2028\u2029\u202F\u205F\u3000]")

# Characters stripped from both ends of an activity-table label.
LABEL_CHARS = ": \n"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; '' stays ''; null stays null."""
    return F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def strip_label(col: Column) -> Column:
    """Remove every leading and trailing ':', space and newline."""
    return F.btrim(col, F.lit(LABEL_CHARS))


def is_blank(col: Column) -> Column:
    """True for null, '' or white space only."""
    return col.isNull() | (strip_ws(col) == "")


def is_blank_text(col: Column) -> Column:
    """True for '' or white space only (null gives false)."""
    return F.coalesce(strip_ws(col) == "", F.lit(False))
