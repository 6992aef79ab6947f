"""Case-number grammar: YYYY + subdivision prefix + zero-padded serial."""

from pyspark.sql import Column, functions as F


def derive_subdivision(case_number: Column) -> Column:
    """Subdivision from the case number.

    Fifth char '1': three chars when chars 5-6 are '10', else two; otherwise
    the fifth char alone unless it is 'C' (chancery has no subdivision).
    Shorter numbers give what exists ('' for a four-character number).
    """
    c5 = F.substring(case_number, 5, 1)
    return (
        F.when(c5 == "1",
               F.when(F.substring(case_number, 5, 2) == "10", F.substring(case_number, 5, 3))
               .otherwise(F.substring(case_number, 5, 2)))
        .when(c5 != "C", c5)
    )


def serial_text(case_number: Column, subdivision: Column) -> Column:
    """The serial digits after year and subdivision.

    With a subdivision: the ``7 - len(sub)`` characters after it. Without one
    (chancery): everything after the sixth character, so serials wider than
    five digits are read in full.
    """
    return (
        F.when(subdivision.isNotNull(),
               case_number.substr(F.length(subdivision) + 5, 7 - F.length(subdivision)))
        .otherwise(case_number.substr(F.lit(7), F.length(case_number)))
    )


def serial_number(text: Column) -> Column:
    """Serial text as a number; null unless it is all digits."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("long"))


def format_case_number(year: Column, prefix: Column, serial: Column, width: Column) -> Column:
    """year + prefix + serial left-padded with '0' to ``width``; wider serials
    are written in full, never cut."""
    s = serial.cast("string")
    return F.concat(year.cast("string"), prefix,
                    F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0")))


def court_of_case_number(case_number: Column) -> Column:
    """Court implied by the number: CH chancery, P probate, L law, else civil."""
    return (
        F.when(F.substring(case_number, 5, 2) == "CH", F.lit("chancery"))
        .when(F.substring(case_number, 5, 1) == "P", F.lit("probate"))
        .when(F.substring(case_number, 5, 1) == "L", F.lit("law"))
        .otherwise(F.lit("civil"))
    )
