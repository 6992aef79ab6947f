"""Column functions on small hand-built rows, odd values included."""

from pyspark.sql import functions as F

from caseledger.functions.case_numbers import (court_of_case_number, derive_subdivision, format_case_number,
                                               serial_number, serial_text)
from caseledger.functions.dates import days_between, iso_date_lenient, parse_date_lenient, rewrite_slash_date
from caseledger.functions.text import is_blank, strip_label, strip_ws


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strict_rewrite_by_position(spark):
    values = ["03/07/2019", "ab/cd/efgh", "3/7/2019", "2019-03-07", "N/A", "00/00/0000", "", None, "03/07/20199"]
    assert one_col(spark, values, rewrite_slash_date) == [
        "2019-03-07", "efgh-ab-cd", "3/7/2019", "2019-03-07", "N/A", "0000-00-00", "", None, "03/07/20199"]


def test_strict_rewrite_is_idempotent(spark):
    values = ["03/07/2019", "ab/cd/efgh", "1/2/2024", "N/A"]
    once = one_col(spark, values, rewrite_slash_date)
    assert one_col(spark, once, rewrite_slash_date) == once


def test_lenient_parse(spark):
    values = ["3/7/2019", " 03/07/2019\n", "2019-03-07", "13/45/2015", "00/00/0000", "N/A", "2019-3-7", None, ""]
    got = one_col(spark, values, lambda c: F.date_format(parse_date_lenient(c), "yyyy-MM-dd"))
    assert got == ["2019-03-07", "2019-03-07", "2019-03-07", None, None, None, None, None, None]
    assert one_col(spark, ["3/7/2019", "junk"], iso_date_lenient) == ["2019-03-07", "junk"]


def test_subdivision_derivation(spark):
    values = ["20192001234", "20191010001", "20191040001", "20191100001", "20191700001", "2021CH04512",
              "2021CH123456", "2020P000871", "2016L999950", "2019", None]
    assert one_col(spark, values, derive_subdivision) == [
        "2", "101", "104", "11", "17", None, None, "P", "L", "", None]


def test_serials(spark):
    df = spark.createDataFrame(
        [("20192001234",), ("20191011001",), ("2021CH04512",), ("2021CH123456",), ("2020P000871",), ("2019C0",)],
        "cn string")
    sub = derive_subdivision(F.col("cn"))
    rows = df.select(serial_text(F.col("cn"), sub).alias("t")).select(
        "t", serial_number(F.col("t")).alias("n")).collect()
    assert [(r.t, r.n) for r in rows] == [
        ("001234", 1234), ("1001", 1001), ("04512", 4512), ("123456", 123456), ("000871", 871), ("", None)]
    bad = spark.createDataFrame([("12a",), ("",), (None,)], "t string")
    assert [r[0] for r in bad.select(serial_number(F.col("t"))).collect()] == [None, None, None]


def test_format_widens_and_pads(spark):
    df = spark.createDataFrame([(2021, "CH", 4512, 5), (2021, "CH", 123456, 5), (2019, "2", 7, 6),
                                (2019, "101", 9999, 4)], "y int, p string, s long, w int")
    got = [r[0] for r in df.select(format_case_number(F.col("y"), F.col("p"), F.col("s"), F.col("w"))).collect()]
    assert got == ["2021CH04512", "2021CH123456", "20192000007", "20191019999"]


def test_court_of_number(spark):
    values = ["2021CH04512", "2020P000871", "2016L999950", "20192001234"]
    assert one_col(spark, values, court_of_case_number) == ["chancery", "probate", "law", "civil"]


def test_strip_matches_python(spark):
    # Made-up scraped values with Unicode white space at both ends.
    values = ["  a b \n", " 　name ", "\t", "", "x", "​x​", None]
    expected = [v.strip() if v is not None else None for v in values]
    assert one_col(spark, values, strip_ws) == expected
    assert one_col(spark, ["Activity Date:\n ", ": Comments :"], strip_label) == ["Activity Date", "Comments"]
    assert one_col(spark, [None, "", " \n", "a"], is_blank) == [True, True, True, False]


def test_days_between(spark):
    df = spark.sql("select timestamp'2024-01-02 12:00:00' as a, timestamp'2024-01-01 00:00:00' as b")
    assert df.select(days_between(F.col("a"), F.col("b"))).first()[0] == 1.5
    assert df.select(days_between(F.col("b"), F.col("a"))).first()[0] == -1.5


def test_business_days_keep_the_run_day(spark):
    from caseledger.functions.dates import business_days, slash_date

    df = spark.sql("select date'2025-01-04' as d, date'2025-01-08' as w")
    sat = df.select(F.transform(business_days(F.col("d"), 5), slash_date)).first()[0]
    assert sat == ["1/4/2025", "1/6/2025", "1/7/2025", "1/8/2025", "1/9/2025", "1/10/2025"]
    wed = df.select(F.transform(business_days(F.col("w"), 5), slash_date)).first()[0]
    assert wed == ["1/8/2025", "1/9/2025", "1/10/2025", "1/13/2025", "1/14/2025", "1/15/2025"]


def test_scale_conf_sizes_partitions():
    from caseledger.session import scale_conf

    big = scale_conf(100 * (1 << 40))
    assert big["spark.sql.shuffle.partitions"] == str(100 * (1 << 40) // (256 << 20))
    assert big["spark.sql.files.maxPartitionBytes"] == "256m"
    assert scale_conf(1 << 20)["spark.sql.shuffle.partitions"] == "200"
