"""Which hearings the court schedule gained, lost or changed from one run to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from caseledger.operators import calls, pages as page_ops

LISTING = ("division", "court_date", "run")


def read_listings(call_pages: DataFrame) -> DataFrame:
    """Every schedule page with its grid and its ``run``, the UTC day it was fetched on."""
    parsed = page_ops.parse_pages(call_pages, ["division", "court_date", "fetched_at"], fields=("grid_headers", "grid_rows"))
    return parsed.withColumn("run", F.to_date("fetched_at"))


def listings(pages: DataFrame) -> DataFrame:
    """Each listing, that is all pages of one division, court date and run, with the
    headers of its grids, and whether it is ``complete``: every page has a grid."""
    return pages.groupBy(*LISTING).agg(F.bool_and(F.col("grid_rows").isNotNull()).alias("complete"),
                                       F.array_distinct(F.flatten(F.collect_set("grid_headers"))).alias("headers"))


def cells_of_cases(pages: DataFrame) -> DataFrame:
    """For each case of a listing the texts that it has under each header. They are
    summed up by case first, so a case on many pages is one row."""
    rows = page_ops.grid_rows(pages, list(LISTING))
    texts = rows.select(*LISTING, F.element_at("fields", F.lit(calls.CALL_HEADERS["case_number"])).alias("case_number"),
                        F.explode("fields").alias("header", "text")).filter("case_number is not null")
    sets = texts.groupBy(*LISTING, "case_number", "header").agg(F.array_sort(F.collect_set("text")).alias("texts"))
    return sets.groupBy(*LISTING, "case_number").agg(F.map_from_entries(F.collect_list(F.struct("header", "texts"))).alias("cells"))


def hearing_changes(pages: DataFrame) -> DataFrame:
    """One row for each case that differs between a complete listing and the complete
    one before it of the same division and court date (see ``read_listings``)."""
    order = Window.partitionBy("division", "court_date").orderBy("run")
    before = F.lag(F.struct("run", "headers")).over(order)
    compared = listings(pages).filter("complete").withColumn("before", before).filter("before is not null").select(
        *LISTING, F.col("before.run").alias("previous_run"), F.array_intersect("headers", "before.headers").alias("headers"))
    cells = cells_of_cases(pages)
    now = cells.join(compared.select(*LISTING), [*LISTING], "left_semi").withColumnRenamed("cells", "now")
    earlier = cells.withColumnRenamed("run", "previous_run").join(compared.drop("headers"), ["division", "court_date", "previous_run"]).select(
        *LISTING, "case_number", F.col("cells").alias("earlier"))
    none = F.array().cast("array<string>")

    def texts(side: str, header):
        return F.coalesce(F.try_element_at(F.col(side), header), none)

    differing = F.array_sort(F.filter("headers", lambda h: texts("now", h) != texts("earlier", h)))
    both = now.join(earlier, [*LISTING, "case_number"], "full").join(compared, [*LISTING])
    change = F.when(F.col("earlier").isNull(), "added").when(F.col("now").isNull(), "dropped").otherwise("changed")
    found = both.select("division", "court_date", "run", "previous_run", "case_number", change.alias("change"),
                        F.when(change == "changed", differing).otherwise(none).alias("changed_fields"))
    return found.filter((F.col("change") != "changed") | (F.size("changed_fields") > 0))
