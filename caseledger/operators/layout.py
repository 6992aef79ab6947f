"""Learn which element of a case page holds which field, from cases whose values are known.

An element that shows the stored value of a field on most pages is the field's rule.
When the court site changes its layout, pages lack the rule's element."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from caseledger.functions.dates import rewrite_slash_date
from caseledger.functions.text import strip_ws
from caseledger.operators.html_tree import parse_html
from caseledger.schemas import CHILD_TABLES

CASE_FIELDS = ("case_number", "calendar", "filing_date", "division", "case_type", "ad_damnum")
ELEMENTS = "array<struct<element_id:string,texts:array<string>>>"


def elements_of(html: str) -> list[tuple[str, list[str]]]:
    """The direct texts of each element with an id; equal ids count as one element."""
    found: dict[str, list[str]] = {}
    for element in parse_html(html or "").iter():
        name = element.attrs.get("id")
        if name is not None:
            found.setdefault(name, []).extend(element.texts())
    return list(found.items())


def page_elements(pages: DataFrame) -> DataFrame:
    """Every page (url, case_number, fetched_at) under a number of its own, with its ``elements``."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="html").assign(elements=[
                [{"element_id": i, "texts": t} for i, t in elements_of(html)] for html in batch["html"]])

    numbered = pages.select(F.monotonically_increasing_id().alias("page"), "url", "case_number", "fetched_at", "html")
    return numbered.mapInPandas(parse, f"page bigint, url string, case_number string, fetched_at timestamp, elements {ELEMENTS}")


def known_values(tables: dict[str, DataFrame]) -> DataFrame:
    """The distinct stored values of each stored case (case_number, field, value) as
    pages are compared with them; blank ones are unknown."""
    cases = tables["court_cases"]
    values = cases.select("case_number", F.explode(F.create_map(*(x for c in CASE_FIELDS for x in (F.lit(c), F.col(c))))).alias("field", "value"))
    for table, (column, _) in CHILD_TABLES.items():
        rows = tables[table].join(cases.select("case_number"), "case_number", "left_semi")
        values = values.union(rows.select("case_number", F.lit(column), column))
    return values.select("case_number", "field", rewrite_slash_date(strip_ws(F.col("value"))).alias("value")).filter("value != ''").distinct()


def field_rules(pages: DataFrame, values: DataFrame) -> DataFrame:
    """How often each element shows each field (see ``page_elements`` and ``known_values``):
    the pages ``compared``, those where the element is ``present`` and where it
    ``matches``, and whether it ``is_rule``."""
    fields = values.select("case_number", "field").distinct()
    compared = pages.groupBy("case_number").count().join(fields, "case_number").groupBy("field").agg(F.sum("count").alias("compared"))
    elements = pages.select("page", "case_number", F.explode("elements").alias("e")).select("page", "case_number", "e.*")
    texts = elements.select("page", "case_number", "element_id", F.explode("texts").alias("t")).select(
        "page", "case_number", "element_id", rewrite_slash_date(strip_ws(F.col("t"))).alias("value"))
    matches = (texts.join(values, ["case_number", "value"]).select("page", "field", "element_id").distinct()
               .groupBy("field", "element_id").agg(F.count("*").alias("matches")))
    # Few elements ever match a field, whatever the number of pages.
    present = (elements.groupBy("case_number", "element_id").count().join(fields, "case_number")
               .groupBy("field", "element_id").agg(F.sum("count").alias("present")))
    best = Window.partitionBy("field").orderBy(F.desc("matches"), "element_id")
    return matches.join(present, ["field", "element_id"]).join(compared, "field").select(
        "field", "element_id", "compared", "present", "matches", (F.row_number().over(best) == 1).alias("is_rule"))


def pages_without_rule(pages: DataFrame, values: DataFrame, rules: DataFrame) -> DataFrame:
    """The compared pages that lack the element of a field's rule."""
    wanted = rules.filter("is_rule").select("field", "element_id")
    fields = values.select("case_number", "field").distinct().join(wanted, "field")
    return pages.join(fields, "case_number").filter(
        ~F.array_contains("elements.element_id", F.col("element_id"))).select("url", "case_number", "fetched_at", "field", "element_id")
