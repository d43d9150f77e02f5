"""School pages grouped by layout, to notice when a change of the website hides addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritmap.functions.keys import has_text
from meritmap.functions.text import MARKUP, computed_once
from meritmap.operators.lookups import with_page_address
from meritmap.operators.moves import placed_fetches


def template(html: Column) -> Column:
    """The names of the page's tags, each once, in the order in which they first appear.

    Comments, end tags and the contents of script and style elements don't count.
    """
    names = F.transform(F.regexp_extract_all(html, F.lit(MARKUP), F.lit(0)),
                        lambda tag: F.lower(F.regexp_extract(tag, r"^<([A-Za-z][^\s/>]*)", 1)))
    return F.array_join(F.array_distinct(F.filter(names, lambda name: name != "")), " ")


def page_templates(school_pages: DataFrame, scored: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per layout: its fetches and units, how many give an address, and how many one with a place on the map.

    ``example_fetch_id`` is the latest fetch without such a place.
    """
    pages = school_pages.where("status = 200 AND html IS NOT NULL").select(
        "fetch_id", "school_unit_code", "fetched_at", "status", "html")
    read = with_page_address(computed_once(pages, "template", template(F.col("html"))))
    placed = placed_fetches(read, scored, gazetteer)
    missing = F.when(F.col("latitude").isNull(), F.struct("fetched_at", "fetch_id"))
    # Two steps, so that the units of a layout that nearly all pages share are counted by many tasks.
    by_unit = placed.groupBy("template", "school_unit_code").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(has_text(F.col("address"))).alias("with_address"),
        F.count("latitude").alias("placed"), F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"),
        F.max(missing).alias("missing"))
    return by_unit.groupBy("template").agg(
        F.sum("pages").alias("pages"), F.count(F.lit(1)).alias("units"), F.sum("with_address").alias("with_address"),
        F.sum("placed").alias("placed"), F.min("first").alias("first_fetched"), F.max("last").alias("last_fetched"),
        F.max("missing")["fetch_id"].alias("example_fetch_id"))
