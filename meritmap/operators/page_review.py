"""Pages that give no address, with the text around the line most like one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritmap.functions.keys import has_text
from meritmap.functions.scores import WHITE, strip_white
from meritmap.functions.text import computed_once, extract_address, with_page_text

# What an address line may hold: the word, a street with its number ('gatan 12 B'
# without the space), and a postcode with the start of its place ('123 45 L').
SIGNS = (r"(?i)adress",
         rf"(?U)\p{{L}}{WHITE}+[0-9]{{1,3}}\p{{L}}?(?![\p{{L}}0-9-])",
         rf"(?U)(?<![0-9])[0-9]{{3}}{WHITE}+[0-9]{{2}}{WHITE}+\p{{L}}")


def address_strength(line: Column) -> Column:
    """How many signs of an address the line holds, 0 to 3."""
    return sum((F.rlike(line, F.lit(sign)).cast("int") for sign in SIGNS), F.lit(0))


def unresolved_pages(school_pages: DataFrame) -> DataFrame:
    """Units whose latest successful page gives no address, with its strongest line.

    The lines are judged while the pages are scanned, so that only a few of them,
    and no page, are shuffled.
    """
    ok = school_pages.where("status = 200").select("school_unit_code", "fetch_id", "fetched_at", "html")
    texts = with_page_text(ok, "html", "_text").drop("html")
    judged = computed_once(texts, "_address", extract_address(F.col("_text")))
    lines = F.filter(F.transform(F.split("_text", "\n"), strip_white), lambda line: line != "")
    judged = computed_once(judged, "_lines", lines).drop("_text")
    judged = computed_once(judged, "_strengths", F.transform("_lines", address_strength))
    best = computed_once(judged, "strength", F.coalesce(F.array_max("_strengths"), F.lit(0)))
    at = F.array_position("_strengths", F.col("strength")).cast("int")
    best = computed_once(best, "_at", F.when(F.col("strength") > 0, at)).drop("_strengths")
    start = F.greatest(F.col("_at") - 1, F.lit(1))
    page = F.struct(
        "fetch_id", "fetched_at", has_text(F.col("_address")).alias("resolved"), "strength",
        F.get("_lines", F.col("_at") - 1).alias("line"),
        F.array_join(F.slice("_lines", start, F.col("_at") - start + 2), "\n").alias("context"))
    latest = best.select("school_unit_code", page.alias("page")).groupBy("school_unit_code").agg(
        F.max_by("page", F.struct("page.fetched_at", "page.fetch_id")).alias("page"))
    return latest.where("NOT page.resolved").select(
        "school_unit_code", "page.fetch_id", "page.fetched_at", "page.strength", "page.line", "page.context")
