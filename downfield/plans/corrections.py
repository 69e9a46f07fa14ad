"""Corrections: what changed on a game page between two fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downfield.functions.text import is_blank, strip_ws
from downfield.operators.block_pages import play_detail
from downfield.session import stored
from downfield.sources.pages import block_rows_of, flat_rows_of, parsed_fetches
from downfield.sources.tables import read_table

LINE = ["situation", "detail"]


def page_lines(parsed: DataFrame) -> DataFrame:
    """The lines that plays are read from, on pages of both layouts: page_id, situation, detail."""
    block = block_rows_of(parsed.filter("site_layout = 'block'")).filter("row_idx > 0 AND n_cells >= 2")
    flat = flat_rows_of(parsed.filter("site_layout = 'flat'"))
    return block.select("page_id", *[strip_ws(play_detail(F.col(c))).alias(c) for c in LINE]).unionByName(
        flat.select("page_id", F.lit(None).cast("string").alias("situation"), F.col("line").alias("detail")))


def changed_lines(parsed: DataFrame) -> DataFrame:
    """Per fetch and line, how often the line stood on the fetch before and on this one, where that differs.

    Each count of a line is sent to its own fetch and to the next one, so two versions of a page
    never have to be held side by side. First fetches have nothing to differ from.
    """
    fetches = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    order = parsed.select("page_id", "url", F.lag("page_id").over(fetches).alias("previous_page_id"),
                          F.lead("page_id").over(fetches).alias("_next"))
    order = stored(order.filter("previous_page_id IS NOT NULL OR _next IS NOT NULL"), "fetch-order")
    counts = page_lines(parsed).groupBy("page_id", *LINE).count().join(order, "page_id")
    sent = lambda page, before, after: F.when(page.isNotNull(), F.struct(
        page.alias("page_id"), before.cast("bigint").alias("n_before"), after.cast("bigint").alias("n_after")))
    own = F.when(F.col("previous_page_id").isNotNull(), F.col("page_id"))
    both = F.array_compact(F.array(sent(own, F.lit(0), F.col("count")), sent(F.col("_next"), F.col("count"), F.lit(0))))
    changes = (counts.select(*LINE, F.inline(both)).groupBy("page_id", *LINE)
               .agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after")).filter("n_before <> n_after"))
    return changes.join(order, "page_id").select("page_id", "previous_page_id", "url", *LINE, "n_before", "n_after")


def game_page_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Lines that changed when a game page was fetched again; only pages fetched more than once are read."""
    pages = read_table(spark, base, "game_pages", ["page_id", "team_id", "url", "fetched_at", "html"])
    again = pages.filter(~is_blank(F.col("html"))).groupBy("url").count().filter("count > 1").select("url")
    parsed = parsed_fetches(spark, base, pages.join(again, "url", "left_semi")).filter("reason IS NULL")
    return changed_lines(stored(parsed, "refetched-pages"))
