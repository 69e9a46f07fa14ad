"""Jobs that tie schedules to game pages: which games were fetched, which are usable,
and the registry of games each focal team played.

Links are keyed by URL. Both the choice of a current fetch and the choice of
a link's schedule partition by URL, so attaching pages to links is a
co-partitioned join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.sources.pages import (links_of_schedules, pick_current,
                                     usable_current_pages, with_header_columns,
                                     with_matchup_columns)
from downfield.sources.tables import read_table


def schedule_links(spark: SparkSession, base: str) -> DataFrame:
    pages = read_table(spark, base, "schedule_pages",
                       ["page_id", "team_id", "season", "url", "fetched_at", "html"])
    return links_of_schedules(pages, keep=("fetched_at",))


def link_schedules(links: DataFrame) -> DataFrame:
    """Per distinct link URL, the latest schedule fetch listing it (ties to the larger page id)."""
    best = F.max(F.struct("fetched_at", "page_id", "team_id", "season", "link_idx"))
    return (links.groupBy("url").agg(best.alias("s"))
            .select("url", F.col("s.page_id").alias("schedule_page_id"),
                    F.col("s.team_id").alias("team_id"), F.col("s.season").alias("season"),
                    F.col("s.link_idx").cast("bigint").alias("game_seq")))


def scheduled_game_pages(spark: SparkSession, base: str) -> DataFrame:
    game_pages = read_table(spark, base, "game_pages", ["page_id", "team_id", "url", "fetched_at", "html"])
    current = pick_current(game_pages).select("url", "page_id")
    return (link_schedules(schedule_links(spark, base)).join(current, "url")
            .select("url", "schedule_page_id", "team_id", "season", "game_seq", "page_id"))


def unfetched_game_links(spark: SparkSession, base: str) -> DataFrame:
    links = schedule_links(spark, base).select("team_id", "season", "url")
    # Distinct first: refetches of one URL fold map-side instead of skewing the join.
    fetched = read_table(spark, base, "game_pages", ["url"]).distinct()
    return links.distinct().join(fetched, "url", "left_anti").select("team_id", "season", "url")


def page_games(parsed: DataFrame) -> DataFrame:
    """Date, opponent and parse error of each usable page, whichever its layout."""
    block = with_header_columns(parsed)
    both = with_matchup_columns(block.withColumnRenamed("opponent", "header_opponent"))
    is_block = F.col("site_layout") == "block"
    return both.select(
        "page_id", "url", "team_id", "team_name", "team_code", "site_layout",
        F.when(is_block, F.col("game_date")).alias("game_date"),
        F.when(is_block, F.col("header_opponent")).otherwise(F.col("opponent")).alias("opponent"),
        F.when(is_block, F.col("header_error")).otherwise(F.col("matchup_error")).alias("parse_error"))


def game_registry_of(spark: SparkSession, base: str, pages: DataFrame | None = None) -> DataFrame:
    links = link_schedules(schedule_links(spark, base))
    games = page_games(usable_current_pages(spark, base, None, pages))
    return (games.join(links.drop("team_id"), "url")
            .select("page_id", "team_id", "team_name", "team_code", "season", "game_seq",
                    "game_date", "opponent", "parse_error", "site_layout", "url"))


def game_registry(spark: SparkSession, base: str) -> DataFrame:
    return game_registry_of(spark, base).drop("site_layout", "url")


def schedule_fetch_coverage(spark: SparkSession, base: str) -> DataFrame:
    schedules = read_table(spark, base, "schedule_pages", ["page_id", "team_id", "season"])
    links = schedule_links(spark, base).select("page_id", "url")
    fetched = read_table(spark, base, "game_pages", ["url"]).distinct().withColumn("fetched", F.lit(True))
    usable = (usable_current_pages(spark, base, with_content=False)
              .select("url").withColumn("usable", F.lit(True)))
    per_link = links.join(fetched, "url", "left").join(usable, "url", "left")
    counts = per_link.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.count_if(F.coalesce(F.col("fetched"), F.lit(False))).alias("n_fetched"),
        F.count_if(F.coalesce(F.col("usable"), F.lit(False))).alias("n_usable"))
    return (schedules.join(counts, "page_id", "left")
            .select("page_id", "team_id", "season",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_links", "n_fetched", "n_usable")]))
