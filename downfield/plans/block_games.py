"""Jobs over block-layout game pages: carried state, drives and graded plays.

The plan of every job here is: pick current fetches (one exchange by URL),
drop unusable pages, read each page once in Python, explode to rows, then
fold with windows partitioned by page (one exchange by page). Per-page
header values (date, opponent, season) ride along on the rows, so no job
joins page facts back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.functions.text import strip_ws
from downfield.operators import block_pages as bp
from downfield.operators.grading import grade_plays
from downfield.sources.pages import block_rows_of, usable_current_pages, with_header_columns

PAGE_KEEP = ["team_id", "team_name", "team_code", "url", "game_date", "opponent", "header_error"]

def season_of(url: Column, game_date: Column) -> Column:
    """Season from the box-score path (``/stats/2019/``), else the game's year."""
    from_url = F.regexp_extract(url, r"/stats/([0-9]{4})/", 1)
    return F.coalesce(F.when(F.length(from_url) == 4, from_url.try_cast("int")), F.year(game_date))


def state_rows(spark: SparkSession, base: str, pages: DataFrame | None = None,
               parsed: DataFrame | None = None) -> DataFrame:
    """Block rows of usable pages with quarter, side and clock carried onto each row.

    ``parsed`` may hold pages read before, of any layout.
    """
    if parsed is None:
        parsed = usable_current_pages(spark, base, "block", pages)
    parsed = with_header_columns(parsed.filter("site_layout = 'block'"))
    return bp.with_block_state(block_rows_of(parsed, keep=PAGE_KEEP))


def block_states(spark: SparkSession, base: str) -> DataFrame:
    return bp.block_states(state_rows(spark, base))


def block_drive_footers(spark: SparkSession, base: str) -> DataFrame:
    return bp.block_drive_footers(state_rows(spark, base))


def block_drive_starts(spark: SparkSession, base: str) -> DataFrame:
    return bp.block_drive_starts(state_rows(spark, base))


def block_drive_points(spark: SparkSession, base: str) -> DataFrame:
    return bp.block_drive_points(state_rows(spark, base))


def block_drive_downs(spark: SparkSession, base: str) -> DataFrame:
    return bp.block_drive_downs(state_rows(spark, base))


def play_rows(spark: SparkSession, base: str, pages: DataFrame | None = None,
              parsed: DataFrame | None = None) -> DataFrame:
    return bp.with_play_fields(state_rows(spark, base, pages, parsed))


def block_series_starts(spark: SparkSession, base: str) -> DataFrame:
    return play_rows(spark, base).select("page_id", "block_idx", "row_idx", "series_start")


def block_play_spots(spark: SparkSession, base: str) -> DataFrame:
    return play_rows(spark, base).select("page_id", "block_idx", "row_idx", "down", "to_gain", "pos")


def block_play_types(spark: SparkSession, base: str) -> DataFrame:
    return play_rows(spark, base).select("page_id", "block_idx", "row_idx", "play_type", "gain")


def play_participants(spark: SparkSession, base: str) -> DataFrame:
    return play_rows(spark, base).select("page_id", "block_idx", "row_idx", "play_type",
                                         "player", "passer", F.col("D").alias("detail"))


def extracted_plays(spark: SparkSession, base: str, pages: DataFrame | None = None,
                    parsed: DataFrame | None = None) -> DataFrame:
    """The fifteen play columns per play, keyed by page and play number, before grading.

    State is carried and plays are numbered by page, so pages are shuffled while each is
    one row, not as play rows that all repeat the facts of their page and block.
    """
    if parsed is None:
        parsed = usable_current_pages(spark, base, "block", pages)
    # With a given number Spark doesn't merge partitions by the size of the pages; their rows take more room.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plays = bp.number_plays(play_rows(spark, base, parsed=parsed.repartition(parts, "page_id")))
    return plays.select(
        "page_id", "play_num", F.upper(F.col("team_name")).alias("team"), "team_code",
        season_of(F.col("url"), F.col("game_date")).alias("season"), "side", "game_date",
        "opponent", "quarter", "clock", "series_start", "down", "to_gain", "pos", "play_type",
        "gain", "player", "passer", strip_ws(F.col("D")).alias("detail"), "block_idx", "row_idx",
        "url")


def extract_plays(spark: SparkSession, base: str) -> DataFrame:
    return extracted_plays(spark, base)


def graded_page_plays(spark: SparkSession, base: str, pages: DataFrame | None = None,
                      parsed: DataFrame | None = None) -> DataFrame:
    """Extracted plays graded under the same rules as exported plays (game = page)."""
    plays = (extracted_plays(spark, base, pages, parsed)
             .withColumn("to_gain_n", F.col("to_gain"))
             .withColumn("goal_literal", F.lit(False)))
    # Block and row order is play order, so grading reuses the extraction sort.
    return grade_plays(plays, ["page_id"], ["block_idx", "row_idx"]).drop("to_gain_n", "goal_literal")


def grade_extracted_plays(spark: SparkSession, base: str) -> DataFrame:
    return graded_page_plays(spark, base).select(
        "page_id", "play_num", "team", "season", "side", "down", "gain", "last_gain", "grade")


def block_drive_table(spark: SparkSession, base: str, pages: DataFrame | None = None,
                      parsed: DataFrame | None = None) -> DataFrame:
    """Focal offensive drives of block pages, in the shared drives schema."""
    rows = state_rows(spark, base, pages, parsed)
    drives = bp.block_drives(rows, ("team_name", "team_code", "game_date", "opponent", "url"))
    return drives.select(
        "page_id", "drive_num", F.upper(F.col("team_name")).alias("team"), "team_code",
        season_of(F.col("url"), F.col("game_date")).alias("season"), "game_date", "opponent",
        "quarter", "clock", F.lit("OFFENSE").alias("side"), "pos", "points", "n_plays",
        "first_downs", "fourth_attempted", "fourth_converted", "yards", "n_plays_inherited",
        F.lit("block").alias("layout"), "url", F.col("block_idx").alias("drive_idx"))
