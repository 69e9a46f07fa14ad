"""End-to-end jobs: from saved pages or exported rows to written season tables and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downfield.operators import drive_stats, play_stats, scouting, situational
from downfield.operators.grading import grade_plays
from downfield.plans import block_games, flat_games, schedules
from downfield.session import fresh_folder, stored
from downfield.sources.exports import GAME_KEY, dedupe_plays, type_play_rows, typed_drive_exports
from downfield.sources.pages import parsed_fetches, usable_current, usable_current_pages
from downfield.sources.tables import read_table
from downfield.sources.text_files import (CSV_OPTIONS, PLAY_COLUMNS, PLAY_FILE_COLUMNS, date_text, drive_line, read_drives_csv,
                                          write_drive_lines)
from downfield.sources.writers import (read_games, replace_games, rewrite_touched, write_csv_by_team_season,
                                       written)

# ---------------------------------------------------------------- exported plays

MERGED_COLUMNS = ["team", "season", "game_date", "opponent", "play_num", "file_name", "side", "down",
                  "to_gain_n", "pos", "play_type", "gain", "detail"]
MERGE_GAME_KEY = ["team", "game_date", "opponent"]
EXPORT_FILE_COLUMNS = [*PLAY_COLUMNS, "team"]


def merge_rule(rows: DataFrame) -> DataFrame:
    """Keep a game's rows from the file with the greatest name; per play number, the greatest line.

    Copies of a play within one file are collapsed first by a partial
    aggregation, so a game appended many times never gathers in one task;
    the window then sees one row per file and play of a game. Deterministic
    and idempotent: merging the result with any subset of the same rows
    returns the result.
    """
    key = [*MERGE_GAME_KEY, "file_name", "play_num"]
    latest = F.struct("line_no", "row_id")
    collapsed = rows.groupBy(*key).agg(*[F.max_by(c, latest).alias(c) for c in rows.columns if c not in key])
    return of_newest_file(collapsed).select(*rows.columns)


def of_newest_file(plays: DataFrame) -> DataFrame:
    """The plays of each game that stand in the game's file with the greatest name."""
    return (plays.withColumn("_best_file", F.max("file_name").over(Window.partitionBy(*MERGE_GAME_KEY)))
            .filter(F.col("file_name") == F.col("_best_file")).drop("_best_file"))


def typed_export_rows(spark: SparkSession, base: str) -> DataFrame:
    return type_play_rows(read_table(spark, base, "play_exports"))


def merge_exported_games(spark: SparkSession, base: str) -> DataFrame:
    """Upsert all exported rows into a season plays table and return the table."""
    path = fresh_folder(spark, "merged-plays")
    upsert_exported_games(spark, typed_export_rows(spark, base), path)
    return read_games(spark, path, "row_id").select(*MERGED_COLUMNS)


def upsert_exported_games(spark: SparkSession, typed_rows: DataFrame, path: str) -> None:
    """Merge typed export rows into the plays table at ``path`` (partitioned by team, season).

    The stored table keeps every typed column plus ``line_no`` and ``row_id``
    so that a later merge can apply the same rule; rerunning with the same
    rows, in any order of files, leaves the table unchanged. A file that gives
    a game another season moves the game. Read the table with
    ``read_games(spark, path, "row_id")``.
    """
    rewrite_touched(spark, typed_rows, path, MERGE_GAME_KEY, "row_id",
                    lambda held, new, _: merge_rule(held.unionByName(new)))


# What grading needs to know of a play.
GRADED_BY = ["side", "down", "gain", "to_gain_n", "goal_literal", "play_type", "team_code", "no_play"]


def graded_merged_plays(typed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Merged plays: their keys, the given typed columns and the grade of grade_exported_plays.

    A play's merged values come from its last copy in a file and its grade from the first.
    Copies are folded before anything else. From then on both rules compare only plays of one
    date and opponent, so one shuffle serves all windows and the grade needs no join.
    """
    key = [*MERGE_GAME_KEY, "file_name", "play_num"]
    copy = ["line_no", "row_id"]
    folded = typed.groupBy(*key).agg(F.max_by(F.struct(*columns), F.struct(*copy)).alias("_last"),
                                     F.min(F.struct(*copy, *GRADED_BY)).alias("_first"))
    # A file may hold a play for two teams; both get the grade of its first line. Such twins
    # don't disturb grading, which looks back only from second downs and only at first downs.
    first = F.min("_first").over(Window.partitionBy(*GAME_KEY, "play_num"))
    plays = folded.repartition("game_date", "opponent").withColumn("_first", first)
    graded = grade_plays(plays.select(*key, "_last", *[f"_first.{c}" for c in GRADED_BY]), GAME_KEY)
    return of_newest_file(graded.select(*key, "_last", "grade")).select(*key, "_last.*", "grade")


def pregame_opponent_scouting(spark: SparkSession, base: str) -> DataFrame:
    """Before each game, how the coming opponent's offense and defense fared so far, from its own play file."""
    return scouting.pregame_scouting(
        graded_merged_plays(typed_export_rows(spark, base), ["season", "side", "down", "play_type"]))


def export_graded_plays_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write merged, graded plays as one CSV per team and season; return what the files hold."""
    rows = graded_export_text(spark, base)
    path = fresh_folder(spark, "graded-plays-csv")
    write_graded_plays_csv(rows, path)
    fields = ", ".join(f"{c} STRING" for c in EXPORT_FILE_COLUMNS)
    return spark.read.schema(fields).options(header=True, multiLine=True, **CSV_OPTIONS).csv(path).select(*rows.columns)


EXPORTED = ["season", "side", "quarter", "clock", "series_start", "down", "to_gain_n", "goal_literal", "pos", "play_type", "gain",
            "player", "passer", "detail"]


def graded_export_text(spark: SparkSession, base: str) -> DataFrame:
    """Merged plays with their grade, numbered per team season, as seventeen text columns and the team.

    One task writes a season's file, so the season is numbered where it is written: team and
    season are text already, and the writer finds the rows gathered by what it gathers them by.
    """
    plays = graded_merged_plays(typed_export_rows(spark, base), EXPORTED)
    season = Window.partitionBy("team", "season").orderBy("game_date", "opponent", "play_num", "file_name")
    return to_export_text(plays.withColumns({c: _text(F.col(c)) for c in ("team", "season")})
                          .withColumn("season_seq", F.row_number().over(season) - 1))


def _text(c) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit("n/a"))


def to_export_text(rows: DataFrame) -> DataFrame:
    series = F.when(F.col("series_start"), "YES").when(~F.col("series_start"), "NO")
    to_gain = F.when(F.col("goal_literal"), F.lit("GOAL")).otherwise(F.col("to_gain_n").cast("string"))
    return rows.select(
        _text(F.col("team")).alias("team"),
        _text(F.col("season_seq")).alias("play_num"),
        _text(F.col("season")).alias("season"),
        _text(F.col("side")).alias("side"),
        _text(date_text(F.col("game_date"))).alias("game_date"),
        _text(F.col("opponent")).alias("opponent"),
        _text(F.col("quarter")).alias("quarter"),
        _text(F.col("clock")).alias("clock"),
        _text(series).alias("series_start"),
        _text(F.col("down")).alias("down"),
        _text(to_gain).alias("to_gain"),
        _text(F.col("pos")).alias("pos"),
        _text(F.col("play_type")).alias("play_type"),
        _text(F.col("gain")).alias("gain"),
        _text(F.col("player")).alias("player"),
        _text(F.col("passer")).alias("passer"),
        _text(F.col("detail")).alias("detail"),
        _text(F.col("grade")).alias("grade"))



def write_graded_plays_csv(export_rows: DataFrame, path: str, single_file: bool = True) -> None:
    """One CSV per team and season, header first, rows in season play order.

    ``single_file=False`` splits very large team seasons over several files
    (runs of 10,000 consecutive plays) instead of one writer task.
    """
    rows = export_rows.select(*EXPORT_FILE_COLUMNS, F.col("play_num").cast("bigint").alias("_seq"))
    write_csv_by_team_season(rows, path, "_seq", single_file=single_file)


# ---------------------------------------------------------------- pages to drives

def schedule_positions(spark: SparkSession, base: str) -> DataFrame:
    """Season and position of each scheduled game URL, from the latest schedule listing it."""
    return positions_of(schedules.schedule_links(spark, base))


def positions_of(links: DataFrame) -> DataFrame:
    """The same from links read before."""
    return schedules.link_schedules(links).select("url", F.col("season").alias("sched_season"), "game_seq")


def with_schedule(drives_or_plays: DataFrame, positions: DataFrame) -> DataFrame:
    """Season and schedule position from the schedule that lists the game, when one does."""
    return (drives_or_plays.join(positions, "url", "left")
            .withColumn("season", F.coalesce(F.col("sched_season"), F.col("season")))
            .drop("sched_season"))


DRIVE_ORDER = ("game_seq", "page_id", "drive_idx")


def extract_block_drives(spark: SparkSession, base: str) -> DataFrame:
    """Write the drives of block pages by team and season and return the table."""
    drives = with_schedule(block_games.block_drive_table(spark, base), schedule_positions(spark, base))
    return written(drives, "block-drives", DRIVE_ORDER)


def extract_flat_drives(spark: SparkSession, base: str) -> DataFrame:
    """Write the drives of flat pages by team and season and return the table."""
    drives = with_schedule(flat_games.flat_drive_table(spark, base), schedule_positions(spark, base))
    return written(drives, "flat-drives", DRIVE_ORDER)


def drives_of(spark: SparkSession, base: str, parsed: DataFrame) -> DataFrame:
    """Drives of read pages of both layouts."""
    return block_games.block_drive_table(spark, base, parsed=parsed).unionByName(
        flat_games.flat_drive_table(spark, base, parsed=parsed))


def all_page_drives(spark: SparkSession, base: str) -> DataFrame:
    """Drives of both layouts; every page is read once."""
    drives = drives_of(spark, base, stored(usable_current_pages(spark, base), "parsed-pages"))
    return with_schedule(drives, schedule_positions(spark, base))


def schedule_to_drive_report(spark: SparkSession, base: str) -> DataFrame:
    """Drives of both layouts from saved pages, then the per-opponent report in schedule order."""
    drives = all_page_drives(spark, base)
    return drive_stats.drive_report_by_opponent(
        drives, order=("season", "game_seq", "page_id", "drive_num"))


DRIVE_TABLE_COLUMNS = ["team", "season", "game_seq", "page_id", "drive_idx", "layout", "game_date", "opponent", "quarter", "clock",
                       "side", "pos", "points", "n_plays", "first_downs", "fourth_attempted", "fourth_converted"]


def drive_table_by_season(spark: SparkSession, base: str) -> DataFrame:
    """Write the drives of every scheduled game, both layouts, by team and season; return the table."""
    drives = all_page_drives(spark, base).filter(F.col("game_seq").isNotNull()).select(*DRIVE_TABLE_COLUMNS)
    return written(drives, "season-drives", DRIVE_ORDER)


def export_drives_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write each season of drives as the ten-column text file that the drive report reads; return its lines."""
    drives = drive_table_by_season(spark, base)
    line = F.when(F.col("layout") == "block", drive_line("block")).otherwise(drive_line("flat"))
    path = fresh_folder(spark, "drive-files")
    write_drive_lines(drives.select("team", "season", "layout", line.alias("line"), F.struct(*DRIVE_ORDER).alias("place")), path)
    parts = []
    for layout in ("block", "flat"):
        back = read_drives_csv(spark, path, layout, by_season=True)
        parts.append(back.select("team", "season", "layout", drive_line(layout).alias("line")))
    return parts[0].union(parts[1])


def drive_play_grades(spark: SparkSession, base: str) -> DataFrame:
    """Per dated offensive drive, its points and how its plays were graded, to see whether won plays lead to points.

    Plays belong to the drive of their team, game and quarter that started at their clock.
    """
    key = ["team", "game_date", "opponent", "quarter", "clock"]
    copy = F.struct("file_name", "line_no", "row_id")
    drives = (typed_drive_exports(spark, base, side="OFFENSE").filter(F.col("game_date").isNotNull())
              .groupBy(*key).agg(*[F.max_by(c, copy).alias(c) for c in ("row_id", "points", "n_plays")]))
    plays = graded_merged_plays(typed_export_rows(spark, base), ["side", "quarter", "clock", "gain"]).filter(F.col("side") == "OFFENSE").groupBy(*key).agg(
        F.count("*").alias("n_matched"), F.count_if(F.col("grade") == "W").alias("n_won"),
        F.count_if(F.col("grade") == "L").alias("n_lost"), F.sum("gain").alias("total_gain"))
    return drives.join(plays, key, "left").select(
        "row_id", *key, "points", "n_plays",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_matched", "n_won", "n_lost", "total_gain")])


# ---------------------------------------------------------------- pages to plays

def graded_scheduled_plays(spark: SparkSession, base: str, pages: DataFrame | None = None,
                           parsed: DataFrame | None = None) -> DataFrame:
    plays = block_games.graded_page_plays(spark, base, pages, parsed)
    return with_schedule(plays, schedule_positions(spark, base))


PAGE_PLAY_COLUMNS = ["page_id", "play_num", "team", "season", "side", "game_date", "opponent", "quarter", "clock", "series_start",
                     "down", "to_gain", "pos", "play_type", "gain", "player", "passer", "detail", "last_gain", "grade",
                     "game_seq", "url"]
PLAY_ORDER = ("game_seq", "page_id", "play_num")


def extract_graded_plays(spark: SparkSession, base: str) -> DataFrame:
    """Write the graded plays of all saved pages by team and season and return the table."""
    return written(graded_scheduled_plays(spark, base).select(*PAGE_PLAY_COLUMNS), "page-plays", PLAY_ORDER)


def page_situational_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    plays = graded_scheduled_plays(spark, base).withColumn("to_gain_n", F.col("to_gain"))
    return situational.situational_outcome_counts(plays)


def page_player_play_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per named runner or receiver of the focal offense on saved pages: plays, yards and wins.

    The same counts as for exported plays, so a season read from pages can be
    checked against the season's export file.
    """
    return play_stats.player_play_counts(graded_scheduled_plays(spark, base))


def season_play_files(spark: SparkSession, base: str) -> DataFrame:
    """Write each season of scheduled page plays as one text file per team; return what the files hold.

    The files have the columns and the header of the saved play sheets, so whatever reads those reads them.
    """
    plays = stored(graded_scheduled_plays(spark, base).filter("game_seq IS NOT NULL"), "scheduled-plays")
    season = ["team", "season"]
    games = plays.groupBy(*season, "game_seq", "page_id").count()  # a row for each game
    earlier = Window.partitionBy(*season).orderBy("game_seq", "page_id")
    offsets = games.select("page_id", (F.sum("count").over(earlier) - F.col("count")).alias("_offset"))
    rows = to_export_text(plays.join(offsets, "page_id").withColumns({
        "season_seq": F.col("_offset") + F.col("play_num"), "to_gain_n": F.col("to_gain"), "goal_literal": F.lit(False)}))
    path = fresh_folder(spark, "season-play-files")
    write_season_play_files(rows, path)
    fields = ", ".join(f"`{c}` STRING" for c in (*PLAY_FILE_COLUMNS, "team_key", "season_key"))
    back = spark.read.schema(fields).options(header=True, multiLine=True, **CSV_OPTIONS).csv(path)
    return back.select(F.col("team_key").alias("team"), *[F.col(f"`{a}`").alias(b) for a, b in zip(PLAY_FILE_COLUMNS, PLAY_COLUMNS)])


def write_season_play_files(rows: DataFrame, path: str) -> None:
    """Write play rows in text form as one file per team and season; files of other seasons stay."""
    write_csv_by_team_season(rows.withColumn("_seq", F.col("play_num").cast("bigint")), path, "_seq",
                             columns=dict(zip(PLAY_COLUMNS, PLAY_FILE_COLUMNS)))


def append_game_plays(spark: SparkSession, base: str) -> DataFrame:
    """Add the games of the saved pages to a season plays table, replacing earlier copies; return the table.

    Pages arrive in two lots, first fetches before later ones, so that refetched games are replaced.
    Every page is read where it is stored, before the lots are made, so that no HTML is shuffled.
    """
    pages = read_table(spark, base, "game_pages", ["page_id", "team_id", "url", "fetched_at", "html"])
    fetches = stored(parsed_fetches(spark, base, pages, "block"), "read-pages")
    first = fetches.groupBy("url").agg(F.min_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    path = fresh_folder(spark, "season-plays")
    for lot in ("left_semi", "left_anti"):
        parsed = usable_current(fetches.join(first, ["url", "page_id"], lot), "block")
        replace_games(spark, graded_scheduled_plays(spark, base, parsed=parsed).select(*PAGE_PLAY_COLUMNS), path, order=PLAY_ORDER)
    return read_games(spark, path).select(*PAGE_PLAY_COLUMNS)


def append_pages_to_season_table(spark: SparkSession, base: str, pages: DataFrame, path: str) -> None:
    """Extract and grade ``pages`` and replace those games, known by their URL, in the season plays table."""
    replace_games(spark, extract_graded_plays_of(spark, base, pages), path, order=PLAY_ORDER)


def extract_graded_plays_of(spark: SparkSession, base: str, pages: DataFrame) -> DataFrame:
    return graded_scheduled_plays(spark, base, pages).select(*PAGE_PLAY_COLUMNS)
