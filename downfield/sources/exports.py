"""Typed scans of exported play and drive rows.

Exported files are appended to by hand, so the same game can sit in a file
twice and values can be junk. The typed plays keep one row per export play
(file, game date, opponent, play number) and name the first column that did
not parse in ``parse_error`` rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.functions.text import missing_to_null, rstrip_ws, strip_ws
from downfield.session import fresh_folder, stored
from downfield.sources.tables import read_table

DATE_PATTERN = "M/d/yyyy"

# The key of one export play and of one exported game.
PLAY_KEY = ["file_name", "game_date", "opponent", "play_num"]
GAME_KEY = ["file_name", "game_date", "opponent"]

PLAY_COLUMNS = [
    "file_name", "game_date", "opponent", "play_num", "team", "team_code", "season", "side",
    "quarter", "clock", "series_start", "down", "to_gain_n", "goal_literal", "pos",
    "play_type", "gain", "player", "passer", "detail", "parse_error",
]


_PLAY_TEXT = ["file_name", "opponent", "team", "team_code", "side", "clock", "play_type",
              "player", "passer"]


def parse_date(c: Column) -> Column:
    return F.try_to_date(c, DATE_PATTERN)


def type_play_rows(raw: DataFrame) -> DataFrame:
    """Type raw export rows, one output row per input row (no deduplication)."""
    text = {c: missing_to_null(F.col(c)) for c in _PLAY_TEXT}
    game_date_raw = missing_to_null(F.col("game_date"))
    to_gain_raw = missing_to_null(strip_ws(F.col("to_gain")))
    goal = F.upper(to_gain_raw) == "GOAL"
    to_gain_num = to_gain_raw.try_cast("int")
    side_ok = text["side"].isin("OFFENSE", "DEFENSE")
    down_ok = F.col("down").between(1, 4)
    date = parse_date(game_date_raw)

    date_bad = game_date_raw.isNotNull() & date.isNull()
    down_bad = F.col("down").isNotNull() & ~down_ok
    to_gain_bad = to_gain_raw.isNotNull() & ~goal & to_gain_num.isNull()
    side_bad = text["side"].isNotNull() & ~side_ok
    parse_error = (F.when(date_bad, "game_date").when(down_bad, "down")
                   .when(to_gain_bad, "to_gain").when(side_bad, "side"))

    series = F.when(F.col("series_start") == "YES", True).when(F.col("series_start") == "NO", False)
    return raw.select(
        "row_id", "line_no",
        text["file_name"].alias("file_name"),
        date.alias("game_date"),
        text["opponent"].alias("opponent"),
        "play_num",
        text["team"].alias("team"),
        text["team_code"].alias("team_code"),
        "season",
        F.when(side_ok, text["side"]).alias("side"),
        "quarter",
        text["clock"].alias("clock"),
        series.alias("series_start"),
        F.when(down_ok, F.col("down")).alias("down"),
        F.when(goal, F.abs(F.col("pos"))).otherwise(to_gain_num).alias("to_gain_n"),
        F.coalesce(goal, F.lit(False)).alias("goal_literal"),
        "pos",
        text["play_type"].alias("play_type"),
        "gain",
        text["player"].alias("player"),
        text["passer"].alias("passer"),
        missing_to_null(rstrip_ws(F.col("detail"))).alias("detail"),
        F.coalesce(F.upper("detail").contains("NO PLAY"), F.lit(False)).alias("no_play"),
        parse_error.alias("parse_error"),
    )


def _of_first_copy(typed: DataFrame) -> list[Column]:
    """Each column's value in the copy with the lowest line; a column of its own, so unused ones are never read."""
    return [F.min_by(c, F.struct("line_no", "row_id")).alias(c) for c in typed.columns if c not in PLAY_KEY]


def dedupe_plays(typed: DataFrame) -> DataFrame:
    """Keep the copy of each export play with the lowest line number.

    An aggregation, not a window: map-side partial aggregation collapses
    repeated copies before the shuffle, so a game appended many times (or
    any group of copies, however large) never gathers in one task. The
    grading window then sees one row per play.
    """
    return typed.groupBy(*PLAY_KEY).agg(*_of_first_copy(typed)).select(*typed.columns)


def play_copies(typed: DataFrame) -> DataFrame:
    """One row per export play with the number of rows that carry it (partial-aggregated)."""
    return typed.groupBy(*PLAY_KEY).agg(*_of_first_copy(typed), F.count(F.lit(1)).alias("n_rows"))


def read_typed_plays(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per export play, with ``no_play`` set if its narrative says so."""
    return dedupe_plays(type_play_rows(read_table(spark, base, "play_exports"))).select(*PLAY_COLUMNS, "no_play")


def typed_play_exports(spark: SparkSession, base: str) -> DataFrame:
    """Write the typed plays table and the quarantine of rows that don't parse; return the table."""
    plays = stored(read_typed_plays(spark, base).select(*PLAY_COLUMNS), "typed-plays")
    table = fresh_folder(spark, "typed-plays-by-season")
    write_typed_plays(plays, table, fresh_folder(spark, "typed-plays-quarantine"))
    return spark.read.schema(plays.schema).parquet(table).select(*PLAY_COLUMNS)


def write_typed_plays(plays: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the typed plays by team and season, and the rows that failed to parse apart.

    Both tables are partitioned by team and season, and only the partitions
    present in ``plays`` are replaced.
    """
    for df, path in ((plays, table_path), (plays.filter(F.col("parse_error").isNotNull()), quarantine_path)):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("team", "season").parquet(path))


def type_drive_rows(raw: DataFrame) -> DataFrame:
    def flag(c: str) -> Column:
        v = F.lower(F.col(c))
        return F.when(v == "true", True).when(v == "false", False)

    return raw.select(
        "row_id", "file_name", "line_no", "layout", "team",
        parse_date(F.col("game_date")).alias("game_date"),
        "opponent", "quarter", "clock",
        F.coalesce(F.col("side"), F.lit("OFFENSE")).alias("side"),
        "pos", "points", "n_plays", "first_downs",
        flag("fourth_attempted").alias("fourth_attempted"),
        flag("fourth_converted").alias("fourth_converted"),
    )


def typed_drive_exports(spark: SparkSession, base: str, side: str | None = None) -> DataFrame:
    """One typed row per saved drive row, both layouts in one schema.

    With ``side`` only that side's drives are read; the predicate is stated on
    the stored column (block files leave it empty for offense) so that it
    reaches the Parquet scan.
    """
    raw = read_table(spark, base, "drive_exports")
    if side == "OFFENSE":
        raw = raw.filter((F.col("side") == "OFFENSE") | F.col("side").isNull())
    elif side is not None:
        raw = raw.filter(F.col("side") == side)
    return type_drive_rows(raw)
