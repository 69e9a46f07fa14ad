"""Exchange files: the seventeen-column play CSV and the two drive CSV layouts.

Play files may lack a header, or hold one per appended game; header lines are
recognized by their first cell and dropped, so every line is read by
position. ``n/a`` stands for a missing value. Drive files are read the same way and
come in two layouts: block (offense only, with a date) and flat (both sides,
with ``offdef``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.sources.exports import parse_date

# The seventeen play columns in file order: legacy header names and the
# names this library writes.
PLAY_FILE_COLUMNS = ["PLAY_NUM", "YEAR", "OFF/DEF", "DATE", "OPPONENT", "QTR", "TIME", "Pand10", "DOWN",
                     "TO_GAIN", "POS", "PLAY_TYPE", "GAIN", "P1", "P2", "PLAY_DETAIL", "WIN/LOSS"]
PLAY_COLUMNS = ["play_num", "season", "side", "game_date", "opponent", "quarter", "clock", "series_start",
                "down", "to_gain", "pos", "play_type", "gain", "player", "passer", "detail", "grade"]

# Drive file columns per layout, in file order, and the shared name of each.
BLOCK_DRIVE_FILE = {"date": "game_date", "opponent": "opponent", "qtr": "quarter", "time": "clock",
                    "pos": "pos", "points": "points", "n_plays": "n_plays",
                    "first_downs_earned": "first_downs", "fourth_attempted": "fourth_attempted",
                    "fourth_converted": "fourth_converted"}
FLAT_DRIVE_FILE = {"opponent": "opponent", "qtr": "quarter", "time": "clock", "offdef": "side",
                   "pos": "pos", "points": "points", "nplays": "n_plays",
                   "first_downs_earned": "first_downs", "fourth_attempted": "fourth_attempted",
                   "fourth_converted": "fourth_converted"}


# Quotes are doubled inside quoted cells, and white space belongs to its cell.
CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def date_text(date: Column) -> Column:
    """A date as M/d/yyyy without padding; null stays null."""
    return F.when(date.isNotNull(), F.format_string("%d/%d/%d", F.month(date), F.dayofmonth(date), F.year(date)))


def drive_line(layout: str) -> Column:
    """The text of a drive in a file of the given layout."""
    cells = []
    for name in (BLOCK_DRIVE_FILE if layout == "block" else FLAT_DRIVE_FILE).values():
        cell = F.col(name)
        if name in ("fourth_attempted", "fourth_converted"):
            cell = F.when(cell, "True").when(~cell, "False")
        elif name == "game_date":
            cell = date_text(cell)
        cell = F.coalesce(cell.cast("string"), F.lit(""))
        quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
        cells.append(F.when(cell.rlike('[,"\r\n]'), quoted).otherwise(cell))
    return F.concat_ws(",", *cells)


def _missing(c: Column) -> Column:
    return F.when(c.isin("n/a", "N/A", ""), F.lit(None).cast("string")).otherwise(c)


def read_plays_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed plays from seventeen-column CSV files (header optional, repeated headers dropped)."""
    schema = ", ".join(f"c{i} STRING" for i in range(17))
    raw = (spark.read.schema(schema).options(header=False, **CSV_OPTIONS).csv(path)
           .withColumn("file_name", F.col("_metadata.file_name")))
    raw = raw.filter(~F.coalesce(F.col("c0").isin(PLAY_FILE_COLUMNS[0], PLAY_COLUMNS[0]), F.lit(False)))
    c = {name: _missing(F.col(f"c{i}")) for i, name in enumerate(PLAY_COLUMNS)}
    to_gain = F.trim(c["to_gain"])
    goal = F.upper(to_gain) == "GOAL"
    pos = c["pos"].try_cast("int")
    return raw.select(
        "file_name",
        c["play_num"].try_cast("bigint").alias("play_num"),
        c["season"].try_cast("int").alias("season"),
        c["side"].alias("side"),
        parse_date(c["game_date"]).alias("game_date"),
        c["opponent"].alias("opponent"),
        c["quarter"].try_cast("int").alias("quarter"),
        c["clock"].alias("clock"),
        F.when(c["series_start"] == "YES", True).when(c["series_start"] == "NO", False).alias("series_start"),
        c["down"].try_cast("int").alias("down"),
        F.when(goal, F.abs(pos)).otherwise(to_gain.try_cast("int")).alias("to_gain_n"),
        F.coalesce(goal, F.lit(False)).alias("goal_literal"),
        pos.alias("pos"),
        c["play_type"].alias("play_type"),
        c["gain"].try_cast("int").alias("gain"),
        c["player"].alias("player"),
        c["passer"].alias("passer"),
        c["detail"].alias("detail"),
        F.when(c["grade"].isin("W", "L"), c["grade"]).alias("grade"),
    )


def read_drives_csv(spark: SparkSession, path: str, layout: str, by_season: bool = False) -> DataFrame:
    """Typed drives from drive CSVs of the given layout, in the shared drives schema.

    Cells are read by position; header lines are dropped wherever they stand. With
    by_season, path is a folder from ``write_drive_lines``, and team and season are added.
    """
    columns = BLOCK_DRIVE_FILE if layout == "block" else FLAT_DRIVE_FILE
    fields = [f"`{c}` STRING" for c in columns] + ["team STRING", "season INT", "layout STRING"] * by_season
    raw = (spark.read.schema(", ".join(fields)).options(header=False, multiLine=by_season, **CSV_OPTIONS).csv(path)
           .withColumn("file_name", F.col("_metadata.file_name")))
    if by_season:
        raw = raw.filter(F.col("layout") == layout)
    raw = raw.filter(~(F.col(list(columns)[0]).eqNullSafe(list(columns)[0]) & F.col("qtr").eqNullSafe("qtr")))

    def flag(name: str) -> Column:
        v = F.lower(F.col(name))
        return F.when(v == "true", True).when(v == "false", False)

    typed = {
        "game_date": parse_date(F.col("date")) if "date" in columns else F.lit(None).cast("date"),
        "opponent": F.col("opponent"),
        "quarter": F.col("qtr").try_cast("int"),
        "clock": F.col("time"),
        "side": F.col("offdef") if "offdef" in columns else F.lit("OFFENSE"),
        "pos": F.col("pos").try_cast("int"),
        "points": F.col("points").try_cast("int"),
        "n_plays": F.col("n_plays" if layout == "block" else "nplays").try_cast("int"),
        "first_downs": F.col("first_downs_earned").try_cast("int"),
        "fourth_attempted": flag("fourth_attempted"),
        "fourth_converted": flag("fourth_converted"),
    }
    return raw.select(*["team", "season"] * by_season, "file_name", F.lit(layout).alias("layout"),
                      *[expr.alias(name) for name, expr in typed.items()])


def write_drives_csv(drives: DataFrame, path: str, layout: str) -> None:
    """Write drives in the file layout ``layout``, with a header and without an index column.

    The target folder must not exist yet; nothing already there is replaced.
    """
    columns = BLOCK_DRIVE_FILE if layout == "block" else FLAT_DRIVE_FILE
    out = []
    for file_col, name in columns.items():
        c = F.col(name)
        if name in ("fourth_attempted", "fourth_converted"):
            c = F.when(c, "True").when(~c, "False")
        elif name == "game_date":
            c = date_text(c)
        out.append(c.cast("string").alias(file_col))
    drives.select(*out).write.mode("errorifexists").options(header=True, **CSV_OPTIONS).csv(path)


def write_drive_lines(lines: DataFrame, path: str) -> None:
    """One text file per team, season and layout: a header line, then ``line`` in the order of ``place``.

    Files of other teams and seasons stay.
    """
    keys = ["team", "season", "layout"]
    header = F.when(F.col("layout") == "block", ",".join(BLOCK_DRIVE_FILE)).otherwise(",".join(FLAT_DRIVE_FILE))
    heads = lines.select(*keys).distinct().select(*keys, header.alias("line"), F.lit(None).cast(lines.schema["place"].dataType).alias("place"))
    (lines.select(*keys, "line", "place").union(heads).repartition(*keys).sortWithinPartitions(*keys, F.asc_nulls_first("place"))
     .select(*keys, F.col("line").alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).text(path))
