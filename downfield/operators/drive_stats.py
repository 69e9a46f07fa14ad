"""Drive efficiency counters and the per-opponent text report.

The seven counters of a drive summary are conditional counts in one
aggregation: drives, scoring drives (points not 0; unknown points count as
scoring), drives with at least two first downs and how many of them scored,
and drives with a fourth-down attempt, how many converted and how many scored.
Report labels keep their historical wording; the numbers are what the
columns say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downfield.operators.play_stats import count_where

COUNTER_COLUMNS = ["n_drives", "n_scoring", "scoring_pct", "n_sustained", "n_sustained_scoring",
                   "n_fourth_attempted", "n_fourth_converted", "n_fourth_attempted_scoring"]

SUSTAINED_FIRST_DOWNS = 2


def scored() -> Column:
    return F.coalesce(F.col("points") != 0, F.lit(True))


def rounded_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to one decimal, exact in integers."""
    tenths = F.floor((F.lit(2000) * part + whole) / (F.lit(2) * whole))
    return (tenths / F.lit(10.0)).cast("double")


def drive_counters(drives: DataFrame, keys: list[str], *extra: Column) -> DataFrame:
    sustained = F.col("first_downs") >= SUSTAINED_FIRST_DOWNS
    attempted = F.coalesce(F.col("fourth_attempted"), F.lit(False))
    out = drives.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_drives"),
        count_where(scored()).alias("n_scoring"),
        count_where(sustained).alias("n_sustained"),
        count_where(sustained & scored()).alias("n_sustained_scoring"),
        count_where(attempted).alias("n_fourth_attempted"),
        count_where(attempted & F.col("fourth_converted")).alias("n_fourth_converted"),
        count_where(attempted & scored()).alias("n_fourth_attempted_scoring"),
        *extra,
    )
    return out.withColumn("scoring_pct", rounded_pct(F.col("n_scoring"), F.col("n_drives")))


def render_report(summary: DataFrame) -> DataFrame:
    """Add the text section of each opponent."""
    lines = [
        F.format_string("OPPONENT: %s", F.col("opponent")),
        F.lit(""),
        F.format_string("%d total offensive drives", F.col("n_drives")),
        F.format_string("%d drives resulting in points", F.col("n_scoring")),
        F.format_string("%.1f%%", F.col("scoring_pct")),
        F.lit(""),
        F.format_string("%d/%d drives had two consecutive first downs",
                        F.col("n_sustained"), F.col("n_drives")),
        F.format_string("Of these, %d/%d drives resulted in points off of two consecutive first downs",
                        F.col("n_sustained_scoring"), F.col("n_sustained")),
        F.lit(""),
        F.format_string("%d/%d on fourth down conversions",
                        F.col("n_fourth_converted"), F.col("n_fourth_attempted")),
        F.format_string("%d converted fourth down(s) resulting in points",
                        F.col("n_fourth_attempted_scoring")),
    ]
    return summary.withColumn("report", F.concat_ws("\n", *lines))


def opponents_in_order(rows: DataFrame) -> DataFrame:
    """Each team's opponents by first appearance (file, then line) in its files."""
    first = (rows.groupBy("team", "opponent")
             .agg(F.min(F.struct("file_name", "line_no")).alias("_first"),
                  F.count(F.lit(1)).alias("n_rows")))
    rank = F.dense_rank().over(Window.partitionBy("team").orderBy("_first"))
    return first.select("team", "opponent", F.col("_first.file_name").alias("first_file"),
                        F.col("_first.line_no").alias("first_line"),
                        rank.cast("int").alias("first_seen"), "n_rows")


def drive_report_by_opponent(drives: DataFrame,
                             order: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Offensive counters per team and opponent, ranked by first appearance, with the text.

    ``order`` names the columns that place a drive in the team's history:
    file and line for exported files, season and schedule position for pages.
    """
    offense = drives.filter(F.col("side") == "OFFENSE")
    counters = drive_counters(offense, ["team", "opponent"],
                              F.min(F.struct(*order)).alias("_first"))
    rank = F.dense_rank().over(Window.partitionBy("team").orderBy("_first"))
    ranked = counters.select("team", "opponent", rank.cast("int").alias("first_seen"),
                             *COUNTER_COLUMNS)
    return render_report(ranked)


def drive_report_defense(drives: DataFrame) -> DataFrame:
    defense = drives.filter(F.col("side") == "DEFENSE")
    return drive_counters(defense, ["team", "opponent"]).select("team", "opponent", *COUNTER_COLUMNS)


def drive_summary_by_game(drives: DataFrame) -> DataFrame:
    offense = drives.filter(F.col("side") == "OFFENSE")
    return (drive_counters(offense, ["file_name", "team", "opponent", "game_date"])
            .select("file_name", "team", "opponent", "game_date", *COUNTER_COLUMNS))


def start_band(pos: Column) -> Column:
    return (F.when(pos.between(-50, -21), "own_deep")
            .when(pos.between(-20, 0), "own")
            .when(pos.between(1, 50), "opp"))


def scoring_by_start_position(drives: DataFrame) -> DataFrame:
    offense = drives.filter(F.col("side") == "OFFENSE")
    return (offense.withColumn("band", start_band(F.col("pos")))
            .groupBy("team", "band")
            .agg(F.count(F.lit(1)).alias("n_drives"),
                 count_where(F.col("points") != 0).alias("n_scoring"),
                 F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("points_total")))


def drive_outcomes_by_quarter(drives: DataFrame) -> DataFrame:
    offense = drives.filter(F.col("side") == "OFFENSE")
    return (offense.groupBy("team", "quarter")
            .agg(F.count(F.lit(1)).alias("n_drives"),
                 count_where(F.col("points") == 6).alias("n_touchdowns"),
                 count_where(F.col("points") == 3).alias("n_field_goals"),
                 count_where(F.col("points") == 0).alias("n_empty"),
                 F.coalesce(F.sum("n_plays"), F.lit(0)).cast("bigint").alias("total_plays")))


def write_report(report: DataFrame, path: str) -> None:
    """One text folder per team with its sections in first-seen order.

    Only the folders of the teams in ``report`` are replaced.
    """
    (report.select("team", "first_seen", "report")
     .repartition("team").sortWithinPartitions("team", "first_seen")
     .select("team", F.concat(F.col("report"), F.lit("\n")).alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("team").text(path))
