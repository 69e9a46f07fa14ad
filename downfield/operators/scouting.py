"""Scouting a coming opponent from its own play file.

Before a game, only plays of earlier dates are known. Plays are counted per date first;
then every date on which a team is somebody's opponent asks for the running sums up to
the day before. Windows hold the dates of one team's season, never its plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAME = ["team", "season", "game_date", "opponent"]
SITUATION = ["side", "down", "grade"]
COUNTS = ["n_plays", "n_runs", "n_passes"]


def pregame_scouting(graded: DataFrame) -> DataFrame:
    """Per game, how the opponent fared so far that season, by side, down and grade as the opponent sees them.

    A game whose opponent has no earlier plays gives one row without a situation and with
    counts of 0. Plays on or after the game's date never change its rows.
    """
    season = ["team", "season"]
    daily = graded.groupBy(*season, "game_date", *SITUATION).agg(
        F.count(F.lit(1)).alias("n_plays"), F.count_if(F.col("play_type") == "RUN").alias("n_runs"),
        F.count_if(F.col("play_type") == "PASS").alias("n_passes")).filter("game_date IS NOT NULL")
    games = graded.select(*GAME).distinct()
    asked = games.select(F.col("opponent").alias("team"), "season", "game_date").distinct()
    wanted = asked.join(daily.select(*season, *SITUATION).distinct(), season).select(
        *season, "game_date", *SITUATION, *[F.lit(0).cast("bigint").alias(c) for c in COUNTS], F.lit(True).alias("asked"))
    before = (Window.partitionBy(*season, *SITUATION).orderBy(F.unix_date("game_date"))
              .rangeBetween(Window.unboundedPreceding, -1))
    known = (daily.withColumn("asked", F.lit(False)).unionByName(wanted)
             .withColumns({c: F.sum(c).over(before) for c in COUNTS})
             .filter(F.col("asked") & (F.col("n_plays") > 0)).drop("asked").withColumnRenamed("team", "opponent"))
    return games.join(known, ["opponent", "season", "game_date"], "left").select(
        *GAME, *SITUATION, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTS])
