"""Aggregates over graded plays.

Every aggregate here is a single ``groupBy`` whose partial (map-side)
aggregation collapses rows before the shuffle, so a team that holds a large
share of all plays costs no more than its number of distinct groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downfield.functions.text import strip_ws
from downfield.operators.grading import is_opp_penalty, is_own_penalty


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def gain_total() -> Column:
    return F.coalesce(F.sum(F.coalesce(F.col("gain"), F.lit(0))), F.lit(0)).cast("bigint")


def distance_band(to_gain: Column) -> Column:
    """short 1-3, medium 4-7, long 8 or more, else null."""
    return (F.when(to_gain.between(1, 3), "short")
            .when(to_gain.between(4, 7), "medium")
            .when(to_gain >= 8, "long"))


def outcome_counts_by_down(graded: DataFrame) -> DataFrame:
    return (graded.groupBy("team", "season", "side", "down", "grade")
            .agg(F.count(F.lit(1)).alias("n_plays")))


def defense_outcomes_by_opponent(graded: DataFrame) -> DataFrame:
    return (graded.filter(F.col("side") == "DEFENSE")
            .groupBy("team", "opponent", "down")
            .agg(F.count(F.lit(1)).alias("n_plays"),
                 count_where(F.col("grade") == "W").alias("n_won"),
                 count_where(F.col("grade") == "L").alias("n_lost")))


def red_zone_outcomes(graded: DataFrame) -> DataFrame:
    pos, side = F.col("pos"), F.col("side")
    in_zone = (((side == "OFFENSE") & pos.between(1, 20))
               | ((side == "DEFENSE") & pos.between(-20, -1)))
    return (graded.filter(in_zone)
            .groupBy("team", "season", "side", "grade")
            .agg(F.count(F.lit(1)).alias("n_plays")))


def win_rate_by_quarter(graded: DataFrame) -> DataFrame:
    return (graded.filter(F.col("grade").isin("W", "L"))
            .groupBy("team", "season", "side", "quarter")
            .agg(F.count(F.lit(1)).alias("n_graded"),
                 count_where(F.col("grade") == "W").alias("n_won"))
            .withColumn("win_share", F.col("n_won") / F.col("n_graded")))


def series_start_outcomes(graded: DataFrame) -> DataFrame:
    return (graded.groupBy("team", "side", "series_start", "grade")
            .agg(F.count(F.lit(1)).alias("n_plays")))


def play_type_tendencies(plays: DataFrame) -> DataFrame:
    kind = F.when(F.col("play_type").startswith("PENALTY ")
                  & (is_own_penalty(F.col("play_type"), F.col("team_code"))
                     | is_opp_penalty(F.col("play_type"))), "PENALTY").otherwise(F.col("play_type"))
    return (plays.withColumn("band", distance_band(F.col("to_gain_n")))
            .withColumn("kind", kind)
            .groupBy("team", "side", "down", "band", "kind")
            .agg(F.count(F.lit(1)).alias("n_plays"),
                 F.coalesce(F.sum("gain"), F.lit(0)).cast("bigint").alias("total_gain")))


def fourth_down_outcomes(graded: DataFrame) -> DataFrame:
    return (graded.filter(F.col("down") == 4)
            .groupBy("team", "season", "side", "play_type", "grade")
            .agg(F.count(F.lit(1)).alias("n_plays")))


def penalty_summary(plays: DataFrame) -> DataFrame:
    own = is_own_penalty(F.col("play_type"), F.col("team_code"))
    return (plays.groupBy("team", "game_date", "opponent")
            .agg(F.count(F.lit(1)).alias("n_plays"),
                 count_where(own).alias("own_penalties"),
                 count_where(is_opp_penalty(F.col("play_type"))).alias("opp_penalties"))
            .select("team", "game_date", "opponent", "n_plays", "own_penalties", "opp_penalties"))


def player_play_counts(graded: DataFrame) -> DataFrame:
    player = strip_ws(F.col("player"))
    return (graded.filter((F.col("side") == "OFFENSE") & F.col("player").isNotNull())
            .withColumn("player", player)
            .groupBy("team", "season", "player")
            .agg(F.count(F.lit(1)).alias("n_plays"),
                 count_where(F.col("play_type") == "RUN").alias("n_runs"),
                 count_where(F.col("play_type") == "PASS").alias("n_passes"),
                 gain_total().alias("total_gain"),
                 count_where(F.col("grade") == "W").alias("n_won")))


def passer_play_counts(graded: DataFrame) -> DataFrame:
    return (graded.filter((F.col("side") == "OFFENSE") & (F.col("play_type") == "PASS")
                          & F.col("passer").isNotNull())
            .withColumn("passer", strip_ws(F.col("passer")))
            .groupBy("team", "season", "passer")
            .agg(F.count(F.lit(1)).alias("n_passes"),
                 gain_total().alias("total_gain"),
                 count_where(F.col("grade") == "W").alias("n_won"),
                 count_where(F.col("grade") == "L").alias("n_lost")))


def team_season_summary(graded: DataFrame) -> DataFrame:
    return (graded.groupBy("team", "season", "side")
            .agg(F.count(F.lit(1)).alias("n_plays"),
                 count_where(F.col("grade") == "W").alias("n_won"),
                 count_where(F.col("grade") == "L").alias("n_lost"),
                 count_where(F.col("grade").isNull()).alias("n_ungraded"),
                 gain_total().alias("total_gain")))


def third_down_success(graded: DataFrame) -> DataFrame:
    return (graded.filter((F.col("down") == 3) & F.col("grade").isin("W", "L"))
            .withColumn("band", distance_band(F.col("to_gain_n")))
            .groupBy("team", "side", "band")
            .agg(F.count(F.lit(1)).alias("n_graded"),
                 count_where(F.col("grade") == "W").alias("n_won"))
            .withColumn("win_share", F.col("n_won") / F.col("n_graded")))


def game_play_counts(copies: DataFrame) -> DataFrame:
    """Per exported game: plays, plays per side, series, last play number and copies.

    ``copies`` holds one row per export play with ``n_rows``, the number of
    export rows carrying it; both levels are partial aggregations.
    """
    return (copies.groupBy("file_name", "game_date", "opponent")
            .agg(F.first("team", ignorenulls=True).alias("team"),
                 F.count(F.lit(1)).alias("n_plays"),
                 count_where(F.col("side") == "OFFENSE").alias("n_offense"),
                 count_where(F.col("side") == "DEFENSE").alias("n_defense"),
                 count_where(F.col("series_start")).alias("n_series"),
                 F.max("play_num").alias("max_play_num"),
                 (F.sum("n_rows") / F.count(F.lit(1))).alias("n_copies")))


def grade_totals_ranked(graded: DataFrame) -> DataFrame:
    totals = graded.groupBy("team", "grade").agg(F.count(F.lit(1)).alias("n_plays"))
    rank = F.dense_rank().over(
        Window.partitionBy("team").orderBy(F.desc("n_plays"), F.asc_nulls_last("grade")))
    return totals.withColumn("grade_rank", rank.cast("int"))


SEASON_GAME_KEY = ["team", "season", "game_date", "opponent"]


def season_game_offsets(rows: DataFrame) -> DataFrame:
    """Per game of a team season, the number of rows in earlier games (by date, then opponent).

    Built from small count tables with windows that stay bounded however the
    rows are spread: one over the dates of a team season, one over the
    opponents met on one date. No task ever holds a whole team season.
    """
    per_game = rows.groupBy(*SEASON_GAME_KEY).agg(F.count(F.lit(1)).alias("_n"))
    per_date = (per_game.groupBy("team", "season", "game_date").agg(F.sum("_n").alias("_day"))
                .withColumn("_date_offset", F.coalesce(F.sum("_day").over(
                    Window.partitionBy("team", "season").orderBy("game_date")
                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                .drop("_day"))
    per_game = per_game.withColumn("_game_offset", F.coalesce(F.sum("_n").over(
        Window.partitionBy("team", "season", "game_date").orderBy("opponent")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    keys = ["team", "season", "game_date"]
    joined = per_game.join(per_date, [per_game[k].eqNullSafe(per_date[k]) for k in keys])
    return joined.select(*[per_game[k] for k in SEASON_GAME_KEY],
                         (F.col("_date_offset") + F.col("_game_offset")).alias("_offset"))


def with_season_numbers(rows: DataFrame, name: str) -> DataFrame:
    """Add ``name``: rows of each team season numbered from 0 by game date, opponent and play number."""
    offsets = season_game_offsets(rows)
    within = F.row_number().over(Window.partitionBy(*SEASON_GAME_KEY).orderBy("play_num", "file_name")) - 1
    numbered = rows.withColumn("_within", within)
    cond = [numbered[k].eqNullSafe(offsets[k]) for k in SEASON_GAME_KEY]
    return (numbered.join(offsets, cond).drop(*[offsets[k] for k in SEASON_GAME_KEY])
            .withColumn(name, (F.col("_offset") + F.col("_within")).cast("bigint"))
            .drop("_offset", "_within"))


def season_play_numbers(plays: DataFrame) -> DataFrame:
    """Number all plays of each team season consecutively, as the season export does."""
    return with_season_numbers(plays, "season_play_num").select(
        *SEASON_GAME_KEY, "play_num", "file_name", "season_play_num")
