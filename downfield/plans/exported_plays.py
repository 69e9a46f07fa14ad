"""Jobs over exported play rows: typing, grading and the situational reports.

Each job takes the folder that holds the source tables and returns a lazy
DataFrame. All of them start from one plan: scan and type, drop repeated
copies with a partial aggregation (copies collapse before they are
shuffled), then grade with one window per game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from downfield.operators import play_stats, player_lines, saved_views, situational
from downfield.operators.grading import grade_plays
from downfield.sources.exports import GAME_KEY, play_copies, read_typed_plays, type_play_rows
from downfield.sources.tables import read_table

GRADED_COLUMNS = ["file_name", "game_date", "opponent", "play_num", "team", "season", "side",
                  "down", "gain", "last_gain", "grade"]


def graded_export_plays(spark: SparkSession, base: str) -> DataFrame:
    """Typed export plays with ``last_gain`` and ``grade`` added."""
    return grade_plays(read_typed_plays(spark, base), GAME_KEY)


def grade_exported_plays(spark: SparkSession, base: str) -> DataFrame:
    return graded_export_plays(spark, base).select(*GRADED_COLUMNS)


def outcome_counts_by_down(spark: SparkSession, base: str) -> DataFrame:
    return play_stats.outcome_counts_by_down(graded_export_plays(spark, base))


def defense_outcomes_by_opponent(spark: SparkSession, base: str) -> DataFrame:
    return play_stats.defense_outcomes_by_opponent(graded_export_plays(spark, base))


def red_zone_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return play_stats.red_zone_outcomes(graded_export_plays(spark, base))


def win_rate_by_quarter(spark: SparkSession, base: str) -> DataFrame:
    return play_stats.win_rate_by_quarter(graded_export_plays(spark, base))


def series_start_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return play_stats.series_start_outcomes(graded_export_plays(spark, base))


def play_type_tendencies(spark: SparkSession, base: str) -> DataFrame:
    return play_stats.play_type_tendencies(read_typed_plays(spark, base))


def fourth_down_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return play_stats.fourth_down_outcomes(graded_export_plays(spark, base))


def penalty_summary(spark: SparkSession, base: str) -> DataFrame:
    return play_stats.penalty_summary(read_typed_plays(spark, base))


def player_play_counts(spark: SparkSession, base: str) -> DataFrame:
    return play_stats.player_play_counts(graded_export_plays(spark, base))


def passer_play_counts(spark: SparkSession, base: str) -> DataFrame:
    return play_stats.passer_play_counts(graded_export_plays(spark, base))


def team_season_summary(spark: SparkSession, base: str) -> DataFrame:
    return play_stats.team_season_summary(graded_export_plays(spark, base))


def third_down_success(spark: SparkSession, base: str) -> DataFrame:
    return play_stats.third_down_success(graded_export_plays(spark, base))


def game_play_counts(spark: SparkSession, base: str) -> DataFrame:
    copies = play_copies(type_play_rows(read_table(spark, base, "play_exports")))
    return play_stats.game_play_counts(copies)


def season_play_numbers(spark: SparkSession, base: str) -> DataFrame:
    return play_stats.season_play_numbers(read_typed_plays(spark, base))


def grade_totals_ranked(spark: SparkSession, base: str) -> DataFrame:
    return play_stats.grade_totals_ranked(graded_export_plays(spark, base))


def situational_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    return situational.situational_outcome_counts(graded_export_plays(spark, base))


def situational_detail_drilldown(spark: SparkSession, base: str) -> DataFrame:
    return situational.situational_detail_drilldown(graded_export_plays(spark, base))


def filter_domains(spark: SparkSession, base: str) -> DataFrame:
    return situational.filter_domains(graded_export_plays(spark, base))


def relevant_filter_values(spark: SparkSession, base: str) -> DataFrame:
    return situational.latest_season_defense_values(graded_export_plays(spark, base))


def saved_view_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    return saved_views.count_views(graded_export_plays(spark, base), saved_views.saved_views(spark))


def player_season_lines(spark: SparkSession, base: str) -> DataFrame:
    return player_lines.player_season_lines(graded_export_plays(spark, base))
