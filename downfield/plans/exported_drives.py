"""Jobs over exported drive rows: the typed table and the efficiency reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from downfield.operators import drive_stats
from downfield.session import fresh_folder, stored
from downfield.sources.exports import typed_drive_exports
from downfield.sources.tables import read_table


def drive_report_by_opponent(spark: SparkSession, base: str) -> DataFrame:
    """Write each team's report, one section per opponent in order of first meeting; return the sections."""
    report = stored(drive_stats.drive_report_by_opponent(typed_drive_exports(spark, base, "OFFENSE")), "drive-report")
    drive_stats.write_report(report, fresh_folder(spark, "drive-report-text"))
    return report


def drive_report_defense(spark: SparkSession, base: str) -> DataFrame:
    return drive_stats.drive_report_defense(typed_drive_exports(spark, base, "DEFENSE"))


def drive_summary_by_game(spark: SparkSession, base: str) -> DataFrame:
    return drive_stats.drive_summary_by_game(typed_drive_exports(spark, base, "OFFENSE"))


def scoring_by_start_position(spark: SparkSession, base: str) -> DataFrame:
    return drive_stats.scoring_by_start_position(typed_drive_exports(spark, base, "OFFENSE"))


def drive_outcomes_by_quarter(spark: SparkSession, base: str) -> DataFrame:
    return drive_stats.drive_outcomes_by_quarter(typed_drive_exports(spark, base, "OFFENSE"))


def opponents_in_order(spark: SparkSession, base: str) -> DataFrame:
    rows = read_table(spark, base, "drive_exports", ["team", "opponent", "file_name", "line_no"])
    return drive_stats.opponents_in_order(rows)
