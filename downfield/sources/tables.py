"""Scans of the saved source tables.

Every source is a Parquet table named after its content (``teams``,
``schedule_pages``, ``game_pages``, ``play_exports``, ``drive_exports``) in one
folder. Columns are selected up front so that the scan reads only what a job
uses; Catalyst pushes later filters into the same scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = ("teams", "schedule_pages", "game_pages", "play_exports", "drive_exports")

# teams is a fixed lookup table (one row per program); it does not grow
# with the data, so joins may broadcast it once its size has been checked.
TEAMS_MAX_ROWS = 100_000


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def table_pattern(base: str, name: str) -> str:
    """A pattern that matches only this table, for file streams.

    A stream of a plain path has to be given a folder; a pattern also finds a table stored as one file.
    """
    return os.path.join(base, f"{{{name}.parquet}}")


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df
