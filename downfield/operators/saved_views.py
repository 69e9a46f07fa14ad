"""Saved situational views, kept as rows of a table and counted together.

A view names the gains it shows and whether it looks at one opponent at a time. Plays are
first counted by gain, which leaves few rows; each then joins the views that show its
gain. So any number of views costs one pass over the plays, and a new view is a new row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downfield.operators.situational import grade_rank

VIEW_FIELDS = "view_id int, by_opponent boolean, lowest_gain int, highest_gain int"

# The views in use: number, whether one opponent is shown at a time, and the inclusive range of gains.
SAVED_VIEWS = [
    (1, True, -22, 89), (2, True, -6, 11), (3, True, -22, 51), (4, True, -22, 89),
    (5, False, -22, 51), (6, False, -22, 85), (7, False, -22, 87), (8, False, -22, 72),
    (9, False, -22, 76), (10, False, -22, 89), (11, False, -22, 89), (12, False, -22, 76),
]

ATTRIBUTES = {"season": "season_attr", "to_gain_n": "to_gain_attr"}


def saved_views(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SAVED_VIEWS, VIEW_FIELDS)


def _joined_attr(c: str) -> Column:
    """single_value_attr over groups that carry the number, least and greatest of their values."""
    return (F.when(F.sum(f"{c}_n") == 0, F.lit(None).cast("string"))
            .when((F.min(f"{c}_min") == F.max(f"{c}_max")) & (F.sum(f"{c}_n") == F.sum("rows")), F.min(f"{c}_min").cast("string"))
            .otherwise(F.lit("*")))


def count_views(graded: DataFrame, views: DataFrame) -> DataFrame:
    """Plays per view, team, opponent, grade, side and down. A play without a gain is in every view."""
    keys = ["team", "opponent", "grade", "side", "down"]
    by_gain = graded.groupBy(*keys, "gain").agg(
        F.count("play_num").alias("plays"), F.count(F.lit(1)).alias("rows"),
        *[f(c).alias(f"{c}_{name}") for c in ATTRIBUTES for name, f in (("n", F.count), ("min", F.min), ("max", F.max))])
    # A row for each gain that a view shows makes this a plain join on the gain.
    shown = views.select("view_id", "by_opponent", F.explode(F.concat(
        F.sequence("lowest_gain", "highest_gain"), F.array(F.lit(None).cast("int")))).alias("_gain"))
    counts = (by_gain.join(shown, F.col("gain").eqNullSafe(F.col("_gain")))
              .withColumn("opponent", F.when(F.col("by_opponent"), F.col("opponent")))
              .groupBy("view_id", *keys)
              .agg(F.sum("plays").alias("n_plays"), *[_joined_attr(c).alias(name) for c, name in ATTRIBUTES.items()]))
    view = ["view_id", "team", "opponent"]
    total = F.sum("n_plays").over(Window.partitionBy(*view, "grade"))
    return counts.withColumn("grade_rank", grade_rank(total, view)).select(
        "view_id", *keys, "n_plays", *ATTRIBUTES.values(), "grade_rank")
