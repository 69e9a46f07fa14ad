"""The situational view: filtered, grouped counts of graded plays.

A view is a set of arguments rather than a saved document: membership
filters, inclusive range filters (optionally keeping nulls), an optional
narrative toggle that adds the play text as a grouping key, the grouping
dimensions, and a range filter on the grouped sum of field position. Each
team is its own view, so ``team`` is always the first dimension.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The range on gain that the saved view keeps (nulls kept too).
DEFAULT_GAIN_RANGE = (-22, 89)

MEMBER_FILTER_COLUMNS = ("down", "side", "opponent", "play_type", "series_start", "quarter",
                         "grade", "season")
RANGE_FILTER_COLUMNS = ("gain", "pos", "to_gain_n")


def member_test(column: str, values: Iterable) -> Column:
    """Whether the column holds one of the values; ``None`` among them lets nulls pass."""
    values = list(values)
    present = [v for v in values if v is not None]
    test = F.col(column).isin(*present) if present else F.lit(False)
    return test | F.col(column).isNull() if len(present) < len(values) else test


def range_test(column: str, lo, hi, keep_null: bool = False) -> Column:
    """Whether the column lies within inclusive bounds."""
    test = F.col(column).between(lo, hi)
    return test | F.col(column).isNull() if keep_null else test


def filter_members(plays: DataFrame, members: Mapping[str, Iterable] | None) -> DataFrame:
    """AND of membership filters; ``None`` inside a value list keeps nulls."""
    for column, values in (members or {}).items():
        plays = plays.filter(member_test(column, values))
    return plays


def filter_ranges(plays: DataFrame, ranges: Mapping[str, tuple], keep_null: Iterable[str] = ()) -> DataFrame:
    keep_null = set(keep_null)
    for column, (lo, hi) in (ranges or {}).items():
        plays = plays.filter(range_test(column, lo, hi, column in keep_null))
    return plays


def detail_toggle(plays: DataFrame, show: bool) -> DataFrame:
    """The narrative as ``shown_detail`` when on, null when off (folded away by Catalyst)."""
    return plays.withColumn("shown_detail", F.when(F.lit(show), F.col("detail")))


def single_value_attr(c: str) -> Column:
    """The group's single value as text, null when all are null, else ``*``."""
    v = F.col(c)
    return (F.when(F.count(v) == 0, F.lit(None).cast("string"))
            .when((F.min(v) == F.max(v)) & (F.count(v) == F.count(F.lit(1))),
                  F.min(v).cast("string"))
            .otherwise(F.lit("*")))


def grade_rank(total: Column, view: Sequence[str] = ("team",)) -> Column:
    """Dense rank of grades within a view by total plays, largest first, then grade."""
    return F.dense_rank().over(
        Window.partitionBy(*view).orderBy(total.desc(), F.asc_nulls_last("grade"))).cast("int")


def situational_view(graded: DataFrame, dims: Sequence[str] = ("grade", "side", "down"),
                     members: Mapping[str, Iterable] | None = None,
                     ranges: Mapping[str, tuple] | None = None,
                     keep_null: Iterable[str] = ("gain",),
                     show_detail: bool = False,
                     attributes: Sequence[str] = ("opponent", "season", "to_gain_n"),
                     pos_sum_range: tuple | None = None) -> DataFrame:
    """Count plays (non-null play numbers) per team and dimensions under the filters."""
    if ranges is None:
        ranges = {"gain": DEFAULT_GAIN_RANGE}
    plays = filter_ranges(filter_members(graded, members), ranges, keep_null)
    keys = ["team", *dims]
    if show_detail:
        plays = detail_toggle(plays, True)
        keys.append("shown_detail")
    aggs = [F.count("play_num").alias("n_plays")]
    aggs += [single_value_attr(a).alias(f"{'to_gain' if a == 'to_gain_n' else a}_attr")
             for a in attributes]
    if pos_sum_range is not None:
        aggs.append(F.sum("pos").alias("_pos_sum"))
    out = plays.groupBy(*keys).agg(*aggs)
    if pos_sum_range is not None:
        lo, hi = pos_sum_range
        out = out.filter(F.col("_pos_sum").between(lo, hi)).drop("_pos_sum")
    if "grade" in dims:
        total = F.sum("n_plays").over(Window.partitionBy("team", "grade"))
        out = out.withColumn("grade_rank", grade_rank(total))
    return out


def situational_outcome_counts(graded: DataFrame) -> DataFrame:
    return situational_view(graded).select(
        "team", "grade", "side", "down", "n_plays", "opponent_attr", "season_attr",
        "to_gain_attr", "grade_rank")


def situational_detail_drilldown(graded: DataFrame) -> DataFrame:
    out = situational_view(graded, dims=("opponent", "grade"),
                           members={"side": ["DEFENSE"], "down": [3]},
                           show_detail=True, attributes=())
    return out.select("team", "opponent", "grade", F.col("shown_detail").alias("detail"), "n_plays")


def filter_domains(graded: DataFrame) -> DataFrame:
    """Values of each member filter and bounds of each range filter, per team.

    Member and range columns are unpivoted together so that one scan and one
    aggregation produce both kinds of rows.
    """
    null_text = F.lit(None).cast("string")
    null_int = F.lit(None).cast("int")
    cells = ([F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                       null_int.alias("num")) for c in MEMBER_FILTER_COLUMNS]
             + [F.struct(F.lit(c).alias("column_name"), null_text.alias("value"),
                         F.col(c).cast("int").alias("num")) for c in RANGE_FILTER_COLUMNS])
    return (graded.select("team", F.inline(F.array(*cells)))
            .groupBy("team", "column_name", "value")
            .agg(F.min("num").alias("lo"), F.max("num").alias("hi")))


def relevant_values(graded: DataFrame, tests: Mapping[str, Column],
                    only_relevant: Iterable[str] = ("opponent",)) -> DataFrame:
    """What each member filter still offers while others are set: team, column_name, value, n_plays.

    ``tests`` holds the condition of each set filter by the column it filters. A filter never
    narrows its own list, so a play counts for a value if it fails no filter but the one
    on that column. Each play notes once which filters it fails; one pass serves all lists.
    Values without such plays stay with 0, except those of ``only_relevant`` columns.
    """
    fails = {c: ~F.coalesce(test, F.lit(False)) for c, test in tests.items()}
    failed = F.array_compact(F.array(*[F.when(f, F.lit(c)) for c, f in fails.items()])) if fails else F.array().cast("array<string>")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in MEMBER_FILTER_COLUMNS])
    passes = F.forall("_failed", lambda c: c == F.col("column_name"))
    counts = (graded.withColumn("_failed", failed).select("team", "_failed", F.inline(cells))
              .groupBy("team", "column_name", "value").agg(F.count_if(passes).alias("n_plays")))
    return counts.filter((F.col("n_plays") > 0) | ~F.col("column_name").isin(*only_relevant))


def latest_season_defense_values(graded: DataFrame) -> DataFrame:
    """Values still offered when looking at third downs of each team's defense in its latest season."""
    latest = graded.groupBy("team").agg(F.max("season").alias("_latest"))
    with_latest = graded.join(latest.withColumnRenamed("team", "_team"), F.col("team").eqNullSafe(F.col("_team")))
    return relevant_values(with_latest, {
        "season": F.col("season") == F.col("_latest"), "side": member_test("side", ["DEFENSE"]),
        "down": member_test("down", [3]), "gain": range_test("gain", *DEFAULT_GAIN_RANGE, keep_null=True)})
