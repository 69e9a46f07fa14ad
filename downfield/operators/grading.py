"""Down-by-down win/loss grading of plays.

A play is a win or a loss for the focal team:

* an accepted penalty is a loss when called on the focal team and a win when
  called on the opponent, on either side of the ball;
* plays of type OTHER, plays whose narrative says NO PLAY and plays without a
  down are not graded;
* otherwise the offense succeeds on first down with a gain of 5 or more, on
  second down with at least half of the last first-down gain, and on third or
  fourth down when it gains the distance to go. Success is a win on offense
  and a loss on defense.

The last first-down gain is carried through the game in play order, shared by
both sides and never reset by drives: a running ``last`` over one window that
partitions by game, so grading costs one exchange and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIRST_DOWN_THRESHOLD = 5


def is_own_penalty(play_type: Column, team_code: Column) -> Column:
    return play_type == F.concat(F.lit("PENALTY "), team_code)


def is_opp_penalty(play_type: Column) -> Column:
    return play_type == "PENALTY OPP"


def grade_plays(plays: DataFrame, game_key: list[str], order: str | list[str] = "play_num",
                rules: str = "saved") -> DataFrame:
    """Add ``last_gain`` and ``grade`` to typed plays.

    Needs columns side, down, gain, to_gain_n, goal_literal, play_type,
    team_code and no_play (or detail, which tells it). ``order`` is the play order within a game (any
    columns that sort like the play number, so an existing sort is reused).
    ``rules="corrected"`` also counts any play that gains the distance to go
    as a success, so a short first-down touchdown or a second-down
    conversion is never a loss.
    """
    order = [order] if isinstance(order, str) else list(order)
    play_type, down = F.col("play_type"), F.col("down")
    gain = F.coalesce(F.col("gain"), F.lit(0))
    own_pen = F.coalesce(is_own_penalty(play_type, F.col("team_code")), F.lit(False))
    opp_pen = F.coalesce(is_opp_penalty(play_type), F.lit(False))
    no_play = (F.col("no_play") if "no_play" in plays.columns
               else F.coalesce(F.upper(F.col("detail")).contains("NO PLAY"), F.lit(False)))
    is_other = F.coalesce(play_type == "OTHER", F.lit(False))

    feeds_last_gain = ((down == 1) & ~own_pen & ~opp_pen & ~is_other & ~no_play
                       & ~F.col("goal_literal"))
    before = (Window.partitionBy(*game_key).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    last_gain = F.coalesce(
        F.last(F.when(feeds_last_gain, gain), ignorenulls=True).over(before), F.lit(0))

    success = (F.when(down == 1, gain >= FIRST_DOWN_THRESHOLD)
               .when(down == 2, 2 * gain >= F.col("last_gain"))
               .when(down.isin(3, 4), gain >= F.col("to_gain_n")))
    if rules == "corrected":
        success = success | F.coalesce(gain >= F.col("to_gain_n"), F.lit(False))
    side = F.col("side")
    graded = (F.when(side == "OFFENSE", F.when(success, "W").otherwise("L"))
              .when(side == "DEFENSE", F.when(success, "L").otherwise("W")))
    grade = (F.when(own_pen, "L").when(opp_pen, "W")
             .when(is_other | no_play | down.isNull(), F.lit(None))
             .when(success.isNull(), F.lit(None))
             .otherwise(graded))
    return (plays.withColumn("last_gain", last_gain.cast("int"))
            .withColumn("grade", grade.cast("string")))
