"""Scouting, saved views, player names and page corrections on hand-worked rows, all made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from downfield.operators.player_lines import player_season_lines
from downfield.operators.scouting import pregame_scouting
from downfield.operators.situational import relevant_values, situational_outcome_counts
from downfield.operators.saved_views import SAVED_VIEWS, count_views, saved_views
from downfield.plans.corrections import changed_lines
from downfield.plans.exported_plays import graded_export_plays
from tests.frames import canonical


def test_only_earlier_plays_of_the_season_scout_an_opponent(spark):
    fields = "team string, season int, game_date date, opponent string, side string, down int, grade string, play_type string"
    day = lambda n: dt.date(2019, 9, n)
    plays = [
        ("A", 2019, day(1), "B", "OFFENSE", 1, "W", "RUN"), ("B", 2019, day(1), "A", "DEFENSE", 1, "L", "RUN"),
        ("B", 2019, day(8), "C", "OFFENSE", None, None, "PASS"), ("B", 2018, day(8), "C", "OFFENSE", 1, "W", "PASS"),
        ("A", 2019, day(15), "B", "OFFENSE", 2, "L", "PASS"),  # the rematch
        ("B", 2019, day(15), "A", "OFFENSE", 1, "W", "RUN"), ("A", 2019, None, "B", "OFFENSE", 1, "W", "RUN"),
    ]
    got = pregame_scouting(spark.createDataFrame([*plays, plays[2]], fields))
    assert canonical(got.collect()) == canonical([
        ("A", 2019, day(1), "B", None, None, None, 0, 0, 0), ("B", 2019, day(1), "A", None, None, None, 0, 0, 0),
        ("B", 2019, day(8), "C", None, None, None, 0, 0, 0), ("B", 2018, day(8), "C", None, None, None, 0, 0, 0),
        ("A", 2019, day(15), "B", "DEFENSE", 1, "L", 1, 1, 0), ("A", 2019, day(15), "B", "OFFENSE", None, None, 2, 0, 2),
        ("B", 2019, day(15), "A", "OFFENSE", 1, "W", 1, 1, 0), ("A", 2019, None, "B", None, None, None, 0, 0, 0)])


def test_views_counted_together_equal_single_ones(spark, small_dir):
    graded = graded_export_plays(spark, small_dir)
    counts = count_views(graded, saved_views(spark))
    shared = ["team", "grade", "side", "down", "n_plays", "season_attr", "to_gain_attr", "grade_rank"]
    assert canonical(counts.filter("view_id = 10").select(shared).collect()) == canonical(situational_outcome_counts(graded).select(shared).collect())
    narrow = counts.filter("view_id = 2").agg(F.sum("n_plays")).first()[0]
    low, high = SAVED_VIEWS[1][2:]
    assert narrow == graded.filter((F.col("gain").between(low, high)) | F.col("gain").isNull()).count()


def test_a_filter_does_not_narrow_its_own_list(spark):
    fields = "team string, down int, side string, opponent string, play_type string, series_start boolean, quarter int, grade string, season int"
    rows = [("A", 1, "OFFENSE", "B", "RUN", True, 1, "W", 2019), ("A", 3, "DEFENSE", "C", "RUN", True, 1, None, 2019),
            ("A", 3, None, "D", "PASS", True, 1, "W", 2019)]
    plays = spark.createDataFrame(rows, fields)
    got = {(r.column_name, r.value): r.n_plays for r in relevant_values(
        plays, {"down": F.col("down") == 3, "side": F.col("side") == "DEFENSE"}).collect()}
    assert {k: n for k, n in got.items() if k[0] in ("down", "side", "opponent", "grade")} == {
        ("down", "1"): 0, ("down", "3"): 1, ("side", "OFFENSE"): 0, ("side", "DEFENSE"): 1, ("side", None): 1,
        ("opponent", "C"): 1, ("grade", "W"): 0, ("grade", None): 1}
    assert all(r.n_plays > 0 for r in relevant_values(plays, {}).collect())


def test_whole_names_of_players(spark):
    rows = [("RUN", 5, "W", "O'ELL JR., T.K. RUSH FOR 5 YARDS"), ("PASS", 7, "W", "van VOR, D. pass complete to LIN  COR, O. FOR 7 YARDS TO THE X"),
            ("PASS", None, None, "VAN VOR, D. PASS INCOMPLETE TO MARBRIN, H., BROKEN UP BY ELL, M.."), ("PASS", -4, "L", "VAN VOR, D. SACKED FOR LOSS"),
            ("PASS", 0, "L", "VAN VOR, D. PASS INTERCEPTED BY ELL, M. TO THE X"), ("RUN", 3, "W", "PENALTY X RUSH "), ("RUN", 3, "W", "NOBODY"),
            ("PASS", 2, "W", "SAME, S. PASS COMPLETE TO SAME, S. FOR 2")]
    plays = spark.createDataFrame([("T", 2019, "OFFENSE", *r) for r in rows], "team string, season int, side string, play_type string, gain int, grade string, detail string")
    got = {r.player: tuple(r)[3:] for r in player_season_lines(plays).collect()}
    assert got == {"O'ELL JR., T.K": (1, 5, 0, 0, 0, 0, 0, 0, 1), "VAN VOR, D": (0, 0, 1, -4, 3, 7, 0, 0, 1), "LIN COR, O": (0, 0, 0, 0, 0, 0, 1, 7, 1),
                   "MARBRIN, H": (0, 0, 0, 0, 0, 0, 1, 0, 0), "SAME, S": (0, 0, 0, 0, 1, 2, 1, 2, 1)}


def test_corrected_lines_of_refetched_pages(spark):
    block = lambda *rows: [("head", "foot", [(2, "x", "first row"), *[(len(r), *r) for r in rows], (1, "y", None)])]
    day = lambda n: dt.datetime(2019, 9, n)
    pages = [(1, "u", day(1), "block", block(("1st", "a\n"), ("1st", "a"), ("2nd", "b")), []),
             (3, "u", day(2), "block", block(("2nd", "B "), ("1st", "A"), ("3rd", "é c")), []),
             (2, "u", day(2), "block", block(("1st", "a"), ("1st", "a"), ("2nd", "b")), []),
             (4, "v", day(1), "flat", [], ["one", "two"]), (5, "v", day(3), "flat", [], ["two", "one", "One"]), (6, "w", day(1), "flat", [], ["x"])]
    parsed = spark.createDataFrame(pages, "page_id bigint, url string, fetched_at timestamp, site_layout string, blocks array<struct<header:string,"
                                          "footer:string,rows:array<struct<n_cells:int,situation:string,detail:string>>>>, lines array<string>")
    assert canonical(changed_lines(parsed).collect()) == canonical([
        (3, 2, "u", "1ST", "A", 2, 1), (3, 2, "u", "3RD", "C", 0, 1), (5, 4, "v", None, "ONE", 1, 2)])
