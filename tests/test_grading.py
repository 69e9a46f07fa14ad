"""Grading rules: hand-worked cases and a brute-force replay of the rules in plain Python."""

import random

from pyspark.sql import Row

from downfield.operators.grading import grade_plays

COLUMNS = ["game", "play_num", "side", "down", "to_gain_n", "goal_literal", "play_type", "gain",
           "team_code", "detail"]


def plays_frame(spark, rows):
    return spark.createDataFrame(
        [Row(**dict(zip(COLUMNS, r))) for r in rows],
        "game string, play_num bigint, side string, down int, to_gain_n int, goal_literal boolean, "
        "play_type string, gain int, team_code string, detail string")


def graded(spark, rows):
    out = grade_plays(plays_frame(spark, rows), ["game"]).orderBy("game", "play_num").collect()
    return [(r.play_num, r.last_gain, r.grade) for r in out]


def test_hand_worked_game(spark):
    # One invented game of team code ALP, in play order.
    rows = [
        ("g", 0, "OFFENSE", 2, 10, False, "RUN", 0, "ALP", "run"),
        ("g", 1, "OFFENSE", 1, 10, False, "RUN", 5, "ALP", "run"),
        ("g", 2, "OFFENSE", 2, 5, False, "RUN", 2, "ALP", "run"),
        ("g", 3, "OFFENSE", 3, 3, False, "PASS", 3, "ALP", "pass"),
        ("g", 4, "OFFENSE", 1, 10, False, "RUN", 8, "ALP", "run"),
        ("g", 5, "OFFENSE", 2, 2, False, "RUN", 3, "ALP", "run, 1ST DOWN"),
        ("g", 6, "OFFENSE", 1, 2, False, "RUN", 2, "ALP", "run, TOUCHDOWN"),
        ("g", 7, "DEFENSE", 1, 10, False, "PENALTY OPP", 0, "ALP", "penalty"),
        ("g", 8, "DEFENSE", 2, 15, False, "PASS", 0, "ALP", "pass"),
        ("g", 9, "DEFENSE", 3, 15, False, "PENALTY ALP", 0, "ALP", "penalty"),
        ("g", 10, "DEFENSE", 4, 1, False, "RUN", 1, "ALP", "run"),
        ("g", 11, "DEFENSE", 1, 10, False, "OTHER", 0, "ALP", "other"),
    ]
    grades = [g for _, _, g in graded(spark, rows)]
    assert grades == ["W", "W", "L", "W", "W", "L", "L", "W", "W", "L", "L", None]
    last_gains = [lg for _, lg, _ in graded(spark, rows)]
    assert last_gains == [0, 0, 5, 5, 5, 8, 8, 2, 2, 2, 2, 2]


def test_no_play_goal_literal_and_missing_values(spark):
    rows = [
        ("h", 0, "OFFENSE", 1, None, True, "RUN", 9, "ALP", "run"),          # goal literal: no feed
        ("h", 1, "OFFENSE", 2, 5, False, "RUN", 1, "ALP", "run"),            # last_gain still 0
        ("h", 2, "OFFENSE", 1, 10, False, "RUN", 7, "ALP", "x, no play"),    # NO PLAY: ungraded
        ("h", 3, "OFFENSE", 3, None, False, "RUN", 4, "ALP", "run"),         # no distance: ungraded
        ("h", 4, "DEFENSE", None, 10, False, "RUN", 4, "ALP", "run"),        # no down: ungraded
        ("h", 5, "OFFENSE", 1, 10, False, "RUN", None, "ALP", "run"),        # null gain is 0
        ("h", 6, None, 1, 10, False, "RUN", 6, "ALP", "run"),                # no side: ungraded
        ("h", 7, "DEFENSE", 2, 10, False, "PENALTY XYZ", 0, "ALP", "pen"),   # other code: down rule
    ]
    assert graded(spark, rows) == [
        (0, 0, "W"), (1, 0, "W"), (2, 0, None), (3, 0, None), (4, 0, None), (5, 0, "L"),
        (6, 0, None), (7, 6, "W")]


def brute_force(rows):
    """The rules replayed play by play, as a person grading a game sheet would."""
    out = []
    by_game = {}
    for r in rows:
        by_game.setdefault(r[0], []).append(r)
    for game, plays in by_game.items():
        last = 0
        for (_, num, side, down, to_gain, goal, kind, gain, code, detail) in sorted(plays, key=lambda p: p[1]):
            g0 = gain or 0
            own, opp = kind == f"PENALTY {code}", kind == "PENALTY OPP"
            no_play = "NO PLAY" in (detail or "").upper()
            if own:
                grade = "L"
            elif opp:
                grade = "W"
            elif kind == "OTHER" or no_play or down is None:
                grade = None
            else:
                if down == 1:
                    ok = g0 >= 5
                elif down == 2:
                    ok = 2 * g0 >= last
                else:
                    ok = None if to_gain is None else g0 >= to_gain
                if ok is None or side not in ("OFFENSE", "DEFENSE"):
                    grade = None
                else:
                    grade = ("W" if ok else "L") if side == "OFFENSE" else ("L" if ok else "W")
            out.append((game, num, last, grade))
            if down == 1 and not own and not opp and kind != "OTHER" and not no_play and not goal:
                last = g0
    return sorted(out)


def test_matches_brute_force_on_random_games(spark):
    rnd = random.Random(7)
    kinds = ["RUN", "PASS", "OTHER", "PENALTY OPP", "PENALTY ALP", "PENALTY ZZZ"]
    rows = []
    for g in range(40):
        for n in rnd.sample(range(200), 60):
            rows.append((f"g{g}", n, rnd.choice(["OFFENSE", "DEFENSE", None]),
                         rnd.choice([1, 2, 3, 4, None]), rnd.choice([None, 1, 3, 7, 10, 15]),
                         rnd.random() < 0.1, rnd.choice(kinds), rnd.choice([None, -5, 0, 2, 4, 5, 9, 30]),
                         "ALP", rnd.choice(["run", "pass", "x NO PLAY", None])))
    out = grade_plays(plays_frame(spark, rows), ["game"]).collect()
    got = sorted((r.game, r.play_num, r.last_gain, r.grade) for r in out)
    assert got == brute_force(rows)


def test_corrected_rules_count_conversions(spark):
    rows = [
        ("c", 0, "OFFENSE", 1, 10, False, "RUN", 8, "ALP", "run"),
        ("c", 1, "OFFENSE", 2, 2, False, "RUN", 3, "ALP", "run, 1ST DOWN"),
        ("c", 2, "OFFENSE", 1, 2, False, "RUN", 2, "ALP", "run, TOUCHDOWN"),
    ]
    saved = grade_plays(plays_frame(spark, rows), ["game"]).orderBy("play_num").collect()
    fixed = grade_plays(plays_frame(spark, rows), ["game"], rules="corrected").orderBy("play_num").collect()
    assert [r.grade for r in saved] == ["W", "L", "L"]
    assert [r.grade for r in fixed] == ["W", "W", "W"]
