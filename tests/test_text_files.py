"""Exchange files round trip: plays CSV and both drive CSV layouts."""

from pyspark.sql import functions as F

from downfield.operators import drive_stats
from downfield.plans import pipelines
from downfield.sources.exports import typed_drive_exports
from downfield.sources.text_files import read_drives_csv, read_plays_csv, write_drives_csv
from tests.frames import canonical


def test_plays_csv_round_trip(spark, small_dir, tmp_path):
    rows = pipelines.export_graded_plays_csv(spark, small_dir)
    out = str(tmp_path / "plays")
    pipelines.write_graded_plays_csv(rows, out)
    back = read_plays_csv(spark, out)
    assert back.count() == rows.count()
    cols = ["season", "side", "opponent", "quarter", "clock", "down", "pos", "play_type", "gain", "player", "passer", "detail", "grade"]
    expect = rows.select(F.col("season").cast("int"), *[F.when(F.col(c) != "n/a", F.col(c)).alias(c)
                                                        for c in cols[1:]])
    expect = expect.select(*[F.col(c).cast(back.schema[c].dataType) for c in cols])
    assert canonical(back.select(*cols).collect()) == canonical(expect.collect())


def test_header_lines_inside_a_file_are_dropped(spark, tmp_path):
    # Made-up rows: a file appended twice, the second time with its header again.
    header = "PLAY_NUM,YEAR,OFF/DEF,DATE,OPPONENT,QTR,TIME,Pand10,DOWN,TO_GAIN,POS,PLAY_TYPE,GAIN,P1,P2,PLAY_DETAIL,WIN/LOSS"
    row = '0,2019,OFFENSE,8/31/2019,RIVAL,1,15:00,YES,1,GOAL,-7,RUN,3,"Doe, J.",n/a,"Doe, J. rush, for 3",W'
    path = tmp_path / "plays.csv"
    path.write_text("\n".join([row, header, row]) + "\n")
    back = read_plays_csv(spark, str(path)).collect()
    assert len(back) == 2
    assert (back[0].to_gain_n, back[0].goal_literal, back[0].player, back[0].passer) == (7, True, "Doe, J.", None)


def test_quotes_nulls_and_empty_play_numbers_survive(spark, tmp_path):
    # Made-up plays with everything that a text file has to protect.
    names = ["play_num", "season", "side", "game_date", "opponent", "quarter", "clock", "series_start", "down", "to_gain", "pos",
             "play_type", "gain", "player", "passer", "detail", "grade", "team"]
    plain = ["0", "2020", "OFFENSE", "9/5/2020", "RIVAL", "1", "15:00", "YES", "1", "10", "-7", "RUN", "3", "DOE, J.", "n/a"]
    details = ['DOE "THE \\ BULL", J. RUSH', "BACK\\SLASH", " SPACED ", 'ENDS IN QUOTE"']
    frame = spark.createDataFrame([[str(i), *plain[1:], text, "W", "US"] for i, text in enumerate(details)], names)
    pipelines.write_graded_plays_csv(frame, str(tmp_path / "plays"))
    back = read_plays_csv(spark, str(tmp_path / "plays") + "/*/*").orderBy("play_num").collect()
    assert [(r.detail, r.grade, r.player) for r in back] == [(text, "W", "DOE, J.") for text in details]
    (tmp_path / "gap.csv").write_text(",".join(["", *plain[1:13], "n/a", "n/a", "RUSH", "W"]) + "\n")
    assert [(r.play_num, r.detail) for r in read_plays_csv(spark, str(tmp_path / "gap.csv")).collect()] == [(None, "RUSH")]


def test_drive_files_without_header_or_date(spark, tmp_path):
    (tmp_path / "drives.csv").write_text("9/5/2020,RIVAL,1,15:00,-20,6,5,2,True,False\n,RIVAL,2,10:00,5,0,3,0,False,False\n")
    got = read_drives_csv(spark, str(tmp_path / "drives.csv"), "block")
    assert [(str(r.game_date), r.quarter, r.points) for r in got.orderBy("quarter").collect()] == [("2020-09-05", 1, 6), ("None", 2, 0)]
    write_drives_csv(got, str(tmp_path / "again"), "block")
    back = read_drives_csv(spark, str(tmp_path / "again"), "block")
    assert canonical(back.drop("file_name").collect()) == canonical(got.drop("file_name").collect())


def test_drive_csv_round_trip_both_layouts(spark, small_dir, tmp_path):
    drives = typed_drive_exports(spark, small_dir)
    for layout in ("block", "flat"):
        part = drives.filter(F.col("layout") == layout)
        out = str(tmp_path / layout)
        write_drives_csv(part, out, layout)
        back = read_drives_csv(spark, out, layout)
        cols = ["opponent", "quarter", "clock", "side", "pos", "points", "n_plays", "first_downs",
                "fourth_attempted", "fourth_converted"]
        if layout == "block":
            cols.append("game_date")
        assert canonical(back.select(*cols).collect()) == canonical(part.select(*cols).collect())


def test_report_sections_written_in_first_seen_order(spark, small_dir, tmp_path):
    report = drive_stats.drive_report_by_opponent(typed_drive_exports(spark, small_dir))
    out = str(tmp_path / "report")
    drive_stats.write_report(report, out)
    for row in spark.read.text(out, wholetext=True).collect():
        met = [line.removeprefix("OPPONENT: ") for line in row.value.splitlines() if line.startswith("OPPONENT: ")]
        expected = report.filter(report.team == row.team).orderBy("first_seen").collect()
        assert met == [r.opponent for r in expected]
