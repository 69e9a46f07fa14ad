"""Writes and incremental ingest: reruns, replays and restarts change nothing."""

import csv
import glob
import os
import random
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from downfield.operators.grading import grade_plays
from downfield.plans import pipelines
from downfield.session import BATCH_LIMIT, stored
from downfield.sources import pages
from downfield.sources.exports import dedupe_plays, type_play_rows
from downfield.sources.tables import SOURCE_TABLES, read_table
from tests.frames import canonical


def table_rows(spark, path, cols):
    return canonical(spark.read.parquet(path).select(*cols).collect())


def test_upsert_is_idempotent_and_order_free(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "play_exports")
    typed = type_play_rows(raw)
    expected = canonical(pipelines.merge_exported_games(spark, small_dir).collect())
    files = [r.file_name for r in raw.select("file_name").distinct().collect()]

    forward, backward = str(tmp_path / "forward"), str(tmp_path / "backward")
    for name in files:
        pipelines.upsert_exported_games(spark, typed.filter(typed.file_name == name), forward)
    for name in reversed(files):
        pipelines.upsert_exported_games(spark, typed.filter(typed.file_name == name), backward)
    cols = pipelines.MERGED_COLUMNS
    assert table_rows(spark, forward, cols) == expected
    assert table_rows(spark, backward, cols) == expected
    pipelines.upsert_exported_games(spark, typed, forward)
    assert table_rows(spark, forward, cols) == expected


def test_csv_export_one_file_per_team_season(spark, small_dir, tmp_path):
    out = str(tmp_path / "csv")
    rows = pipelines.export_graded_plays_csv(spark, small_dir)
    pipelines.write_graded_plays_csv(rows, out)
    folders = glob.glob(os.path.join(out, "team_key=*", "season_key=*"))
    n_seasons = rows.select("team", "season").distinct().count()
    assert len(folders) == n_seasons
    for folder in folders:
        parts = glob.glob(os.path.join(folder, "*.csv"))
        assert len(parts) == 1
        with open(parts[0]) as fh:
            header = fh.readline().strip().split(",")
        assert header[:3] == ["play_num", "season", "side"]
    back = spark.read.option("header", True).csv(out)
    assert back.count() == rows.count()
    assert back.filter("grade = 'n/a' or player = 'n/a'").count() > 0
    # Writing one team season again leaves every other season's file in place.
    one = rows.select("team", "season").first()
    pipelines.write_graded_plays_csv(rows.filter((rows.team == one.team) & (rows.season == one.season)), out)
    assert len(glob.glob(os.path.join(out, "team_key=*", "season_key=*"))) == n_seasons
    assert spark.read.option("header", True).csv(out).count() == rows.count()


def test_graded_merged_plays_equal_a_join_of_both_rules(spark):
    # Made-up plays: copies that differ, older files of a game, two teams in one file, missing values.
    draw = random.Random(5)
    pick = lambda *values: draw.choice(values)
    raw = [(i, i % 97, pick("a", "b"), pick("US", "THEM", "n/a"), "us", pick(2019, 2020), pick("1/2/2019", "1/9/2019", "n/a"), pick("X", "Y"),
            pick(*range(12)), pick("OFFENSE", "DEFENSE"), pick(1, 1, 2, 2, 3, None), pick("3", "GOAL", "8"), pick(-4, 20),
            pick("RUN", "PASS", "OTHER", "PENALTY us"), pick(0, 2, 4, 6, 9), pick("rush", "NO PLAY")) for i in range(900)]
    frame = spark.createDataFrame(raw, "row_id long, line_no long, file_name string, team string, team_code string, season int, game_date string, "
                                       "opponent string, play_num int, side string, down int, to_gain string, pos int, play_type string, gain int, detail string")
    typed = type_play_rows(frame.withColumns({c: F.lit(None).cast("string") for c in ("clock", "series_start", "player", "passer")})
                           .withColumn("quarter", F.lit(1))).localCheckpoint()
    key = ["file_name", "game_date", "opponent", "play_num"]
    grades = grade_plays(dedupe_plays(typed), key[:3]).select(*[F.col(c).alias(f"_{c}") for c in key], "grade")
    merged = pipelines.merge_rule(typed)
    columns = ["team", *key, "season", "gain", "detail", "grade"]
    expected = merged.join(grades, [merged[c].eqNullSafe(grades[f"_{c}"]) for c in key], "left").select(*columns)
    got = pipelines.graded_merged_plays(typed, ["season", "gain", "detail"]).select(*columns)
    assert canonical(got.collect()) == canonical(expected.collect())


def test_export_shuffles_each_play_three_times(spark, small_dir):
    rows = pipelines.graded_export_text(spark, small_dir)
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3


def test_season_play_files(spark, small_dir, tmp_path):
    out = str(tmp_path / "files")
    rows = pipelines.season_play_files(spark, small_dir)
    for _ in range(2):  # a rerun replaces the files
        pipelines.write_season_play_files(rows, out)
    folders = glob.glob(os.path.join(out, "team_key=*", "season_key=*"))
    assert len(folders) == rows.select("team", "season").distinct().count()
    for folder in folders:
        [file] = glob.glob(os.path.join(folder, "*.csv"))
        with open(file, newline="") as handle:
            header, *lines = csv.reader(handle)
        assert ",".join(header) == "PLAY_NUM,YEAR,OFF/DEF,DATE,OPPONENT,QTR,TIME,Pand10,DOWN,TO_GAIN,POS,PLAY_TYPE,GAIN,P1,P2,PLAY_DETAIL,WIN/LOSS"
        assert [line[0] for line in lines] == [str(i) for i in range(len(lines))]


def test_appending_pages_replaces_their_games(spark, small_dir, tmp_path):
    table = str(tmp_path / "season_plays")
    pages_df = read_table(spark, small_dir, "game_pages")
    pipelines.append_pages_to_season_table(spark, small_dir, pages_df, table)
    first = canonical(spark.read.parquet(table).collect())
    # The same pages again replace their games and add nothing.
    pipelines.append_pages_to_season_table(spark, small_dir, pages_df, table)
    assert canonical(spark.read.parquet(table).collect()) == first
    assert len(first) == pipelines.extract_graded_plays(spark, small_dir).count()


def test_appending_games_shuffles_no_html(spark, small_dir, monkeypatch):
    plans = []

    def seen(df, spread=pages.spread_for_reading):
        if "fetched_at" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return spread(df)

    monkeypatch.setattr(pages, "spread_for_reading", seen)
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # joins as on large tables
    try:
        pipelines.append_game_plays(spark, small_dir)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)
    assert plans and not any("Exchange hashpartitioning" in plan for plan in plans)


def test_csv_export_can_split_large_seasons(spark, small_dir, tmp_path):
    out = str(tmp_path / "csv_split")
    rows = pipelines.export_graded_plays_csv(spark, small_dir)
    pipelines.write_graded_plays_csv(rows, out, single_file=False)
    back = spark.read.option("header", True).csv(out)
    assert back.count() == rows.count()
    assert canonical(back.select("play_num", "grade").collect()) == \
        canonical(rows.select("play_num", "grade").collect())


def in_folders(small_dir, tmp_path):
    """The small tables, each stored as a folder of two files."""
    for name in SOURCE_TABLES:
        rows = pq.read_table(os.path.join(small_dir, f"{name}.parquet"))
        folder = tmp_path / f"{name}.parquet"
        folder.mkdir()
        half = rows.num_rows // 2
        pq.write_table(rows.slice(0, half), str(folder / "part-0.parquet"))
        pq.write_table(rows.slice(half), str(folder / "part-1.parquet"))
    return str(tmp_path)


def test_long_texts_travel_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    held = spark.conf.get(BATCH_LIMIT, None)
    spark.conf.unset(BATCH_LIMIT)
    texts = stored(spark.range(0, 400, 1, 1).select(F.repeat(F.lit("made up "), 12_500).alias("text")), "texts")
    found = texts.mapInArrow(sizes, "rows long, size long").collect()
    assert sum(r.rows for r in found) == 400 and max(r.size for r in found) < 10 << 20
    spark.conf.set(BATCH_LIMIT, "1m")
    stored(spark.range(1), "one")
    assert spark.conf.get(BATCH_LIMIT) == "1m"  # a limit of the session's own stays
    spark.conf.set(BATCH_LIMIT, held or "8m")
