"""Plan shapes that the jobs rely on at scale, and results that ignore partitioning."""

import os
import re

from downfield.catalog import JOBS
from downfield.plans import block_games, exported_plays
from downfield.sources.exports import write_typed_plays, typed_play_exports
from tests.frames import canonical


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|RoundRobinPartitioning|rangepartitioning)", plan))


def test_grading_exported_plays_collapses_copies_before_shuffling(spark, small_dir):
    plan = physical_plan(exported_plays.grade_exported_plays(spark, small_dir))
    # Copies fold map-side (partial aggregate), then one exchange by game feeds the window.
    assert shuffles(plan) == 2
    assert re.search(r"Aggregate\(keys?=\[[^\]]*\], functions=\[partial_", plan)
    assert "Window" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_page_plays_read_pages_once_and_fold_after(spark, small_dir):
    plan = physical_plan(block_games.graded_page_plays(spark, small_dir))
    assert len(re.findall(r"MapInArrow", plan)) == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = physical_plan(JOBS["opponents_in_order"](spark, small_dir))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"team", "opponent", "file_name", "line_no"}


def test_counts_shuffle_no_narrative_and_read_only_their_columns(spark, small_dir):
    for name in ("penalty_summary", "outcome_counts_by_down"):
        plan = physical_plan(JOBS[name](spark, small_dir))
        columns = set(re.findall(r"(\w+)#", re.search(r"FileScan parquet \[([^\]]*)", plan).group(1)))
        assert not columns & {"player", "passer", "clock"}, name
        for node in re.findall(r"Aggregate\(keys?=[^\n]*partial_[^\n]*", plan):
            assert "partial_min_by(detail" not in node and "partial_min_by(CASE WHEN detail" not in node, name


def test_pages_are_scanned_once_and_lose_their_html_there(spark, small_dir):
    plan = physical_plan(JOBS["block_rows"](spark, small_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*html", plan)) == 1
    assert plan.count("MapInArrow") == 1


def test_results_ignore_partition_count(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = canonical(JOBS["grade_exported_plays"](spark, small_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = canonical(JOBS["grade_exported_plays"](spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_typed_table_and_quarantine_are_written(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    plays = typed_play_exports(spark, folder)
    table, quarantine = str(tmp_path / "typed"), str(tmp_path / "quarantine")
    write_typed_plays(plays, table, quarantine)
    assert spark.read.parquet(table).count() == plays.count()
    bad = spark.read.parquet(quarantine)
    assert bad.count() == plays.filter("parse_error is not null").count()
    assert bad.filter("parse_error is null").count() == 0


def test_appending_every_game_again_changes_no_grade(spark, small_dir, tmp_path):
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    rows = pq.read_table(os.path.join(small_dir, "play_exports.parquet"))
    again = rows.set_column(rows.schema.get_field_index("row_id"), "row_id",
                            pc.add(rows["row_id"], 10**12))
    again = again.set_column(again.schema.get_field_index("line_no"), "line_no",
                             pc.add(again["line_no"], 10**6))
    again = again.cast(rows.schema)
    folder = tmp_path / "copies"
    folder.mkdir()
    pq.write_table(pa.concat_tables([rows, again, again.slice(0, 50)]), str(folder / "play_exports.parquet"))
    for name in ("grade_exported_plays", "outcome_counts_by_down", "merge_exported_games"):
        assert canonical(JOBS[name](spark, str(folder)).collect()) == \
            canonical(JOBS[name](spark, small_dir).collect()), name
