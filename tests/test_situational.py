"""The situational view's arguments: membership and range filters, the detail toggle, the group filter."""

from pyspark.sql import functions as F

from downfield.operators.situational import situational_view
from downfield.plans.exported_plays import graded_export_plays
from tests.frames import canonical


def test_one_opponent_narrow_gain_window(spark, small_dir):
    graded = graded_export_plays(spark, small_dir)
    opponent = graded.select("opponent").where("opponent is not null").first().opponent
    view = situational_view(graded, members={"opponent": [opponent]}, ranges={"gain": (-6, 11)})
    kept = graded.filter((F.col("opponent") == opponent)
                         & (F.col("gain").between(-6, 11) | F.col("gain").isNull()))
    want = kept.groupBy("team", "grade", "side", "down").agg(F.count("play_num").alias("n"))
    assert canonical(view.select("team", "grade", "side", "down", "n_plays").collect()) == \
        canonical(want.collect())
    assert view.select("opponent_attr").distinct().collect()[0][0] == opponent


def test_members_keep_nulls_only_when_asked(spark, small_dir):
    graded = graded_export_plays(spark, small_dir)
    with_null = situational_view(graded, members={"grade": ["W", None]}, ranges={})
    without = situational_view(graded, members={"grade": ["W"]}, ranges={})
    assert with_null.filter("grade is null").count() > 0
    assert without.filter("grade is null").count() == 0


def test_detail_toggle_and_group_filter(spark, small_dir):
    graded = graded_export_plays(spark, small_dir)
    off = situational_view(graded, show_detail=False)
    on = situational_view(graded, dims=("grade", "side", "down"), show_detail=True)
    assert on.count() > off.count()
    total = off.agg(F.sum("n_plays")).first()[0]
    assert on.agg(F.sum("n_plays")).first()[0] == total
    everything = situational_view(graded, pos_sum_range=(-10**9, 10**9))
    assert everything.agg(F.sum("n_plays")).first()[0] == total
    none = situational_view(graded, pos_sum_range=(10**9, 10**9 + 1))
    assert none.count() == 0
