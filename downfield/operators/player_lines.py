"""Season lines of players under their whole names, read from the play narratives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = {"run": ("n_runs", "run_yards"), "sacked": ("n_sacked", "sack_yards"),
         "pass": ("n_passes", "pass_yards"), "target": ("n_targets", "target_yards")}


def before(text: Column, word: str) -> Column:
    """The text before the first such word, null without one."""
    return F.when(text.contains(word), F.substring_index(text, word, 1))


def after(text: Column, word: str) -> Column:
    """The text after the first such word, null without one."""
    at = F.locate(word, text)
    return F.when(at > 0, text.substr(at + F.lit(len(word)), F.length(text)))


def player_name(text: Column) -> Column:
    """Last name, comma and the next word; the whole text without a comma. Null if nothing is left."""
    name = F.when(text.contains(","), F.concat(
        F.regexp_extract(text, r"^([^,]*),\s*(\S*)", 1), F.lit(", "), F.regexp_extract(text, r"^([^,]*),\s*(\S*)", 2))).otherwise(text)
    clean = F.regexp_replace(F.btrim(F.regexp_replace(name, r"\s+", " ")), r"[., ]+$", "")
    return F.when(clean != "", clean)


def credited(detail: Column, play_type: Column) -> Column:
    """Who did what on a play: an array of role and player, the latter null if nobody is named."""
    text = F.upper(detail)
    sacked = before(text, " SACKED ")
    target = F.when(~text.contains("INTERCEPTED"), F.substring_index(after(text, " TO "), " FOR ", 1))
    by = lambda role, name: F.struct(F.lit(role).alias("role"), player_name(name).alias("player"))
    return (F.when(text.startswith("PENALTY"), F.array().cast("array<struct<role:string,player:string>>"))
            .when(play_type == "RUN", F.array(by("run", before(text, " RUSH "))))
            .when(sacked.isNotNull(), F.array(by("sacked", sacked)))
            .otherwise(F.array(by("pass", before(text, " PASS ")), by("target", target))))


def player_season_lines(graded: DataFrame) -> DataFrame:
    """Runs, sacks, passes and targets with their yards, and plays won, per team, season and player."""
    plays = graded.filter((F.col("side") == "OFFENSE") & F.col("play_type").isin("RUN", "PASS") & F.col("detail").isNotNull())
    roles = F.filter(credited(F.col("detail"), F.col("play_type")), lambda r: r["player"].isNotNull())
    named = plays.select("team", "season", "gain", "grade", roles.alias("_roles")).select(
        "team", "season", "gain", "grade", "_roles", F.posexplode("_roles").alias("_at", "_role")).select(
        "team", "season", F.coalesce("gain", F.lit(0)).alias("gain"), "_role.*",
        # Who passed to himself won the play once.
        ((F.col("grade") == "W") & (F.array_position("_roles.player", F.col("_role.player")) == F.col("_at") + 1)).alias("won"))
    columns = []
    for role, (count, yards) in ROLES.items():
        is_role = F.col("role") == role
        columns += [F.count_if(is_role).alias(count), F.coalesce(F.sum(F.when(is_role, F.col("gain"))), F.lit(0)).cast("bigint").alias(yards)]
    return named.groupBy("team", "season", "player").agg(*columns, F.count_if("won").alias("n_won"))
