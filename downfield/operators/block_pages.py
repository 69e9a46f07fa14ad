"""Block-layout play-by-play: state carried across blocks, drives and plays.

A block-layout page holds one table (block) per drive or quarter start. The
header names the team with the ball and the clock (``Team at 10:19``) or
starts a quarter; rows hold a situation (``2nd and 7 at ABC23``) and a
narrative; the footer sums the drive (``8 plays , 65 yards , 03:41``).

State that the page only implies -- quarter, side in possession, clock,
whether a fourth down was tried -- is carried with running windows over the
page's rows. The page-level window comes first and partitions by page, so
block-level windows and per-block aggregates reuse its exchange: the whole
fold costs one shuffle of the exploded rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downfield.functions.text import after_first, ascii_upper, contains_any, digits_int, first_number, strip_ws

# Narratives that are not plays of the line of scrimmage (punts, kickoffs,
# timeouts, extra points, period starts), as upper-case substrings.
NON_PLAY_WORDS = (" PUNT ", " KICKOFF ", "TIMEOUT ", "KICK ATTEMPT", "START OF")
DRIVE_MARKER = " DRIVE START "


def page_window() -> Window:
    return Window.partitionBy("page_id").orderBy("block_idx", "row_idx")


def running(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def block_window() -> Window:
    return Window.partitionBy("page_id", "block_idx").orderBy("row_idx")


def header_text(c: Column) -> Column:
    """H: the header upper-cased with non-ASCII deleted."""
    return ascii_upper(c)


def drive_detail(c: Column) -> Column:
    """D for drives: upper-cased, newlines and every double space removed, non-ASCII deleted."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(F.upper(c), "\n", ""), "  ", ""),
                            r"[^\x00-\x7F]", "")


def play_detail(c: Column) -> Column:
    """D for plays: upper-cased, newlines removed, non-ASCII deleted."""
    return F.regexp_replace(F.regexp_replace(F.upper(c), "\n", ""), r"[^\x00-\x7F]", "")


def footer_plays(footer: Column) -> Column:
    low = F.lower(footer)
    at = F.locate(" plays", low)
    return F.when(at > 0, strip_ws(low.substr(F.lit(1), at - F.lit(1))).try_cast("int"))


def footer_yards(footer: Column) -> Column:
    low = F.lower(footer)
    start = F.locate(" , ", low) + F.lit(3)
    end = F.locate(" yards ", low)
    ok = (F.locate(" , ", low) > 0) & (end >= start)
    return F.when(ok, strip_ws(low.substr(start, end - start)).try_cast("int"))


def with_block_state(rows: DataFrame) -> DataFrame:
    """Carry quarter, side, clock, focal clock and footer play count onto every row.

    ``rows`` are block rows with ``team_name`` (or a precomputed ``focal``).
    Running windows look only at each block's header row (row 0), so every
    row sees the state of its own block.
    """
    h = header_text(F.col("header"))
    focal = ascii_upper(F.col("team_name"))
    head = F.col("row_idx") == 0
    is_start = F.coalesce(h.contains("START OF"), F.lit(False))
    is_focal = F.coalesce(h.contains(focal), F.lit(False))
    side_set = F.when(is_focal, "OFFENSE").when(~is_start & h.isNotNull(), "DEFENSE")
    clock_set = after_first(h, "AT ")
    w = running(page_window())
    plays = footer_plays(F.col("footer"))
    return (rows
            .withColumn("is_focal_block", is_focal)
            .withColumn("quarter", F.count_if(head & is_start).over(w).cast("int"))
            .withColumn("side", F.coalesce(F.last(F.when(head, side_set), True).over(w), F.lit("OFFENSE")))
            .withColumn("clock", F.coalesce(F.last(F.when(head, clock_set), True).over(w), F.lit("15:00")))
            .withColumn("focal_clock", F.last(F.when(head & is_focal, clock_set), True).over(w))
            .withColumn("footer_plays", F.when(head, plays))
            .withColumn("carried_plays", F.last(F.when(head, plays), True).over(w)))


def block_states(state_rows: DataFrame) -> DataFrame:
    return (state_rows.filter(F.col("row_idx") == 0)
            .select("page_id", "block_idx", "quarter", "side", "clock"))


def block_drive_footers(state_rows: DataFrame) -> DataFrame:
    head = state_rows.filter(F.col("row_idx") == 0)
    no_footer = F.col("footer").isNull()
    return head.select(
        "page_id", "block_idx",
        F.when(no_footer, F.col("carried_plays")).otherwise(F.col("footer_plays")).alias("n_plays"),
        footer_yards(F.col("footer")).alias("yards"),
        no_footer.alias("n_plays_inherited"))


def start_position(situation: Column, team_code: Column) -> Column:
    """Drive start spot: digits after the first ' AT ', negative in the focal half (-50 possible)."""
    t = after_first(F.upper(situation), " AT ")
    n = digits_int(t)
    return F.when(t.contains(team_code), -n).otherwise(n)


def block_drive_starts(state_rows: DataFrame) -> DataFrame:
    second = state_rows.filter((F.col("row_idx") == 1) & F.col("is_focal_block"))
    return second.select("page_id", "block_idx",
                         start_position(F.col("situation"), F.col("team_code")).alias("start_pos"),
                         F.col("focal_clock").alias("clock"))


def row_points() -> Column:
    d = drive_detail(F.col("detail"))
    return (F.when(d.contains("FIELD GOAL ATTEMPT") & d.contains(" GOOD "), 3)
            .when(d.contains("TOUCHDOWN") & ~d.contains("NO PLAY"), 6))


def with_row_outcomes(state_rows: DataFrame, first_row: Column | int = 1) -> DataFrame:
    """Per-row drive facts: points worth, first down, fourth-down attempt and conversion.

    Rows before first_row of a block say nothing about the drive.

    A row converts when it (or an earlier row of the block) is an attempt and
    it reads 1ST DOWN or TOUCHDOWN; the running window is per block, inside
    the page exchange.
    """
    d = drive_detail(F.col("detail"))
    s = F.upper(F.col("situation"))
    play_row = F.col("row_idx") >= first_row
    attempt = F.coalesce(play_row & s.contains("4TH")
                         & ~contains_any(d, ("PUNT", "TIMEOUT", "FIELD GOAL")), F.lit(False))
    seen = F.max(attempt).over(running(block_window()))
    return (state_rows
            .withColumn("_pts", F.when(play_row, row_points()))
            .withColumn("_first_down", F.coalesce(play_row & d.contains("1ST DOWN ")
                                                  & ~d.contains("TOUCHDOWN"), F.lit(False)))
            .withColumn("_attempt", attempt)
            .withColumn("_converted", F.coalesce(seen & play_row & (d.contains("1ST DOWN")
                                                                    | d.contains("TOUCHDOWN")), F.lit(False))))


def block_outcome_aggs() -> list[Column]:
    """Points (the last scoring row wins, 0 if none), first downs, fourth-down flags."""
    last_score = F.max(F.when(F.col("_pts").isNotNull(), F.struct("row_idx", "_pts")))
    return [
        F.coalesce(last_score["_pts"], F.lit(0)).cast("int").alias("points"),
        F.count_if("_first_down").cast("int").alias("first_downs"),
        F.bool_or("_attempt").alias("fourth_attempted"),
        F.bool_or("_converted").alias("fourth_converted"),
    ]


def block_aggregates(state_rows: DataFrame) -> DataFrame:
    """Per block: points, first downs and fourth-down attempt and conversion."""
    return with_row_outcomes(state_rows).groupBy("page_id", "block_idx").agg(*block_outcome_aggs())


def block_drive_points(state_rows: DataFrame) -> DataFrame:
    return block_aggregates(state_rows).select("page_id", "block_idx", "points")


def block_drive_downs(state_rows: DataFrame) -> DataFrame:
    return block_aggregates(state_rows).select("page_id", "block_idx", "first_downs",
                                               "fourth_attempted", "fourth_converted")


def block_drives(state_rows: DataFrame, page_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per focal offensive block with a second row: the drive table.

    A block without a footer takes the play count of the focal team's nearest
    earlier drive that has one and is flagged as inherited; its second row then
    tells only where the drive started. Drives of 0 plays are dropped last.
    """
    head = F.col("row_idx") == 0
    first_row = F.when(F.col("footer").isNull(), 2).otherwise(1)
    rows = (with_row_outcomes(state_rows.filter(F.col("is_focal_block")), first_row)
            .withColumn("_start", F.when(F.col("row_idx") == 1,
                                         start_position(F.col("situation"), F.col("team_code")))))
    drives = rows.groupBy("page_id", "block_idx").agg(
        *[F.first(c).alias(c) for c in page_columns],
        F.max(F.when(head, F.col("quarter"))).alias("quarter"),
        F.max(F.when(head, F.col("focal_clock"))).alias("clock"),
        F.max("_start").alias("pos"),
        F.max(F.col("row_idx") == 1).alias("_has_start"),
        F.max("footer_plays").alias("_own_plays"),
        F.max(F.when(head, footer_yards(F.col("footer")))).alias("yards"),
        F.max(F.when(head, F.col("footer").isNull())).alias("n_plays_inherited"),
        *block_outcome_aggs())
    earlier = Window.partitionBy("page_id").orderBy("block_idx").rowsBetween(Window.unboundedPreceding, -1)
    return (drives.filter("_has_start")
            .withColumn("n_plays", F.when(F.col("n_plays_inherited"), F.last("_own_plays", True).over(earlier))
                        .otherwise(F.col("_own_plays")))
            .filter(~F.col("n_plays").eqNullSafe(0))
            .drop("_has_start", "_own_plays")
            .withColumn("drive_num", F.row_number().over(
                Window.partitionBy("page_id").orderBy("block_idx")).cast("int")))


# ---------------------------------------------------------------- plays

def with_play_fields(state_rows: DataFrame, rules: str = "saved") -> DataFrame:
    """Keep play rows and add series start, down, distance, spot, type, gain and names.

    Survivors are rows past the first with two cells; kept rows also lack the
    non-play words. Drive-start markers only set the series start of the next
    kept row and are then dropped.
    """
    survivor = (F.col("row_idx") > 0) & (F.col("n_cells") >= 2)
    d = play_detail(F.col("detail"))
    kept = survivor & ~F.coalesce(contains_any(d, NON_PLAY_WORDS), F.lit(False))
    page_all = Window.partitionBy("page_id")
    first_block = F.min(F.when(survivor, F.col("block_idx"))).over(page_all)
    rows = (state_rows.withColumn("_first_block", first_block)
            .filter(kept)
            .withColumn("D", d)
            .withColumn("_marker", F.coalesce(F.col("D").contains(DRIVE_MARKER), F.lit(False))))
    w = block_window()
    series = (F.coalesce(F.lag("_marker").over(w), F.lit(False))
              | ((F.row_number().over(w) == 1) & (F.col("block_idx") == F.col("_first_block"))))
    plays = rows.withColumn("series_start", series).filter(~F.col("_marker"))
    return add_play_columns(plays, rules)


def add_play_columns(plays: DataFrame, rules: str = "saved") -> DataFrame:
    # Texts that are read several times are columns, so that Spark makes each once per row.
    s, t, p = F.col("_situation"), F.col("_distance"), F.col("_spot")
    d = F.col("D")
    code = F.col("team_code")
    down = F.substring(s, 1, 1).try_cast("int")
    and_at = F.locate("AND", s)
    t_rest = s.substr(and_at + F.lit(4), F.lit(1 << 30))
    code_at = F.position(code, p)
    after_code = F.regexp_extract(p.substr(code_at + F.length(code), F.lit(1 << 30)), r"^([0-9]+)", 1)
    pos = (F.when(p.contains("50"), F.lit(50))
           .when(code_at > 0, -F.when(F.length(after_code) > 0, after_code.try_cast("int")))
           .otherwise(first_number(p)))
    to_gain = F.when(t == "GOAL", F.abs(F.col("pos"))).otherwise(t.try_cast("int"))

    penalty = d.contains("PENALTY") & ~d.contains("DECLINED")
    play_type = (F.when(penalty, F.when(d.contains(F.concat(F.lit("PENALTY "), code)),
                                        F.concat(F.lit("PENALTY "), code)).otherwise(F.lit("PENALTY OPP")))
                 .when(d.contains("PASS") | d.contains("SACK"), "PASS")
                 .when(d.contains("RUSH"), "RUN")
                 .otherwise("OTHER"))
    tail = after_first(d, " FOR ")
    tail_n = first_number(tail)
    gain = (F.when(F.col("play_type").startswith("PENALTY") | d.contains("NO GAIN") | tail.isNull(), 0)
            .otherwise(F.coalesce(F.when(tail.contains("LOSS OF "), -tail_n).otherwise(tail_n), F.lit(0))))
    return (plays.withColumn("_situation", ascii_upper(F.col("situation")))
            .withColumn("_distance", F.when(and_at > 0, F.substring_index(t_rest, " ", 1)))
            .withColumn("_spot", after_first(s, "AT "))
            .withColumn("down", down)
            .withColumn("pos", pos)
            .withColumn("to_gain", to_gain)
            .withColumn("play_type", play_type)
            .withColumn("gain", gain.cast("int"))
            .drop("_situation", "_distance", "_spot")
            .transform(add_participants, rules))


def _before(d: Column, word: str) -> Column:
    """Text before the first ``word``, stripped; without it, all but the last character."""
    at = F.locate(word, d)
    return strip_ws(F.when(at > 0, d.substr(F.lit(1), at - F.lit(1)))
                    .otherwise(d.substr(F.lit(1), F.length(d) - F.lit(1))))


# A receiver's name as narratives print it: surname (possibly several words,
# with apostrophes, hyphens or a suffix), a comma and one initial.
RECEIVER_NAME = r"^([A-Z][A-Z' .\-]*, [A-Z]\.)"


def saved_receiver(d: Column) -> Column:
    """The receiver as the saved sheets read it.

    The text after the first ' TO ' (from the fourth character when there is
    none) is cut at its second space or its last period, whichever comes
    first; when either is missing the cut falls on the last character, which
    is dropped. Names come out short (``MON JR.,``) or as a field spot on
    interceptions; that is what the saved sheets hold.
    """
    to_at = F.locate(" TO ", d)
    tail = d.substr(F.when(to_at > 0, to_at + F.lit(4)).otherwise(F.lit(4)), F.lit(1 << 30))
    first_space = F.locate(" ", tail)
    second_space = F.when(first_space > 0, F.position(F.lit(" "), tail, first_space + F.lit(1)))
    space_cut = F.coalesce(F.when(second_space > 0, second_space - F.lit(1)), F.lit(-1))
    period_cut = F.when(F.locate(".", tail) > 0,
                        F.length(tail) - F.locate(".", F.reverse(tail))).otherwise(F.lit(-1))
    cut = F.least(space_cut, period_cut)
    return F.when(cut < 0, tail.substr(F.lit(1), F.length(tail) - F.lit(1))).otherwise(
        tail.substr(F.lit(1), cut))


def add_participants(plays: DataFrame, rules: str = "saved") -> DataFrame:
    """Runner, receiver or sacked passer, and passer, named in the narrative.

    A run names the runner before RUSH; a sack names the passer before
    SACKED; another pass names the passer before PASS and the receiver as
    ``saved_receiver`` reads it. With ``rules="corrected"`` the receiver is
    the whole ``SURNAME, I.`` name after ' TO ', or null when none follows.
    Penalties and other plays name no one; an empty name is null.
    """
    d = F.col("D")
    kind = F.col("play_type")
    if rules == "corrected":
        whole = F.regexp_extract(F.coalesce(after_first(d, " TO "), F.lit("")), RECEIVER_NAME, 1)
        receiver = F.when(F.length(whole) > 0, whole)
    else:
        receiver = saved_receiver(d)
    is_sack = d.contains("SACKED")
    player = (F.when(kind == "RUN", _before(d, "RUSH"))
              .when((kind == "PASS") & is_sack, _before(d, "SACKED"))
              .when(kind == "PASS", receiver))
    passer = F.when((kind == "PASS") & ~is_sack, _before(d, "PASS"))
    return (plays.withColumn("player", F.when(F.length(player) > 0, player))
            .withColumn("passer", F.when(F.length(passer) > 0, passer)))


def number_plays(plays: DataFrame) -> DataFrame:
    """Zero-based play number within each page (game), in block and row order."""
    return plays.withColumn("play_num", (F.row_number().over(
        Window.partitionBy("page_id").orderBy("block_idx", "row_idx")) - 1).cast("bigint"))
