"""Saved pages built in the test (rows -> HTML -> jobs) and read back by every page job.

All teams, players, hosts and games below are made up for the test.
"""

import datetime as dt
import gc
import os
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from downfield.plans import block_games, schedules
from downfield.sources import html_parse, pages

BLOCK_CLASSES = "sidearm-table overall-stats highlight-hover collapse-on-small"


def block_html(date, team1, team2, blocks):
    parts = ['<!DOCTYPE html><html><head><title>x</title></head><body>',
             f'<dl class="text-center inline"><dt>Date</dt><dd>{date}</dd><dt>Site</dt><dd>Field</dd></dl>',
             '<table class="sidearm-table"><thead><tr><th>Team</th></tr></thead><tbody>',
             f'<tr><td><span class="logo"><img src="a.png" alt=""></span><span>{team1}</span></td><td>7</td></tr>',
             f'<tr><td><span class="logo"><img src="b.png" alt=""></span><span>{team2}</span></td><td>3</td></tr>',
             '</tbody></table>',
             '<section id="play-by-play"><div class="sidearm-responsive-tabs"><section id="period-1">']
    for header, footer, rows in blocks:
        parts.append(f'<table class="{BLOCK_CLASSES}"><thead><tr><th scope="col">{header}</th><th></th></tr></thead><tbody>')
        for cells in rows:
            parts.append("<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>")
        parts.append("</tbody>")
        if footer is not None:
            parts.append(f'<tfoot><tr><td class="text-bold-on-small">{footer}</td></tr></tfoot>')
        parts.append("</table>")
    parts.append("</section></div></section></body></html>")
    return "\n".join(parts)


BLOCKS = [
    ("Start of 1st Quarter", None, [["Quarter 1"]]),
    ("Rival U at 15:00", "3 plays , 12 yards , 02:00", [
        ["Drive"],
        ["1st and 10 at RIV25", "Rival U drive start at 15:00."],
        ["1st and 10 at RIV25", "Doe, J. rush for 5 yards to the RIV30."],
        ["2nd and 5 at RIV30", "Doe, J. rush for loss of 2 yards to the RIV28."],
        ["3rd and 7 at RIV28", "Roe, K. pass complete to Poe, L. for 7 yards to the RIV35, 1ST DOWN RIV."],
    ]),
    ("Tést &amp; Co at 10:00", None, [
        ["Drive"],
        ["\n   1st and 10 at TCO20\n  ", "Tést &amp; Co drive start at 10:00."],
        ["1st and 10 at TCO20", "Ann, B. rush for 12 yards to the TCO32, 1ST DOWN TCO."],
        ["4th and 2 at TCO32", "PENALTY RIV offside 5 yards to the TCO37."],
        ["1st and Goal at RIV8", "Ann, B. rush for 8 yards to the RIV0, TOUCHDOWN."],
    ]),
    ("Start of 2nd Quarter", None, []),
    ("Tést &amp; Co at 05:00", "0 plays , 0 yards , 00:10", [
        ["Drive"],
        ["1st and 10 at TCO50", "Ann, B. kneel."],
    ]),
]

FLAT_LINES = [
    "1st",
    "1st and 10 at FU25 Flat U drive start at 15:00.",
    "1st and 10 at FU25 Max, A. rush for 10 yards to the FU35, 1ST DOWN FU.",
    "1st and 10 at FU35        Max, A. rush for 3 yards to the FU38.",
    "2nd Quarter",
    "4th and 7 at FU38 Kay, B. pass complete to Lee, C. for 8 yards to the FU46.",
    "1st and 10 at FU46 Max, A. rush for 54 yards to the RS0, TOUCHDOWN.",
    "5 plays, 75 yards, 03:00 elapsed",
    "1st and 10 at RS25 Rival State drive start at 12:00.",
    "1st and 10 at RS25 Oz, D. rush for 2 yards to the RS27.",
    "End of game",
]


def flat_html():
    rows = "".join(f"<tr><td>\n      {line}\n    </td></tr>\n" for line in FLAT_LINES)
    return ('<html><body><div class="stats-wrapper clearfix"><table><tr><td>\n'
            '  Flat U vs. Rival State at Rival Field (Sep 1, 2020)\n</td></tr></table></div>\n'
            '<div class="stats-fullbox clearfix"><table><tbody><tr><td>Scoring</td></tr></tbody></table></div>\n'
            '<div class="stats-fullbox clearfix"><table><tbody><tr><th>Play</th></tr>\n'
            + rows + '</tbody></table></div></body></html>')


SCHEDULE_HTML = """<html><body><ul>
<li><div class="sidearm-schedule-game-links hide-on-medium-only print-el"><ul>
<li><a href="/stats/2020/rival-u/boxscore/1">Box Score</a></li><li><a href="/news/recap-1">Recap</a></li></ul></div></li>
<li><div class="result">Postponed</div></li>
<li><ul><li class="sidearm-schedule-game-links-boxscore"><a href="  https://gotest.example/stats/2020/rival-x/boxscore/2 ">Box</a></li></ul></li>
<li><div class="sidearm-schedule-game-links hide-on-medium-only print-el"><ul>
<li><a href="/stats/2020/rival-u/boxscore/1">Box Score</a></li></ul></div></li>
<li><div class="print-el hide-on-medium-only sidearm-schedule-game-links"><ul>
<li><a href="/stats/2020/a&amp;m/boxscore/3">Box Score</a></li></ul></div></li>
</ul></body></html>"""

BLOCK_URL = "https://gotest.example/stats/2020/rival-u/boxscore/1"
FLAT_URL = "https://goflat.example/stats/2020/rival-state/boxscore/9"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    base = tmp_path_factory.mktemp("pages")
    teams = pa.table({
        "team_id": pa.array([1, 2], pa.int64()),
        "team_name": ["Tést & Co", "Flat U"],
        "team_code": ["TCO", "FU"],
        "aliases": [["TÉST & CO", "TEST"], ["FLAT U", "FLAT"]],
        "host": ["gotest.example", "goflat.example"],
        "site_layout": ["block", "flat"],
        "conference": [None, "East"],
    })

    def t(day):
        return dt.datetime(2020, 9, day)

    game_pages = pa.table({
        "page_id": pa.array([10, 11, 20, 30, 40], pa.int64()),
        "team_id": pa.array([1, 1, 2, 1, 99], pa.int64()),
        "url": [BLOCK_URL, BLOCK_URL, FLAT_URL, "https://gotest.example/stats/2020/a&m/boxscore/3",
                "https://nowhere.example/x"],
        "fetched_at": pa.array([t(10), t(20), t(11), t(12), t(13)], pa.timestamp("us")),
        "html": [block_html("9/5/2020", "Tést &amp; Co", "Rival U", BLOCKS), "  \n ", flat_html(),
                 "<html><body>cut", flat_html()],
    })
    schedule_pages = pa.table({
        "page_id": pa.array([5], pa.int64()), "team_id": pa.array([1], pa.int64()),
        "season": pa.array([2020], pa.int32()),
        "url": ["https://gotest.example/sports/football/schedule/2020"],
        "fetched_at": pa.array([t(1)], pa.timestamp("us")), "html": [SCHEDULE_HTML],
    })
    for name, table in [("teams", teams), ("game_pages", game_pages), ("schedule_pages", schedule_pages)]:
        pq.write_table(table, os.path.join(base, f"{name}.parquet"))
    return str(base)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_schedule_links(spark, folder):
    got = rows(pages.schedule_game_links(spark, folder), "link_idx", "url")
    assert got == [(0, BLOCK_URL), (1, "https://gotest.example/stats/2020/rival-x/boxscore/2"),
                   (2, "https://gotest.example/stats/2020/a&m/boxscore/3")]


def test_current_pages_and_quarantine(spark, folder):
    current = rows(pages.current_game_pages(spark, folder), "url", "page_id", "n_fetches")
    assert (BLOCK_URL, 10, 2) in current
    bad = rows(pages.unparsable_game_pages(spark, folder), "page_id", "reason")
    assert bad == [(11, "empty"), (30, "truncated"), (40, "unknown_team")]


def test_unfetched_and_coverage(spark, folder):
    assert rows(schedules.unfetched_game_links(spark, folder), "url") == [
        ("https://gotest.example/stats/2020/rival-x/boxscore/2",)]
    assert rows(schedules.schedule_fetch_coverage(spark, folder), "page_id", "n_links", "n_fetched",
                "n_usable") == [(5, 3, 2, 1)]


def test_headers_and_matchups(spark, folder):
    assert rows(pages.game_headers(spark, folder), "page_id", "game_date", "team1", "team2", "opponent",
                "parse_error") == [(10, dt.date(2020, 9, 5), "TST & CO", "RIVAL U", "RIVAL U", None)]
    assert rows(pages.flat_matchups(spark, folder), "page_id", "team_a", "team_b", "opponent") == [
        (20, "FLAT U", "RIVAL STATE", "RIVAL STATE")]


def test_block_rows_keep_empty_blocks(spark, folder):
    got = rows(pages.block_rows(spark, folder), "block_idx", "row_idx", "n_cells")
    assert (3, 0, 0) in got
    assert len(got) == 1 + 5 + 5 + 1 + 2


def test_block_states_and_footers(spark, folder):
    assert rows(block_games.block_states(spark, folder), "block_idx", "quarter", "side", "clock") == [
        (0, 1, "OFFENSE", "15:00"), (1, 1, "DEFENSE", "15:00"), (2, 1, "OFFENSE", "10:00"),
        (3, 2, "OFFENSE", "10:00"), (4, 2, "OFFENSE", "05:00")]
    assert rows(block_games.block_drive_footers(spark, folder), "block_idx", "n_plays", "yards",
                "n_plays_inherited") == [
        (0, None, None, True), (1, 3, 12, False), (2, 3, None, True), (3, 3, None, True),
        (4, 0, 0, False)]


def test_block_drive_parts(spark, folder):
    assert rows(block_games.block_drive_starts(spark, folder), "block_idx", "start_pos", "clock") == [
        (2, -20, "10:00"), (4, -50, "05:00")]
    points = dict(rows(block_games.block_drive_points(spark, folder), "block_idx", "points"))
    assert points == {0: 0, 1: 0, 2: 6, 3: 0, 4: 0}
    downs = {r[0]: r[1:] for r in rows(block_games.block_drive_downs(spark, folder), "block_idx",
                                        "first_downs", "fourth_attempted", "fourth_converted")}
    assert downs[1] == (1, False, False)
    assert downs[2] == (1, True, True)


def test_block_play_rows(spark, folder):
    series = rows(block_games.block_series_starts(spark, folder), "block_idx", "row_idx", "series_start")
    assert series == [(1, 2, True), (1, 3, False), (1, 4, False), (2, 2, True), (2, 3, False),
                      (2, 4, False), (4, 1, False)]
    spots = rows(block_games.block_play_spots(spark, folder), "block_idx", "row_idx", "down", "to_gain", "pos")
    assert spots == [(1, 2, 1, 10, 25), (1, 3, 2, 5, 30), (1, 4, 3, 7, 28), (2, 2, 1, 10, -20),
                     (2, 3, 4, 2, -32), (2, 4, 1, 8, 8), (4, 1, 1, 10, 50)]
    types = rows(block_games.block_play_types(spark, folder), "block_idx", "row_idx", "play_type", "gain")
    assert types == [(1, 2, "RUN", 5), (1, 3, "RUN", -2), (1, 4, "PASS", 7), (2, 2, "RUN", 12),
                     (2, 3, "PENALTY OPP", 0), (2, 4, "RUN", 8), (4, 1, "OTHER", 0)]
    names = rows(block_games.play_participants(spark, folder), "block_idx", "row_idx", "player", "passer")
    assert names[0] == (1, 2, "DOE, J.", None)
    assert names[2] == (1, 4, "POE, L.", "ROE, K.")


def test_block_drives_table(spark, folder):
    drives = rows(block_games.block_drive_table(spark, folder), "drive_num", "quarter", "clock", "pos",
                  "points", "n_plays", "n_plays_inherited")
    # The 0-play drive of block 4 is dropped; block 2 has no earlier drive of its own team to inherit from.
    assert drives == [(1, 1, "10:00", -20, 6, None, True)]


def test_flat_lines_are_normalized(spark, folder):
    lines = dict(rows(pages.flat_rows(spark, folder), "line_idx", "line"))
    assert lines[3] == "1ST AND 10 AT FU35 MAX, A. RUSH FOR 3 YARDS TO THE FU38."
    assert len(lines) == len(FLAT_LINES)


def test_graded_page_plays(spark, folder):
    plays = block_games.grade_extracted_plays(spark, folder).orderBy("play_num").collect()
    assert [p.play_num for p in plays] == list(range(7))
    # Block 1 is the opponent's drive (focal defense): 5 yards on first down is a loss.
    assert (plays[0].side, plays[0].grade) == ("DEFENSE", "L")
    assert plays[4].grade == "W"  # penalty on the opponent


def test_names_in_narratives(spark):
    from downfield.operators.block_pages import add_participants

    # Made-up narratives with the names a reader of the saved sheets finds in them.
    cases = [
        ("RUN", "DOE, J. RUSH FOR 5 YARDS TO THE RIV30.", "DOE, J.", None),
        ("PASS", "ROE, K. SACKED FOR LOSS OF 4 YARDS TO THE RIV20.", "ROE, K.", None),
        ("PASS", "ROE, K. PASS COMPLETE TO POE, L. FOR 7 YARDS TO THE RIV35.", "POE, L.", "ROE, K."),
        ("PASS", "ROE, K. PASS INCOMPLETE TO POE, L..", "POE, L.", "ROE, K."),
        ("PENALTY OPP", "PENALTY RIV OFFSIDE 5 YARDS.", None, None),
        ("OTHER", "ANN, B. KNEEL.", None, None),
    ]
    frame = spark.createDataFrame([(i, kind, text) for i, (kind, text, _, _) in enumerate(cases)], "i int, play_type string, D string")
    got = [(r.player, r.passer) for r in add_participants(frame).orderBy("i").collect()]
    assert got == [(player, passer) for _, _, player, passer in cases]


def test_footerless_drive_inherits_from_its_own_team_only(spark, folder):
    from downfield.operators import block_pages as bp

    # Made-up blocks: own drive of 7 plays, the rival's of 3, then own drives without a footer and of 0 plays.
    fields = ("page_id long, block_idx int, row_idx int, header string, footer string, n_cells int, situation string, "
              "detail string, team_name string, team_code string")
    blocks = [("US AT 15:00", "7 plays , 10 yards , 01:00"), ("THEM AT 12:00", "3 plays , 1 yards , 01:00"), ("US AT 09:00", None),
              ("US AT 05:00", "0 plays , 0 yards , 00:01"), ("US AT 04:00", None)]
    lines = [(1, b, r, header, footer, 2, "1ST AND 10 AT US20" if r else "DRIVE", "RUSH, 1ST DOWN US." if r else None, "Us", "US")
             for b, (header, footer) in enumerate(blocks) for r in range(3)]
    drives = bp.block_drives(bp.with_block_state(spark.createDataFrame(lines, fields))).orderBy("block_idx").collect()
    assert [(d.block_idx, d.n_plays, d.n_plays_inherited, d.first_downs) for d in drives] == [(0, 7, False, 2), (2, 7, True, 1)]


def test_season_drives_of_both_layouts(spark, folder):
    from downfield.plans import pipelines

    table = rows(pipelines.drive_table_by_season(spark, folder), "page_id", "drive_idx", "layout", "season", "game_seq", "side", "pos")
    assert table == [(10, 2, "block", 2020, 0, "OFFENSE", -20)]  # the flat page is on no schedule
    assert rows(pipelines.export_drives_csv(spark, folder), "team", "season", "layout", "line") == [
        ("TÉST & CO", 2020, "block", "9/5/2020,RIVAL U,1,10:00,-20,6,,1,True,True")]
    report = pipelines.schedule_to_drive_report(spark, folder).collect()
    assert {(r.team, r.opponent, r.n_drives, r.n_scoring) for r in report} == {
        ("TÉST & CO", "RIVAL U", 1, 1), ("FLAT U", "RIVAL STATE", 1, 1)}


def test_pages_are_read_a_few_at_a_time():
    sizes = [400_000, 400_000, 400_000, 3_000_000, None, 10]
    batch = pa.RecordBatch.from_pydict({
        "page_id": list(range(len(sizes))), "layout": ["block"] * len(sizes),
        "html": pa.array([None if n is None else "x" * n for n in sizes], pa.string())})
    for reader in (html_parse.parse_page_batches, html_parse.schedule_href_batches):
        got = [b.column("page_id").to_pylist() for b in reader([batch, batch.slice(0, 0)])]
        assert got == [[0, 1], [2], [3], [4, 5], []]


def plan(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_situations_are_read_once_per_row(spark):
    from downfield.functions.text import contains_any
    from downfield.operators.block_pages import with_play_fields

    # Made-up situations, some empty or broken.
    cases = [("1st and 10 at TCO25", 1, 10, -25), ("2nd and Goal at RIV8", 2, 8, 8), ("3rd and goal at TCO4", 3, 4, -4), ("4th and 1 at 50", 4, 1, 50),
             ("2nd at RIV7", 2, None, 7), ("2nd and 7", 2, 7, None), ("1st and 10 at TCO", 1, 10, None), ("1st and é5 at rivé30", 1, 5, 30),
             ("x and y at z", None, None, None), ("", None, None, None), (None, None, None, None)]
    rows_in = [(1, 0, i + 1, 2, case[0], "Doe rush.", "TCO") for i, case in enumerate(cases)]
    left_out = [(1, 0, 50, 2, "1st", "Doe punt 5.", "TCO"), (1, 0, 51, 2, "1st", "x drive start at 1:00.", "TCO"), (1, 0, 52, 1, "1st", "Doe rush.", "TCO")]
    frame = spark.createDataFrame(rows_in + left_out, "page_id long, block_idx int, row_idx int, n_cells int, situation string, detail string, team_code string")
    spots = with_play_fields(frame).select("row_idx", "down", "to_gain", "pos")
    assert [tuple(r)[1:] for r in spots.orderBy("row_idx").collect()] == [case[1:] for case in cases]
    assert plan(spots).count("upper(situation") == 1

    texts = spark.createDataFrame([("a.b",), ("axb",), (" (c",), ("",), (None,)], "t string")
    assert [r[0] for r in texts.select(contains_any("t", (".", " ("))).collect()] == [True, False, True, False, None]


def test_pages_are_shuffled_before_they_are_cut_into_rows(spark, folder):
    plays = plan(block_games.extract_plays(spark, folder))
    assert plays.rindex("Generate") < plays.index("RepartitionByExpression [page_id")


def tree(node):
    return (node.tag, node.attrs, node.classes, node.sections, [c if isinstance(c, str) else tree(c) for c in node.children],
            [c.tag for c in node.elements])


# Made-up markup, much of it broken on purpose.
@pytest.mark.parametrize("html", [
    '<table class="a b"><tr><td>1 &lt; 2</td><td></td><th scope="col">x\n</th></tr></table>',
    "<tr><td>1<td>2<tr><td class='a'>3</td></tr>", '<TD>1</TD><td >2</td ><td\n>3</td>', '<li>1<li class="">2</li></ul></li>',
    '<a href="x>y" href="z">1</a><a href="a&amp;b">2</a><a href=c>3</a><div/>4', '<td>1<b>2</b></td></td>3<dl><dt>4<dd>5</dd></dl>',
    '<script>"<td>1</td>"</script><style><td></style><!-- <td>2</td> --><td>3', '<td class="a"id="b">1</td><td class="a', '<td>1</th>2</td>3 & 4 &am',
])
def test_usual_tags_are_read_as_the_parser_reads_them(monkeypatch, html):
    got = tree(html_parse.parse_tree(html))
    monkeypatch.setattr(html_parse._TreeBuilder, "parse_starttag", HTMLParser.parse_starttag)
    assert got == tree(html_parse.parse_tree(html))


def test_an_element_with_only_text_is_read_in_one_step(monkeypatch):
    ends = []
    monkeypatch.setattr(html_parse._TreeBuilder, "handle_endtag", lambda self, tag: ends.append(tag))
    html_parse.parse_tree('<tr><td>1st and 10</td><td class="x">Made-up play</td></tr>')
    assert ends == ["tr"]


def test_a_page_is_freed_once_it_is_read():
    html = "<section id='play-by-play'><section><table class='overall-stats'><tr><td>1</td></tr></table></section></section>"
    gc.collect()
    gc.disable()
    try:
        assert html_parse.read_page("block", html)["has_pbp"]
        left = [x for x in gc.get_objects() if type(x) is html_parse.Node]
    finally:
        gc.enable()
    assert not left
