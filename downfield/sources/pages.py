"""Saved schedule and game pages as Spark tables.

Pages are fetched more than once, sometimes empty or cut short. The jobs
here pick one current fetch per URL, set aside fetches that cannot yield
plays (with a reason), and read usable pages once, in a single
``mapInArrow`` pass per page, into nested rows that the rest of the engine
explodes and folds with Spark expressions.

Page-local work stays page-local: a schedule page's links are resolved,
deduplicated and numbered with array functions inside the page's own row,
so listing links needs no shuffle.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.functions.text import ascii_upper, drop_non_ascii, is_blank, strip_ws
from downfield.operators.joins import broadcast_if_bounded
from downfield.session import limit_batches
from downfield.sources import html_parse
from downfield.sources.tables import TEAMS_MAX_ROWS, read_table

# Ship the page reader to Python workers by value, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(html_parse)

DATE_PATTERN = "M/d/yyyy"

TEAM_COLUMNS = ["team_id", "team_name", "team_code", "aliases", "site_layout"]


def teams_table(spark: SparkSession, base: str) -> DataFrame:
    """The fixed team lookup table, broadcast once its size is checked."""
    teams = read_table(spark, base, "teams", TEAM_COLUMNS)
    return broadcast_if_bounded(teams, TEAMS_MAX_ROWS)


# ---------------------------------------------------------------- schedules

def _origin(url: Column) -> Column:
    return F.concat(F.try_parse_url(url, F.lit("PROTOCOL")), F.lit("://"),
                    F.try_parse_url(url, F.lit("HOST")))


def resolve_href(href: Column, origin: Column) -> Column:
    """Absolute URL of a link: absolute hrefs are kept, relative ones get the page origin."""
    h = strip_ws(href)
    return (F.when(h.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), h)
            .when(h.startswith("//"), F.concat(F.try_parse_url(origin, F.lit("PROTOCOL")), F.lit(":"), h))
            .when(h.startswith("/"), F.concat(origin, h))
            .otherwise(F.concat(origin, F.lit("/"), h)))


def schedule_game_links(spark: SparkSession, base: str) -> DataFrame:
    """One row per schedule page and distinct box-score link, numbered in page order."""
    pages = read_table(spark, base, "schedule_pages", ["page_id", "team_id", "season", "url", "html"])
    return links_of_schedules(pages)


def spread_for_reading(df: DataFrame) -> DataFrame:
    """Give the page reader at least one task per core, and small batches.

    Call it on a scan (or a micro-batch), before any exchange, so that asking
    for the partition count plans the scan but runs nothing. Scans of large
    tables already have more splits than cores, and then nothing is added; a
    small table stored in one block would otherwise be read by a single
    Python worker.
    """
    limit_batches(df.sparkSession)
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.isStreaming or df.rdd.getNumPartitions() < want else df


def passthrough_ddl(df: DataFrame, extra_ddl: str) -> str:
    """Output schema of a page reader: the input columns but ``html``, then ``extra_ddl``."""
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != "html"]
    return ", ".join(kept + [extra_ddl])


def links_of_schedules(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Links of each schedule page; ``keep`` names extra page columns to carry along."""
    cols = ["page_id", "team_id", "season", *keep]
    todo = spread_for_reading(pages.select(*cols, _origin(F.col("url")).alias("origin"), "html"))
    linked = todo.mapInArrow(html_parse.schedule_href_batches,
                             passthrough_ddl(todo, html_parse.LINK_FIELDS_DDL))
    urls = F.array_distinct(F.transform("hrefs", lambda h: resolve_href(h, F.col("origin"))))
    return (linked.select(*cols, F.posexplode(urls).alias("link_idx", "url"))
            .select("page_id", "team_id", "season", *keep, F.col("link_idx").cast("int"), "url"))


# ---------------------------------------------------------------- game pages

def pick_current(pages: DataFrame) -> DataFrame:
    """Per URL, the latest fetch whose page is not blank (ties to the larger page id).

    Only light columns are shuffled, and map-side partial aggregation folds
    repeated fetches first, so a URL fetched very often does not gather its
    pages in one task.
    """
    ok = ~is_blank(F.col("html"))
    best = F.max(F.when(ok, F.struct("fetched_at", "page_id", "team_id")))
    return (pages.groupBy("url").agg(best.alias("_best"), F.count(F.lit(1)).alias("n_fetches"))
            .filter(F.col("_best").isNotNull())
            .select("url", F.col("_best.page_id").alias("page_id"), F.col("_best.team_id").alias("team_id"),
                    F.col("_best.fetched_at").alias("fetched_at"), "n_fetches"))


def current_game_pages(spark: SparkSession, base: str) -> DataFrame:
    pages = read_table(spark, base, "game_pages", ["page_id", "team_id", "url", "fetched_at", "html"])
    return pick_current(pages).select("url", "page_id", "team_id",
                                      F.col("fetched_at").cast("timestamp").alias("fetched_at"),
                                      "n_fetches")


def _screen(pages: DataFrame, teams: DataFrame) -> DataFrame:
    """Attach the site layout and the reasons that need no parsing."""
    html = F.col("html")
    early = (F.when(is_blank(html), "empty")
             .when(~F.lower(html).contains("</html>"), "truncated")
             .when(F.col("site_layout").isNull(), "unknown_team"))
    return pages.join(teams, "team_id", "left").withColumn("early_reason", early)


def _structure_reason(layout: Column) -> Column:
    return F.when(((layout == "block") & ~F.col("has_pbp"))
                  | ((layout == "flat") & (F.col("n_fullbox") < 2)), "no_play_by_play")


def parse_pages(screened: DataFrame, layout: str | None = None, with_content: bool = True) -> DataFrame:
    """Read each page once, where it is scanned, and drop its HTML.

    Adds ``reason``: the early reason, or that the page has no play-by-play. Pages
    that failed an early test, or have another layout than the wanted one, are
    passed on unread. Without content only the structure flags are read.
    """
    read = F.col("early_reason").isNull()
    if layout is not None:
        read = read & (F.col("site_layout") == layout)
    columns = [c for c in screened.columns if c != "html"]
    todo = screened.select(*columns, F.when(F.lit(with_content), F.col("site_layout")).alias("layout"),
                           F.when(read, F.col("html")).alias("html"))
    parsed = spread_for_reading(todo).mapInArrow(html_parse.parse_page_batches,
                                                 passthrough_ddl(todo, html_parse.PAGE_FIELDS_DDL))
    return parsed.withColumn("reason", F.coalesce("early_reason", _structure_reason(F.col("site_layout"))))


def unparsable_pages(pages: DataFrame, teams: DataFrame) -> DataFrame:
    return (parse_pages(_screen(pages, teams), with_content=False)
            .filter(F.col("reason").isNotNull()).select("page_id", "url", "reason"))


def unparsable_game_pages(spark: SparkSession, base: str) -> DataFrame:
    pages = read_table(spark, base, "game_pages", ["page_id", "team_id", "url", "html"])
    return unparsable_pages(pages, teams_table(spark, base))


def parsed_fetches(spark: SparkSession, base: str, pages: DataFrame, layout: str | None = None,
                   with_content: bool = True) -> DataFrame:
    """Every fetch of ``pages`` that isn't blank, read, with its team columns and the reason if it can't be used."""
    fetches = pages.select("page_id", "team_id", "url", "fetched_at", "html").filter(~is_blank(F.col("html")))
    return parse_pages(_screen(fetches, teams_table(spark, base)), layout, with_content)


def usable_current_pages(spark: SparkSession, base: str, layout: str | None = None,
                         pages: DataFrame | None = None, with_content: bool = True) -> DataFrame:
    """Parsed current pages that pass every test, with their team columns (carried
    through the reader, so the team table is joined once).

    ``pages`` may be any frame shaped like ``game_pages`` (for example only
    newly arrived pages); by default the whole saved table is used.
    """
    if pages is None:
        pages = read_table(spark, base, "game_pages", ["page_id", "team_id", "url", "fetched_at", "html"])
    return usable_current(parsed_fetches(spark, base, pages, layout, with_content), layout)


def usable_current(parsed: DataFrame, layout: str | None = None) -> DataFrame:
    """The latest of the read fetches of each URL, if it passes every test."""
    # The latest fetch of a URL counts even if it can't be used. One aggregate per
    # column lets Spark drop those that a job doesn't need before anything is shuffled.
    latest = F.struct("fetched_at", "page_id")
    current = parsed.groupBy("url").agg(*[F.max_by(c, latest).alias(c) for c in parsed.columns if c != "url"])
    usable = current.filter(F.col("reason").isNull())
    return usable if layout is None else usable.filter(F.col("site_layout") == layout)


# ---------------------------------------------------------------- page contents

def focal_name(team_name: Column) -> Column:
    """The focal team's name as it is matched against page text."""
    return ascii_upper(team_name)


def with_header_columns(parsed: DataFrame) -> DataFrame:
    """Add the block page's game date, cleaned team names, opponent and header error."""
    team1 = strip_ws(ascii_upper(F.col("team1")))
    team2 = strip_ws(ascii_upper(F.col("team2")))
    focal = focal_name(F.col("team_name"))
    date = F.try_to_date(strip_ws(F.col("date_text")), DATE_PATTERN)
    out = (parsed.withColumn("team1", team1).withColumn("team2", team2)
           .withColumn("game_date", date)
           .withColumn("opponent", F.when(F.col("team1").contains(focal), F.col("team2"))
                       .when(F.col("team2").contains(focal), F.col("team1"))))
    return out.withColumn("header_error", F.when(F.col("opponent").isNull(), "unknown_team")
                          .when(F.col("game_date").isNull(), "bad_date"))


def game_headers_of(parsed: DataFrame) -> DataFrame:
    return with_header_columns(parsed).select(
        "page_id", "team_id", "game_date", "team1", "team2", "opponent",
        F.col("header_error").alias("parse_error"))


def game_headers(spark: SparkSession, base: str) -> DataFrame:
    return game_headers_of(usable_current_pages(spark, base, "block"))


def with_matchup_columns(parsed: DataFrame) -> DataFrame:
    """Split the flat page's ``A VS. B AT PLACE`` title; the opponent is the side without us."""
    title = F.upper(strip_ws(F.col("title")))
    vs = F.locate(" VS. ", title)
    rest = title.substr(vs + F.lit(5), F.lit(1 << 30))
    at = F.locate(" AT ", rest)
    team_a = F.when(vs > 0, title.substr(F.lit(1), vs - F.lit(1)))
    team_b = F.when((vs > 0) & (at > 0), rest.substr(F.lit(1), at - F.lit(1)))
    ours = F.exists("aliases", lambda a: F.col("team_a").contains(a))
    opponent = F.when(F.col("team_b").isNotNull(),
                      drop_non_ascii(F.when(ours, F.col("team_b")).otherwise(F.col("team_a"))))
    return (parsed.withColumn("team_a", team_a).withColumn("team_b", team_b)
            .withColumn("opponent", opponent)
            .withColumn("matchup_error", F.when(F.col("opponent").isNull(), "no_matchup")))


def flat_matchups_of(parsed: DataFrame) -> DataFrame:
    return with_matchup_columns(parsed).select(
        "page_id", "team_id", "team_a", "team_b", "opponent",
        F.col("matchup_error").alias("parse_error"))


def flat_matchups(spark: SparkSession, base: str) -> DataFrame:
    return flat_matchups_of(usable_current_pages(spark, base, "flat"))


BLOCK_ROW_COLUMNS = ["page_id", "block_idx", "row_idx", "header", "footer", "n_cells",
                     "situation", "detail"]


def block_rows_of(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Explode blocks and rows; a block without rows keeps one row (row_idx 0, no cells)."""
    keep = keep or []
    blocks = parsed.select("page_id", *keep, F.posexplode("blocks").alias("block_idx", "block"))
    rows = blocks.select("page_id", *keep, "block_idx", "block.header", "block.footer",
                         F.posexplode_outer("block.rows").alias("row_idx", "row"))
    return rows.select(
        "page_id", *keep, F.col("block_idx").cast("int"),
        F.coalesce(F.col("row_idx"), F.lit(0)).cast("int").alias("row_idx"),
        "header", "footer",
        F.coalesce(F.col("row.n_cells"), F.lit(0)).cast("int").alias("n_cells"),
        F.col("row.situation").alias("situation"), F.col("row.detail").alias("detail"))


def block_rows(spark: SparkSession, base: str) -> DataFrame:
    return block_rows_of(usable_current_pages(spark, base, "block"))


def normalize_flat_line(line: Column) -> Column:
    """Strip, turn newlines and runs of eight spaces into one space, drop non-ASCII, upper-case."""
    one_line = F.regexp_replace(F.regexp_replace(strip_ws(line), "\n", " "), " {8}", " ")
    return F.upper(drop_non_ascii(one_line))


def flat_rows_of(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    lines = parsed.select("page_id", *keep, F.posexplode("lines").alias("line_idx", "raw"))
    return lines.select("page_id", *keep, F.col("line_idx").cast("int"),
                        normalize_flat_line(F.col("raw")).alias("line"))


def flat_rows(spark: SparkSession, base: str) -> DataFrame:
    return flat_rows_of(usable_current_pages(spark, base, "flat"))
