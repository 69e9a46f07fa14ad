"""Quality rules for documents, run as a short-circuit cascade.

Each rule names a fault of a document. ``order_rules`` runs every rule on a
sample, notes how long it took and how many documents it rejected, and puts the
rules with the most rejections per second first. ``cascade`` then asks them in
that order in one CASE expression, so a rule is only evaluated for documents
that all rules before it let pass. The order changes the work, never the verdict.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"


class Rule(NamedTuple):
    """A fault and the condition, over a document's columns, that shows it."""

    name: str
    rejects: Column


def bind(value: Column, body) -> Column:
    """body(value) with value computed once, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words that stand in a 3-word window found twice or more in the text."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bind(placed, lambda p: F.filter(
            p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"])))
        places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return bind(places, lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - at, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    windows = bind(words, lambda w: F.when(F.size(w) > 3, F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))))
    return bind(windows, lambda h: F.when(h.isNull() | (F.size(F.array_distinct(h)) == F.size(h)), F.lit(0))
                .otherwise(covered(h))).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that rules look at; a null text counts as empty.

    n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_lines (lines with a word), n_dup_lines (those equal to an earlier line),
    n_repeat_words (see repeated_words). Columns of docs with these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(F.regexp_replace(body, r"[\x09-\x0D]", " "), " "), "")
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return docs.withColumns({
        "n_words": bind(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("c"),
            repeated_words(w).alias("r"))),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_lines": bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"),
                                                  (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("d"))),
    }).withColumns({
        "word_chars": F.col("n_words.c"), "n_repeat_words": F.col("n_words.r"), "n_words": F.col("n_words.n"),
        "n_dup_lines": F.col("n_lines.d"), "n_lines": F.col("n_lines.n"),
    })


def standard_rules(text: str = "text") -> list[Rule]:
    """Faults that ordinary prose of any length and language does not show."""
    body = F.coalesce(F.col(text), F.lit(""))
    return [
        Rule("symbols", F.col("n_symbols") * 10 > F.col("n_words")),
        Rule("repeated lines", F.col("n_dup_lines") * 2 > F.col("n_lines")),
        Rule("word length", ~F.col("word_chars").between(F.col("n_words") * 2, F.col("n_words") * 20)),
        Rule("capitals", F.regexp_count(body, F.lit(r"\p{Lu}")) * 2 > F.col("word_chars")),
        Rule("few letters", F.regexp_count(body, F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")) * 2 > F.col("word_chars")),
    ]


def order_rules(sample: DataFrame, rules: Sequence[Rule], times: int = 20) -> list[Rule]:
    """Rules by rejections per second on the sample, the best first; ties keep their order.

    sample is read before any rule is timed. A rule runs on every row many times over, and
    what the same job takes without a rule is no cost of the rule.
    """
    rows = sample.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.lit(times))))

    def timed(rejects: Column) -> tuple[float, int]:
        best = float("inf")
        for _ in range(2):
            began = time.perf_counter()
            rejected = rows.agg(F.count_if(rejects)).first()[0]
            best = min(best, time.perf_counter() - began)
        return best, rejected // times

    sample.count()
    idle, _ = timed(F.col("_turn") < 0)
    rated = []
    for rule in rules:
        seconds, rejected = timed(rule.rejects)
        rated.append((-rejected / max(seconds - idle, 1e-3), len(rated), rule))
    return [rule for _, _, rule in sorted(rated, key=lambda x: x[:2])]


def cascade(rules: Sequence[Rule]) -> Column:
    """Name of the first rule in this order that rejects a row, else null."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(rule.rejects, F.lit(rule.name))
    return verdict.otherwise(None) if rules else F.lit(None).cast("string")


def judge(docs: DataFrame, text: str = "text", rules: Sequence[Rule] | None = None,
          sample_rows: int = 1000) -> DataFrame:
    """Add the counts of measure, ``base_failed`` and ``kept`` to every document.

    base_failed: under 50 words, or more than half of the words repeat. kept: not
    base_failed and let pass by every rule; an undecided (null) rule lets pass.
    sample_rows bounds the sample that orders the rules. Null, empty and blank
    texts fail the base rule. Repeated rows are judged one by one.
    """
    rules = standard_rules(text) if rules is None else rules
    measured = measure(docs, text)
    total = docs.count()
    sample = measure(docs.sample(min(1.0, sample_rows / max(total, 1)), seed=7), text).persist()
    ordered = order_rules(sample, rules)
    sample.unpersist()
    base = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return measured.withColumn("base_failed", base).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(cascade(ordered).isNull()))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every row of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                              "base_failed", "kept")
