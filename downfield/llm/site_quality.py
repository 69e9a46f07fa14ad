"""Document quality from a text classifier and what is known about its site.

The classifier weighs words and the look of a text. Words are hashed into a fixed number
of features, and grouped counts over labelled documents tell how much more often each
stands in good ones. Two halves of the labelled documents are counted apart, and every document
is judged by the half that its key doesn't belong to, so no label speaks for its own text.

Sites differ in how much of what they publish is good, and so do the
paths of one site. Their shares are estimated level by level: a site's share is drawn
toward the share of all documents, a path's toward that of its site, and the more so
the fewer documents it has. How strongly is read from the spread between the groups
themselves (empirical Bayes). The score joins the text's evidence and the path's share
among its other documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.session import stored
from downfield.llm.words import column_words, text_slices

WORD_BITS = 16  # of a word's hash; words that share them count as one feature
SAMPLE_ROWS = 20_000  # about how many labelled documents train the classifier
BINS = 12
SIGNS = np.frombuffer(b"#*$%&|<>!", np.uint8)
LOOKS = ("words", "word length", "signs", "capitals", "digits", "distinct words")


def _class(members: np.ndarray) -> np.ndarray:
    table = np.zeros(256, bool)
    table[members] = True
    return table


_classes = [_class(SIGNS), _class(np.arange(65, 91)), _class(np.arange(48, 58))]


def looks(column: pa.Array) -> np.ndarray:
    """A bin from 0 to BINS - 1 for each text and each of LOOKS; null texts look like empty ones."""
    words = column_words(column)
    count = np.diff(words.first)
    some = np.maximum(count, 1)
    sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[words.first])
    length = sums(words.ends - words.starts)
    edges = np.append(words.starts, len(words.data))[words.first]  # blanks between texts belong to no class
    share = [np.diff(np.concatenate([[0], np.cumsum(table[words.data], dtype=np.int64)])[edges]) / np.maximum(length, 1) for table in _classes]
    distinct = np.fromiter((len(np.unique(words.hashes[a:b])) for a, b in zip(words.first, words.first[1:])), np.int64, len(count))
    bins = [np.log2(some), length / some, *(np.where(s > 0, 12 + np.log2(np.maximum(s, 1e-9)), 0) for s in share), distinct / some * (BINS - 1)]
    return np.clip(np.stack(bins, 1), 0, BINS - 1).astype(np.int32)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text: the text's number and the feature, words first and looks above them."""
    words = column_words(column)
    doc = np.repeat(np.arange(len(column)), np.diff(words.first))
    doc, word = np.divmod(np.unique((doc << WORD_BITS) + (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)), 1 << WORD_BITS)
    seen = looks(column) + (1 << WORD_BITS) + np.arange(len(LOOKS)) * BINS
    return np.concatenate([doc, np.repeat(np.arange(len(column)), len(LOOKS))]), np.concatenate([word, seen.ravel()])


def half(key: str) -> Column:
    """Which half of the labelled documents a key belongs to."""
    return F.pmod(F.xxhash64(F.lit("half"), key), F.lit(2)).cast("int")


def weigh(labelled: DataFrame, text: str) -> np.ndarray:
    """Log odds of every feature, counted in each half of the labelled documents: half, good, text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                doc, feature = features(part.column(text))
                yield pa.RecordBatch.from_arrays([part.column("half").take(pa.array(doc)), part.column("good").take(pa.array(doc)),
                                                  pa.array(feature)], ["half", "good", "feature"])

    counts = labelled.mapInArrow(run, "half int, good boolean, feature long").groupBy("half", "feature").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas()  # a row for each half and feature at most
    seen = np.zeros((2, (1 << WORD_BITS) + len(LOOKS) * BINS, 2))
    seen[counts["half"], counts["feature"]] = counts[["good", "bad"]]
    documents = seen[:, 1 << WORD_BITS : (1 << WORD_BITS) + BINS].sum(1, keepdims=True)  # each has one bin of the first look
    shares = (seen + 0.5) / (documents + 1)
    return np.log(shares[..., 0] / shares[..., 1])


def add_evidence(docs: DataFrame, weights: np.ndarray, text: str) -> DataFrame:
    """docs, which have a ``half``, with ``by_words`` and ``by_looks`` in place of their text: what the other half says."""
    others = [c for c in docs.columns if c != text]
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                doc, feature = features(part.column(text))
                weight = shared.value[1 - part.column("half").to_numpy(zero_copy_only=False)[doc], feature]
                word = feature < 1 << WORD_BITS
                total, count = np.bincount(doc, weight * word, len(part)), np.bincount(doc, word, len(part))
                by_looks = np.bincount(doc, weight * ~word, len(part))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), pa.array(total / np.sqrt(np.maximum(count, 1))),
                                                  pa.array(by_looks)], [*others, "by_words", "by_looks"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema)
    return docs.select(*others, text).mapInArrow(run, f"{schema}, by_words double, by_looks double")


def balance(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
    """How much each column of rows counts for log odds, an offset first: logistic regression, drawn toward 0."""
    rows, found = np.column_stack([np.ones(len(rows)), rows]), np.zeros(rows.shape[1] + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        found += np.linalg.solve(rows.T * (p * (1 - p)) @ rows + np.eye(len(found)), rows.T @ (good - p) - found)
    return found


def odds(share: Column) -> Column:
    return F.ln(share / (1 - share))


def chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def pull_of(groups: DataFrame, parent: Column) -> float:
    """How many documents of the parent's share a group's own share is mixed with.

    groups have n documents of which good are. The number is large if they differ no more than chance
    makes them, and small if they differ widely.
    """
    share = F.col("good") / F.col("n")
    spread = groups.agg(
        (F.sum("good") / F.sum("n")).alias("mean"), (F.sum(F.col("n") * F.pow(share - parent, F.lit(2))) / F.sum("n")).alias("var"),
        (F.count("*") / F.sum("n")).alias("per")).first()
    if spread["mean"] is None:
        return 1.0
    within = spread["mean"] * (1 - spread["mean"])
    return min(max(within / max(spread["var"] - within * spread["per"], 1e-6) - 1, 1.0), 1e6)


def score(docs: DataFrame, labels: DataFrame, host: str, path: str, key: str = "doc_id", text: str = "text",
          sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Per row of docs: key, evidence, host_rate, path_rate, score (chance of being good) and kept (score of 0.5 or more).

    labels: key and ``good`` (boolean); rows with a null label are left out. host and path
    name columns of docs; null is a group of its own. The classifier learns from about sample_rows
    labelled documents, chosen by their keys. A row's rates come from the other rows of its site and
    path, so neither its label nor its text counts twice. Without any labels, all scores are 0.5.
    """
    labels = labels.where("good is not null").groupBy(key).agg(F.max("good").alias("good"))
    share = min(1.0, sample_rows / max(labels.count(), 1))
    chosen = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 20)) < share * (1 << 20)
    learned = stored(docs.select(key, text).where(chosen).join(labels.where(chosen), key).select(half(key).alias("half"), "good", text), "labelled")
    weights = weigh(learned, text)
    trial = add_evidence(learned, weights, text).drop("half").toPandas()  # about sample_rows rows of three numbers
    parts = balance(trial[["by_words", "by_looks"]].to_numpy(float), trial["good"].to_numpy(float))
    prior = (float(trial["good"].sum()) + 1) / (len(trial) + 2)
    base = float(np.log(prior / (1 - prior)))

    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    read = add_evidence(docs.select(key, name(host).alias("host"), name(path).alias("path"), half(key).alias("half"), text), weights, text)
    judged = stored(read.select(key, "host", "path", (parts[0] - base + parts[1] * F.col("by_words") + parts[2] * F.col("by_looks")).alias("evidence")), "evidence")
    known = judged.join(labels, key, "left").withColumn("p", F.coalesce(F.col("good").cast("double"), chance(F.col("evidence") + base)))
    known = stored(known.select(key, "host", "path", "evidence", "p"), "judged")
    paths = stored(known.groupBy("host", "path").agg(F.sum("p").alias("good"), F.count("*").alias("n")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    mixed = lambda good, n, parent, pull: (good + parent * pull) / (n + pull)
    host_pull = pull_of(hosts.select(F.col("host_good").alias("good"), F.col("host_n").alias("n")), F.lit(prior))
    paths = paths.join(hosts, "host")
    path_pull = pull_of(paths, mixed(F.col("host_good"), F.col("host_n"), F.lit(prior), host_pull))
    rated = known.join(paths, ["host", "path"]).withColumn(
        "host_rate", mixed(F.col("host_good") - F.col("p"), F.col("host_n") - 1, F.lit(prior), host_pull)).withColumn(
        "path_rate", mixed(F.col("good") - F.col("p"), F.col("n") - 1, F.col("host_rate"), path_pull))
    return rated.withColumn("score", chance(F.col("evidence") + odds(F.col("path_rate")))).select(
        key, "evidence", "host_rate", "path_rate", "score", (F.col("score") >= 0.5).alias("kept"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every row of ``documents``; its source is the site, its language the section of the site."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (F.col("quality") == 1).alias("good"))
    return score(spark.read.parquet(f"{folder}/documents.parquet"), labels, "source", "lang")
