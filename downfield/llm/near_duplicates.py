"""Near-duplicate documents by b-bit MinHash.

Each document is a set of word shingles. A pass over the texts keeps, per
document, the low bits of its set's minima under many hash functions, packed into
a few numbers, and one key per band of minima. Documents with a common band key are candidates;
counting equal bits estimates their similarity, after taking off the bits that
agree by chance. Small sets are too coarse for that. Their candidates, and those that
come near the wanted similarity, are compared on their full sets, and links that hold are joined into groups.

Documents with equal sets count as one from the start. In each band bucket every
document meets only two others: the one with the smallest id, and the one most like
that. In a group of edited copies the latter tends to be their original, which is
nearer to all of them than they are to each other. So a bucket of any size gives at
most twice as many pairs as members. What that can miss is a link between members that are in
different groups afterwards; only buckets that hold several groups are gone through
again for it, and only for members outside the bucket's largest group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.llm.components import components
from downfield.llm.marks import possibly_listed
from downfield.session import stored
from downfield.llm.words import column_words, mix, text_slices

BANDS, ROWS = 32, 6  # at similarity 0.8, one pair in 17,000 shares no band
MINIMA = 512  # hash functions; all serve the estimate, the first BANDS * ROWS also the bands
PLANES = 2  # low bits kept of each minimum
WORDS = MINIMA // 64
PARITIES = 2048  # bits of a parity sketch
SMALL = 50  # shingles; up to here estimates rule nothing out
DOUBT = 4  # standard deviations by which an estimate may miss the wanted similarity

_random = np.random.default_rng(5)
_flip = _random.integers(0, 1 << 32, (MINIMA, 1), np.uint32)
_factor = _random.integers(0, 1 << 31, (MINIMA, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_weights = _random.integers(0, 1 << 63, 8, np.uint64) * np.uint64(2) + np.uint64(1)
_salt = np.arange(MINIMA, dtype=np.uint64) << np.uint64(32)
_spread = _random.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, hashed; A-Z count as a-z.

    A text with fewer words than size has one shingle of them all, and none without words.
    """
    words = column_words(column, fold_case=True)
    hashes = words.hashes
    runs = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size if len(runs) else 0):
        runs += hashes[k : len(hashes) - size + 1 + k] * _weights[k]
    runs = mix(runs)
    for start, end in zip(words.first.tolist(), words.first[1:].tolist()):
        if end - start >= size:
            yield np.unique(runs[start : end - size + 1])
        elif end > start:
            yield mix((hashes[start:end] * _weights[: end - start]).sum(keepdims=True) + np.uint64(end - start))
        else:
            yield hashes[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each hash function."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 2048):
        least = np.minimum(least, ((values[start : start + 2048] ^ _flip) * _factor).min(1))
    return least


def signatures(docs: DataFrame, size: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: id, n_shingles, set_id (equal for equal sets), low bits (WORDS numbers per plane) and band keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text, 1 << 20):
                sizes, names, bits, bands = [], [], [], []
                for shingles in shingle_sets(part.column(text), size):
                    least = minima(shingles)
                    sizes.append(len(shingles))
                    names.append(np.array([shingles.sum(), mix(shingles ^ _weights[0]).sum()], np.uint64).tobytes())
                    mixed = mix(least + _salt)  # else the same two shingles would agree by chance under all functions or none
                    bits.append(np.packbits(np.stack([mixed >> np.uint64(p) & np.uint64(1) for p in range(PLANES)]).astype(np.uint8)).view(np.int64))
                    bands.append(mix((least[: BANDS * ROWS] * _spread).reshape(BANDS, ROWS).sum(1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                lists = lambda x, n: pa.ListArray.from_arrays(
                    pa.array(np.arange(len(x) + 1, dtype=np.int32) * n), pa.array(np.concatenate(x)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), lists(bits, WORDS * PLANES), lists(bands, BANDS)],
                    ["id", "n_shingles", "set_id", "bits", "bands"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"id {kind}, n_shingles long, set_id binary, bits array<long>, bands array<long>")


def full_sets(docs: DataFrame, size: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: id, its whole shingle set, and the set's parity sketch: whether an odd number of shingles falls on each bit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text, 1 << 20):
                sets = list(shingle_sets(part.column(text), size))
                first = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                odd = np.stack([np.bincount((x % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1 for x in sets])
                parity = np.packbits(odd.astype(np.uint8), axis=1).view(np.int64).ravel()
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), pa.ListArray.from_arrays(pa.array(first), pa.array(np.concatenate(sets).view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * (PARITIES // 64)), pa.array(parity))],
                    ["id", "shingles", "parity"])

    return docs.select(key, text).mapInArrow(run, f"id {docs.schema[key].dataType.simpleString()}, shingles array<long>, parity array<long>")


def unequal(a: Column, b: Column) -> Column:
    """How many minima of two packed signatures differ in a kept bit."""
    differ = [F.bit_count(F.get(a, F.lit(w)).bitwiseXOR(F.get(b, F.lit(w))).bitwiseOR(
        F.get(a, F.lit(w + WORDS)).bitwiseXOR(F.get(b, F.lit(w + WORDS))))) for w in range(WORDS)]
    return sum(differ[1:], differ[0])


def possible(differing: Column, size: Column, other: Column, percent: int) -> Column:
    """Whether so many unequal minima leave it possible that sets of these sizes are similar enough.

    A minimum agrees with the chance that the sets' similarity gives, or else by
    accident on all of its kept bits; the count expected is corrected for that.
    With a small set, only the sizes decide.
    """
    accident = 0.5**PLANES
    wanted = percent / 100 * (1 - accident) + accident
    least = MINIMA * wanted - DOUBT * (MINIMA * wanted * (1 - wanted)) ** 0.5
    return (F.least(size, other) * 100 >= F.greatest(size, other) * percent) & (
        (F.least(size, other) <= SMALL) | (differing <= MINIMA - least))


def sets_of(named: DataFrame, docs: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """The shingle sets of the documents whose id is in named, stored. Only their texts are moved."""
    named = named.withColumnRenamed("id", key)
    few = possibly_listed(docs.select(key, text), named, key).where("_listed").drop("_listed")
    return stored(full_sets(few.join(named, key, "left_semi"), size, key, text), "shingle-sets")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full sets are similar enough."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.select("a", "b", common.alias("c"), (F.size("x") + F.size("y")).alias("n")).where(
        F.col("c") * 100 >= (F.col("n") - F.col("c")) * percent).select("a", "b")


def strays(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the buckets that hold several groups, with their group and the bucket's largest one."""
    members = members.join(groups.withColumnRenamed("component", "group"), "id", "left").withColumn(
        "group", F.coalesce("group", "id"))
    sizes = members.groupBy("band", "group").count()
    split = sizes.groupBy("band").agg(F.max_by("group", F.struct("count", "group")).alias("main"), F.count("*").alias("n")).where("n > 1")
    return members.join(split.select("band", "main"), "band").select("band", "id", "bits", "group", "main")


def stray_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Candidates within a bucket that are still in different groups, one of them outside the bucket's largest group.

    Two parity sketches differ in no more bits than their sets do in shingles. Edited copies that
    are a little too far apart are thus told from links, before any pair of them is written.
    """
    members = members.join(sets.select("id", F.size("shingles").alias("size"), "parity"), "id")
    others = members.where(F.col("group") != F.col("main")).select("band", *[
        F.col(c).alias(f"{c}_s") for c in ("id", "group", "bits", "size", "parity")])
    apart = [F.bit_count(F.get("parity", F.lit(w)).bitwiseXOR(F.get("parity_s", F.lit(w)))) for w in range(PARITIES // 64)]
    return members.join(others, (members["band"] == others["band"]) & (F.col("group") != F.col("group_s"))
                        & ((F.col("group") == F.col("main")) | (F.col("id") < F.col("id_s")))
                        & (sum(apart[1:], apart[0]) * (100 + percent) <= (F.col("size") + F.col("size_s")) * (100 - percent))
                        & possible(unequal(F.col("bits"), F.col("bits_s")), F.col("size"), F.col("size_s"), percent)).select(
        F.greatest("id", "id_s").alias("a"), F.least("id", "id_s").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, n_shingles, component_id and kept.

    Documents are linked when their shingle sets have a Jaccard similarity of at least
    percent; component_id is the smallest key reachable over links, and kept marks the
    documents that bear it. Documents without words are linked with nothing. Rows that repeat a
    key are one document. docs is read again for candidates, so pass a table that is stored.
    """
    signed = stored(signatures(docs, size, key, text), "signatures")
    sets = signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("id"))
    classes = stored(signed.join(sets, ["set_id", "id"]).select("id", "set_id", "n_shingles", "bits", "bands").dropDuplicates(["set_id"]), "classes")
    bits = classes.select("id", "bits", "n_shingles")
    members = classes.select("id", F.explode("bands").alias("band"))
    first = members.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(members.join(first, "band").join(bits, "id").join(bits.toDF("first", "other", "n_other"), "first").select(
        "band", "id", "bits", "n_shingles", "first", "n_other", unequal(F.col("bits"), F.col("other")).alias("differing")), "buckets")
    nearest = F.struct("differing", "id")
    second = members.where("id <> first").groupBy("band").agg(*[
        F.min_by(c, nearest).alias(name) for c, name in (("id", "second"), ("bits", "other"), ("n_shingles", "n_second"))])
    own = F.col("n_shingles")
    pairs = members.where(possible(F.col("differing"), own, F.col("n_other"), percent)).select("id", F.col("first").alias("to")).union(
        members.join(second, "band").where(possible(unequal(F.col("bits"), F.col("other")), own, F.col("n_second"), percent)).select("id", "second"))
    pairs = stored(pairs.where("id <> to").select(F.greatest("id", "to").alias("a"), F.least("id", "to").alias("b")).distinct(), "pairs")
    named = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    links = stored(confirmed(pairs, sets_of(named, docs, size, key, text), percent), "links")
    groups = stored(components(links), "groups")
    apart = stored(strays(members, groups), "strays")
    full = sets_of(apart.select("id").distinct(), docs, size, key, text)
    more = stored(stray_pairs(apart, full, percent).join(pairs, ["a", "b"], "left_anti"), "pairs")
    if not more.isEmpty():
        links = links.union(confirmed(more, full, percent))
        groups = stored(components(links), "groups")
    named = sets.join(groups, "id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return signed.join(named, "set_id", "left").select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``, on shingles of four words and a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), percent=80, size=4)
