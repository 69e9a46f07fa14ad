"""Remove passages that occur more than once in a corpus.

Every window of ``window`` words starts a suffix of its text. Equal suffixes must
meet in one group, and groups must fit into memory. A suffix is dealt out by its
anchor, the phrase of PHRASE words within its window that has the smallest hash:
equal windows have equal anchors, and neighbouring windows mostly share theirs, so
they travel together as one stretch of text. Anchors that too many windows share are
dealt out by their whole window instead, a longer prefix that splits them up.

Within a group, the suffix tree is built from the root down. Suffixes that agree on
a prefix of 5 words share a node; sorting brings them together. They are parted again by their first 10
words, then by 20 and so on, until nodes are a whole window deep. A suffix alone at
its node is a leaf and drops out, so each level sorts only what the one above left.
Suffixes below the deepest nodes are the repeats; neighbouring ones join into the longest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from downfield.llm.marks import possibly_listed
from downfield.session import stored
from downfield.llm.words import STEP, Words, column_bytes, column_words, find_words, mix, text_slices

PHRASE = 5
GROUP_WINDOWS = 2_000_000  # most windows dealt to one group; held and sorted in one Python worker
BRANCHES = 8  # parts of a group that are sorted one after another
PARCEL = 1 << 24  # bytes of text that a task gathers before it sends each group its part


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of width values, built from runs of 1, 2, 4, ... values."""
    size = len(hashes) - width + 1
    if size <= 0:
        return hashes[:0]
    result, done, span = np.zeros(size, np.uint64), 0, 1
    while done < width:
        if width & span:
            result = mix(result * STEP + hashes[done : done + size])
            done += span
        hashes, span = mix(hashes[:-span] * STEP + hashes[span:]), span * 2
    return result


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every width neighbouring values."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if width > span else values


def anchored(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and anchor of every window that lies within one text."""
    if len(words.hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    anchors = smallest_within(run_hashes(words.hashes, PHRASE), window - PHRASE + 1)
    ends = np.repeat(words.first[1:], np.diff(words.first))[: len(anchors)]
    starts = np.flatnonzero(ends - np.arange(len(anchors)) >= window)
    return starts, anchors[starts]


def count_anchors(docs: DataFrame, window: int, text: str) -> DataFrame:
    """How many windows have each anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text, 1 << 20):
                anchors, counts = np.unique(anchored(column_words(part.column(text)), window)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(counts)], ["anchor", "n"])

    return docs.select(text).mapInArrow(run, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))


def stretches(docs: DataFrame, window: int, groups: int, common: np.ndarray, key: str, text: str) -> DataFrame:
    """Texts cut into stretches of windows with one anchor, packed by group: group, size, data.

    data holds, compressed, parts of: size of the part, number of stretches, then for all of them the key, first word and
    byte length, then their texts.
    """

    def send(parts: dict[int, list[bytes]]) -> pa.RecordBatch:
        numbers, sizes, data = list(parts), [], []
        for number in numbers:  # one at a time, so that no second copy of the parcel is held
            whole = b"".join(parts.pop(number))
            sizes.append(len(whole))
            data.append(pa.compress(whole, "zstd", asbytes=True))
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(sizes, pa.int64()), pa.array(data, pa.binary())],
                                          ["group", "size", "data"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = {}, 0
        for batch in batches:
            for part in text_slices(batch, text, 1 << 20):
                words = column_words(part.column(text))
                starts, anchors = anchored(words, window)
                rare = ~np.isin(anchors, common) if len(common) else slice(None)
                starts, anchors = starts[rare], anchors[rare]
                if not len(starts):
                    continue
                new = np.flatnonzero(np.concatenate([[True], (np.diff(starts) != 1) | (anchors[1:] != anchors[:-1])]))
                last = starts[np.append(new[1:], len(starts)) - 1] + window - 1
                first, group = starts[new], (anchors[new] % np.uint64(groups)).astype(np.int64)
                order = np.argsort(group, kind="stable")
                first, last, group = first[order], last[order], group[order]
                doc = np.searchsorted(words.first, first, "right") - 1
                keys = part.column(key).to_numpy(zero_copy_only=False).astype(np.int64)[doc]
                place = (first - words.first[doc]).astype(np.int32)
                begin, end = words.starts[first], words.ends[last]
                raw = words.data.tobytes()
                cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
                data = [b"".join([np.int64(b - a).tobytes(), keys[a:b].tobytes(), place[a:b].tobytes(),
                                  (end[a:b] - begin[a:b]).astype(np.int32).tobytes(),
                                  *[raw[x:y] for x, y in zip(begin[a:b].tolist(), end[a:b].tolist())]]) for a, b in zip(cuts, cuts[1:])]
                for number, x in zip(group[cuts[:-1]].tolist(), data):
                    parts.setdefault(number, []).extend((np.int64(len(x)).tobytes(), x))
                    held += len(x)
                if held > PARCEL:
                    yield send(parts)
                    parts, held = {}, 0
        if parts:
            yield send(parts)

    return docs.select(key, text).mapInArrow(run, "group int, size long, data binary")


def unpacked(group: pa.Table, limit: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, first words, byte lengths and texts of a group's stretches, in runs of about limit bytes."""
    run, held = [], 0
    for size, data in zip(group["size"].to_pylist(), group["data"]):
        raw, at = pa.decompress(data.as_buffer(), size, "zstd"), 0
        while at < size:
            end, count = (int(x) for x in np.frombuffer(raw, np.int64, 2, at))
            end, at = at + 8 + end, at + 16
            place, length = np.frombuffer(raw, np.int32, 2 * count, at + 8 * count).reshape(2, count)
            run.append((np.frombuffer(raw, np.int64, count, at), place, length,
                        np.frombuffer(raw, np.uint8, end - at - 16 * count, at + 16 * count)))
            held, at = held + end - at, end
            if held > limit:
                yield tuple(map(np.concatenate, zip(*run)))
                run, held = [], 0
    if run:
        yield tuple(map(np.concatenate, zip(*run)))


def prefixes(hashes: np.ndarray, window: int) -> list[np.ndarray]:
    """Hashes of the first 5, 10, 20, ... words and of all of every window, one array for each depth of the tree.

    Only the last must tell windows apart for certain; the others are cut to 32 bits.
    """
    size, depth, runs = len(hashes) - window + 1, PHRASE, run_hashes(hashes, PHRASE)
    levels = [runs[:size]]
    while depth * 2 <= window:
        runs, depth = mix(runs[:-depth] * STEP + runs[depth:]), depth * 2
        levels.append(runs[:size])
    if depth < window:  # two runs that overlap cover the window
        levels.append(mix(runs[:size] * STEP + runs[window - depth : window - depth + size]))
    return [level.astype(np.uint32) for level in levels[:-1]] + levels[-1:]


def below_deep_nodes(levels: list[np.ndarray]) -> np.ndarray:
    """Which suffixes share a node with others at every level, in ascending order.

    Nodes below the root are dealt into BRANCHES parts, and one part at a time is sorted.
    """
    found = []
    for branch in range(BRANCHES):
        shared = np.flatnonzero(levels[0] % BRANCHES == branch).astype(np.int32)
        for level in levels:
            prefix = level[shared]
            order = np.argsort(prefix)
            prefix = prefix[order]
            equal = prefix[1:] == prefix[:-1]
            several = np.zeros(len(prefix), bool)
            several[order[1:][equal]] = several[order[:-1][equal]] = True
            shared = shared[several]
        found.append(shared)
    return np.sort(np.concatenate(found))


def deep_repeats(group: pa.Table, window: int) -> pa.Table:
    """Word ranges (id, first, last) of the windows of a group that share a node at least window deep."""
    keys, places, counts, levels = [], [], [], []
    for key, place, length, texts in unpacked(group):
        words = find_words(texts, np.concatenate([[0], np.cumsum(length, dtype=np.int64)]))
        windows = np.diff(words.first) - window + 1
        begin = np.repeat(words.first[:-1] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
        keys.append(key)
        places.append(place)
        counts.append(windows)
        levels.append([level[begin] for level in prefixes(words.hashes, window)])
    levels = [np.concatenate([part.pop(0) for part in levels]) for _ in range(len(levels[0]))]
    repeated = below_deep_nodes(levels)
    keys, places, counts = map(np.concatenate, (keys, places, counts))
    ends = np.cumsum(counts)
    stretch = np.searchsorted(ends, repeated, "right")
    keys, places = keys[stretch], (places[stretch] + repeated - (ends - counts)[stretch]).astype(np.int32)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(keys) != 0) | (np.diff(places) != 1)])) if len(keys) else []
    last = places[np.append(new[1:], len(places)) - 1] if len(keys) else places
    return pa.table({"id": keys[new] if len(keys) else keys, "first": pa.array(places[new] if len(keys) else places, pa.int32()),
                     "last": pa.array(last + window, pa.int32())})


def common_repeats(docs: DataFrame, window: int, common: np.ndarray, key: str, text: str) -> DataFrame:
    """The same ranges for windows with a common anchor. Each is its own group, of which only the size is needed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text, 1 << 20):
                words = column_words(part.column(text))
                starts, anchors = anchored(words, window)
                starts = starts[np.isin(anchors, common)]
                doc = np.searchsorted(words.first, starts, "right") - 1
                first = (starts - words.first[doc]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run_hashes(words.hashes, window)[starts].view(np.int64)),
                     pa.array(part.column(key).to_numpy(zero_copy_only=False).astype(np.int64)[doc]), pa.array(first),
                     pa.array(first + np.int32(window))], ["leaf", "id", "first", "last"])

    leaves = stored(docs.select(key, text).mapInArrow(run, "leaf long, id long, first int, last int"), "leaves")
    return leaves.join(leaves.groupBy("leaf").count().where("count > 1"), "leaf").select("id", "first", "last")


def without_ranges(docs: DataFrame, ranges: DataFrame, key: str, text: str) -> DataFrame:
    """Add n_words, n_removed and kept_text: the words outside the ranges, joined by single spaces."""
    docs = docs.drop("n_words", "n_removed", "kept_text")
    ranges = ranges.withColumnRenamed("id", key)
    listed = ranges.groupBy(key).agg(F.collect_list("first").alias("_first"), F.collect_list("last").alias("_last"))
    marked = possibly_listed(docs, ranges, key)
    none = F.lit(None).cast("array<int>")
    joined = marked.where("_listed").drop("_listed").join(listed, key, "left").unionByName(
        marked.where("NOT _listed").drop("_listed").withColumns({"_first": none, "_last": none}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text, 1 << 20):
                words = column_words(part.column(text))
                change = np.zeros(len(words.starts) + 1, np.int64)
                for name, by in (("_first", 1), ("_last", -1)):
                    lists = part.column(name)
                    doc = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
                    np.add.at(change, words.first[doc] + lists.flatten().to_numpy(zero_copy_only=False), by)
                gone = np.cumsum(change)[:-1] > 0
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
                kept = np.flatnonzero(~gone)
                doc = np.searchsorted(words.first, kept, "right") - 1
                spaces = words.ends[kept[:-1][doc[1:] == doc[:-1]]]
                edge = np.zeros(len(words.data) + 1, np.int8)
                edge[words.starts[kept]] += 1
                edge[words.ends[kept]] -= 1
                stay = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
                stay[spaces] = True
                data = words.data.copy()
                data[spaces] = 32
                _, offsets = column_bytes(pc.fill_null(part.column(text), ""))
                offsets = np.concatenate([[0], np.cumsum(stay)])[offsets].astype(np.int32)
                kept_text = pa.StringArray.from_buffers(len(part), pa.py_buffer(offsets), pa.py_buffer(data[stay]))
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], pa.array(np.diff(words.first)), pa.array(removed), kept_text],
                                                 [*part.schema.names[:-2], "n_words", "n_removed", "kept_text"])

    schema = StructType([*joined.drop("_first", "_last").schema]).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return joined.mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text",
                   group_windows: int = GROUP_WINDOWS) -> DataFrame:
    """Remove every word that lies in a window of words found more than once in the table.

    Adds n_words, n_removed and kept_text (kept words joined by single spaces; empty for
    null texts). Windows are judged on the texts as given, in one text or several. key is a
    whole number that names a row; repeated rows are repeats of each other. group_windows
    bounds what one task holds. docs is read four times.
    """
    counts = stored(count_anchors(docs, window, text), "anchors")
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = np.array([r[0] for r in counts.where(F.col("n") > group_windows // 4).select("anchor").collect()],
                      np.int64).view(np.uint64)  # at most four for each group
    dealt = stretches(docs, window, 1 + 2 * total // group_windows, common, key, text)
    ranges = dealt.groupBy("group").applyInArrow(lambda group: deep_repeats(group, window), "id long, first int, last int")
    if len(common):
        ranges = ranges.union(common_repeats(docs, window, common, key, text))
    return without_ranges(docs, stored(ranges, "ranges"), key, text)


def strip_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of ``documents`` without passages of 35 or more words that occur elsewhere too."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs, window=35).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
