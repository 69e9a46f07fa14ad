"""Align the tokens of two tokenizers and count which of them mean the same bytes.

Both tokenizers cut the same bytes. Wherever both end a token, a group ends, and every
token of one side is linked with every token of the other within its group. How many
documents of the corpus link a pair of ids tells how well the two ids translate.

The counts come from an inverted index. Texts are worked on in blocks. For each pair
of ids, a block keeps a compressed bitmap of its documents that hold the pair, and
planes with the binary digits of how many further links each of them has. Blocks hold
different documents, so the bits of all bitmaps of a pair, joined by OR, are as many as
those of each block together: only these sums are shuffled. The corpus-wide counts then
return to the blocks, whose bitmaps deal them out to their documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downfield.llm.byte_pairs import PairCoder, read_spec
from downfield.llm.words import text_slices
from downfield.session import stored

BREAK = re.compile(r"(?<=\S) ")  # neither tokenizer joins what lies on both sides of such a space
BLOCK_BYTES = 1 << 22  # text of one block, unless a single one is longer
SHIFT = 32  # a pair's code: first id, then second id in so many bits
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
CODED = {"pair": np.int32, "plane": np.uint8, "size": np.int32, "slot": np.uint16, "bits": np.uint8}


def spans(sizes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """begin[i], begin[i] + 1, ... with sizes[i] numbers for each i, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(begin - (ends - sizes), sizes)


class Chunks(NamedTuple):
    """Aligned chunks: counts (one row each), their groups in writing, and their links' codes one after another."""

    counts: np.ndarray
    groups: pa.Array
    links: np.ndarray
    right: np.ndarray


class Aligner:
    """Aligns a byte-level vocabulary file (JSON text) with a sentencepiece model (bytes)."""

    def __init__(self, spec: str, model: bytes) -> None:
        self.first = PairCoder(spec, memory=0)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.first_length = np.array(pc.utf8_length(self.first.tokens).to_numpy(zero_copy_only=False), np.int64)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(pieces)]
        self.second_length = np.fromiter(map(len, self.bytes), np.int64, len(pieces))
        self.blank = self.second.piece_to_id("▁")
        self.names = pa.array([str(i) for i in range(max(len(pieces), len(self.first_length)))])

    def align(self, chunks: Sequence[str]) -> Chunks:
        """Align chunks, each with a space before it."""
        whole = [f" {x}" for x in chunks]
        a, a_sizes = self.first.encode_chunks(whole)
        a = a.astype(np.int64)
        lists = [ids or [self.blank] for ids in self.second.encode(list(chunks), num_threads=1)]
        b_sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        b = np.fromiter(chain.from_iterable(lists), np.int64, int(b_sizes.sum()))
        right = np.fromiter((b"".join([self.bytes[i] for i in ids]) == x.encode() for ids, x in zip(lists, whole)), bool, len(lists))
        keep_a, keep_b = np.repeat(right, a_sizes), np.repeat(right, b_sizes)
        a, b, a_sizes, b_sizes = a[keep_a], b[keep_b], a_sizes * right, b_sizes * right

        a_end, b_end = np.cumsum(self.first_length[a]), np.cumsum(self.second_length[b])
        ends = np.intersect1d(a_end, b_end)  # chunks end on both sides, so no group spans two of them
        a_cuts, b_cuts = (np.concatenate([[0], np.searchsorted(x, ends, "right")]) for x in (a_end, b_end))
        per_a, per_b = np.diff(a_cuts), np.diff(b_cuts)
        group = np.repeat(np.arange(len(ends)), per_a)
        links = (np.repeat(a, per_b[group]) << SHIFT) | b[spans(per_b[group], b_cuts[:-1][group])]
        join = lambda ids, cuts: pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), self.names.take(pa.array(ids))), ",")
        written = pc.binary_join_element_wise(join(a, a_cuts), join(b, b_cuts), "|")
        starts = np.concatenate([[0], np.searchsorted(a_cuts[1:], np.cumsum(a_sizes), "right")])
        linked = np.concatenate([[0], np.cumsum(per_a * per_b)])[starts]
        counts = np.stack([a_sizes, b_sizes, np.diff(starts), np.diff(linked)], 1)
        return Chunks(counts, pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), written), ";"), links, right)


def to_bitmaps(pair: np.ndarray, slot: np.ndarray, links: np.ndarray, documents: int) -> bytes:
    """Write who holds which pair, and with how many links, as compressed bitmaps. Sorted by pair, then slot.

    Plane 0 of a pair marks the documents that hold it; the planes above are the binary digits of how
    many more links than one they have. A plane is kept as numbers or as bits, whichever is shorter.
    """
    planes = [(pair, slot)]
    more = links - 1
    while more.any():
        planes.append((pair[more & 1 > 0], slot[more & 1 > 0]))
        more = more >> 1
    heads, slots, bits = [], [], []
    for number, (owner, place) in enumerate(planes):
        new = np.flatnonzero(np.diff(owner, prepend=-1))
        sizes = np.diff(np.append(new, len(owner)))
        dense = sizes * 16 > documents
        heads.append((owner[new], np.full(len(new), number), np.where(dense, -1, sizes)))
        of_dense = np.repeat(dense, sizes)
        slots.append(place[~of_dense])
        table = np.zeros((int(dense.sum()), documents), bool)
        table[np.repeat(np.arange(len(table)), sizes[dense]), place[of_dense]] = True
        bits.append(np.packbits(table, axis=1).ravel())
    arrays = [*map(np.concatenate, zip(*heads)), np.concatenate(slots), np.concatenate(bits)]
    sizes = np.array([documents, *map(len, arrays)], np.int64)
    return b"".join([sizes.tobytes(), *[x.astype(t).tobytes() for x, t in zip(arrays, CODED.values())]])


def from_bitmaps(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair, slot and number of links of every bit that to_bitmaps wrote; a document's links are those of all its bits."""
    documents, *lengths = np.frombuffer(data, np.int64, 1 + len(CODED)).tolist()
    at, part = 8 * (1 + len(CODED)), {}
    for (name, kind), length in zip(CODED.items(), lengths):
        part[name] = np.frombuffer(data, kind, length, at)
        at += part[name].nbytes
    dense = part["size"] < 0
    row, place = np.nonzero(np.unpackbits(part["bits"].reshape(int(dense.sum()), -1), axis=1, count=documents)) if dense.any() else (
        np.zeros(0, np.int64), np.zeros(0, np.int64))
    bit = np.concatenate([np.repeat(np.flatnonzero(~dense), part["size"][~dense]), np.flatnonzero(dense)[row]])
    worth = np.left_shift(np.int64(1), np.maximum(part["plane"].astype(np.int64) - 1, 0))
    return part["pair"][bit], np.concatenate([part["slot"], place]).astype(np.int64), worth[bit]


def index_texts(work: Aligner, texts: Sequence[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, bytes]:
    """Counts and group digest of each text, then the pairs of all of them, how many texts hold each, and their bitmaps."""
    chunks = [BREAK.split(t) if t else [] for t in texts]
    sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
    coded = pa.array(chain.from_iterable(chunks), pa.large_string(), size=int(sizes.sum())).dictionary_encode()
    which = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    found = work.align(coded.dictionary.to_pylist())
    doc = np.repeat(np.arange(len(texts)), sizes)
    wrong = np.bincount(doc, ~found.right[which], len(texts)) > 0
    counts = np.zeros((len(texts), len(COUNTS)), np.int64)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    for k in range(len(COUNTS)):
        counts[:, k] = np.diff(np.concatenate([[0], np.cumsum(found.counts[which, k])])[ends]) * ~wrong
    digests = [""] * len(texts)
    for i in np.flatnonzero(counts[:, 0]).tolist():  # one text at a time: written out, the groups are longer than the texts
        written = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, sizes[i]], pa.int32()), found.groups.take(
            pa.array(which[ends[i] : ends[i + 1]]))), ";")
        digests[i] = hashlib.sha256(written[0].as_buffer()).hexdigest()

    use = ~wrong[doc]
    held, times = np.unique(doc[use] * len(found.right) + which[use], return_counts=True)
    held_doc, held_chunk = np.divmod(held, max(len(found.right), 1))
    begin = np.concatenate([[0], np.cumsum(found.counts[:, 3])])
    size = found.counts[held_chunk, 3]
    pairs, number = np.unique(found.links, return_inverse=True)
    key = number[spans(size, begin[held_chunk])] * len(texts) + np.repeat(held_doc, size)
    order = np.argsort(key, kind="stable")
    key, links = key[order], np.repeat(times, size)[order]
    new = np.flatnonzero(np.diff(key, prepend=-1))
    links = np.add.reduceat(links, new) if len(new) else links
    pair, slot = np.divmod(key[new], max(len(texts), 1))
    present, pair, holders = np.unique(pair, return_inverse=True, return_counts=True)
    return counts, digests, pairs[present], holders, to_bitmaps(pair, slot, links, len(texts))


def align_texts(docs: DataFrame, spec: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of docs: how its tokens align, and how common its links are in the whole table.

    Columns: key, n_a and n_b (tokens), n_groups, n_links, n_best (links to the partner that most
    documents link the first id with, ties included), count_sum (documents that hold the pair, summed
    over links) and groups_sha256. Null and empty texts, and texts that a tokenizer doesn't give back
    byte by byte, have no tokens: all numbers are 0 and the digest is ''. Special tokens are not known;
    their names are ordinary text. Rows with equal keys count as documents of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast((spec, model))
    kind = docs.schema[key].dataType
    facts = ", ".join(f"{c} array<bigint>" for c in COUNTS)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, block = Aligner(*shared.value), TaskContext.get().partitionId() << 33
        one = lambda values, of=None: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, of))
        for batch in batches:
            for part in text_slices(batch, text, BLOCK_BYTES):
                for start in range(0, len(part), 1 << 16):
                    rows = part.slice(start, 1 << 16)
                    counts, digests, pairs, holders, bitmaps = index_texts(work, rows.column(text).to_pylist())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block]), one(rows.column(key)), *map(one, counts.T), one(digests, pa.string()), one(pairs),
                         one(holders), pa.array([bitmaps], pa.binary())],
                        ["block", "keys", *COUNTS, "digests", "pairs", "holders", "bitmaps"])
                    block += 1

    blocks = stored(docs.select(key, text).mapInArrow(
        index, f"block bigint, keys array<{kind.simpleString()}>, {facts}, digests array<string>, pairs array<bigint>, "
               "holders array<bigint>, bitmaps binary"), "token-blocks")
    held = blocks.select("block", F.inline(F.arrays_zip("pairs", "holders"))).withColumnRenamed("pairs", "pair")
    counts = held.groupBy("pair").agg(F.sum("holders").alias("n"))
    partners = Window.partitionBy(F.shiftright("pair", SHIFT))  # at most as many as the second vocabulary has entries
    counts = stored(counts.withColumn("best", F.col("n") == F.max("n").over(partners)), "pair-counts")
    answers = held.select(F.col("block").alias("asked_by"), "pair").join(counts, "pair")

    def deal_out(block: pa.Table, answer: pa.Table) -> pa.Table:
        size = len(block["keys"][0])
        order = np.argsort(answer["pair"].to_numpy())  # a block's pairs are stored in ascending order
        n, best = (answer[c].to_numpy()[order].astype(np.int64) for c in ("n", "best"))
        pair, slot, links = from_bitmaps(block["bitmaps"][0].as_py())
        total, likely = np.zeros(size, np.int64), np.zeros(size, np.int64)
        np.add.at(total, slot, links * n[pair])
        np.add.at(likely, slot, links * best[pair])
        flat = lambda c: block[c].combine_chunks().flatten()
        return pa.table([flat("keys"), *map(flat, COUNTS), pa.array(likely), pa.array(total), flat("digests")],
                        names=[key, *COUNTS, "n_best", "count_sum", "groups_sha256"])

    return blocks.drop("pairs", "holders").groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(
        deal_out, f"`{key}` {kind.simpleString()}, {', '.join(f'{c} bigint' for c in COUNTS)}, n_best bigint, count_sum bigint, "
                  "groups_sha256 string")


def read_model(name: str, folder: str | None = None) -> bytes:
    """Bytes of a sentencepiece model in folder, which defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Align the byte-level tokens of every text of ``documents`` with its sentencepiece tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return align_texts(docs, read_spec("byte_bpe_50k.json"), read_model("piece_bpe_32k.model"))
