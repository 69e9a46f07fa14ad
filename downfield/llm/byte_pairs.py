"""Byte-pair encoding and decoding with the vocabulary file of a public tokenizer.

A text is cut at blanks into chunks that encode independently of each other. New
chunks of a whole slice of texts are merged together: the symbols of all their
words stand in one flat array, every round looks up its neighbouring pairs by
binary search over the sorted keys of the merge table, and each word merges its
pair of lowest rank. Chunks met before come from a bounded memory.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from downfield.llm.words import column_bytes, column_words, hash_runs, text_slices

NEVER = np.int32(2**31 - 1)
SPACE_RUN = re.compile(r" (?:\s|\Z)")  # blanks beyond a space, that may form one token with it
BYTE_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORD_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def byte_names() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class PairCoder:
    """Encoder and decoder for one vocabulary file, given as its JSON text.

    Two kinds of files are known: byte-level ones that keep blanks, and
    lower-casing ones with word ends, that drop blanks.
    """

    def __init__(self, spec: str, memory: int = 2_000_000) -> None:
        spec = json.loads(spec)
        vocab: dict[str, int] = spec["model"]["vocab"]
        end = spec["model"]["end_of_word_suffix"] or ""
        self.drops_blanks, self.memory = bool(end), memory
        self.forget()
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        names = byte_names()
        self.inner = np.array([vocab[c] for c in names], np.int32)
        self.last = np.array([vocab[c + end] for c in names], np.int32)
        self.size = 1 + max([*vocab.values(), *self.special.values()])
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]], np.int64)
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        order = np.argsort(keys)
        self.keys, self.rank, self.merged = keys[order], order.astype(np.int32), pairs[:, 2].astype(np.int32)
        tokens = np.full(self.size, "", object)
        for token, i in [*vocab.items(), *self.special.items()]:
            tokens[i] = token
        self.tokens = pa.array(tokens, pa.string())
        self.byte_of = {c: b for b, c in enumerate(names)}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, NEVER for pairs that don't merge."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], NEVER)

    def merge_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty words, one after another, and how many each word has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(sizes)
        symbols = self.inner[raw]
        symbols[ends - 1] = self.last[raw[ends - 1]]
        word = np.repeat(np.arange(len(words)), sizes)
        rank = np.full(len(raw), NEVER)
        rank[:-1] = self.ranks(symbols[:-1], symbols[1:])
        rank[ends - 1] = NEVER
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lengths = np.diff(np.append(first, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, first), lengths)
            over = best == NEVER
            if over.any():
                done.append((word[over], symbols[over]))
                word, symbols, rank, best = word[~over], symbols[~over], rank[~over], best[~over]
                if not len(word):
                    break
            hit = rank == best
            if (hit[1:] & hit[:-1]).any():  # in a run of one symbol, pairs are taken from the left
                place = np.arange(len(hit))
                start = np.maximum.accumulate(np.where(hit & ~np.concatenate([[False], hit[:-1]]), place, 0))
                hit &= (place - start) % 2 == 0
            at = np.flatnonzero(hit)
            symbols[at] = self.merged[rank[at]]
            rank[at] = rank[at + 1]  # NEVER if the pair ended the word
            keep = np.ones(len(word), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            word, symbols, rank = word[keep], symbols[keep], rank[keep]
            for left in (at[(at + 1 < len(word))], at[at > 0] - 1):
                left = left[word[left] == word[left + 1]]
                rank[left] = self.ranks(symbols[left], symbols[left + 1])
        if not done:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        word = np.concatenate([w for w, _ in done])
        order = np.argsort(word, kind="stable")
        return np.concatenate([s for _, s in done])[order].astype(np.uint32), np.bincount(word, minlength=len(words))

    def encode_chunks(self, chunks: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of chunks, one after another, and how many each chunk has."""
        split = WORD_SPLIT if self.drops_blanks else BYTE_SPLIT
        words = [[x] if x.isalpha() or not self.drops_blanks and x[1:].isalpha() and x[0] == " " else split.findall(x)
                 for x in chunks]
        ids, sizes = self.merge_words([w.encode() for ws in words for w in ws])
        return ids, np.diff(np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, words)])])

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all texts, start and end of each chunk, and where the chunks of each text start."""
        if self.drops_blanks:
            words = column_words(texts)
            return words.data, words.starts, words.ends, words.first
        data, offsets = column_bytes(texts)
        at = data == 32
        at[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(at)
        return data, starts, np.append(starts[1:], len(data)) if len(starts) else starts, np.searchsorted(starts, offsets)

    def encode_whole(self, text: str) -> np.ndarray:
        """Ids of a text that can't be cut at spaces: it names special tokens or has runs of blanks."""
        parts = [np.array([self.special[x]], np.uint32) if x in self.special else
                 self.encode_chunks([self.normal(x)] if not self.drops_blanks else self.normal(x).split(" "))[0]
                 for x in self.special_split.split(text) if x]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)

    def normal(self, text: str) -> str:
        """The text as the vocabulary sees it."""
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower() if self.drops_blanks else text

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's ids start and the last one's end."""
        whole = {i: self.encode_whole(t) for i, t in enumerate(texts) if t and (
            "<|" in t and self.special_split.search(t) or not self.drops_blanks and SPACE_RUN.search(t))}
        data, starts, ends, first = self.cut(
            pa.array(["" if not t or i in whole else self.normal(t) for i, t in enumerate(texts)], pa.large_string()))
        ids, sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if len(starts):
            _, at, which = np.unique(hash_runs(data[: ends[-1]], np.stack([starts, ends], 1).ravel()[:-1])[::2]
                                     if self.drops_blanks else hash_runs(data, starts), return_index=True, return_inverse=True)
            ids, sizes = self.recall(_, data, starts[at], ends[at])
            begin = np.cumsum(sizes) - sizes
            sizes = sizes[which]
            done = np.cumsum(sizes)
            ids = ids[np.repeat(begin[which] - (done - sizes), sizes) + np.arange(done[-1])]
        first = np.concatenate([[0], np.cumsum(sizes)])[first]
        if whole:
            runs = [whole.get(i, ids[first[i] : first[i + 1]]) for i in range(len(texts))]
            ids, first = np.concatenate(runs), np.cumsum([0, *map(len, runs)])
        return ids, first

    def recall(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for distinct chunks with sorted hashes; new ones are encoded and remembered."""
        at = np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)
        fresh = np.flatnonzero(self.known[at] != keys)
        if len(fresh):
            raw = data.tobytes()
            ids, sizes = self.encode_chunks([raw[a:b].decode() for a, b in zip(starts[fresh].tolist(), ends[fresh].tolist())])
            if len(self.known) > self.memory:
                self.forget()
                return self.recall(keys, data, starts, ends)
            place = np.searchsorted(self.known, keys[fresh])
            self.begin = np.insert(self.begin, place, len(self.pool) + np.cumsum(sizes) - sizes)
            self.count = np.insert(self.count, place, sizes)
            self.known = np.insert(self.known, place, keys[fresh])
            self.pool = np.concatenate([self.pool, ids])
            at = np.searchsorted(self.known, keys)
        sizes = self.count[at]
        done = np.cumsum(sizes)
        return self.pool[np.repeat(self.begin[at] - (done - sizes), sizes) + np.arange(done[-1])], sizes

    def forget(self) -> None:
        """Start with an empty memory; the one entry is a hash that no chunk is likely to have."""
        self.known, self.begin, self.count = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """Texts of id runs ids[first[i]:first[i + 1]], special tokens included."""
        tokens = pa.ListArray.from_arrays(pa.array(first, pa.int32()), self.tokens.take(pa.array(ids)))
        if self.drops_blanks:  # such files name no decoder; their tokens are joined by spaces
            return pc.binary_join(tokens, " ")
        texts = pc.binary_join(tokens, "").to_pylist()
        return pa.array([bytes(map(self.byte_of.__getitem__, t)).decode("utf-8", "replace") for t in texts], pa.string())


_coders: dict[int, PairCoder] = {}


def coder(spec: str) -> PairCoder:
    """The coder of a vocabulary file's text, built once in each Python process."""
    if (key := hash(spec)) not in _coders:
        _coders[key] = PairCoder(spec)
    return _coders[key]


def read_spec(name: str, folder: str | None = None) -> str:
    """Text of a vocabulary file in folder, which defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, spec: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded`` (the text those ids stand for) to every row.

    A null or empty text has no ids and decodes to the empty text. Columns of docs
    named ids or decoded are replaced; all others pass through.
    """
    docs = docs.drop("ids", "decoded")
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = coder(shared.value)
        for batch in batches:
            for part in text_slices(batch, text, 1 << 20):
                ids, first = work.encode(part.column(text).to_pylist())
                ids, first = ids.view(np.int32), first.astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(first), pa.array(ids)), work.decode(ids, first)],
                    [*part.schema.names, "ids", "decoded"])

    schema = StructType([*docs.schema]).add("ids", ArrayType(IntegerType())).add("decoded", "string")
    return docs.mapInArrow(run, schema)


def digest_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text of ``documents`` with the word-end vocabulary and decode it again.

    Per document: how many tokens it has, and SHA-256 digests of its ids and of the decoded text.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = encode_texts(docs, read_spec("word_bpe_49k.json"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
