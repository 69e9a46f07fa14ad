"""Language identification by cross-parsing.

A text is read as a chain of phrases, each the longest string that occurs in a
sample of some language. The better the sample knows the language, the longer
the phrases and the fewer of them. The language that needs fewest phrases, each
weighed by the bits it takes to point into the sample, wins.

A suffix automaton of the sample finds the longest match in one step per letter.
Its transitions form one table, in which a missing transition is replaced by the
one from the start state and marked as the end of a phrase. Many texts then walk
through the tables side by side, in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from downfield.llm.words import text_slices

SYMBOLS = 64  # 0 for all that isn't a letter, then one for each common letter
LEADS, DIGITS = 8, 16  # the last symbols write rarer letters: each a lead and two digits, so that no letter begins within another
RARE = LEADS * DIGITS**2
LINE = 128  # letters that one walker reads; a phrase ends there at the latest
UNKNOWN = "und"


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of symbols."""
    moves, link, longest, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        state, last = last, new
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state < 0:
            continue
        target = moves[state][symbol]
        if longest[target] > longest[state] + 1:
            copy = len(moves)
            moves.append(dict(moves[target]))
            longest.append(longest[state] + 1)
            link.append(link[target])
            link[target] = copy
            while state >= 0 and moves[state].get(symbol) == target:
                moves[state][symbol] = copy
                state = link[state]
            target = copy
        link[new] = target
    return moves


class Parser:
    """Parses texts against one sample text per language."""

    def __init__(self, samples: Mapping[str, str]) -> None:
        self.languages = sorted(samples)
        letters = np.array([ord(c) for x in samples.values() for c in x.lower() if c.isalpha()], np.int64)
        values, counts = np.unique(letters, return_counts=True)
        known = values[np.argsort(-counts, kind="stable")]
        common = SYMBOLS - LEADS - DIGITS - 1
        self.code = np.zeros(0x110000, np.int16)  # a symbol, or SYMBOLS and the number of a rarer letter
        self.code[[c for c in range(0x110000) if chr(c).isalpha()]] = SYMBOLS + RARE - 1  # letters in no sample
        self.code[known[:common]] = np.arange(1, len(known[:common]) + 1)
        self.code[known[common:]] = SYMBOLS + np.arange(len(known[common:])) % (RARE - 1)
        self.code[[ord(chr(c).upper()) for c in known if len(chr(c).upper()) == 1]] = [
            self.code[c] for c in known if len(chr(c).upper()) == 1]
        self.tables, self.bits = [], []
        for name in self.languages:
            read, _ = self.read(samples[name])
            moves = suffix_automaton(read[(read > 0) | (np.append(1, read[:-1]) > 0)].tolist())
            table = np.full((len(moves), SYMBOLS), -1, np.int32)
            for state, targets in enumerate(moves):
                table[state, list(targets)] = [t * SYMBOLS * 2 for t in targets.values()]
            start = np.where(table[0] < 0, 0, table[0])
            self.tables.append(np.where(table < 0, start + 1, table).ravel())
            self.bits.append(np.log2(len(moves) + 1))

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of a text, and the place behind those of each character."""
        code = self.code[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        rare = code >= SYMBOLS
        width = np.where(rare, 3, 1)
        ends, symbols = np.cumsum(width), np.repeat(code, width)
        number = code[rare] - SYMBOLS
        symbols[ends[rare] - 3] = SYMBOLS - DIGITS - LEADS + number // DIGITS**2
        symbols[ends[rare] - 2] = SYMBOLS - DIGITS + number // DIGITS % DIGITS
        symbols[ends[rare] - 1] = SYMBOLS - DIGITS + number % DIGITS
        return symbols, ends

    def phrases(self, lines: np.ndarray) -> np.ndarray:
        """Phrases that each language needs for each line; a line is a column of symbols."""
        found = np.zeros((len(self.tables), lines.shape[1]), np.int32)
        for table, count in zip(self.tables, found):
            state = np.zeros(lines.shape[1], np.int32)
            for symbols in lines:
                state = table[(state >> 1) + symbols]
                count += state & 1
        return found

    def identify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language of each text and a score from 0 to 1: how far the second best is behind."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        symbols, behind = self.read("\n".join(texts) + "\n")
        ends = behind[np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))) - 1]
        keep = (symbols > 0) | (np.append(0, symbols[:-1]) > 0)  # a run of other characters counts as one blank
        kept = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])]
        letters = np.diff(np.concatenate([[0], np.cumsum(symbols > 0)])[np.concatenate([[0], ends])])
        symbols = symbols[keep]
        sizes = np.diff(kept)
        lines = -(-sizes // LINE)
        row = np.repeat(np.arange(len(texts)), lines)
        begin = kept[row] + (np.arange(len(row)) - np.repeat(np.cumsum(lines) - lines, lines)) * LINE
        place = begin + np.arange(LINE)[:, None]
        grid = np.where(place < kept[row + 1], symbols[np.minimum(place, max(len(symbols) - 1, 0))], 0) if len(row) else None
        cost = np.ones((len(self.languages), len(texts)))
        if grid is not None:
            for k, found in enumerate(self.phrases(grid)):
                cost[k] += np.bincount(row, found, len(texts))
                cost[k] *= self.bits[k]
        best = np.argmin(cost, 0)
        least = cost[best, np.arange(len(texts))]
        rest = cost.copy()
        rest[best, np.arange(len(texts))] = np.inf
        score = np.where(letters > 0, 1 - least / (least + rest.min(0)), 0.0)
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, letters)], score


def sample_texts(labelled: DataFrame, letters: int = 40_000, rows: int = 400, text: str = "text",
                 language: str = "lang", key: str = "doc_id") -> dict[str, str]:
    """One sample text per language, of about the given characters from about rows documents.

    A hash of the keys chooses the rows, evenly over the whole table, and the place of the piece
    that each gives. Where a language has fewer rows, each gives more. Without labelled rows
    there are no samples.
    """
    counts = {r[language]: r["count"] for r in labelled.groupBy(language).count().collect()}  # a row for each language
    if not counts:
        return {}
    of = lambda value: F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, value(n))])[F.col(language)]
    place = F.pmod(F.xxhash64(key), F.lit(1 << 20))
    chosen = labelled.where(place < of(lambda n: min(1.0, rows / n)) * (1 << 20))
    size = of(lambda n: letters // min(rows, n) + 1)
    start = F.pmod(F.xxhash64(F.lit("piece"), key), F.greatest(F.length(text) - size, F.lit(1))).cast("int") + 1
    pieces = chosen.select(language, place.alias("place"), F.col(text).substr(start, size).alias("piece"))
    samples: dict[str, str] = {}
    for row in sorted(pieces.where(F.col("piece").rlike(r"\p{L}")).collect(), key=lambda r: (r["place"], r["piece"])):
        samples[row[language]] = samples.get(row[language], "") + "\n" + row["piece"]
    return samples


_parsers: dict[int, Parser] = {}


def identify(docs: DataFrame, samples: Mapping[str, str], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, from the text alone.

    A text that is null or has no letter gets 'und' and 0, and so do all texts if there are no samples. Of languages that need
    equally many bits, the first by name wins.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(dict(samples))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        key = hash(tuple(sorted(known.items())))
        if key not in _parsers:
            _parsers.clear()
            _parsers[key] = Parser(known)
        for batch in batches:
            for part in text_slices(batch, text):
                names, score = _parsers[key].identify(pc.fill_null(part.column(text), "").to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(score, pa.float64())],
                                                 [*part.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, StructType([*docs.schema]).add("lang_pred", "string").add("score", "double"))


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every row of ``documents``, learned from those whose key doesn't hold them out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    samples = sample_texts(docs.where(~held_out & F.col("lang").isNotNull()))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), samples).drop("text")
