"""Find secrets in texts: credentials of known form, and strings too random to be words.

Assignments to names like "password", access keys and long hexadecimal numbers have a
form of their own and are found by it. Other secrets only look random. So every run of
characters of one class (hexadecimal digits, base 64) is read through a sliding window:
the counts of its characters change by one in and one out, and so does their Shannon
entropy. Runs of windows above the class's bound are reported, unless the allow-list
knows what they lie in: addresses, identifiers and check sums are random but no secret.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import log2
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from downfield.llm.words import text_slices

# A name that tells a secret, a sign of assignment and the value; quotes may stand around both.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
SHORTEST_VALUE = 6


class Class(NamedTuple):
    """Characters that a kind of random string is made of, the window's width and the bits a character that make it random."""

    kind: str
    characters: str
    width: int
    bits: float


# Random strings of a class nearly always have such a window; words run together stay well below it.
CLASSES = (Class("random_hex", "0-9A-Fa-f", 24, 3.0), Class("random_base64", "A-Za-z0-9+/_=-", 24, 4.0))
KINDS = ("assign", "access", "hex", *[c.kind for c in CLASSES])

# Random by nature and public: web addresses, UUIDs, named check sums, embedded pictures and the alphabet itself.
ALLOWED = (
    r"https?://[^\s\"'<>]+",
    r"\b[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\b",
    r"\b(?:md5|sha-?1|sha-?256|sha-?384|sha-?512)[-:= ]+[A-Za-z0-9+/=]+",
    r"data:[a-z]+/[a-z0-9.+-]+;base64,[A-Za-z0-9+/=]+",
    r"0123456789[A-Za-z]*|[A-Za-z0-9]*abcdefghijklmnopqrstuvwxyz[A-Za-z0-9+/]*",
)

SCALE = 1 << 40  # entropies are summed as whole numbers, so that long runs gather no rounding errors
Span = tuple[int, int, str]


def random_stretches(run: str, width: int, bits: float) -> Iterator[tuple[int, int]]:
    """Parts of a run covered by windows whose characters have at least the given entropy."""
    weight = [0, *(round(n * log2(n) * SCALE) for n in range(1, width + 2))]
    most = round((log2(width) - bits) * width * SCALE)  # entropy is log2(width) less the mean weight of the counts
    count: defaultdict[str, int] = defaultdict(int)
    total, start, end = 0, 0, -1
    for i, new in enumerate(run):
        n = count[new]
        count[new] = n + 1
        total += weight[n + 1] - weight[n]
        if i >= width:
            old = run[i - width]
            n = count[old]
            count[old] = n - 1
            total += weight[n - 1] - weight[n]
        if i >= width - 1 and total <= most:
            if i - width + 1 > end:
                if end > 0:
                    yield start, end
                start = i - width + 1
            end = i + 1
    if end > 0:
        yield start, end


class Finder:
    """Finds secrets in one text after another."""

    def __init__(self, classes: Sequence[Class] = CLASSES, allowed: Sequence[str] = ALLOWED) -> None:
        self.classes = [(c, re.compile(f"[{c.characters}]{{{c.width},}}")) for c in classes]
        self.allowed = re.compile("|".join(f"(?:{x})" for x in allowed), re.I | re.A) if allowed else None
        self.order = {kind: i for i, kind in enumerate((*KINDS[:3], *[c.kind for c in classes]))}

    def known(self, text: str) -> list[Span]:
        """Secrets of known form."""
        found = [(m.start(), m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
        return found + [(m.start(), m.end(), "hex") for m in HEXADECIMAL.finditer(text)]

    def find(self, text: str) -> list[Span]:
        """All secrets by start and kind. Random strings within another find are left out."""
        found = self.known(text)
        new = [(run.start() + a, run.start() + b, c.kind) for c, pattern in self.classes for run in pattern.finditer(text)
               for a, b in random_stretches(run[0], c.width, c.bits)]
        public = [m.span() for m in self.allowed.finditer(text)] if new and self.allowed else []
        for a, b, kind in new:
            if not any(x <= a and b <= y for x, y in public) and not any(x <= a and b <= y for x, y, _ in found):
                found.append((a, b, kind))
        return sorted(found, key=lambda s: (s[0], self.order[s[2]]))


def find_secrets(docs: DataFrame, text: str = "text", classes: Sequence[Class] = CLASSES, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add ``secrets`` (array of kind, start, end) in place of the text column; other columns pass through.

    Places count characters, the end lies behind the last one. Null and empty texts hold no
    secrets. allowed lists patterns, in either case, within which randomness is no secret; it never
    hides a secret of known form. A column of docs named secrets is replaced.
    """
    others = [c for c in docs.columns if c not in (text, "secrets")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(classes, allowed)
        for batch in batches:
            for part in text_slices(batch, text):
                found = [[{"kind": k, "start": a, "end": b} for a, b, k in finder.find(t)] for t in pc.fill_null(part.column(text), "").to_pylist()]
                spans = pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), spans], [*others, "secrets"])

    schema = StructType([docs.schema[c] for c in others]).add(
        "secrets", ArrayType(StructType().add("kind", "string").add("start", "long").add("end", "long")))
    return docs.select(*others, text).mapInArrow(run, schema)


def written(secrets: Column) -> Column:
    """kind:start:end of each secret, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text of ``documents``: how many of each known form, and where all of them lie."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"].isin(*KINDS[:3]))
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(written(known), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
