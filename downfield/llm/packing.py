"""Pack tokenized documents into training sequences of fixed room.

How full the sequences get depends only on how many pieces there are of each
length, and lengths are bounded by the room. So the plan is made on those few
counts, whatever the size of the corpus, by bin completion: the longest piece left
opens a sequence, and a branch is tried for each way to fill it up. Branches end when
they have wasted more room than a better plan may; the best-fit plan is the first to
beat. Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downfield.llm.byte_pairs import coder, read_spec
from downfield.session import stored
from downfield.llm.words import text_slices

Filling = tuple[int, ...]
Plan = list[tuple[Filling, int]]


def best_fit(counts: Mapping[int, int], room: int) -> Plan:
    """Fill each sequence with the longest piece that fits, again and again."""
    counts, plan = {size: n for size, n in counts.items() if n}, []
    lengths = sorted(counts)
    while lengths:
        taken, left, at = [], room, len(lengths) - 1
        while at >= 0:
            copies = min(left // lengths[at], counts[lengths[at]])
            taken += [lengths[at]] * copies
            left -= copies * lengths[at]
            at = min(at, bisect_right(lengths, left)) - 1
        plan.append((tuple(taken), use_up(counts, tuple(taken))))
        lengths = [size for size in lengths if size in counts]
    return plan


def use_up(counts: dict[int, int], filling: Filling, most: int | None = None) -> int:
    """Take a filling from the counts as often as they, or most, allow; return how often."""
    sizes = Counter(filling)
    times = min(counts[size] // n for size, n in sizes.items())
    times = times if most is None else min(times, most)
    for size, n in sizes.items():
        counts[size] -= n * times
        if not counts[size]:
            del counts[size]
    return times


def sums(lengths: list[int], counts: Mapping[int, int], room: int) -> list[int]:
    """For each i, the sums up to room that pieces of lengths[:i] can have, as bits of one number."""
    reach, inside = [1], (1 << room + 1) - 1
    for size in lengths:
        bits, copies, step = reach[-1], min(counts[size], room // size), 1
        while copies:
            step = min(step, copies)
            bits |= bits << size * step & inside
            copies, step = copies - step, step * 2
        reach.append(bits)
    return reach


def completions(counts: Mapping[int, int], room: int) -> Iterator[Filling]:
    """Undominated ways to fill room, the fullest first, and of equals those with the longest pieces first.

    A filling is dominated if some of its pieces can give way to one longer piece that is left:
    whatever can be packed after it can be packed after the other too. Only sums that can
    be reached are followed, so no branch ends without a filling.
    """
    lengths = sorted(size for size in counts if size <= room)
    reach = sums(lengths, counts, room)
    for total in range(room, -1, -1):
        stack = [(len(lengths), total, ())] if reach[-1] >> total & 1 else []
        while stack:
            top, left, taken = stack.pop()
            if not left:
                if not dominated(taken, counts, room - total):
                    yield taken
                continue
            at = bisect_right(lengths, left, 0, top) - 1
            size = lengths[at]
            if reach[at] >> left & 1:
                stack.append((at, left, taken))  # without this length
            stack += [(at, left - n * size, taken + (size,) * n) for n in range(1, min(counts[size], left // size) + 1)
                      if reach[at] >> left - n * size & 1]


def dominated(filling: Filling, counts: Mapping[int, int], waste: int) -> bool:
    """Whether one more piece fits, or some can give way to a longer one or, if they are several, to one as long as they."""
    one, more = 0, 0  # sums of one and of several pieces, as bits
    for size in filling:
        more |= (more | one) << size
        one |= 1 << size
    held = Counter(filling)
    for size, n in counts.items():
        if n > held[size]:
            below = (1 << waste + 1) - 1 << max(size - waste, 0) & (1 << size + 1) - 1  # sums that leave room for size
            if size <= waste or more & below or one & below & ~(1 << size):
                return True
    return False


def fewest_sequences(counts: Mapping[int, int], room: int, returns: int = 50) -> Plan:
    """Fillings and how often each is used, so that every counted piece is placed in as few sequences as found.

    Depth first: the fullest filling around the longest piece is repeated while pieces last, then
    others follow one by one. A branch ends when its waste rules out a better plan, the search when
    none can be better. Packing has no fast exact way, so after the given number of returns
    from branches the best plan found stands; with enough of them, the plan is the best there is.
    """
    total = sum(size * n for size, n in counts.items())
    best = best_fit(counts, room)
    least, limit = -(-total // room), sum(times for _, times in best)  # the first plan may equal the best-fit plan
    left = {size: n for size, n in counts.items() if n}
    plan: Plan = []
    waste, tried, options = [0], [0], branches(left, room)  # of each open branch; only the last one's options are held
    while left and returns and limit >= least:
        allowed = limit * room - total
        filling, most = next(options, (None, 0))
        tried[-1] += 1
        if filling is not None and waste[-1] + room - sum(filling) <= allowed:  # later fillings waste no less
            times = use_up(left, filling, most)
            plan.append((filling, times))
            waste.append(waste[-1] + times * (room - sum(filling)))
            tried.append(0)
            if left and waste[-1] <= allowed:
                options = branches(left, room)
                continue
            if not left and waste[-1] <= allowed:
                best, limit = list(plan), sum(n for _, n in plan) - 1
            returned = False
        else:
            returned = True
        if len(tried) == 1:
            break
        waste.pop()
        tried.pop()
        filling, times = plan.pop()
        for size in filling:
            left[size] = left.get(size, 0) + times
        if returned:
            returns -= 1
        options = islice(branches(left, room), tried[-1], None)
    return best


def branches(counts: Mapping[int, int], room: int) -> Iterator[tuple[Filling, int | None]]:
    """Fillings around the longest piece and how often to use each: the first as often as possible, then all once."""
    longest = max(counts)
    rest = {size: n - (size == longest) for size, n in counts.items() if n > (size == longest)}
    ways = completions(rest, room - longest)
    first = (longest, *next(ways))
    yield first, None
    yield first, 1
    for way in ways:
        yield (longest, *way), 1


def places(plan: Plan, room: int) -> dict[str, np.ndarray]:
    """Per length and filling: the first piece number, copies per sequence, first sequence and offset."""
    rows, used, sequence = [], {}, 0
    for filling, times in plan:
        offset = 0
        for size in dict.fromkeys(filling):
            copies = filling.count(size)
            first = used.get(size, 0)
            rows.append((size, first, copies, sequence, offset))
            used[size] = first + copies * times
            offset += copies * size
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("size", "first", "copies", "sequence", "offset"), table.T))


def cut_documents(docs: DataFrame, spec: str, room: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Token pieces of every document: its ids, then id 0; only longer ones are cut.

    All pieces of a cut document but the first are full. A null or empty text gives
    the one id 0. Columns: key, piece, start, length, ids (little-endian unsigned 32-bit).
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = coder(shared.value)
        for batch in batches:
            for part in text_slices(batch, text):
                ids, first = work.encode(part.column(text).to_pylist())
                ids, first = np.insert(ids, first[1:], 0), first + np.arange(len(first))
                sizes = np.diff(first)
                pieces = -(-sizes // room)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                end = sizes[row] - (pieces[row] - 1 - piece) * room
                start = np.where(piece == 0, 0, end - room)
                cuts = np.append(first[row] + start, len(ids)) * 4
                yield pa.RecordBatch.from_arrays(
                    [part.column(key).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(end - start),
                     pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(ids)])],
                    [key, "piece", "start", "length", "ids"])

    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {docs.schema[key].dataType.simpleString()}, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, room: int, per_group: int = 4_000_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of pieces, which has a ``length`` of 1 to room.

    Pieces of one length are numbered in groups, so a very common length doesn't meet in one
    task; per_group is about how much length a group holds. Only lengths and numbers go through
    Python, whatever else a row carries. pieces is read three times: pass a stored table.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most room rows
    where = spark.sparkContext.broadcast(places(fewest_sequences(counts, room), room))
    groups = 1 + sum(size * n for size, n in counts.items()) // per_group
    columns = pieces.columns
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*columns), F.lit(groups)))
    before = dealt.groupBy("length", "_group").count().select(
        "length", "_group", (F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")).alias("_before"))
    numbered = dealt.withColumn("_at", F.row_number().over(Window.partitionBy("length", "_group").orderBy(*columns))).join(
        before, ["length", "_group"]).select(*columns, (F.col("_before") + F.col("_at") - 1).alias("_number"))

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        plan = where.value
        size, number = (x.to_numpy(zero_copy_only=False) for x in (length, number))
        scale = int(max(plan["first"].max(initial=0), number.max(initial=0))) + 1
        row = np.searchsorted(plan["size"] * scale + plan["first"], size * scale + number, "right") - 1
        turn, slot = np.divmod(number - plan["first"][row], plan["copies"][row])
        return pa.StructArray.from_arrays(
            [pa.array(plan["sequence"][row] + turn), pa.array(plan["offset"][row] + slot * size)], ["sequence_id", "offset"])

    return numbered.withColumn("_place", place("length", "_number")).select(*columns, "_place.sequence_id", "_place.offset")


def pack_texts(docs: DataFrame, spec: str, room: int = 2048) -> DataFrame:
    """The token pieces of docs with their ids, and where each goes.

    The ids of a sequence's pieces, joined in the order of their offsets, are the sequence.
    """
    return pack(stored(cut_documents(docs, spec, room), "pieces"), room)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every row of ``documents`` into sequences of at most 2048 byte-level tokens; a CRC-32 stands for a piece's ids."""
    packed = pack_texts(spark.read.parquet(f"{folder}/documents.parquet"), read_spec("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
