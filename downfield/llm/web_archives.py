"""Web archives (WARC) written and read by many tasks, index first.

Each task writes its records to one archive, every record compressed on its own,
and gives an index row for each: archive, offset, length, URL and payload digest.
Any selection of the index can then be read back: the rows are sorted by place,
near ones are fetched with one ranged read, and no other bytes are touched.

Archives go to any store that pyarrow can reach. Their names are new for every
task attempt, so a repeated task never writes into a file that another one reads;
the index lists only archives of attempts that succeeded.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.session import fresh_folder, stored

SMALLEST_REPEAT = 100  # bytes; shorter payloads are stored again rather than referred to
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = ("page_id long, url string, payload_digest string, payload_bytes long, record_type string, refers_to long, "
         "archive string, offset long, length long")
NEAR, MOST = 1 << 16, 1 << 22  # bytes skipped within one read, and most bytes of one read


def record(page: int, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One WARC record: the page as response, or a revisit of the page first."""
    block = HTTP_HEAD + (payload if first is None else b"")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {' '.join((url or '').split()) or f'urn:page:{page}'}",
        f"WARC-Payload-Digest: sha256:{digest}", f"Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if first is not None:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <urn:page:{first}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields of a record, in lower case, and its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    fields = {name.lower(): value for name, value in fields.items()}
    return fields, rest[: int(fields["content-length"])].partition(b"\r\n\r\n")[2]


def repeated_payloads(pages: DataFrame) -> DataFrame:
    """Page ids whose payload a page with a smaller id has too, and the smallest such id. No payload is shuffled."""
    light = pages.select("page_id", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"),
                         F.octet_length(F.coalesce("html", F.lit(""))).alias("size")).where(F.col("size") >= SMALLEST_REPEAT)
    firsts = light.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return light.join(firsts.drop("n"), "digest").where("page_id > first").select("page_id", "first").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of pages (page_id, url, html) and return the stored index.

    The payload is the html in UTF-8; null counts as empty. Of equal payloads of at
    least 100 bytes, the page with the smallest id is a response and the others revisit it.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", "html").join(repeated_payloads(pages), "page_id", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        name, file, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            index = []
            for page, url, html, first in zip(*(column.to_pylist() for column in batch.columns)):
                if file is None:
                    store.create_dir(path)
                    file = store.open_output_stream(f"{path}/{name}", compression=None)
                payload = (html or "").encode()
                digest = hashlib.sha256(payload).hexdigest()
                data = gzip.compress(record(page, url, payload, digest, first, date), 4, mtime=0)
                file.write(data)
                index.append((page, url, digest, len(payload), "response" if first is None else "revisit", first,
                              f"{folder}/{name}", offset, len(data)))
                offset += len(data)
            if index:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*index), (
                    pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                    [x.split()[0] for x in INDEX.split(", ")])
        if file is not None:
            file.close()

    return stored(rows.mapInArrow(write, INDEX), "archive-index")


def joined_reads(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join sorted (archive, offset, length) into reads of near records: archive, start, end and the records."""
    run: tuple[str, int, int, list[tuple[int, int]]] | None = None
    for archive, offset, length in places:
        if run and run[0] == archive and offset - run[2] <= NEAR and offset + length - run[1] <= MOST:
            run[3].append((offset, length))
            run = (archive, run[1], max(run[2], offset + length), run[3])
        else:
            if run:
                yield run
            run = (archive, offset, offset + length, [(offset, length)])
    if run:
        yield run


def read_tasks(index: DataFrame) -> int:
    """How many tasks share the reading of an index's records, two reads each on average."""
    return 1 + (index.agg(F.sum("length")).first()[0] or 0) // (2 * MOST)


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that index rows point to: page_id, url, record_type, refers_to, payload_digest, payload_bytes, html.

    A response's digest and size are taken from the payload read; a revisit has no
    payload and gives those of its header. The index is small beside the records, so the
    number of tasks follows from the bytes to read.
    """
    tasks = read_tasks(index)
    places = index.select("archive", "offset", "length").repartition(
        tasks, "archive", F.floor(F.col("offset") / MOST)).sortWithinPartitions("archive", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, start, end, records in joined_reads(list(zip(*(column.to_pylist() for column in batch.columns)))):
                store, path = pyarrow.fs.FileSystem.from_uri(archive)
                with store.open_input_file(path) as file:
                    data = file.read_at(end - start, start)
                rows = []
                for offset, length in records:
                    fields, payload = parse(zlib.decompress(data[offset - start : offset - start + length], 31))
                    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2])
                    whole = fields["warc-type"] == "response"
                    rows.append((number("warc-record-id"), fields["warc-target-uri"], fields["warc-type"],
                                 None if whole else number("warc-refers-to"),
                                 hashlib.sha256(payload).hexdigest() if whole else fields["warc-payload-digest"].partition(":")[2],
                                 len(payload) if whole else int(fields["payload-length"]), payload.decode() if whole else None))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (
                    pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string()))],
                    ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "html"])

    return places.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_digest string, "
                                   "payload_bytes long, html string")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every row of ``pages`` and report on each record as read back."""
    target = fresh_folder(spark, "archives")
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
