"""Writes web pages to dictionary-compressed WARC archives and reads them back.

Each task writes one archive: a leading skippable frame with a Zstandard dictionary built
from the archive's own first records, then every record as a frame of its own, so that a
record can be read without its neighbours. A payload that occurs more than once is stored
once, with the page of the smallest id; the others become revisit records. Archives have
names that no other attempt uses, and only those listed in the stored manifest count, so a
task that ran twice does not add records.

Defined results: a null page is an empty payload; a null url an empty one; rows that repeat
the id of the stored page are stored with it; a null id is last in the order of ids and
comes back as null; other columns are ignored; an empty table gives no archives.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import blocks, stored
from adlens.session import run_folder
from adlens.sources.files import filesystem

# Skippable frame that holds the dictionary of the frames after it.
DICTIONARY_MAGIC = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "archive string, records bigint, bytes bigint"
RECORDS = ("page_id bigint, url string, record_type string, refers_to bigint, "
           "payload_bytes bigint, payload_digest string, payload binary")


def payload_digest(payload: bytes) -> str:
    """The bare upper-case base-32 SHA-1 that WARC files use."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record_bytes(page_id: int | None, url: str, payload: bytes, first: int | None, date: str) -> bytes:
    """One WARC 1.1 record; with ``first``, a revisit of that page's payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if first is None else b"")
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if first is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _name(first)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes], size: int) -> bytes:
    """A Zstandard dictionary from records, or nothing when they are too few to learn from."""
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, samples)) // 8), samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(out, records: Iterable[bytes], sample_bytes: int, dictionary_bytes: int, level: int) -> int:
    """Writes one archive and returns its number of records. The first ``sample_bytes`` of
    records are held back until the dictionary is built from them."""
    records, held, size, count = iter(records), [], 0, 0
    for record in records:
        held.append(record)
        size += len(record)
        if size >= sample_bytes:
            break
    dictionary = build_dictionary(held, dictionary_bytes)
    options = {}
    if dictionary:
        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
        options["dict_data"] = zstandard.ZstdCompressionDict(dictionary)
        options["dict_data"].precompute_compress(level=level)
    packer = zstandard.ZstdCompressor(level=level, write_content_size=True, **options)
    for part in (held, records):
        for record in part:
            out.write(packer.compress(record))
            count += 1
    return count


def with_first_page(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``(page_id, url, payload, first)``: ``first`` is the page whose payload this one repeats."""
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    )
    key = F.struct(F.sha2("payload", 256).alias("digest"), F.length("payload").alias("size"))
    repeated = (
        pages.select(F.col("page_id").cast("bigint").alias("page_id"),
                     F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
        .where(F.length("payload") >= min_bytes)
        .groupBy(key.alias("key")).agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1").select("key", "first")
    )
    first = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return (rows.withColumn("key", key).join(repeated, "key", "left")
            .select("page_id", "url", "payload", first.alias("first")))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0,
                   sample_bytes: int = 4 << 20, dictionary_bytes: int = 64 << 10, level: int = 3) -> DataFrame:
    """Writes the pages under ``folder`` and returns the stored manifest of the archives.

    Payloads of at least ``min_bytes`` that are equal are stored once.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in blocks(batches, "payload") for row in batch.to_pylist())
        first = next(rows, None)
        if first is None:
            return
        fs, base = filesystem(folder)
        fs.create_dir(base, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.zst"

        def records() -> Iterator[bytes]:
            row = first
            while row is not None:
                yield record_bytes(row["page_id"], row["url"], row["payload"], row["first"], date)
                row = next(rows, None)

        with fs.open_output_stream(f"{base}/{name}", compression=None) as out:
            count = write_archive(out, records(), sample_bytes, dictionary_bytes, level)
            size = out.tell()
        yield pa.RecordBatch.from_pydict(
            {"archive": [f"{folder.rstrip('/')}/{name}"], "records": [count], "bytes": [size]})

    return stored(with_first_page(pages, min_bytes).mapInArrow(write, MANIFEST), "warc-manifest")


def archive_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and block of every record of one archive, read as a stream."""
    head = source.read(8)
    options, rest = {}, head
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_MAGIC:
        options["dict_data"] = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", head)[1]))
        rest = b""
    stream = zstandard.ZstdDecompressor(**options).stream_reader(_Joined(rest, source), read_across_frames=True)
    lines = io.BufferedReader(stream, 1 << 20)
    while version := lines.readline():
        if version.strip() != b"WARC/1.1":
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {}
        while line := lines.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = lines.read(int(fields["Content-Length"]))
        lines.read(4)
        yield fields, block


class _Joined:
    """A few bytes that were read already, then the rest of a stream."""

    def __init__(self, start: bytes, rest):
        self.start, self.rest = start, rest

    def read(self, size: int = -1) -> bytes:
        start, self.start = self.start, b""
        return start or self.rest.read(size)


def page_of(fields: dict[str, str], block: bytes) -> dict:
    """A record as a row of :data:`RECORDS`; a payload that does not match its digest is an error."""
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and payload_digest(payload) != stated:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return {
        "page_id": _page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": None if response else _page(fields["WARC-Refers-To"]),
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": stated, "payload": payload if response else None,
    }


def read_archives(manifest: DataFrame) -> DataFrame:
    """The records of all archives in a manifest, one archive a task."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                          ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                          ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                fs, path = filesystem(archive)
                with fs.open_input_stream(path, compression=None) as source:
                    rows, size = [], 0
                    for fields, block in archive_records(source):
                        rows.append(page_of(fields, block))
                        size += len(block)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, kind)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, kind)

    tasks = max(1, manifest.count())
    return manifest.select("archive").repartitionByRange(tasks, "archive").mapInArrow(read, RECORDS)


def new_archive_folder(spark) -> str:
    """A folder for the archives of one run, on storage that all executors share."""
    return run_folder(spark, "warc")
