"""Web archives of one Zstandard frame per record, with a shared dictionary in the leading frame."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from sylva.session import cut_lineage, run_folder
from sylva.sources.tables import load

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
# The dictionary is trained on at most this many payloads, cut to a length that suits training.
DICTIONARY_PAGES, DICTIONARY_PAGE_CHARS = 400, 8000
ARCHIVE_BYTES = 128 << 20
READ_BYTES = 1 << 20
# At most this many tasks read archives; each takes as many as it needs to.
READ_TASKS = 20_000
DATE = "2024-01-01T00:00:00Z"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from a sample of payloads; empty if there are too few to learn from."""
    sample = pages.where("length(html) > 0").orderBy(F.xxhash64("page_id")).limit(DICTIONARY_PAGES).select(
        F.substring("html", 1, DICTIONARY_PAGE_CHARS)).toArrow()
    texts = [t.encode() for t in sample.column(0).to_pylist()]
    if len(texts) < 50 or sum(map(len, texts)) < 4 * DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()


def _record(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def page_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One response record, or a revisit record that names the response with the same payload."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    return _record({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": RECORD_ID.format(page_id),
        "WARC-Date": DATE,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else None,
        "WARC-Profile": IDENTICAL if revisit else None,
        "WARC-Refers-To": RECORD_ID.format(refers_to) if revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }, http + (b"" if revisit else payload))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a record and return the written archives: path and records.

    Takes page_id (unique, not null), url and html; a null html is an empty payload. Of pages with equal
    payloads the smallest page_id is a response and the others revisit it. Archives are named at random, and
    only those of tasks that ended well are returned, so a repeated task leaves no doubles.
    """
    digested = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    firsts = digested.groupBy("sha1").agg(F.min("page_id").alias("first_id"))
    records = digested.join(firsts, "sha1").select(
        "page_id", "url", F.when(F.col("first_id") == F.col("page_id"), F.col("html")).alias("html"), "sha1",
        F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("refers_to"))
    dictionary = train_dictionary(pages)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name = ""
        store.create_dir(root, recursive=True)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        out, n = None, 0
        for batch in batches:
            for page_id, url, html, sha1, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "sha1", "refers_to"))):
                if out is None:
                    name, n = f"{uuid.uuid4().hex}.warc.zst", 0
                    out = store.open_output_stream(f"{root}/{name}")
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                out.write(compressor.compress(page_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), digest, refers_to.as_py())))
                n += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [n]})
                    out = None
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [n]})

    return cut_lineage(records.mapInArrow(write, "path string, records long"), "archives")


def _frames(archive: BinaryIO) -> Iterator[bytes]:
    """The content of each frame after the dictionary; reads the file in pieces."""
    data = archive.read(READ_BYTES)
    shared = None
    if len(data) >= 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", data[4:8])[0]
        while len(data) < 8 + size:
            if not (more := archive.read(READ_BYTES)):
                raise ValueError("the archive ends within its dictionary")
            data += more
        dictionary, data = data[8:8 + size], data[8 + size:]
        if dictionary[:4] == struct.pack("<I", zstandard.MAGIC_NUMBER):  # it may be compressed itself
            dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
        shared = zstandard.ZstdCompressionDict(dictionary)
    decompressor = zstandard.ZstdDecompressor(dict_data=shared)
    while data or (data := archive.read(READ_BYTES)):
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            if not (data := archive.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
        data = frame.unused_data
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record; raises ValueError where they or the lengths do not fit."""
    head, found, rest = record.partition(b"\r\n\r\n")
    first, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines if ": " in line)
    missing = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} - headers.keys()
    if not found or not re.fullmatch(r"WARC/1\.[01]", first) or missing or len(headers) != len(lines):
        raise ValueError(f"not a record header: {first[:40]!r}, missing {sorted(missing)}")
    length = int(headers["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{headers['WARC-Record-ID']}: {len(rest) - 4} bytes instead of {length}")
    payload = rest[:length].partition(b"\r\n\r\n")[2]
    if headers["WARC-Type"] == "response":
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if headers.get("WARC-Payload-Digest", digest) != digest:
            raise ValueError(f"{headers['WARC-Record-ID']}: the payload does not match its digest")
    return headers, payload


def read_archives(archives: DataFrame) -> DataFrame:
    """Read and validate every record of the written table ``archives`` (column path), few archives a task.

    Returns record_id, record_type, target_uri, payload_digest, refers_to and payload (null for revisits).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "record_type", "target_uri", "payload_digest", "refers_to", "payload"]
        types = [pa.string()] * 5 + [pa.binary()]
        for batch in batches:
            for uri in batch["path"].to_pylist():
                store, path = fs.FileSystem.from_uri(uri)
                rows, size = [], 0
                with store.open_input_stream(path) as archive:
                    for record in _frames(archive):
                        h, payload = parse_record(record)
                        rows.append((h["WARC-Record-ID"], h["WARC-Type"], h.get("WARC-Target-URI"), h.get("WARC-Payload-Digest"),
                                     h.get("WARC-Refers-To"), payload if h["WARC-Type"] == "response" else None))
                        size += len(payload)
                        if size > 4 << 20 or len(rows) >= 2000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    # A given number of tasks: left to itself, Spark would put all of these short rows into one.
    tasks = max(1, min(archives.count(), READ_TASKS))
    return archives.select("path").repartition(tasks).mapInArrow(
        read, "record_id string, record_type string, target_uri string, payload_digest string, refers_to string, payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back, and resolve revisits to the payload they stand for."""
    archives = write_archives(load(spark, root, "pages"), run_folder(spark, "warc"))
    number = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).cast("long")
    records = cut_lineage(read_archives(archives).select(
        number(F.col("record_id")).alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
        F.when(F.col("record_type") == "revisit", number(F.col("refers_to"))).alias("refers_to")), "records")
    responses = records.where("record_type = 'response'")
    resolved = records.where("record_type = 'revisit'").drop("payload_bytes").join(
        responses.select(F.col("page_id").alias("refers_to"), "payload_bytes"), "refers_to").select(responses.columns)
    return responses.unionByName(resolved)
