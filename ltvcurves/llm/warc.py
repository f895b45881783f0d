"""Write pages as Zstandard-compressed web archives and read such archives back.

An archive (``.warc.zst``) begins with a skippable frame that holds a compression
dictionary, followed by one Zstandard frame for each record. Pages that repeat
the payload of another page are stored as revisit records that refer to it.
Archives of other writers are read too, with records of any type and with or
without a dictionary.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote

import pandas as pd
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvcurves.session import materialize, run_dir

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame that holds the dictionary
ZSTD_FRAME = 0xFD2FB528
PAGE_URN = "urn:page:"
GIVEN_URL = "Page-Given-Url"  # header for the url as given, where that is no valid uri; other readers skip it
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = ("record_id string, page_id long, url string, record_type string, refers_to long, payload_digest string, "
                 "payload_bytes long, payload binary, archive string")
ARROW_TYPES = {"long": pyarrow.int64(), "string": pyarrow.string(), "binary": pyarrow.binary()}
RECORD_SCHEMA = pyarrow.schema([(name, ARROW_TYPES[kind]) for name, kind in map(str.split, RECORD_FIELDS.split(", "))])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, captured_at: str) -> bytes:
    """One record; a revisit keeps the HTTP header, with the payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{PAGE_URN}{page_id}>", f"WARC-Date: {captured_at}"]
    if url is not None:
        target = quote(url, safe="%:/?#[]@!$&'()*+,;=~")
        head += [f"WARC-Target-URI: {target}", *([f"{GIVEN_URL}: {quote(url)}"] if target != url else [])]
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{PAGE_URN}{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def header_fields(lines: list[bytes]) -> dict[str, str]:
    fields = {}
    for line in lines:
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError(f"header line without a colon: {line[:80]!r}")
        fields[name.decode().strip().lower()] = value.decode().strip()
    return fields


def http_length(head: bytes) -> int | None:
    """The payload's length that a HTTP header states; None if it states none, or one of an encoded transfer."""
    if re.search(rb"(?im)^transfer-encoding:", head):
        return None
    stated = re.search(rb"(?im)^content-length:[ \t]*(\d+)[ \t]*\r?$", head)
    return int(stated[1]) if stated else None


def page_number(record_id: str | None) -> int | None:
    """The page_id in a record id of this module; None for the ids of other writers."""
    number = (record_id or "").removeprefix(PAGE_URN)
    return int(number) if record_id != number and re.fullmatch(r"-?\d+", number) else None


def decode_record(record: bytes) -> dict:
    """The fields of one record; raises ValueError when header, length or digest is wrong.

    Records of HTTP messages have the message's body as payload, others their whole
    block. A revisit has none, and its length is the stated one, or null. SHA-1 digests
    are checked; where a record has none, it is computed.
    """
    head, blank, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not blank or version not in (b"WARC/1.0", b"WARC/1.1"):
        raise ValueError(f"not a WARC record: {record[:40]!r}")
    fields = header_fields(lines)
    if missing := {"warc-record-id", "warc-type", "content-length"} - fields.keys():
        raise ValueError(f"a record without {', '.join(sorted(missing))}: {record[:80]!r}")
    record_id, length = fields["warc-record-id"].strip("<>"), int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{record_id}: the block is not {length} bytes long")
    payload, size = rest[:length], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = http_length(http)
    revisit = fields["warc-type"] == "revisit"
    kind, _, digest = fields.get("warc-payload-digest", "").rpartition(":")
    if not revisit:
        if size not in (None, len(payload)) and "warc-truncated" not in fields:
            raise ValueError(f"{record_id}: the payload is not {size} bytes long")
        size, found = len(payload), payload_digest(payload)
        if kind.lower() == "sha1" and digest.upper() != found:
            raise ValueError(f"{record_id}: the payload does not fit its digest")
        digest = found
    url = unquote(fields[GIVEN_URL.lower()]) if GIVEN_URL.lower() in fields else fields.get("warc-target-uri")
    return {"record_id": record_id, "page_id": page_number(record_id), "url": url, "record_type": fields["warc-type"],
            "refers_to": page_number(fields.get("warc-refers-to", "").strip("<>")), "payload_digest": digest or None,
            "payload_bytes": size, "payload": None if revisit else payload}


def train_dictionary(samples: list[bytes]) -> bytes:
    """A compression dictionary from an archive's first records; empty when they are too few to learn from."""
    try:
        return zstandard.train_dictionary(64 * 1024, samples, k=256, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archive(out: BinaryIO, records: Iterator[bytes], sample_bytes: int = 4_000_000) -> int:
    """Write records as one archive and return their number. The dictionary learns from the first ``sample_bytes``."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= sample_bytes:
            break
    dictionary = train_dictionary(first)
    packed = zstandard.compress(dictionary) if dictionary else b""
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    count = 0
    for part in (first, records):
        for record in part:
            out.write(compressor.compress(record))
            count += 1
    return count


def read_archive(stream: BinaryIO, chunk_bytes: int = 1 << 20) -> Iterator[dict]:
    """The records of one archive, one frame at a time, each validated."""
    start, dictionary = stream.read(8), b""
    magic, size = struct.unpack("<II", start.ljust(8, b"\0"))
    if magic == DICTIONARY_FRAME:
        start, dictionary = b"", stream.read(size)
        if len(dictionary) != size:
            raise ValueError("the dictionary frame is cut short")
    elif magic != ZSTD_FRAME:
        raise ValueError("the archive begins with neither a dictionary frame nor a record")
    if dictionary[:4] == struct.pack("<I", ZSTD_FRAME):
        dictionary = zstandard.decompress(dictionary)
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    rest = start + stream.read(chunk_bytes)
    while rest:
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(rest))
            if frame.eof:
                break
            rest = stream.read(chunk_bytes)
            if not rest:
                raise ValueError("the last record is cut short")
        yield decode_record(b"".join(parts))
        rest = frame.unused_data or stream.read(chunk_bytes)


def revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """page_id, digest and refers_to of every page whose payload a page with a smaller id holds already."""
    digests = materialize(pages.where(F.octet_length("payload") >= min_bytes).select("page_id", "digest"))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return digests.join(firsts, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, captured_at: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record for each page under ``path``; returns the archives written (archive, n_records).

    ``pages`` needs page_id, url and html; other columns are ignored. A null html is
    an empty payload, a null url leaves the record without a target, rows without
    page_id are left out. A repeated row gives a repeated record. No pages give no
    archive.
    Each task writes one archive under a name of its own, and only archives of
    tasks that succeeded are listed, so a task that is run again after a lost
    executor does no harm. ``path`` is a uri that all executors can write to.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.where("page_id is not null").select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    rows = rows.join(revisits(rows, min_revisit_bytes), ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to")

    def write(batches: Iterator) -> Iterator[pd.DataFrame]:
        records = (encode_record(r["page_id"], r["url"], r["payload"], r["refers_to"], captured_at)
                   for batch in batches for r in batch.to_pylist())
        head = next(records, None)
        if head is None:
            return
        store, folder = pyarrow.fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            count = write_archive(out, (r for part in ([head], records) for r in part))
        yield pyarrow.RecordBatch.from_pydict({"archive": [f"{path}/{name}"], "n_records": [count]})

    return materialize(rows.mapInArrow(write, "archive string, n_records long"))


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of all archives named in column ``archive``, streamed one at a time.

    A damaged archive raises an error that names the record. No archives give no rows.
    """
    def read(batches: Iterator) -> Iterator:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                store, file = pyarrow.fs.FileSystem.from_uri(uri)
                with store.open_input_stream(file, compression=None) as stream:
                    rows, size = [], 0
                    for record in read_archive(stream):
                        rows.append(record | {"archive": uri})
                        size += len(record["payload"] or b"")
                        if size > 8_000_000 or len(rows) == 5_000:
                            yield pyarrow.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                            rows, size = [], 0
                    yield pyarrow.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(read, RECORD_FIELDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records.

    The pages carry no capture time, so the records are dated at the epoch.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    archives = write_archives(pages, run_dir(spark, "archives"), "1970-01-01T00:00:00Z")
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
