"""Zstandard-compressed WARC archives with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary, and each
record is a frame of its own, so a reader can decode any record alone. Pages
whose payload equals an earlier page's are written as revisit records that refer
to it. Spark's text writer stores the frames on any file system Spark knows;
the separator that it puts between rows is an empty skippable frame, which every
Zstandard reader passes over.

A null page is an empty payload. Pages without an id are always written as
responses and nothing refers to them; of rows that repeat a page and its id all
are responses if that id is the smallest. An empty table gives no archive.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Magic numbers: an empty skippable frame between rows, and the one with the dictionary.
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
DICTIONARY_MAGIC = 0x184D2A5D
#: The dictionary is trained on so many pages at most, of so many bytes each at most, and is so large at most.
DICTIONARY_PAGES, DICTIONARY_PAGE_BYTES, DICTIONARY_BYTES = 500, 65_536, 65_536
RECORD_SCHEMA = ("archive string, record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_digest string, payload_bytes long, payload binary")


class ArchiveError(ValueError):
    """An archive or record that breaks the format."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(payloads: list[bytes]) -> bytes:
    """A dictionary trained on the payloads, or their own bytes when they are too few to train on."""
    samples = [p for p in payloads if p]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]


def format_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to else payload)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:?#[]@!$&'()*+,;=~-._"),
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{refers_to}>"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    return {p[0].lower(): p[1] for p in pairs if len(p) == 2}


def parse_record(data: bytes) -> dict:
    """The fields and payload of one record; lengths and the payload's digest must agree with its headers."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    if not blank or not head.startswith(b"WARC/1."):
        raise ArchiveError("a record has no WARC header")
    fields = _fields(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ArchiveError(f"a record lacks {', '.join(sorted(missing))}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"record {fields['warc-record-id']} is not {length} bytes long")
    http, blank, payload = rest[:length].partition(b"\r\n\r\n")
    said = int(_fields(http).get("content-length", len(payload)))
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if fields["warc-type"] == "response":
        if said != len(payload):
            raise ArchiveError(f"the payload of record {fields['warc-record-id']} is not {said} bytes long")
        if digest and digest != payload_digest(payload):
            raise ArchiveError(f"the payload of record {fields['warc-record-id']} does not match its digest")
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return {"record_id": bare("warc-record-id"), "record_type": fields["warc-type"],
            "target_uri": fields.get("warc-target-uri"), "refers_to": bare("warc-refers-to"),
            "payload_digest": digest, "payload_bytes": said, "payload": payload}


def _frame_end(data: memoryview, at: int) -> int:
    """Where the frame that starts at ``at`` ends, found from its block headers."""
    try:
        end = at + zstandard.frame_header_size(data[at:at + 18])
        checksum = 4 * zstandard.get_frame_parameters(data[at:at + 18]).has_checksum
    except zstandard.ZstdError as e:
        raise ArchiveError(f"no frame at byte {at}") from e
    last = False
    while not last:
        if end + 3 > len(data):
            raise ArchiveError(f"the frame at byte {at} is cut off")
        header = int.from_bytes(data[end:end + 3], "little")
        last, kind, size = bool(header & 1), header >> 1 & 3, header >> 3
        end += 3 + (1 if kind == 1 else size)
    if end + checksum > len(data):
        raise ArchiveError(f"the frame at byte {at} is cut off")
    return end + checksum


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The decompressed records of one archive, one after the other."""
    data, at, reader = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        if len(data) - at < 8:
            raise ArchiveError(f"no frame at byte {at}")
        magic, size = struct.unpack("<II", data[at:at + 8])
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if at + 8 + size > len(data):
                raise ArchiveError("a skippable frame is cut off")
            if magic == DICTIONARY_MAGIC and at == 0:
                content = bytes(data[8:8 + size])
                if content[:4] == zstandard.FRAME_HEADER:
                    content = zstandard.ZstdDecompressor().decompress(content)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        end = _frame_end(data, at)
        yield reader.decompressobj().decompress(data[at:end])
        at = end


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``digest`` and ``first`` of every page that repeats the payload of a smaller id."""
    digests = pages.select("page_id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"))
    first = (digests.where(F.col("size") >= min_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
             .where("first < last").select("digest", "first"))
    return digests.join(first, "digest").where("page_id > first").select("page_id", "digest", "first").distinct()


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str | None = None,
                   id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per page to archives in the new folder ``path``, one archive per task."""
    spark = pages.sparkSession
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    sample = pages.select(F.substring("payload", 1, DICTIONARY_PAGE_BYTES)).limit(DICTIONARY_PAGES).collect()
    dictionary = spark.sparkContext.broadcast(train_dictionary([bytes(r[0]) for r in sample]))

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = dictionary.value
        shared = zstandard.ZstdCompressionDict(known) if known else None
        writer = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        begun = not known
        for batch in batches:
            made = [] if begun or not len(batch) else [struct.pack("<II", DICTIONARY_MAGIC, len(known)) + known]
            begun = begun or bool(made)
            for page, url, payload, first in zip(batch["page_id"], batch["url"], batch["payload"], batch["first"]):
                refers = None if first is None else f"urn:page:{first}"
                made.append(writer.compress(format_record(f"urn:page:{page}", url, payload, refers, date)))
            yield pd.DataFrame({"frame": made})

    again = revisits(pages, min_revisit_bytes).withColumnRenamed("page_id", "of")
    rows = pages.join(again, (F.sha1("payload") == F.col("digest")) & (F.col("page_id") == F.col("of")), "left")
    (rows.select(F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), "url", "payload",
                 F.col("first").cast("string").alias("first"))
     .mapInPandas(frames, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", EMPTY_FRAME.decode("ascii")).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``; a broken archive fails the read with its name.

    A task holds one archive at a time in memory, up to 2 GB.
    """
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                found, held = [], 0
                try:
                    for data in read_frames(content):
                        found.append({"archive": name} | parse_record(data))
                        held += len(data)
                        if held > 16_000_000:
                            yield pd.DataFrame(found)
                            found, held = [], 0
                except (ArchiveError, zstandard.ZstdError) as e:
                    raise ArchiveError(f"{name}: {e}") from e
                if found:
                    yield pd.DataFrame(found)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(records, RECORD_SCHEMA)
