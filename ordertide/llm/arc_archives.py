"""Conversion of legacy ARC web archives to WARC, and reading both.

An ARC file starts with a version block that names its version.  Version 1 headers have
five fields, version 2 headers ten; both end with the length of what follows.  Each
record becomes a WARC record with an identifier, a timestamp, a type and digests of
its own.  Of equal payloads one record keeps the content, the others revisit it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.frames import small_side, stored

# Fields of a record's header line by version of the file.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "mime", "length"),
    "2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"),
}
_NUMBER = re.compile(rb"\d+")
# What ends a WARC record.  Spark's text writer puts it behind every row.
WARC_END = "\r\n\r\n"
# A file is read as a whole, so files stay small.
FILE_RECORDS = 10_000


def read_archives(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """The files of a folder, as ``path`` and ``content``; one file has 2 GB at most."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")


def parse_arc(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and body of each record; the version block comes first, with type ``filedesc``.

    Follows declared lengths, so a body may hold anything.  A header that doesn't fit
    the version, or a length beyond the end, raises ValueError.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, version = 0, "1"
    while at < len(content):
        if content[at:at + 1] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        values = content[at:end].decode("utf-8", "replace").strip().split(" ")
        if at == 0 or values[0].startswith("filedesc:"):
            version = content[end + 1:end + 2].decode()
            names = ARC_FIELDS["1"] if len(values) == 5 else ARC_FIELDS["2"]
        else:
            names = ARC_FIELDS.get(version, ())
        if end < 0 or len(values) < len(names) or not names or not values[-1].isdigit() or end + 1 + int(values[-1]) > len(content):
            raise ValueError(f"no ARC {version} record at byte {at}")
        # A URL may hold spaces; the fields behind it don't.
        extra = len(values) - len(names)
        fields = dict(zip(names, [" ".join(values[:extra + 1]), *values[extra + 1:]]))
        yield at, fields, content[end + 1:end + 1 + int(values[-1])]
        at = end + 1 + int(values[-1])


def split_http(body: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP response with its blank line, and the payload; no head if it's something else."""
    if not body.startswith(b"HTTP/"):
        return b"", body
    ends = [body.find(mark) + len(mark) for mark in (b"\r\n\r\n", b"\n\n") if mark in body]
    return (body[:min(ends)], body[min(ends):]) if ends else (body, b"")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def timestamp(date: str) -> str:
    """WARC form of a date of 4 to 14 digits; what is missing is the start of the period."""
    full = date + "00000101000000"[len(date):]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def record_id(path: str, offset: int) -> str:
    """An identifier that is the same whenever the file is converted."""
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"{path.rsplit('/', 1)[-1]}#{offset}"))


def _warc(path: str, offset: int, fields: dict[str, str], body: bytes, original: str | None) -> bytes:
    head, payload = split_http(body)
    first = fields["url"].startswith("filedesc:")
    kind = "warcinfo" if first else "revisit" if original else "response" if head else "resource"
    mime = "application/warc-fields" if first else "application/http; msgtype=response" if head else fields["mime"]
    block = b"converted-from: ARC\r\n" if first else head if original else body
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{record_id(path, offset)}>",
             f"WARC-Date: {timestamp(fields['date'])}", f"Content-Type: {mime}", f"Content-Length: {len(block)}",
             f"WARC-Block-Digest: sha1:{digest(block)}"]
    if not first:
        lines += [f"WARC-Target-URI: {fields['url']}", f"WARC-IP-Address: {fields['ip']}",
                  f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if original:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:uuid:{original}>"]
    return "\r\n".join([*lines, "", ""]).encode() + block


def convert(archives: DataFrame, folder: str, order: str | None = None) -> None:
    """Write the records of ARC files to gzipped WARC files in the new ``folder``, ``FILE_RECORDS`` in a file at most.

    Of records with equal payloads the one with the largest ``order`` (a numeric header
    of the HTTP response; without one, or in a tie, the largest identifier) is kept in
    full, and the others are revisits that refer to it.  Null files are left out; empty
    ones have no records.
    """
    pattern = re.compile(rb"(?mi)^" + re.escape((order or "").encode()) + rb":\s*(-?\d+)") if order else None

    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                rows = []
                for at, fields, body in parse_arc(content.as_py() or b""):
                    if not fields["url"].startswith("filedesc:"):
                        head, payload = split_http(body)
                        found = pattern.search(head) if pattern else None
                        rows.append((record_id(path.as_py(), at), int(found[1]) if found else -2**63, digest(payload)))
                yield pa.RecordBatch.from_pylist([dict(zip(("id", "place", "digest"), x)) for x in rows], pa.schema(
                    [("id", pa.string()), ("place", pa.int64()), ("digest", pa.string())]))

    archives = archives.select("path", "content").where("content is not null")
    known = stored(archives.mapInArrow(payloads, "id string, place long, digest string"), "arc_payloads")
    originals = (known.groupBy("digest").agg(F.max(F.struct("place", "id")).alias("kept"), F.count(F.lit(1)).alias("n"))
                 .where("n > 1").select("digest", F.col("kept.id").alias("original")))
    revisits = stored(known.join(originals, "digest").where("id <> original").select("id", "original"), "arc_revisits")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                name = path.as_py()
                for at, fields, body in parse_arc(content.as_py()):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([record_id(name, at)]), pa.array([_warc(name, at, fields, body, None)], pa.binary()),
                         pa.array([_warc(name, at, fields, body, "{original}")], pa.binary())], ["id", "full", "short"])

    written = (archives.mapInArrow(records, "id string, full binary, short binary")
               .join(small_side(revisits, revisits.count()), "id", "left")
               .select(F.when(F.col("original").isNull(), F.col("full").cast("string"))
                       .otherwise(F.replace(F.col("short").cast("string"), F.lit("{original}"), F.col("original"))).alias("value")))
    (written.write.option("lineSep", WARC_END).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each WARC record."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        size = int(headers["content-length"])
        yield headers, content[end + 4:end + 4 + size]
        at = end + 8 + size


def read_warc(archives: DataFrame) -> DataFrame:
    """One row per WARC record: ``record_id``, ``record_type``, ``uri``, ``date``, ``payload_digest`` (base32
    SHA-1), ``refers_to`` (the record that a revisit repeats), ``http_head`` and ``payload``.
    """
    schema = pa.schema([*((c, pa.string()) for c in ("record_id", "record_type", "uri", "date", "payload_digest", "refers_to")),
                        ("http_head", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for headers, block in parse_warc(content.as_py() or b""):
                    head, payload = split_http(block)
                    values = [headers.get(x, "") for x in ("warc-record-id", "warc-type", "warc-target-uri", "warc-date",
                                                           "warc-payload-digest", "warc-refers-to")]
                    rows.append([x.removeprefix("<urn:uuid:").removeprefix("sha1:").rstrip(">") or None for x in values]
                                + [head.decode("utf-8", "replace"), payload])
                    size += len(block)
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    return archives.select("content").mapInArrow(
        read, "record_id string, record_type string, uri string, date string, payload_digest string, refers_to string, "
              "http_head string, payload binary")
