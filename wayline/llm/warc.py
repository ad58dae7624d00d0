"""WARC archives of web pages: writing, and reading that survives damage.

Each record is a gzip member of its own. The reader checks every member and
record; where one fails it searches for the next member or version line that
does hold a record, recovers from there, and reports the bytes in between.

Files are written and read by Spark's own file sources, so archives can lie in
any store that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of at least this many bytes are stored once and revisited.
MIN_REVISIT_BYTES = 1000

#: Records in one archive file. Spark reads files of up to 2 GB, which so many pages reach at 100 KB each, compressed.
RECORDS_PER_ARCHIVE = 20_000

#: An empty gzip member, which may stand between any two members.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)

_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_PIECE = 1 << 16

_ROWS = (
    "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long,"
    " archive string, offset long, length long"
)


class Found(NamedTuple):
    """A stretch of an archive: one record, or a gap where ``fields`` is None.

    The names of ``fields`` are in lower case. Records that share a gzip member share its place.
    """

    offset: int
    length: int
    fields: dict[str, str] | None
    payload: bytes


def _header(page: Column, url: Column, revisit: Column, latest: Column, size: Column, digest: Column) -> Column:
    # Line breaks and other control characters would end a header field.
    uri = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]", "%20")
    name = F.coalesce(page.cast("string"), F.lit(""))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), name, F.lit(">")),
        F.lit(f"WARC-Date: {datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), digest),
        F.concat(F.lit("X-Payload-Length: "), size.cast("string")),
        F.when(revisit, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"), latest.cast("string"), F.lit(">"))),
        F.lit("Content-Type: application/http;msgtype=response"),
    ]
    return F.concat_ws("\r\n", *fields)


def _pack(headers: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Gzip members from record headers and payloads."""
    for header, payload in headers:
        members = []
        for fields, body in zip(header.to_pylist(), payload.to_pylist(), strict=True):
            block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (body or b"")
            members.append(gzip.compress(b"%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (fields.encode(), len(block), block), 4, mtime=0))
        yield pa.array(members, pa.binary())


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` into archives in the new ``folder``.

    Of equal payloads of at least ``MIN_REVISIT_BYTES`` the page with the
    largest id is a response, and the others are revisits that refer to it.
    Rows that repeat that page's id are responses too. A null ``html`` is an
    empty payload; a null id is kept and is never referred to.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    records = records.withColumns({"size": F.octet_length("payload"), "digest": F.sha1("payload")})
    large = records.where(F.col("size") >= MIN_REVISIT_BYTES)
    latest = large.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    records = records.join(latest, "digest", "left")
    revisit = F.col("latest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("latest"))
    header = _header(F.col("page_id"), F.col("url"), revisit, F.col("latest"), F.col("size"), F.col("digest"))
    member = F.arrow_udf(_pack, "binary")(header, F.when(~revisit, F.col("payload")))
    # The text writer puts the bytes of each row as they are, then its separator.
    lines = records.select(member.cast("string").alias("value"))
    lines.write.option("encoding", "ISO-8859-1").option("lineSep", _EMPTY_MEMBER.decode("latin-1")).option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder)


def _unzip(data: memoryview, start: int) -> tuple[bytes, int] | None:
    """Content and end of the gzip member at ``start``, or None if it is damaged."""
    member, parts, at = zlib.decompressobj(31), [], start
    try:
        while not member.eof and at < len(data):
            parts.append(member.decompress(data[at : at + _PIECE]))
            at += _PIECE
    except zlib.error:
        return None
    return (b"".join(parts), min(at, len(data)) - len(member.unused_data)) if member.eof else None


def _fields(header: bytes) -> dict[str, str]:
    """Header fields by their names in lower case; a line that starts with a blank continues the one before it."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode("utf-8", "replace")).split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _agrees(digest: str, payload: bytes) -> bool:
    """Whether a labelled digest, in hexadecimal or base 32, is that of the payload; one of another kind cannot be checked."""
    kind, _, value = digest.partition(":")
    if kind.lower().replace("-", "") not in ("md5", "sha1", "sha256", "sha512"):
        return True
    own = hashlib.new(kind.lower().replace("-", ""), payload)
    return value.lower() == own.hexdigest() or value.upper().rstrip("=") == base64.b32encode(own.digest()).decode().rstrip("=")


def _is_http(fields: dict[str, str]) -> bool:
    return fields.get("content-type", "").lower().startswith("application/http")


def _parse(record: bytes, start: int) -> tuple[dict[str, str], bytes, int] | None:
    """Fields, payload and end of the WARC record at ``start``, or None if a check fails."""
    if not record.startswith(b"WARC/1.", start) or (blank := record.find(b"\r\n\r\n", start)) < 0:
        return None
    fields = _fields(record[start:blank])
    length = fields.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        return None
    first = blank + 4
    end = first + int(length)
    if record[end : end + 4] != b"\r\n\r\n":
        return None
    block = record[first:end]
    payload = block.partition(b"\r\n\r\n")[2] if _is_http(fields) else block
    if fields.get("warc-type") != "revisit" and not _agrees(fields.get("warc-payload-digest", ""), payload):
        return None
    return fields, payload, end + 4


def _records_at(archive: bytes, at: int) -> tuple[list[Found], int] | None:
    """What the gzip member or plain record at ``at`` holds, and its end; None if that is no sound record."""
    if archive.startswith(b"WARC/", at):
        parsed = _parse(archive, at)
        return parsed and ([Found(at, parsed[2] - at, *parsed[:2])], parsed[2])
    if not archive.startswith(b"\x1f\x8b\x08", at) or not (unzipped := _unzip(memoryview(archive), at)):
        return None
    content, end = unzipped
    # A member usually holds one record, but may hold several, or a whole archive.
    inner = [found._replace(offset=at, length=end - at) for found in salvage(content)]
    return (inner, end) if not content or any(found.fields for found in inner) else None


def salvage(archive: bytes) -> Iterator[Found]:
    """Every sound record of an archive, compressed or not, and the gaps between them in order."""
    at, gap = 0, None
    while at < len(archive):
        held = _records_at(archive, at)
        if held is None:
            gap = at if gap is None else gap
            following = _START.search(archive, at + 1)
            at = following.start() if following else len(archive)
            continue
        if gap is not None:
            yield Found(gap, at - gap, None, b"")
            gap = None
        yield from held[0]
        at = held[1]
    if gap is not None:
        yield Found(gap, len(archive) - gap, None, b"")


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if re.fullmatch(r"-?\d+", number) else None


def _row(found: Found, archive: str) -> dict[str, object]:
    place = {"archive": archive, "offset": found.offset, "length": found.length}
    if found.fields is None:
        return place
    get = found.fields.get
    revisit = get("warc-type") == "revisit"
    size = get("x-payload-length", "")
    return place | {
        "page_id": _page(get("warc-record-id")),
        "url": get("warc-target-uri"),
        "record_type": get("warc-type", "unknown"),
        "payload": None if revisit else found.payload,
        "payload_bytes": (int(size) if size.isascii() and size.isdigit() else None) if revisit else len(found.payload),
        "payload_digest": get("warc-payload-digest", "").removeprefix("sha1:") if revisit else hashlib.sha1(found.payload).hexdigest(),
        "refers_to": _page(get("warc-refers-to")),
    }


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records and gaps of the archives in ``folder``.

    Each row has the ``archive``, ``offset`` and ``length`` of its bytes. Rows
    without ``record_type`` are gaps: bytes that hold no sound record. Revisits
    have no ``payload`` of their own, but its digest and, where the archive says
    so, its length. ``page_id`` is null for records that :func:`write_archives`
    has not written. A file of over 2 GB fails.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in (c.split() for c in _ROWS.split(","))])
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                rows, size = [], 0
                for found in salvage(content.as_py()):
                    rows.append(_row(found, path.as_py()))
                    size += len(found.payload)
                    if size > 16_000_000 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, types)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, types)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(run, _ROWS)
