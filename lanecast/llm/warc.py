"""Web archives: WARC files written by Spark, and a reader that survives damage.

An archive holds one gzip member per record.  A page whose payload equals that
of another page becomes a ``revisit``, which names the other record instead of
repeating the payload.

The reader checks every member and record.  Where a check fails it searches
for the next gzip member or version line that passes, goes on from there, and
reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm.tables import stored
from lanecast.llm.words import slices

_MEMBER = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# At most this many payload groups are sent to every task; any other group holds less than a share of 1/COMMON of the rows.
COMMON = 1000

RECORDS = (
    "archive string, start long, end long, problem string, record_type string, page_id long, url string, "
    "refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


# Writing ----------------------------------------------------------------------


def _member(record: bytes) -> bytes:
    """A gzip member that ends with a zero byte.

    The last four bytes are the length, lowest byte first, so only records of
    16 MB and more end otherwise; an empty member follows those.
    """
    packed = zlib.compressobj(6, zlib.DEFLATED, 31)
    data = packed.compress(record) + packed.flush()
    return data if data[-1] == 0 else data + _member(b"")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record with its headers; a revisit has the HTTP headers but no payload."""
    http = _HTTP.format(len(payload)).encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Block-Digest: sha1:{digest(block)}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``(page_id, content, refers_to)`` of pages that repeat the payload of a page with a smaller id.

    ``content`` is the payload's hash.  Payloads shared by very many pages are
    looked up in a small table that every task has, so they fill no single
    task; at most ``COMMON`` payloads are that common.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = stored(pages.where(F.octet_length(payload) >= least_bytes).select("page_id", F.sha1(payload).alias("content")), "payloads")
    groups = stored(rows.groupBy("content").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"), "repeated")
    common = groups.orderBy(F.desc("n"), "content").limit(COMMON)
    rest = groups.join(F.broadcast(common), "content", "left_anti")
    by_table = rows.join(F.broadcast(common), "content")
    by_key = rows.join(F.broadcast(common), "content", "left_anti").join(rest, "content")
    return by_table.unionByName(by_key).where("page_id > refers_to").select("page_id", "content", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> None:
    """Write a record per row of ``pages(page_id, url, html)`` as gzipped WARC files below ``folder``.

    ``folder`` must not exist yet; ``date`` is the time of the crawl as the
    archive states it, such as ``2026-05-01T00:00:00Z``.  Of the pages with
    equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest id is a ``response`` and the others are revisits of it; smaller
    payloads are always responses.  Each task writes one file, which Spark
    names ``part-*.txt`` although it holds gzip members.

    A null html gives an empty payload.  A page without an id is a response.
    Repeated rows give a record each.  No page, no record.  Other columns are
    ignored.
    """
    known = revisits(pages, least_bytes).withColumnsRenamed({"page_id": "_id", "content": "_content"})
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    content = F.sha1(F.encode("html", "UTF-8"))
    rows = rows.join(known, (F.col("page_id") == F.col("_id")) & (content == F.col("_content")), "left").select("page_id", "url", "html", "refers_to")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "html"):
            ids, urls, texts, first = (piece.column(i).to_pylist() for i in range(4))
            members = [_member(record(i, u, t.encode(), r, date)) for i, u, t, r in zip(ids, urls, texts, first, strict=True)]
            yield pa.record_batch({"member": pa.array([m[:-1] for m in members], pa.binary())})

    # Text files keep bytes as they are and end each row with the separator: here the zero byte that ends every member.
    rows.mapInArrow(pack, "member binary").select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)


# Reading ----------------------------------------------------------------------


class Damaged(ValueError):
    """Bytes that are no valid member or record."""


def _inflate(data: memoryview, at: int) -> tuple[bytes, int]:
    """Content of the gzip member at ``at``, and where it ends."""
    unpack = zlib.decompressobj(31)
    parts, to = [], at
    try:
        while not unpack.eof and to < len(data):
            parts.append(unpack.decompress(data[to : to + (1 << 16)]))
            to += 1 << 16
    except zlib.error as error:
        raise Damaged("damaged gzip member") from error
    if not unpack.eof:
        raise Damaged("gzip member without end")
    return b"".join(parts), min(to, len(data)) - len(unpack.unused_data)


def _page(header: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", header or "")
    return int(found[1]) if found else None


def _parse(data: bytes, at: int, payloads: bool) -> tuple[dict, int]:
    """The record at ``at`` of uncompressed bytes, and where it ends."""
    head = data.find(b"\r\n\r\n", at)
    if not re.compile(rb"WARC/1\.\d\r\n").match(data, at) or head < 0:
        raise Damaged("no record header")
    lines = data[at:head].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdecimal():
        raise Damaged("no record length")
    start = head + 4
    end = start + int(headers["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("record of wrong length")
    block = data[start:end]
    if headers.get("warc-block-digest", "").startswith("sha1:") and headers["warc-block-digest"] != f"sha1:{digest(block)}":
        raise Damaged("record with wrong digest")
    kind = headers.get("warc-type")
    payload, size, sha1 = block, len(block), headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        # A revisit has no payload of its own, only the HTTP headers that tell its size.
        size = int(length[1]) if kind == "revisit" and length else len(payload)
    if kind != "revisit":
        if sha1 and sha1 != digest(payload):
            raise Damaged("payload with wrong digest")
        sha1 = digest(payload)
    found = {"record_type": kind, "page_id": _page(headers.get("warc-record-id")), "url": headers.get("warc-target-uri"), "refers_to": _page(headers.get("warc-refers-to"))}
    return found | {"payload_bytes": size, "payload_digest": sha1 or None, "payload": payload if payloads and kind != "revisit" else None}, end + 4


def salvage(data: bytes, payloads: bool = True) -> Iterator[dict]:
    """Records of an archive and gaps between them, in order.

    Each has ``start`` and ``end`` in bytes of the file.  A gap also has a
    ``problem``: what failed first there.  Members and plain records may be mixed.
    What lies in one gzip member has the bounds of that member.
    """
    view, at, gap, problem = memoryview(data), 0, None, ""
    following = {magic: data.find(magic) for magic in (_MEMBER, _VERSION)}
    while at < len(data):
        try:
            if data.startswith(_MEMBER, at):
                content, end = _inflate(view, at)
                found = list(salvage(content, payloads))
                if content and all("problem" in entry for entry in found):
                    raise Damaged("gzip member without a record")
            else:
                entry, end = _parse(data, at, payloads)
                found = [entry]
        except Damaged as error:
            if gap is None:
                gap, problem = at, str(error)
            for magic, place in following.items():
                if 0 <= place <= at:
                    following[magic] = data.find(magic, at + 1)
            at = min((place for place in following.values() if place > at), default=len(data))
            continue
        if gap is not None:
            yield {"start": gap, "end": at, "problem": problem}
            gap = None
        yield from (entry | {"start": at, "end": end} for entry in found)
        at = end
    if gap is not None:
        yield {"start": gap, "end": len(data), "problem": problem}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the WARC files below ``folder``, and every gap that could not be read.

    ``start`` and ``end`` are byte offsets in the file ``archive``.  In the row
    of a gap ``problem`` says what failed and the other columns are null;
    records have no ``problem``.  ``payload_bytes`` and ``payload_digest``
    describe the full payload, also for revisits, which have none of their
    own.  Without ``payloads`` that column stays null and less data moves.

    A damaged gzip member is a gap up to the next valid member or record.
    Files may be gzipped by record, gzipped as a whole, or plain.  An empty
    file has no rows.  Each file is read whole by one task, so archives should
    have some 100 MB and must have less than 2 GB.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "content")
    fields = pa.schema([("archive", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("problem", pa.string()), ("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string())])
    fields = pa.schema([*fields, ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows, size, path = [], 0, batch.column("path")[i].as_py()
                for entry in salvage(batch.column("content")[i].as_py(), payloads):
                    rows.append({"archive": path} | entry)
                    size += 200 + len(entry.get("payload") or b"")
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, fields)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, fields)

    return files.mapInArrow(read, RECORDS)
