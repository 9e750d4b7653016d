"""Write pages as WARC archives and read archives back, damaged ones too.

Each record is a gzip member of its own. The reader checks every record; after
one that fails it searches for the next member or version line that starts a
valid record, goes on from there and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import materialize

MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
ENDING = b"\r\n\r\n"
#: Bytes that are unpacked at once.
PIECE = 1 << 13
#: What ``read_archives`` returns. ``kind`` is record or gap; the byte range is in the file.
RECORDS = (
    "kind string, file string, offset bigint, length bigint, record_type string, record_id string, refers_to string,"
    " target_uri string, payload_digest string, payload_bytes bigint, payload binary")
#: Records in one archive file, so that a file fits a task.
RECORDS_PER_FILE = 5000


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record. A revisit keeps the answer's headers, with the length of
    the payload, and the payload's digest, but not the payload."""
    urn = lambda i: f"<urn:page:{'' if i is None else i}>"
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer if revisit else answer + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "")
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {urn(page_id)}",
        f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"WARC-Block-Digest: sha1:{digest(block)}", "Content-Type: application/http;msgtype=response"]
    if revisit:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {urn(refers_to)}"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + ENDING + block + ENDING


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write a record for each row of (page_id, url, html) to a new folder.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest page_id is stored whole and the others revisit it. A null
    html is an empty payload, a null url an empty one. Rows that repeat the
    smallest page_id are all stored whole; so is a payload whose pages have no
    page_id.

    Spark's text writer puts the files in place, on any store and only when a
    task has succeeded. It ends each row with a separator, for which the last
    byte of a gzip member serves: the highest byte of the size, 0 below 16 MB.
    A larger record is followed by an empty member, which ends in 0 as well.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", F.col("url"), payload.alias("payload"))
    key = pages.select("page_id", F.sha1("payload").alias("sha"), F.octet_length("payload").alias("size"))
    firsts = key.where(F.col("size") >= least_bytes).groupBy("sha").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = materialize(firsts.where("n > 1").drop("n"), "repeated-payloads")
    found = pages.join(firsts, F.sha1("payload") == F.col("sha"), "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    @F.arrow_udf("binary")
    def packed(ids: pa.Array, urls: pa.Array, payloads: pa.Array, firsts: pa.Array) -> pa.Array:
        out = []
        for page_id, url, data, first in zip(ids.to_pylist(), urls.to_pylist(), payloads, firsts.to_pylist()):
            member = _member(record(page_id, url, data.as_py(), first, first is not None and first != page_id, date))
            out.append((member if member[-1] == 0 else member + _member(b""))[:-1])
        return pa.array(out, pa.binary())

    packed_rows = found.select(packed("page_id", "url", "payload", "first").cast("string").alias("value"))
    packed_rows.write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def _headers(data: bytes, start: int, end: int) -> dict[str, str]:
    lines = data[start:end].decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def _record_at(data: bytes, at: int) -> tuple[int, dict] | None:
    """The valid record that starts at ``at`` and where it ends."""
    version = VERSION.match(data, at)
    body = data.find(ENDING, at)
    if not version or body < 0:
        return None
    head, start = _headers(data, version.end(), body), body + 4
    if not head.get("content-length", "").isdigit() or not head.keys() >= {"warc-type", "warc-record-id"}:
        return None
    if any(_record_at(data, x.start()) for x in VERSION.finditer(data, version.end(), body)):
        return None  # the headers broke off and those of another record follow
    end = start + int(head["content-length"])
    block = data[start:end]
    said = head.get("warc-block-digest", "").removeprefix("sha1:")
    if data[end : end + 4] != ENDING or said and said != digest(block):
        return None
    found = {
        "kind": "record", "record_type": head.get("warc-type"), "record_id": head.get("warc-record-id"),
        "refers_to": head.get("warc-refers-to"), "target_uri": head.get("warc-target-uri"),
        "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": len(block), "payload": block}
    if block.startswith(b"HTTP/") and (cut := block.find(ENDING)) >= 0:
        size = _headers(block, block.find(b"\r\n") + 2, cut).get("content-length", "")
        payload = block[cut + 4 :]
        revisit = found["record_type"] == "revisit" and size.isdigit()
        found |= {"payload": payload, "payload_bytes": int(size) if revisit else len(payload)}
    return end + 4, found


def _unpacked(data: bytes, at: int) -> tuple[int, bytes]:
    """Where the gzip member at ``at`` ends and its content; of a damaged or
    unended member, 0 and what could be unpacked."""
    unpacker, parts, step = zlib.decompressobj(31), [], PIECE
    while at < len(data) and not unpacker.eof:
        before = unpacker.copy()
        try:
            parts.append(unpacker.decompress(data[at : at + step]))
            at = min(at + step, len(data))
        except zlib.error:
            if step == 1:
                return 0, b"".join(parts)
            unpacker, step = before, step // 8 or 1  # go up to the damage in smaller steps
    return (at - len(unpacker.unused_data) if unpacker.eof else 0), b"".join(parts)


def salvage(data: bytes) -> Iterator[dict]:
    """The records of an archive and the gaps between them, in order. Records
    in a gzip member have the member's place. The bytes of a damaged member are
    a gap, but its valid records are kept, with length 0. If all of them look
    valid, the damage is in their headers, which no digest covers, and none is."""
    at, gap = 0, 0
    while at < len(data):
        found, end = [], 0
        if data.startswith(MEMBER, at):
            end, content = _unpacked(data, at)
            found = [x for x in salvage(content) if x["kind"] == "record"]
            lost = len(content) - sum(x["length"] for x in found)
            found = [x | {"offset": at, "length": max(end - at, 0)} for x in found if end or lost]
            if end and lost and found:
                found.append({"kind": "gap", "offset": at, "length": end - at})
            elif content and not found:
                end = 0
        elif one := _record_at(data, at):
            end = one[0]
            found = [one[1] | {"offset": at, "length": end - at}]
        if (found or end) and gap < at:
            yield {"kind": "gap", "offset": gap, "length": at - gap}
            gap = at
        yield from found
        if end:
            at = gap = end
            continue
        member, version = data.find(MEMBER, at + 1), VERSION.search(data, at + 1)
        at = min(x for x in (member if member >= 0 else len(data), version.start() if version else len(data)))
    if gap < len(data):
        yield {"kind": "gap", "offset": gap, "length": len(data) - gap}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record and every quarantined gap of the archives in a folder, as ``RECORDS``.

    A file is read by one task, so it must fit in memory. An empty folder
    gives no rows.
    """
    schema = pa.schema([
        (name, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[kind])
        for name, kind in (x.split() for x in RECORDS.split(","))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for x in salvage(content.as_py()):
                    rows.append(x | {"file": path.as_py()})
                    size += len(x.get("payload") or b"")
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(read, RECORDS)
