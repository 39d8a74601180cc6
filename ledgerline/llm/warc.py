"""WARC archives: writing pages as records, and a reader that salvages damaged files.

Archives are written by Spark's text sink and read by its binary file source,
so they can lie in any store Spark reaches, and a lost task is simply redone.
Each record is a gzip member of its own. A zero byte stands between members;
gzip readers skip such padding.

The reader checks each record: the member's checksum, the version line, the
block length and the payload digest. After a failed check it searches for the
next gzip member or version line that does check, goes on from there, and
reports the bytes in between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import lookup
from ledgerline.operators.sequence import materialise
from ledgerline.sources.feeds import shared_dir

_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"
_START = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
_END = b"\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = (
    "archive string, start bigint, end bigint, problem string, record_type string, record_id string, uri string, "
    "refers_to string, payload_digest string, payload_bytes bigint, payload binary"
)


def plan_revisits(pages: DataFrame, key: str, content: str, least_bytes: int) -> DataFrame:
    """For each page the digest of its payload, and the page that holds the first copy, if another does.

    Only groups of copies are joined back to the pages, and the pages' text
    isn't shuffled for it.
    """
    payload = F.encode(F.coalesce(F.col(content), F.lit("")), "UTF-8")
    keyed = pages.select(F.col(key).alias("_id"), F.sha2(payload, 256).alias("_digest"), F.length(payload).alias("_bytes"))
    copies = keyed.where(F.col("_bytes") >= least_bytes).groupBy("_digest").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    return materialise(copies.where("_n > 1").drop("_n"), "page-copies")


def write_archives(
    pages: DataFrame,
    path: str,
    key: str = "page_id",
    url: str = "url",
    content: str = "html",
    least_bytes: int = 100,
    records_per_file: int = 5_000,
) -> None:
    """Write one record per row of ``pages`` into gzip archives under ``path``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, that with
    the smallest key is stored as a response; the others become revisit
    records, which name it and keep its headers, but no payload. NULL content
    is an empty payload, and a NULL address an empty one. Repeated rows that
    share the smallest key are all responses. An empty table gives an archive
    folder without records.
    """
    first = plan_revisits(pages, key, content, least_bytes)
    rows = pages.select(F.col(key).alias("_id"), F.col(url).cast("string").alias("_url"), F.encode(F.coalesce(F.col(content), F.lit("")), "UTF-8").alias("_payload"))
    rows = rows.withColumn("_digest", F.when(F.length("_payload") >= least_bytes, F.sha2("_payload", 256)))
    rows = lookup(rows, first, ["_digest"], spread="_id")
    rows = rows.select(
        F.col("_id").cast("string").alias("id"),
        F.col("_url").alias("url"),
        F.when(F.col("_first") != F.col("_id"), F.col("_first")).cast("string").alias("first"),
        F.coalesce("_digest", F.sha2("_payload", 256)).alias("digest"),
        F.col("_payload").alias("payload"),
    )
    members = rows.mapInArrow(_members, "member binary").select(F.col("member").cast("string").alias("value"))
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path)


def record(record_id: str | None, url: str | None, digest: str, payload: bytes, first: str | None = None) -> bytes:
    """One WARC record; with ``first``, a revisit of that record without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    more = f"WARC-Refers-To: <urn:page:{first}>\r\nWARC-Profile: {_PROFILE}\r\n" if first is not None else ""
    head = (
        f"WARC/1.1\r\nWARC-Type: {'response' if first is None else 'revisit'}\r\n"
        f"WARC-Record-ID: <urn:page:{'' if record_id is None else record_id}>\r\nWARC-Date: 1970-01-01T00:00:00Z\r\n"
        f"WARC-Target-URI: {address}\r\nWARC-Payload-Digest: sha256:{digest}\r\n{more}"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return head.encode() + block + _END


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            out = []
            for row in batch.slice(first, 500).to_pylist():
                pack = zlib.compressobj(4, zlib.DEFLATED, 31)
                out.append(pack.compress(record(row["id"], row["url"], row["digest"], row["payload"], row["first"])) + pack.flush())
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["member"])


def _parse(data: bytes, at: int) -> tuple[dict, int] | str:
    """The record whose version line stands at ``at`` and its end, or what is wrong with it."""
    if not _VERSION.match(data, at):
        return "no version line"
    body = data.find(_END, at) + 4
    if body < 4:
        return "headers don't end"
    head = {}
    for line in data[at : body - 4].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            return "malformed header"
        head[name.strip().lower()] = value.strip().decode("utf-8", "replace")
    size = head.get(b"content-length", "")
    if not re.fullmatch(r"[0-9]{1,18}", size):
        return "no block length"
    end = body + int(size)
    if data[end : end + 4] != _END:
        return "wrong block length"
    http, _, payload = data[body:end].partition(_END)
    kind, digest = head.get(b"warc-type", ""), head.get(b"warc-payload-digest", "").removeprefix("sha256:")
    is_http = head.get(b"content-type", "").startswith("application/http")
    if not is_http:
        payload = data[body:end]
    if kind == "response" and re.fullmatch("[0-9a-f]{64}", digest) and hashlib.sha256(payload).hexdigest() != digest:
        return "wrong payload digest"
    length = len(payload)
    if kind == "revisit":
        declared = re.search(rb"(?i)\r\ncontent-length: *([0-9]{1,18})", http)
        length, payload = (int(declared[1]) if declared else None), None
    page = lambda name: re.sub(r"^<urn:page:(.*)>$", r"\1", head[name]) or None if name in head else None
    return {
        "record_type": kind, "record_id": page(b"warc-record-id"), "uri": head.get(b"warc-target-uri") or None, "refers_to": page(b"warc-refers-to"),
        "payload_digest": digest or hashlib.sha256(payload or b"").hexdigest(), "payload_bytes": length, "payload": payload,
    }, end + 4


def _unpack(data: bytes, at: int) -> tuple[bytes, list[tuple[int, int]], str | None]:
    """What the gzip member at ``at`` holds up to any damage, (bytes read, bytes given) at each step, and the damage."""
    unpack, parts, place, given, steps = zlib.decompressobj(31), [], at, 0, []
    width = 1 << 16
    while not unpack.eof and place < len(data):
        before = unpack.copy() if width > 1 else None
        try:
            parts.append(unpack.decompress(data[place : place + width]))
        except zlib.error:
            if before is None:
                return b"".join(parts), steps, "damaged gzip member"
            unpack, width = before, 1  # Up to the damaged byte, what comes out is kept.
            continue
        place, given = min(place + width, len(data)), given + len(parts[-1])
        steps.append((place - len(unpack.unused_data), given))
    return b"".join(parts), steps, None if unpack.eof else "gzip member cut short"


def _read_at(data: bytes, at: int) -> tuple[list[dict], int, str | None]:
    """The rows of the gzip member, or the plain record, at ``at``, where to go on, and what is wrong with the whole.

    A member's sound records are kept, with a row for each gap between them.
    """
    if not data.startswith(_MEMBER, at):
        found = _parse(data, at)
        return ([], at + 1, found) if isinstance(found, str) else ([found[0]], found[1], None)
    plain, steps, damage = _unpack(data, at)
    rows, inner, sound, problem = [], 0, 0, None
    while inner < len(plain):
        found = _parse(plain, inner)
        if not isinstance(found, str):
            rows.append(found[0])
            inner = sound = found[1]
            continue
        problem = problem or found
        following = plain.find(b"WARC/1.", inner + 1)
        if (following >= 0 or not damage) and not (rows and "problem" in rows[-1]):
            rows.append({"problem": found})
        inner = following if following >= 0 else len(plain)
    if not sound and (damage or problem):
        return [], at + 1, damage or problem
    if damage:
        return rows, max([at + 1, *(read for read, given in steps if given <= sound)]), damage
    return rows, steps[-1][0], None


def salvage(data: bytes) -> Iterator[dict]:
    """All sound records of an archive in order, and a row with ``problem`` for each gap between them.

    Archives may be gzip, plain or mixed. Zero bytes between records are padding.
    Records and gaps within a gzip member carry the member's offsets. Of a
    damaged member, the records that pass their own checks are kept, and the
    member is listed as a gap too.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        if gap is None and data[at] == 0:
            at += 1
            continue
        rows, after, damage = _read_at(data, at)
        if gap is not None and (rows or damage is None):
            yield {"start": gap, "end": at, "problem": problem}
            gap = None
        for row in rows:
            yield row | {"start": at, "end": after}
        if damage is None:
            at = after
            continue
        if gap is None:
            gap, problem = at, damage
        following = _START.search(data, after)
        at = following.start() if following else len(data)
    if gap is not None:
        yield {"start": gap, "end": len(data), "problem": problem}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, and one row with a ``problem`` for each unreadable gap.

    Gaps carry the archive's name and the first and last offset, so that they
    can be logged or fetched again; their record columns are NULL. Empty files
    give no rows. A file is read by one task, which holds it whole: keep
    archives to some hundred megabytes, as is usual.
    """
    names = [c.split(" ")[0] for c in RECORD.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(found: list[dict]) -> pa.RecordBatch:
            types = [pa.int64() if n in ("start", "end", "payload_bytes") else pa.binary() if n == "payload" else pa.string() for n in names]
            return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in found], t) for n, t in zip(names, types, strict=True)], names)

        for files in batches:
            for name, content in zip(files.column(0), files.column(1), strict=True):
                found, held = [], 0
                for row in salvage(content.as_py()):
                    found.append(row | {"archive": name.as_py()})
                    held += len(row.get("payload") or b"")
                    if held > 1 << 22 or len(found) == 5_000:
                        yield batch(found)
                        found, held = [], 0
                if found:
                    yield batch(found)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(rows, RECORD)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared folder, read them back, and return one row per page."""
    path = shared_dir(pages.sparkSession, "archives")
    write_archives(pages, path)
    read = read_archives(pages.sparkSession, path).where("problem IS NULL")
    kind = pages.schema["page_id"].dataType
    return read.select(F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
