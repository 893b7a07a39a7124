"""Web archives: WARC files with segmented records, chunked bodies and revisits.

Writing stores each distinct payload once. Later captures of the same payload become ``revisit`` records
that name its digest. A long record is cut into segments: the first keeps the record's type, the rest
are ``continuation`` records that name it as their origin. Reading groups segments by origin, puts
them in order, checks the total length, and decodes the chunked transfer coding of the HTTP message.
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

from starload.llm.files import new_file, open_store
from starload.llm.tables import read, store
from starload.session import work_dir

_READ = 1 << 20
_CHUNK = re.compile(rb"[0-9a-fA-F]+[ \t]*(?:;[^\r\n]*)?\r\n")
#: Types of records that are captures of pages. Requests, crawl notes and the like are passed over.
_CAPTURES = ("response", "revisit", "resource")


def chunked(body: bytes, size: int = 4096) -> bytes:
    """The chunked transfer coding of an HTTP body."""
    parts = (body[i : i + size] for i in range(0, len(body), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(data: bytes) -> bytes:
    """Undo the chunked transfer coding; chunk extensions and trailers are skipped."""
    out, at = [], 0
    while True:
        end = data.index(b"\r\n", at)
        size = int(data[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        part = data[end + 2 : end + 2 + size]
        if len(part) < size or data[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("the chunked body is cut off")
        out.append(part)
        at = end + 4 + size


def record_payload(block: bytes, digest: str | None = None) -> bytes:
    """What a record captured, checked against its digest: the decoded body of an HTTP response, or else the whole block.

    Some archives keep the header of the chunked coding but hold the body decoded, and some take digests of the coded body. So the body
    is taken as it is if it isn't chunked, and either form may match the digest.
    """
    head, _, body = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    fields = {k.strip().lower(): v.strip().lower() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    payload = body
    if fields.get(b"transfer-encoding") == b"chunked" and _CHUNK.match(body):
        payload = unchunked(body)
    if digest and not matches(payload, digest) and not matches(body, digest):
        raise ValueError("a payload does not match its digest")
    return payload


def matches(payload: bytes, digest: str) -> bool:
    """Whether a labelled digest (``sha1:...``), in hexadecimal or base 32, is that of the payload.

    Digests by an unknown algorithm can't be checked and count as right. A digest without a label is a SHA-256.
    """
    label, _, value = digest.rpartition(":")
    name = label.lower().replace("-", "") or "sha256"
    if name not in ("md5", "sha1", "sha256", "sha384", "sha512"):
        return True
    found = hashlib.new(name, payload).digest()
    return value.lower() == found.hex() or value.upper().rstrip("=") == base64.b32encode(found).decode().rstrip("=")


def _member(fields: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    lines = [b"WARC/1.1", *(f"{k}: {v}".encode() for k, v in fields.items() if v is not None)]
    lines.append(b"Content-Length: %d" % len(block))
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _one_line(text: str | None) -> str | None:
    return None if text is None else "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in text)


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 100, segment: int = 16_384) -> DataFrame:
    """Write a record for each page, one archive per partition; returns the list of archives (``file``).

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. The payload is the html in UTF-8, null counting as
    empty. Of pages with equal payloads of ``least_revisit`` bytes or more, that with the least page_id is a
    ``response`` and the others are revisits; rows that repeat that page_id are all responses, and so are all when none has an id. Records
    longer than ``segment`` bytes are segmented. The list names only files of tasks that succeeded.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )
    first = (
        rows.where(F.octet_length("payload") >= least_revisit)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    revisit = F.coalesce(F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")), F.lit(False))
    planned = rows.join(first, "digest", "left").select("page_id", "url", "payload", "digest", revisit.alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, uri, number = None, new_file(folder, ".warc.gz"), 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    system, path = open_store(uri)
                    system.create_dir(path.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(path, compression=None)
                number += 1
                name = uri.rpartition("/")[2].partition(".")[0]
                out.write(_records(row, f"<urn:x-archive:{name}:{number}>", segment))
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([{"file": uri}])

    return store(planned.mapInArrow(write, "file string"), "archive-list")


def _records(row: dict, record: str, segment: int) -> bytes:
    fields = {
        "WARC-Type": "revisit" if row["revisit"] else "response",
        "WARC-Record-ID": record,
        "WARC-Target-URI": _one_line(row["url"]),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "X-Page-ID": row["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
    if row["revisit"]:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        return _member(fields | {"WARC-Profile": profile}, head + b"\r\n")
    message = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(row["payload"])
    parts = [message[i : i + segment] for i in range(0, len(message), segment)]
    if len(parts) == 1:
        return _member(fields, message)
    out = [_member(fields | {"WARC-Segment-Number": 1}, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        more = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{record[:-1]}:{number}>",
            "WARC-Segment-Origin-ID": record,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(message) if number == len(parts) else None,
        }
        out.append(_member(more, part))
    return b"".join(out)


def read_members(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields (names in lower case) and block of each record of an archive, one at a time."""
    system, path = open_store(uri)
    with system.open_input_stream(path, compression=None) as file:
        data, more = b"", True
        while True:
            unpacker, parts = zlib.decompressobj(31), []
            while not unpacker.eof:
                if not data:
                    data = file.read(_READ)
                    if not data:
                        if parts:
                            raise ValueError(f"{uri} ends inside a record")
                        return
                parts.append(unpacker.decompress(data))
                data = unpacker.unused_data
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            lines = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
            fields = {name.strip().lower(): value.strip() for name, _, value in lines}
            yield fields, rest[: int(fields["content-length"])]


_RECORD = (
    "page_id long, url string, type string, digest string, origin string, number int, total long, block binary"
)


def _read_records(archives: DataFrame, segmented: bool) -> DataFrame:
    """Records as they stand in the archives: either those in one piece or the segments of the others."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("type", pa.string()), ("digest", pa.string())]
            + [("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("block", pa.binary())]
        )
        for batch in batches:
            for uri in batch["file"].to_pylist():
                rows, size = [], 0
                for fields, block in read_members(uri):
                    if ("warc-segment-number" in fields) != segmented:
                        continue
                    if not segmented and fields["warc-type"] not in _CAPTURES:
                        continue
                    page, total = fields.get("x-page-id"), fields.get("warc-segment-total-length")
                    rows.append(
                        {
                            "page_id": None if page is None else int(page),
                            "url": fields.get("warc-target-uri"),
                            "type": fields["warc-type"],
                            "digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
                            "origin": fields.get("warc-segment-origin-id", fields["warc-record-id"]),
                            "number": int(fields.get("warc-segment-number", 1)),
                            "total": None if total is None else int(total),
                            "block": block,
                        }
                    )
                    size += len(block)
                    if size > 4 * _READ:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.repartition(max(1, archives.count()), "file").mapInArrow(scan, _RECORD)


def read_archives(archives: DataFrame) -> DataFrame:
    """All captures in the archives, whole: ``page_id``, ``url``, ``type``, ``digest`` and ``payload``.

    Only segmented records are shuffled. A record with a missing segment or a wrong total length raises an
    error, as does a payload that does not match its digest. A revisit has no payload of its own. ``digest`` is a bare SHA-256, or has its
    algorithm before it (``sha1:...``) where the archive uses another. Records that capture no page are left out.
    """
    columns = ["page_id", "url", "type", "digest"]
    parts = F.sort_array(F.collect_list(F.struct("number", "block", *columns, "total")))
    whole = (F.size("parts") == F.col("last.number")) & (F.col("length") == F.col("last.total"))
    joined = (
        _read_records(archives, True)
        .groupBy("origin")
        .agg(parts.alias("parts"))
        # A record that begins with a continuation lacks its first segment, which is an error.
        .where(F.col("parts")[0]["type"].isin(*_CAPTURES, "continuation"))
        .select(
            *(F.col("parts")[0][c].alias(c) for c in columns),
            "parts",
            F.element_at("parts", -1).alias("last"),
            F.aggregate("parts", F.lit(0).cast("long"), lambda length, part: length + F.octet_length(part["block"])).alias("length"),
        )
        .withColumn(
            "blocks",
            F.when(whole, F.col("parts.block")).otherwise(
                F.raise_error(F.lit("a segmented record is incomplete")).cast("array<binary>")
            ),
        )
    )
    single = _read_records(archives, False).select(*columns, F.array("block").alias("blocks"))
    messages = single.union(joined.select(*columns, "blocks"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for kind, digest, blocks in zip(*(batch[c].to_pylist() for c in ("type", "digest", "blocks")), strict=True):
                payloads.append(None if kind == "revisit" else record_payload(b"".join(blocks), digest))
            yield pa.record_batch([*(batch[c] for c in columns), pa.array(payloads, pa.binary())], names=[*columns, "payload"])

    return messages.mapInArrow(decode, "page_id long, url string, type string, digest string, payload binary")


def capture_list(captures: DataFrame) -> DataFrame:
    """One row per capture, revisits resolved to the response with their payload.

    ``payload_bytes`` and ``payload_digest`` describe the full payload; ``refers_to`` is the response's page_id for revisits.
    """
    rows = store(
        captures.select(
            "page_id", F.octet_length("payload").cast("long").alias("bytes"), "digest", F.col("type").alias("record_type")
        ),
        "captures",
    )
    originals = (
        rows.where("record_type = 'response'")
        .join(rows.where("record_type = 'revisit'").select("digest").distinct(), "digest")
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("bytes").alias("full"))
    )
    return rows.join(originals, "digest", "left").select(
        "page_id",
        F.coalesce("bytes", "full").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original")).alias("refers_to"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages`` in the shared work folder, read the archives back and list the captures."""
    return capture_list(read_archives(write_archives(read(spark, folder, "pages"), work_dir(spark, "archives"))))
