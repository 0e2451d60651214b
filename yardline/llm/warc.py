"""Write pages to WARC archives and read such archives in one pass.

Each record is a gzip member of its own.  Pages whose payload another page
already has become revisit records, which refer to that page and hold no
payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.llm.common import stored

CHUNK = 1 << 18
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def sha1_name(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _head(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record; a page that ``refers_to`` another is a revisit and leaves its payload out."""
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    head = _head("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else REVISIT,
        "WARC-Block-Digest": f"sha1:{sha1_name(block)}",
        "WARC-Payload-Digest": f"sha1:{sha1_name(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    })
    return zlib.compress(head + block + b"\r\n\r\n", wbits=31)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write an archive for each partition of ``pages``; returns the list of archives (``path, records``).

    Of pages with equal payloads, the one with the smallest id is a response and
    the others revisit it.  A null text is an empty payload.  Pages without an
    id, and rows that repeat the id and payload of a response, are responses.
    A task that runs twice leaves a second file, which the list does not name.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.encode(html_col, "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    keys = rows.select("id", "digest")
    firsts = keys.groupBy("digest").agg(F.min("id").alias("refers_to"))
    # Only ids and digests meet on the digest, which many pages may share; payloads are dealt out by page.
    revisits = keys.join(firsts, "digest").where("id != refers_to").distinct()
    ready = rows.join(revisits, ["id", "digest"], "left").select("id", "url", "payload", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        count = 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, payload, refers_to in zip(*batch.columns):
                    out.write(record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date))
                    count += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    return stored(ready.mapInArrow(write, "path string, records long"), "archives")


def members(source) -> Iterator[bytes]:
    """The content of each gzip member of a stream, read a chunk at a time."""
    data = source.read(CHUNK)
    while data:
        unzip, parts = zlib.decompressobj(wbits=31), []
        while not unzip.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            parts.append(unzip.decompress(data))
            data = unzip.unused_data if unzip.eof else source.read(CHUNK)
        yield b"".join(parts)
        data = data or source.read(CHUNK)


def _fields(head: bytes, encoding: str = "utf-8") -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode(encoding, "replace").split("\r\n")[1:])
    return {key.strip().lower(): value.strip() for key, _, value in pairs}


def _page(urn: str | None) -> int | None:
    """The page that one of our record ids names; other archives name their records differently."""
    number = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(number[1]) if number else None


def _agrees(named: str | None, data: bytes) -> bool:
    """Whether ``data`` has this digest; one that is missing or not a SHA-1 in base 32 is not judged."""
    kind, _, digest = (named or "").partition(":")
    return kind.lower() != "sha1" or len(digest) != 32 or digest.upper() == sha1_name(data)


def parse(member: bytes) -> dict | None:
    """A response's or revisit's fields and payload, or None for records of other types.

    Digests, the address and the length that the page's server gave may be
    missing.  Raises ValueError where those present do not agree.
    """
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = int(fields["content-length"])
    block, end = rest[:size], rest[size:]
    if len(block) < size or end != b"\r\n\r\n" or not _agrees(fields.get("warc-block-digest"), block):
        raise ValueError(f"damaged record {fields.get('warc-record-id')}")
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = block.partition(b"\r\n\r\n")
    length = _fields(http, "latin-1").get("content-length", "")
    length = int(length) if length.isdigit() else None if kind == "revisit" else len(payload)
    if kind == "response" and (len(payload) != length or not _agrees(digest, payload)):
        raise ValueError(f"damaged payload {fields.get('warc-record-id')}")
    digest = digest.partition(":")[2] if digest else sha1_name(payload) if kind == "response" else None
    return {"page_id": _page(fields.get("warc-record-id")), "url": fields.get("warc-target-uri"),
            "record_type": kind, "refers_to": _page(fields.get("warc-refers-to")),
            "payload_bytes": length, "payload_digest": digest, "payload": payload}


def read_archives(archives: DataFrame, payload: bool = False) -> DataFrame:
    """A row for each response and revisit in the listed archives (column ``path``).

    Each archive is read from start to end, and there are as many tasks as
    archives.  ``payload`` adds the bytes that the record holds: none for a revisit.
    """
    schema = RECORDS + (", payload binary" if payload else "")
    names = [part.split()[0] for part in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            system, name = FileSystem.from_uri(path)
            rows, size = [], 0
            with system.open_input_stream(name, compression=None) as source:
                for member in members(source):
                    if (row := parse(member)) is None:
                        continue
                    rows.append({n: row[n] for n in names})
                    size += len(member) if payload else 200
                    if size > 64 * CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(n, kinds[t]) for n, t in (part.split() for part in schema.split(", "))])
    # With a number given, Spark keeps these few short rows apart instead of merging them into one task.
    return archives.select("path").repartition(max(archives.count(), 1)).mapInArrow(read, schema)
