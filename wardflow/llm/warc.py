"""Web archives (WARC 1.1): pages written as gzip members, one for each record, and read back.

A page whose payload equals that of a page with a smaller id becomes a revisit record, which
refers to that page and holds no payload. Archives are written by the tasks through the file
system of the target folder's address. Every attempt of a task uses new file names, and only
names that a finished task returns count, so repeated or lost attempts do no harm.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 18
#: A new archive begins after so many compressed bytes.
ARCHIVE_BYTES = 64 << 20
#: Parts into which the pages of one payload are dealt for writing.
SPREAD = 32
#: Tasks that archives are dealt to for reading, at most.
MOST_READERS = 10_000

RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _place(address: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of an address such as ``file:/x``, ``hdfs://host/x``, ``s3a://x`` or ``/x``."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", address)))


def record(page_id: int | None, url: str | None, html: bytes, first: int | None, date: str) -> bytes:
    """One gzip member: a response with the payload, or a revisit if ``first`` is another page."""
    revisit = first != page_id
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = head if revisit else head + html
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{_sha1(html)}",
        "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "WARC-Profile": _REVISIT if revisit else None,
        "WARC-Refers-To": f"<urn:page:{first}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record for each page into archives below ``folder``: ``path``, ``records``.

    ``pages`` has page_id, url and html; a null html is an empty payload, a null url is left out,
    other columns are ignored. A page without an id has a record too, to which no other refers,
    and a repeated row is written again. Write the result once and use what was
    written: each evaluation writes new archives.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url"), F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    keyed = pages.withColumn("digest", F.sha1("html"))
    # One payload may be that of very many pages: its rows are spread over several tasks.
    copied = keyed.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    firsts = copied.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    spread = keyed.withColumn("spread", F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD)).cast("int"))
    rows = spread.join(firsts, ["digest", "spread"], "left").select("page_id", "url", "html", F.coalesce("first", "page_id").alias("first"))
    return rows.mapInArrow(_writer(folder, date), "path string, records long")


def _writer(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, n = None, "", 0
        store, base = _place(folder)
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    store.create_dir(base, recursive=True)
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out, path, n = store.open_output_stream(f"{base}/{name}", compression=None), f"{folder}/{name}", 0
                out.write(record(*(batch.column(k)[i].as_py() for k in range(4)), date))
                n += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    return run


def members(read: Callable[[int], bytes]) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one at a time. Raises EOFError if the last one
    is cut off and zlib.error if one is damaged."""
    data = read(_CHUNK)
    while data:
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            if not data:
                raise EOFError("the archive ends inside a record")
            parts.append(unpack.decompress(data))
            data = unpack.unused_data if unpack.eof else read(_CHUNK)
        yield b"".join(parts)
        data = data or read(_CHUNK)


def parse(member: bytes, payload: bool = True) -> tuple:
    """The columns of ``RECORDS`` for one record. Raises ValueError if its length or a digest is
    not what its header says."""
    head, _, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.lower(): v.strip() for k, v in (line.split(":", 1) for line in lines)}
    block = rest[: int(fields["content-length"])]
    if not version.startswith("WARC/") or rest[len(block) :] != b"\r\n\r\n" or len(block) != int(fields["content-length"]):
        raise ValueError(f"record {fields.get('warc-record-id')}: wrong length")
    http, _, body = block.partition(b"\r\n\r\n")
    digest, response = fields["warc-payload-digest"], fields["warc-type"] == "response"
    if fields["warc-block-digest"] != f"sha1:{_sha1(block)}" or response and digest != f"sha1:{_sha1(body)}":
        raise ValueError(f"record {fields['warc-record-id']}: wrong digest")
    page = lambda name: int(found[1]) if (found := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    return page("warc-record-id"), fields.get("warc-target-uri"), size, digest.removeprefix("sha1:"), fields["warc-type"], page("warc-refers-to"), body if payload and response else None


def read_archives(archives: DataFrame, payload: bool = True) -> DataFrame:
    """All records of the archives named in column ``path``, columns as in ``RECORDS``. Each
    archive is read in order by one task, a record at a time. Without ``payload``, lengths and
    digests are still verified, but the payload column is null."""
    schema = archives.sparkSession.createDataFrame([], RECORDS).schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(n, pa.int64() if n in ("page_id", "payload_bytes", "refers_to") else pa.binary() if n == "payload" else pa.string()) for n in names])
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds.types, strict=True)], schema=kinds)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, at = _place(path)
                rows, held = [], 0
                with store.open_input_stream(at, compression=None) as stream:
                    for member in members(stream.read):
                        rows.append(parse(member, payload))
                        held += len(rows[-1][-1] or b"") + 200
                        if held > 8 << 20:
                            yield pack(rows)
                            rows, held = [], 0
                if rows:
                    yield pack(rows)

    # A number given here keeps Spark from putting many short rows, each a whole archive, into one task.
    return archives.select("path").repartition(max(1, min(archives.count(), MOST_READERS)), "path").mapInArrow(run, schema)
