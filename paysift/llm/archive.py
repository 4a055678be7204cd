"""Web archives (WARC) packaged in ZIP files, written and read by Spark tasks.

A package holds two stored, that is uncompressed, members: the WARC file, whose records are
gzip-compressed one by one, and an index with the place of each record. Because members are
stored, a record can be read by its byte range in the package. The reader finds the members from
the ZIP central directory, in its classic or ZIP64 form, takes the index, spreads the record
ranges over all tasks and reads just those; nothing is unpacked to disk.

Packages live in any file system that pyarrow reaches by URI (file, hdfs, s3, gs).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.text import slices
from paysift.session import cut_lineage, fresh_dir
from paysift.sources.tables import table

#: Names of the package's members, and how a page is named in record headers.
DATA, INDEX, PAGE = "archive/data.warc.gz", "indexes/index.tsv", "urn:page:"
#: Payloads from this size on are archived once; later records refer to the first.
REVISIT_BYTES = 1000
#: Bytes of neighbouring records that are read at once, and such ranges that a task reads.
RANGE_BYTES, TASK_RANGES = 4 << 20, 8
_DIGEST = "WARC-Payload-Digest"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; Spark's names of S3 mean the same store."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", uri))


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers but not the payload. Without page_id the record has a random name."""
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"{PAGE}{page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{name}>",
            "WARC-Date": date, "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
            "WARC-Refers-To": None if refers_to is None else f"<{PAGE}{refers_to}>",
            "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            _DIGEST: f"sha1:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields, lower-case names, and what follows the empty line."""
    head, _, rest = block.partition(b"\r\n\r\n")
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}, rest


def _parsed(record: bytes) -> dict:
    head, rest = _headers(record)
    http, payload = _headers(rest[: int(head["content-length"])])
    page = lambda name: int(head[name].strip("<>").removeprefix(PAGE)) if head.get(name, "").startswith(f"<{PAGE}") else None
    whole = head["warc-type"] == "response"
    digest = hashlib.sha1(payload).hexdigest() if whole else base64.b32decode(head[_DIGEST.lower()].removeprefix("sha1:")).hex()
    return {"page_id": page("warc-record-id"), "url": head.get("warc-target-uri"), "record_type": head["warc-type"],
            "refers_to": page("warc-refers-to"), "payload_bytes": len(payload) if whole else int(http["content-length"]),
            "payload_digest": digest, "payload": payload if whole else None}


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """(offset, length) of each stored member's bytes, from the package's central directory."""
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 22 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive: it has no end of central directory")
    length, at = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":  # ZIP64: the sizes stand in a record of their own
        (record,) = struct.unpack_from("<Q", tail, end - 12)
        length, at = struct.unpack_from("<QQ", file.read_at(56, record), 40)
    directory, found, pos = file.read_at(length, at), {}, 0
    while pos < length:
        method, = struct.unpack_from("<H", directory, pos + 10)
        packed, full = struct.unpack_from("<II", directory, pos + 20)
        n_name, n_extra, n_comment = struct.unpack_from("<HHH", directory, pos + 28)
        (offset,) = struct.unpack_from("<I", directory, pos + 42)
        name = directory[pos + 46 : pos + 46 + n_name].decode()
        extra, k = directory[pos + 46 + n_name : pos + 46 + n_name + n_extra], 0
        while k + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, k)
            if kind == 1:  # 64-bit values of the fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                full, packed, offset = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
            k += 4 + n
        if method == zipfile.ZIP_STORED:
            n_name_local, n_extra_local = struct.unpack("<HH", file.read_at(4, offset + 26))
            found[name] = (offset + 30 + n_name_local + n_extra_local, packed)
        pos += 46 + n_name + n_extra + n_comment
    return found


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archive every page into packages under ``folder``; returns (package, records).

    Of pages with equal payloads of REVISIT_BYTES or more, the one with the largest page_id is a
    response and the others revisit it. Ids may be null or repeated; each row gets one record. A null html is an empty payload, a null url is left
    out. Each task writes packages under new names and only those of finished tasks are
    returned, so a lost executor leaves nothing wrong behind. Other columns are not archived.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"))
    content = pages.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", F.sha2("html", 256).alias("content"))
    kept = content.groupBy("content").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = content.join(kept, "content").where("refers_to is not null and not page_id <=> refers_to") \
                      .select(F.col("page_id").alias("page"), "content", "refers_to").distinct()
    same = F.col("page_id").eqNullSafe(F.col("page")) & (F.when(F.octet_length("html") >= REVISIT_BYTES, F.sha2("html", 256)) == F.col("content"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = slices(batches, "html")
        batch = next(batches, None)
        if batch is None:
            return
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        name, index, at = f"{uuid.uuid4().hex}.zip", [], 0
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as data:
                while batch is not None:
                    for row in batch.to_pylist():
                        packed = gzip.compress(_record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"], date), 6, mtime=0)
                        data.write(packed)
                        index.append(f"{at}\t{len(packed)}\n")
                        at += len(packed)
                    batch = next(batches, None)
            package.writestr(INDEX, "".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(index)])], ["package", "records"])

    return cut_lineage(pages.join(revisits, same, "left").select("page_id", "url", "html", "refers_to").mapInArrow(write, "package string, records long"), "packages")


def read_archives(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the packages named in column ``package``.

    Returns page_id, url, record_type, refers_to, payload_bytes, payload_digest (lower-case hex
    SHA-1) and, if asked for, the payload, which is null for revisits. Size and digest are those
    of the full payload: measured for responses, taken from the headers for revisits.
    """
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for package in batch.column("package").to_pylist():
                store, path = _open(package)
                with store.open_input_file(path) as file:
                    found = members(file)
                    start, length = found[INDEX]
                    rows = [tuple(map(int, x.split())) for x in io.BytesIO(file.read_at(length, start))]
                out, held = [], []
                for offset, size in rows:
                    if held and offset + size - held[0][0] > RANGE_BYTES:
                        out, held = [*out, held], []
                    held.append((offset, size))
                out += [held] if held else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array([package] * len(out), pa.string()), pa.array([found[DATA][0] + x[0][0] for x in out], pa.int64()),
                     pa.array([[n for _, n in x] for x in out], pa.list_(pa.int64()))], ["package", "start", "sizes"])

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    fields = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), *[("payload", pa.binary())] * payloads])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _open(row["package"])
                with store.open_input_file(path) as file:
                    data = file.read_at(sum(row["sizes"]), row["start"])
                records, at = [], 0
                for size in row["sizes"]:
                    records.append(_parsed(gzip.decompress(data[at : at + size])))
                    at += size
                yield pa.RecordBatch.from_pylist(records, fields)

    found = cut_lineage(packages.select("package").mapInArrow(ranges, "package string, start long, sizes array<long>"), "ranges")
    # These rows are tiny and what they stand for is not, so the number of tasks is set and not left to their size.
    n = found.count()
    tasks = max(n // TASK_RANGES, min(n, 4 * packages.sparkSession.sparkContext.defaultParallelism), 1)
    spread = found.repartition(tasks, "package", "start")
    return spread.mapInArrow(read, schema + ", payload binary" * payloads)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, equal payloads once, and report each page's record as read back."""
    packages = write_archives(table(spark, base_dir, "pages"), fresh_dir(spark, "archives"))
    return read_archives(packages, payloads=False) \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
