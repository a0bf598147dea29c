"""WARC archives written from and read back as a table of payload chunks.

A record's payload may be larger than a task's memory should hold more than once,
so it travels as rows of ``(record_id, chunk_no, chunk)``.  The writer compresses
chunk after chunk into the archive; the reader yields chunk rows again, each with
the bytes and the SHA-256 digest of the payload so far.  Neither joins a record's
chunks in Python memory.

``plan_records`` decides which records carry a payload: of equal payloads of at
least ``min_revisit_bytes`` only the one with the smallest id does, and the others
are ``revisit`` records that name it.  A payload that a third of all pages share is
spread over ``SALTS`` tasks.

Each task writes files with names of its own and reports them once it is done.
Files of a failed task are never reported, so a reader of the reported list sees
every record once.  Null payloads are empty.  Null addresses leave the address
out.  Ids must be unique and not null.  An empty table gives no archives.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.session import materialize, scratch_path, ship_package

CHUNK_BYTES = 1 << 20
FILE_BYTES = 1 << 30
MIN_REVISIT_BYTES = 100
SALTS = 16
ARCHIVE_SCHEMA = "path string, records long"
CHUNK_SCHEMA = ("record_id long, record_type string, refers_to long, uri string, declared_digest string, "
                "declared_bytes long, chunk_no int, is_last boolean, chunk binary, bytes_so_far long, digest_so_far string")


def plan_records(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Per ``record_id``: ``payload_bytes``, ``payload_digest`` and ``refers_to`` (null for a response).

    ``pages`` has ``record_id`` and the binary ``payload``.
    """
    payload = F.coalesce("payload", F.lit("").cast("binary"))
    digests = materialize(pages.select("record_id", F.octet_length(payload).cast("long").alias("payload_bytes"),
                                       F.sha2(payload, 256).alias("payload_digest")), "payload-digests")
    firsts = (digests.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest")
              .agg(F.min("record_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
              .select("payload_digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    salted = digests.withColumn("salt", F.pmod(F.xxhash64("record_id"), F.lit(SALTS)).cast("int"))
    return salted.join(firsts, ["payload_digest", "salt"], "left").select(
        "record_id", "payload_bytes", "payload_digest", F.when(F.col("first") != F.col("record_id"), F.col("first")).alias("refers_to"))


def payload_chunks(pages: DataFrame, plan: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk rows of all records, those of one record in order and in one partition; a revisit has one empty chunk."""
    empty = F.lit("").cast("binary")
    payload = F.when(F.col("refers_to").isNull(), F.coalesce("payload", empty)).otherwise(empty)
    parts = F.transform(F.sequence(F.lit(0), F.greatest(F.ceil(F.octet_length(payload) / chunk_bytes) - 1, F.lit(0)).cast("int")),
                        lambda i: F.substring(payload, i * chunk_bytes + 1, F.lit(chunk_bytes)))
    return pages.join(plan, "record_id").select(
        "record_id", "uri", "refers_to", "payload_bytes", "payload_digest", F.posexplode(parts).alias("chunk_no", "chunk"))


def _record_uri(record_id: int) -> str:
    return f"<urn:record:{record_id}>"


def _record_head(row: dict, date: str) -> bytes:
    """Headers of a record, up to where its payload begins."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    revisit = row["refers_to"] is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_uri(row['record_id'])}",
             f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha256:{row['payload_digest']}",
             f"Content-Length: {len(http) + (0 if revisit else row['payload_bytes'])}"]
    if row["uri"] is not None:
        # White space and control characters would end the header line.
        uri = re.sub(r"[\x00-\x20\x7f-\x9f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), row["uri"])
        lines.append(f"WARC-Target-URI: {uri}")
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_record_uri(row['refers_to'])}"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(chunks: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write chunk rows as compressed WARC files below ``folder``; returns the table of complete files."""
    ship_package(chunks.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        path = out = packer = None
        records = 0
        for batch in batches:
            payloads = batch.column("chunk")
            for i, row in enumerate(batch.drop_columns(["chunk"]).to_pylist()):
                if row["chunk_no"] == 0:
                    if out is not None:
                        out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                        if out.tell() >= file_bytes:
                            out.close()
                            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})
                            out, records = None, 0
                    if out is None:
                        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                        out = store.open_output_stream(f"{base}/{path.rsplit('/', 1)[1]}", compression=None)
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                    out.write(packer.compress(_record_head(row, date)))
                    records += 1
                out.write(packer.compress(payloads[i].as_buffer()))
        if out is not None:
            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return materialize(chunks.mapInArrow(written, ARCHIVE_SCHEMA), "archives")


def _headers(stream) -> dict[str, str]:
    """Header lines up to the empty one, names in lower case."""
    found = {}
    while line := stream.readline().strip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _number(uri: str | None) -> int | None:
    return int(uri.strip("<>").rsplit(":", 1)[1]) if uri else None


def _records(stream, chunk_bytes: int) -> Iterator[tuple]:
    while stream.readline():
        head = _headers(stream)
        block_start = stream.tell()
        stream.readline()
        http = _headers(stream)
        left = int(head["content-length"]) - (stream.tell() - block_start)
        seen, number, digest = 0, 0, hashlib.sha256()
        while True:
            chunk = stream.read(min(left, chunk_bytes))
            if left and not chunk:
                raise EOFError(f"record {head['warc-record-id']} is cut off")
            left -= len(chunk)
            seen += len(chunk)
            digest.update(chunk)
            yield (_number(head["warc-record-id"]), head["warc-type"], _number(head.get("warc-refers-to")), head.get("warc-target-uri"),
                   head["warc-payload-digest"].removeprefix("sha256:"), int(http["content-length"]), number, left == 0, chunk, seen,
                   digest.hexdigest())
            number += 1
            if not left:
                break
        stream.read(4)


def read_archives(spark: SparkSession, archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk rows of every record in the listed files (column ``path``)."""
    ship_package(spark)
    names = [part.split()[0] for part in CHUNK_SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.binary(),
             pa.int64(), pa.string()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, base = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_stream(base, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in _records(stream, chunk_bytes):
                        rows.append(row)
                        held += len(row[8]) + 500
                        if held >= 4 * chunk_bytes:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    # One file per task: archives are large and cannot be split.
    return archives.select("path").repartition(max(archives.count(), 1), "path").mapInArrow(read, CHUNK_SCHEMA)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all ``pages`` (``record_id``, ``uri``, ``payload``) to a fresh folder; returns the table of files."""
    plan = materialize(plan_records(pages), "record-plan")
    return write_archives(payload_chunks(pages, plan), scratch_path(pages.sparkSession, "warc"))
