"""WARC records in ZIP-packaged archives: writing pages and reading them back by ranges.

An archive is a ZIP file with two stored (uncompressed) members: the records, each
a gzip member of its own, and an index of their offsets.  The reader takes the ZIP
directory and the index and then reads just the records' bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendfold.llm.stores import RangeReader, spread, write_file
from trendfold.llm.word_hash import text_slices
from trendfold.llm.zip_directory import data_offset, members
from trendfold.sources.tables import Workspace

#: An archive is closed once its records take this many bytes.
ARCHIVE_BYTES = 1 << 24
#: Bytes of neighbouring records read at a time.
READ_BYTES = 1 << 22
#: Shorter payloads are stored even if an equal one exists: a reference would save nothing.
LEAST_SHARED_BYTES = 100
RECORDS, INDEX = "archive/records.warc.gz", "indexes/records.jsonl"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: The mandatory record date where the table gives no time of capture.
NO_DATE = "1970-01-01T00:00:00Z"


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the least ``page_id`` with the same payload, for every later page that repeats one.

    Only the digests of repeated payloads are gathered; their table is small beside
    the pages, and Spark sends it to every task or shuffles by digest as its size allows.
    """
    sized = pages.withColumn("digest", F.sha2(F.encode("html", "UTF-8"), 256))
    long_enough = F.octet_length("html") >= LEAST_SHARED_BYTES
    repeated = (
        sized.where(long_enough).groupBy(F.col("digest").alias("first_digest"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    repeated = Workspace(pages.sparkSession).materialize(repeated, "repeated_payloads")
    later = ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return (
        sized.join(repeated, F.col("digest") == F.col("first_digest"), "left")
        .select("page_id", "url", "html", F.when(later & F.col("first_id").isNotNull(), F.col("first_id")).alias("refers_to"))
    )


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: the page's response, or a revisit that names the record with its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    name = lambda key: f"<urn:page:{'' if key is None else key}>"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Date": NO_DATE,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def pack_archive(records: list[bytes], index: list[dict]) -> bytes:
    """A ZIP file of the two stored members."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        with archive.open(RECORDS, "w", force_zip64=True) as member:
            for record in records:
                member.write(record)
        archive.writestr(INDEX, "".join(json.dumps(row) + "\n" for row in index))
    return out.getvalue()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row (``page_id``, ``url``, ``html``, ``refers_to``); one row per archive: ``path``, ``n_records``.

    Null html is an empty payload.  The result must be written before use, since
    computing it again writes the archives again.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, records, index, held = TaskContext.get().partitionId(), [], [], 0

        def close() -> pa.RecordBatch:
            path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.zip"
            write_file(path, pack_archive(records, index))
            return pa.RecordBatch.from_pylist([{"path": path, "n_records": len(index)}])

        for batch in batches:
            for piece in text_slices(batch, "html"):
                for row in piece.to_pylist():
                    record = page_record(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"])
                    packed = gzip.compress(record, compresslevel=4, mtime=0)
                    index.append({"offset": held, "length": len(packed)})
                    records.append(packed)
                    held += len(packed)
                    if held >= ARCHIVE_BYTES:
                        yield close()
                        records, index, held = [], [], 0
        if records:
            yield close()

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string, n_records long")


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC fields, HTTP fields and payload of one record."""

    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, _, rest = record.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def archive_records(path: str) -> Iterator[bytes]:
    """The records of one archive, read in runs of about ``READ_BYTES``."""
    with RangeReader(path) as reader:
        found = members(reader)
        index_at, records_at = data_offset(reader, found[INDEX]), data_offset(reader, found[RECORDS])
        rows = [json.loads(line) for line in reader.read(index_at, found[INDEX].size).splitlines()]
        at = 0
        while at < len(rows):
            begin, to = rows[at]["offset"], at + 1
            while to < len(rows) and rows[to]["offset"] + rows[to]["length"] - begin <= READ_BYTES:
                to += 1
            run = reader.read(records_at + begin, rows[to - 1]["offset"] + rows[to - 1]["length"] - begin)
            for row in rows[at:to]:
                yield gzip.decompress(run[row["offset"] - begin : row["offset"] - begin + row["length"]])
            at = to


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives in ``path``: ids, url, type, size and digest of the full payload, payload.

    A revisit's ``payload`` is null; its size and digest are those of the payload it
    refers to, as its own header states them.  A response whose payload does not
    match its stated digest raises an error.
    """

    def key(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                for record in archive_records(path):
                    warc, http, payload = parse_record(record)
                    digest, full = warc["WARC-Payload-Digest"].removeprefix("sha256:"), warc["WARC-Type"] == "response"
                    if full and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record {warc['WARC-Record-ID']} in {path}")
                    rows.append({
                        "page_id": key(warc["WARC-Record-ID"]), "url": warc["WARC-Target-URI"],
                        "record_type": warc["WARC-Type"], "refers_to": key(warc.get("WARC-Refers-To")),
                        "payload_bytes": int(http["Content-Length"]), "payload_digest": digest,
                        "payload": payload if full else None,
                    })
                    held += len(payload)
                    if held >= READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ])
    columns = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return spread(archives.select("path")).mapInArrow(read, columns)


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to archives, read them back, and describe each record."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    space = Workspace(spark)
    written = space.materialize(write_archives(mark_revisits(pages), space.path("archives")), "archive_list")
    return read_archives(written).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
