"""Write web pages to indexed WARC 1.1 archives and fetch them by URL with range reads.

Each record is a separate gzip member, so it can be read independently from its offset in the capture index.
"""

import base64
import datetime as dt
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import Batches, split_batches
from shelfcast.llm.capture_index import (
    CaptureIndex,
    capture_key,
    read_domain_captures,
    read_manifest,
    write_index,
)
from shelfcast.llm.task_files import SharedFolder, AtomicFileWriter
from shelfcast.session import materialize
from shelfcast.sources import paths
from shelfcast.sources.paths import Location

_CAPTURE_SCHEMA = "key string, url string, digest string, original string, offset long, length long, file string"
_FETCH_RESULT_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 31
_BATCH_BYTES = 8 << 20
_RECORDS_PER_FILE = 100_000


def write_archive(
    pages: DataFrame,
    folder: Location,
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    lines_per_block: int = 1000,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder, with a capture index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is a ``response`` and the
    others are ``revisit`` records that refer to it. ``captured_at`` defaults to the current time.

    Null HTML is stored as an empty payload, and long pages are not truncated. A null URL is indexed as an empty string,
    and null ids sort first. Duplicate rows each get a record; rows that tie for the largest id are all responses. Other
    columns are ignored. Empty input produces a readable, empty archive.
    """
    spark = pages.sparkSession
    if paths.exists(spark, paths.escape_glob(paths.join(folder, "index", "manifest"))):
        raise FileExistsError(f"There is already an archive in {folder}")
    uri = paths.as_uri(spark, paths.join(folder, "records"))
    schema = _arrow_schema(_CAPTURE_SCHEMA)
    date = (
        (captured_at or dt.datetime.now())
        .astimezone(dt.timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches(batches, "payload", _BATCH_BYTES)
            for row in batch.to_pylist()
        )
        for captures in _write_files(rows, SharedFolder(uri), date, file_bytes):
            yield pa.RecordBatch.from_pylist(captures, schema)

    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    dedup_candidates = hashed_pages.where(F.length("payload") >= min_revisit_bytes)
    payload_counts = dedup_candidates.groupBy("sha1").agg(
        F.max(F.struct("page_id", "url")).alias("first"), F.count("*").alias("copies")
    )
    # Materialize so that Spark can split skewed join partitions when many pages share a payload.
    originals = materialize(payload_counts.where("copies > 1"), "payloads")
    original = F.when(
        ~F.col("page_id").eqNullSafe(F.col("first.page_id")), F.col("first")
    )
    records = hashed_pages.join(originals, "sha1", "left").select(
        *hashed_pages.columns,
        original.alias("refers_to"),
        capture_key(F.col("url"), F.col("page_id")).alias("key"),
        F.when(
            original.isNotNull(), capture_key(original["url"], original["page_id"])
        ).alias("original"),
    )
    write_index(
        materialize(records.mapInArrow(write_partition, _CAPTURE_SCHEMA), "captures"),
        paths.join(folder, "index"),
        lines_per_block,
    )


def fetch_captures(requests: DataFrame, folder: Location) -> DataFrame:
    """Fetch all captures of each requested ``url``, restricted to its ``page_id`` if that column is present.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (read from the original for a revisit)
    and the base32 ``payload_digest``. A payload that doesn't match its record's digest raises an error. URLs with the
    same key are treated as equal, requests are deduplicated, and unknown URLs return no rows.
    """
    spark = requests.sparkSession
    manifest = spark.sparkContext.broadcast(
        read_manifest(spark, paths.join(folder, "index"))
    )
    uri = paths.as_uri(spark, folder)
    schema = _arrow_schema(_FETCH_RESULT_SCHEMA)

    def fetch_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(SharedFolder(paths.join(uri, "index")), manifest.value)
        keys = (key for batch in batches for key in batch["key"].to_pylist())
        pages, buffered_bytes = [], 0
        for page in _read_pages(keys, index, SharedFolder(paths.join(uri, "records"))):
            pages.append(page)
            buffered_bytes += len(page["payload"]) + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pages, schema)
                pages, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pages, schema)

    key = capture_key(
        F.col("url"), F.col("page_id") if "page_id" in requests.columns else None
    )
    keys = requests.select(key.alias("key")).distinct()
    # Keys are tiny compared with the pages they fetch, so set the partition count explicitly rather than by size.
    sorted_keys = keys.repartitionByRange(
        max(len(manifest.value), 1), "key"
    ).sortWithinPartitions("key")
    return sorted_keys.mapInArrow(fetch_partition, _FETCH_RESULT_SCHEMA)


def list_domain_captures(
    spark: SparkSession, folder: Location, domain: str
) -> DataFrame:
    """List the ``page_id``, ``url`` and ``payload_digest`` of every capture under a domain, reading only the index.

    Subdomains and all ports are included, and case and a leading ``www.`` are ignored. A domain that makes up much of
    the archive is read in parallel. Duplicate pages are all listed, and an unknown domain returns no rows. Pass the
    result to ``fetch_captures`` to get the payloads.
    """
    captures = read_domain_captures(spark, paths.join(folder, "index"), domain)
    return captures.select(
        "page_id", F.json_tuple("json", "url", "digest").alias("url", "payload_digest")
    )


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _write_files(
    rows: Iterable[dict], folder: SharedFolder, date: str, file_bytes: int
) -> Iterator[list[dict]]:
    """Write records to WARC files, yielding each file's captures after it is published."""
    writer, captures = None, []

    def publish_file() -> list[dict]:
        name = writer.publish(".warc.gz")
        return [{**capture, "file": name} for capture in captures]

    for row in rows:
        writer = writer or AtomicFileWriter(folder)
        digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
        compressor = zlib.compressobj(1, wbits=_GZIP_WBITS)
        offset, length = writer.append(
            compressor.compress(_serialize_record(row, digest, date))
            + compressor.flush()
        )
        metadata = {"digest": digest, "offset": offset, "length": length}
        captures.append(
            {
                "key": row["key"],
                "url": row["url"],
                "original": row["original"],
                **metadata,
            }
        )
        if writer.size >= file_bytes or len(captures) >= _RECORDS_PER_FILE:
            yield publish_file()
            writer, captures = None, []
    if writer:
        yield publish_file()


def _serialize_record(row: dict, digest: str, date: str) -> bytes:
    def build_target_uri(page: dict) -> str:
        return quote(page["url"] or "about:blank", safe=string.punctuation)

    def build_record_id(page: dict) -> str:
        name = f"{page['page_id']} {page['url']} {digest} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    original = row["refers_to"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n"
    block = http_header.encode() + (b"" if original else row["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(row),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(row),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": build_target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def _read_record(folder: SharedFolder, capture: dict) -> tuple[dict[str, str], bytes]:
    """Read a WARC record and return its header fields and payload."""
    record = zlib.decompress(
        folder.read(capture["file"], capture["offset"], capture["length"]), _GZIP_WBITS
    )
    header, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return fields, body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _read_pages(
    keys: Iterable[str], index: CaptureIndex, folder: SharedFolder
) -> Iterator[dict]:
    @lru_cache(16)
    def read_original_payload(key: str, digest: str) -> bytes:
        return _read_record(
            folder,
            next(entry for entry in index.find(key) if entry["digest"] == digest),
        )[1]

    for capture in (entry for key in keys for entry in index.find(key)):
        fields, payload = _read_record(folder, capture)
        if fields["WARC-Type"] == "revisit":
            payload = read_original_payload(capture["original"], capture["digest"])
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
            raise ValueError(
                f"The record at byte {capture['offset']} of {capture['file']} doesn't match its digest"
            )
        page_id, refers_to = (
            int(fields[name]) if name in fields else None
            for name in ("Page-ID", "Refers-To-Page-ID")
        )
        yield {
            "page_id": page_id,
            "url": capture.get("url"),
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to,
            "payload_digest": digest,
            "payload": payload,
        }
