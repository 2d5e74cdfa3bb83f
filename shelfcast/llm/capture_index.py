"""A two-level index of web captures, in which a lookup costs two binary searches and one range read.

An index line is ``<url key> <page id> <JSON>``. Spark sorts the lines into shards. A shard is a series of separately
compressed blocks, with a sparse directory storing each block's first key and byte range. The manifest stores each
shard's first key and is written last, so readers never see a partial index.
"""

import gzip
import json
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.arrays import Batches
from shelfcast.llm.task_files import SharedFolder, AtomicFileWriter
from shelfcast.session import shuffle_partitions
from shelfcast.sources import paths

MAX_SHARDS = 1 << 14
_LINES_PER_BATCH = 10_000
# In a key, a host is followed by its path, a subdomain or a port.
_HOST_TERMINATORS = "),:"
_MANIFEST_SCHEMA = "first_key string, blocks string, directory string"
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)\.?(?::(\d*))?(?=[/?#]|\z)([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """Build a URL's SURT-style sort key: ``https://www.Example.org/a?y=2&x=1#top`` becomes ``org,example)/a?x=1&y=2``.

    The host is reversed so that a domain's pages sort together. Null is treated as empty, and whitespace is escaped.
    """
    normalised_url = F.regexp_replace(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(normalised_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.when(port.isin("", "80", "443"), "").otherwise(F.concat(F.lit(":"), port)),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )


def capture_key(url: Column, page_id: Column | None = None) -> Column:
    """Build the index line prefix for one page, or for every capture of the URL if ``page_id`` is omitted."""
    id_cols = (
        []
        if page_id is None
        else [F.coalesce(page_id.cast("long").cast("string"), F.lit("-"))]
    )
    return F.concat_ws(" ", url_key(url), *id_cols, F.lit(""))


def write_index(captures: DataFrame, folder: str, lines_per_block: int) -> None:
    """Index rows by their ``key`` from ``capture_key``; the other columns become the line's JSON payload.

    Shards are range-partitioned on the full line, so a heavily skewed host or even URL is spread across many shards.
    """
    spark = captures.sparkSession
    uri = paths.as_uri(spark, folder)

    def write_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch["line"].to_pylist())
        block_writer, entries = None, []
        while block := list(islice(lines, lines_per_block)):
            block_writer = block_writer or AtomicFileWriter(SharedFolder(uri))
            first_key = " ".join([*block[0].split(" ", 2)[:2], ""])
            entries.append(
                (
                    first_key,
                    *block_writer.append(
                        gzip.compress("\n".join([*block, ""]).encode(), 4, mtime=0)
                    ),
                )
            )
        if entries:
            directory_writer = AtomicFileWriter(SharedFolder(uri))
            directory_writer.append(json.dumps(entries).encode())
            files = {
                "blocks": block_writer.publish(".cdxj.gz"),
                "directory": directory_writer.publish(".json"),
            }
            yield pa.RecordBatch.from_pylist([{"first_key": entries[0][0], **files}])

    lines = captures.select(
        F.concat("key", F.to_json(F.struct(*captures.drop("key").columns))).alias(
            "line"
        )
    )
    sorted_df = lines.repartitionByRange(
        min(shuffle_partitions(spark), MAX_SHARDS), "line"
    ).sortWithinPartitions("line")
    sorted_df.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
        paths.join(folder, "manifest")
    )


def read_manifest(spark: SparkSession, folder: str) -> list[tuple[str, str, str]]:
    """Collect the manifest's shard entries in key order; there are at most ``MAX_SHARDS``."""
    manifest_path = paths.require_exists(
        spark, paths.escape_glob(paths.join(folder, "manifest"))
    )
    return sorted(
        map(tuple, spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path).collect())
    )


def read_domain_captures(spark: SparkSession, folder: str, domain: str) -> DataFrame:
    """Return the ``page_id`` and ``json`` of every index line for a domain and its subdomains, on any port.

    Only shards and blocks whose key ranges overlap the domain are read, and the shards are distributed across tasks.
    """
    host = re.split("[:)]", spark.range(1).select(url_key(F.lit(domain))).first()[0])[0]
    manifest = read_manifest(spark, folder)
    uri = paths.as_uri(spark, folder)
    scans = [
        (host + sep, *shard)
        for sep in _HOST_TERMINATORS
        for shard in _find_entries_for_prefix(manifest, host + sep)
    ]

    def scan_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
        for prefix, *shard in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            lines = CaptureIndex(SharedFolder(uri), [shard]).lines(prefix)
            while chunk := list(islice(lines, _LINES_PER_BATCH)):
                yield pa.record_batch({"line": chunk})

    scans_df = spark.createDataFrame(
        scans, f"prefix string, {_MANIFEST_SCHEMA}"
    ).repartition(max(len(scans), 1))
    parts = F.split("line", " ", 3)
    return scans_df.mapInArrow(scan_shards, "line string").select(
        parts[1].try_cast("long").alias("page_id"), parts[2].alias("json")
    )


class CaptureIndex:
    """Per-task index reader. Directories and blocks are LRU-cached, so sorted lookups read each only once."""

    def __init__(self, folder: SharedFolder, manifest: Sequence[tuple[str, str, str]]):
        self._manifest = manifest
        self._directory = lru_cache(16)(lambda name: json.loads(folder.read(name)))
        self._block = lru_cache(32)(
            lambda *location: gzip.decompress(folder.read(*location))
            .decode()
            .split("\n")[:-1]
        )

    def find(self, prefix: str) -> Iterator[dict]:
        """Yield the captures whose key starts with ``prefix``."""
        return (json.loads(line.split(" ", 2)[2]) for line in self.lines(prefix))

    def lines(self, prefix: str) -> Iterator[str]:
        """Yield the index lines that start with ``prefix``, in sorted order."""
        for _, blocks_file, directory_file in _find_entries_for_prefix(
            self._manifest, prefix
        ):
            for _, offset, length in _find_entries_for_prefix(
                self._directory(directory_file), prefix
            ):
                lines = self._block(blocks_file, offset, length)
                candidates = (
                    lines[i] for i in range(bisect_left(lines, prefix), len(lines))
                )
                yield from takewhile(lambda line: line.startswith(prefix), candidates)


def _find_entries_for_prefix(
    entries: Sequence[Sequence], prefix: str
) -> Sequence[Sequence]:
    """Return the entries whose range may contain keys starting with ``prefix``. Entries must be sorted by first key."""
    start = bisect_left(entries, prefix, key=lambda entry: entry[0])
    end = bisect_left(
        entries, True, start, key=lambda entry: not entry[0].startswith(prefix)
    )
    return entries[max(start - 1, 0) : end]
