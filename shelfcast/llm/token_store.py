"""Store a tokenised corpus as ORC files that support stripe-level reads and lookups by document id.

The token ids in a stripe form one integer stream, which ORC run-length encodes and bit-packs. Documents are sorted
by ``doc_id``, so the min/max statistics of each stripe and row group locate a document, and a Bloom filter per row
group rules out ids that are within its range but absent.
"""

import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.arrays import Batches, to_list_array, flatten_list, split_batches
from shelfcast.llm.columns import doc_id, text_or_empty
from shelfcast.llm.tokenizing import (
    TEXT_BYTES_PER_CALL,
    DocumentEncoder,
    broadcast_model,
)
from shelfcast.operators.ordering import with_running_total
from shelfcast.session import materialize
from shelfcast.sources import paths
from shelfcast.sources.paths import Location

SCHEMA = "doc_id long, ids array<int>"


def write_tokens(
    docs: DataFrame,
    tokenizer_file: Location,
    folder: Location,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    rows_per_index_entry: int = 1000,
) -> None:
    """Tokenise each text, append ``end_id``, and write the token ids to a new folder in ascending ``doc_id`` order.

    A null or empty text is stored as just ``end_id``, and long texts are not truncated. Null ids sort first. Rows with
    duplicate ids are all stored, ordered by text. Other columns are ignored, and empty input produces a readable, empty
    store. Spark's commit protocol publishes the files, so task retries leave no duplicates.
    """
    get_encoder = broadcast_model(
        docs.sparkSession, tokenizer_file, partial(DocumentEncoder, end_id=end_id)
    )

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", TEXT_BYTES_PER_CALL):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_list_array(*get_encoder().encode(batch["text"])),
                }
            )

    # Shuffle and sort before encoding, because texts are smaller than their token ids.
    sorted_docs = (
        docs.select(doc_id(), text_or_empty())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    orc_options = {
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
        # Each row is a whole document, so the writer must check the stripe size far more often than by default.
        "orc.row.batch.size": 128,
        "orc.rows.between.memory.checks": 128,
    }
    tokens = sorted_docs.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        encode_batches, SCHEMA
    )
    tokens.write.options(**orc_options).orc(str(folder), compression="zstd")


def read_tokens(
    spark: SparkSession, folder: Location, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id`` and ``ids`` from the store, optionally filtered to ``doc_ids``.

    Large files are split across tasks at stripe boundaries. ``doc_ids``, like any later filter on ``doc_id``, is pushed
    down to the ORC reader, which uses the metadata to skip stripes and row groups.
    """
    tokens = spark.read.schema(SCHEMA).orc(
        paths.require_exists(spark, paths.escape_glob(folder))
    )
    return (
        tokens
        if doc_ids is None
        else tokens.filter(F.col("doc_id").isin(list(doc_ids)))
    )


def read_token_manifest(spark: SparkSession, folder: Location) -> DataFrame:
    """Scan the store and return each ``doc_id`` with its global token offset ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum covers the document's token ids as little-endian 32-bit integers.
    """

    def summarise_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = flatten_list(batch["ids"])
            ids = ids.astype("<i4", copy=False)
            checksums = pa.array(
                (
                    zlib.crc32(ids[start:end])
                    for start, end in pairwise(offsets.tolist())
                ),
                pa.int64(),
            )
            with_counts = batch.drop_columns("ids").append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )
            yield with_counts.append_column("ids_crc32", checksums)

    # Rows with the same doc_id are in the same file, so these two columns recover their stored order.
    tiebreakers = {
        "split": F.input_file_block_start(),
        "row": F.monotonically_increasing_id(),
    }
    schema = "doc_id long, split long, row long, n_tokens long, ids_crc32 long"
    summaries = materialize(
        read_tokens(spark, folder)
        .withColumns(tiebreakers)
        .mapInArrow(summarise_batches, schema),
        "token-counts",
    )
    totals = with_running_total(summaries, "n_tokens", ["doc_id", *tiebreakers])
    return totals.select(
        "doc_id",
        (F.col("running_total") - F.col("n_tokens")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )
