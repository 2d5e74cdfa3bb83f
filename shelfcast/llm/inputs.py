"""Table readers, trusted document ids and settings shared by the built-in queries and the pipeline."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import packing
from shelfcast.llm.tokenizing import vocabulary_file
from shelfcast.sources import paths

SURROGATE_KEY_SETTING = "spark.shelfcast.surrogates.secret"
_INSECURE_DEFAULT_KEY = "for trials only"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(paths.join(data_dir, f"{name}.parquet"))


def held_out() -> Column:
    """Return a predicate for the test split: the third of documents whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled as high quality, excluding the test split."""
    return (
        read_table(spark, data_dir, "labels")
        .filter((F.col("quality") == 1) & ~held_out())
        .select("doc_id")
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for generating PII surrogates. If unset, warn and fall back to a public key."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can reproduce the surrogates",
            SURROGATE_KEY_SETTING,
        )
    return key or _INSECURE_DEFAULT_KEY


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level tokens, returning each segment with a token id checksum."""
    segments = packing.pack_documents(
        docs, vocabulary_file("byte_bpe_50k.json"), end_id=0, window=1024
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )
