"""Predefined text queries over a directory of ``documents``, ``labels`` and ``pages`` Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    classifier,
    minhash,
    quality_rules,
    repeats,
    sentence_pieces,
    token_store,
    warc,
)
from shelfcast.llm.columns import text_or_empty
from shelfcast.llm.inputs import (
    held_out,
    pack_for_training,
    get_surrogate_key,
    read_table,
    read_trusted_ids,
)
from shelfcast.llm.surrogates import replace_personal_data
from shelfcast.llm.tokenizing import vocabulary_file
from shelfcast.session import new_work_folder


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    docs = read_table(spark, data_dir, "documents")
    model_file = vocabulary_file("piece_bpe_32k.model")
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return sentence_pieces.encode_pieces(docs, model_file, verify=True).select(
        "doc_id", n_tokens, "ids", digest, "round_trip"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 85% similarity of three-word shingles and flag the document kept from each cluster."""
    return minhash.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), minhash.Similarity(3, 85)
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 400-byte substrings repeated in the corpus, and hash the remainder."""
    docs = repeats.with_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", text_or_empty()), 400
    )
    n_removed = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    return docs.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(repeats.bytes_outside_spans(F.col("text"), F.col("spans")), 256).alias(
            "kept_sha256"
        ),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as ORC, then read back each document's location, length and checksum."""
    output_dir = new_work_folder(spark, "token-store")
    token_store.write_tokens(
        read_table(spark, data_dir, "documents"),
        vocabulary_file("word_bpe_49k.json"),
        output_dir,
        end_id=1,
    )
    return token_store.read_token_manifest(spark, output_dir)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its similarity to the trusted set, and whether it passes the rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # The labels grow with the corpus, so use a sort-merge join at every scale instead of broadcasting small inputs.
    trusted_docs = docs.join(
        read_trusted_ids(spark, data_dir).hint("merge"), "doc_id", "left_semi"
    )
    log_ratios = quality_rules.ngram_log_ratios(docs, trusted_docs)
    return quality_rules.apply_quality_rules(docs, log_ratios).select(
        "doc_id", *quality_rules.METRIC_COLUMNS, "base_failed", "kept", "log_ratio"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into pieces packed into training windows that each match the corpus's source mixture."""
    return pack_for_training(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC, then fetch each one through the capture index and return its record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = new_work_folder(spark, "archive")
    warc.write_archive(pages, archive_dir)
    size = F.length("payload").cast("long").alias("payload_bytes")
    return warc.fetch_captures(pages, archive_dir).select(
        "page_id", size, "payload_digest", "record_type", "refers_to"
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the number of replacements."""
    return replace_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        get_surrogate_key(spark),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on the corpus and the positive labels outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    scored = classifier.score_quality(
        docs, classifier.fit_quality_model(docs, read_trusted_ids(spark, data_dir))
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
