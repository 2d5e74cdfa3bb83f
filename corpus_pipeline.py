"""Pipeline from raw documents to training windows: filter, deduplicate, pseudonymise and pack.

Each stage takes ``(spark, docs, data_dir)``. All but the last return the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import classifier, inputs, minhash, repeats, surrogates
from shelfcast.session import materialize

# About fifty short words including spaces: longer than a common phrase, shorter than a copied paragraph.
MIN_REPEAT_BYTES = 200


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a quality classifier on ``docs`` and the trusted IDs in ``data_dir``, then drop the documents it rejects."""
    model = classifier.fit_quality_model(docs, inputs.read_trusted_ids(spark, data_dir))
    return classifier.filter_by_quality(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group, using five-word shingles and an 80% similarity threshold."""
    return minhash.drop_near_duplicates(
        docs, minhash.Similarity(shingle_words=5, percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage. Documents are kept even if their text becomes empty."""
    return _refresh_char_count(repeats.remove_repeated_spans(docs, MIN_REPEAT_BYTES))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace personal data and secrets with surrogates generated from the session's surrogate key."""
    return _refresh_char_count(
        surrogates.replace_personal_data(
            docs, inputs.get_surrogate_key(spark), with_count=False
        )
    )


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split documents into segments and pack them into full training windows that each match the source mixture."""
    return inputs.pack_for_training(docs)


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", drop_near_copies),
    ("repeated-passage removal", cut_repeated_passages),
    ("personal-data replacement", replace_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each stage's output as Parquet for the next.

    See each stage's operator for how it handles null or empty text, duplicate rows, extra columns and empty tables.
    """
    docs = inputs.read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), stage.__name__)
    return docs
