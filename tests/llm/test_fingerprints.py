"""Test that fingerprints estimate generalized Jaccard similarity."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.columns import text_or_empty
from shelfcast.llm.fingerprints import fingerprint, fingerprint_similarity
from tests.llm import plain


def test_collision_rate_approximates_generalized_jaccard_similarity(spark):
    weight_pairs = [
        ([1, 1, 1, 1], [1, 1, 0, 0]),
        ([9, 1], [1, 9]),
        ([40, 3, 1], [30, 3, 2]),
        ([2], [3]),
        ([1, 0], [0, 1]),
    ]

    def build_text(term_counts: list[int], trial: int) -> str:
        words = [
            f"w{trial}x{term}"
            for term, count in enumerate(term_counts)
            for _ in range(count)
        ]
        return " ".join(random.Random(trial).sample(words, len(words)))

    rows = [
        (case, trial, side, build_text(pair[side], trial))
        for case, pair in enumerate(weight_pairs)
        for trial in range(300)
        for side in (0, 1)
    ]
    fingerprints_df = fingerprint(
        spark.createDataFrame(rows, "case int, trial int, side int, text string"),
        key=["case", "trial", "side"],
    )
    pairs_df = fingerprints_df.groupBy("case", "trial").agg(
        F.min("fingerprint").alias("one"), F.max("fingerprint").alias("other")
    )
    collision_rates = dict(
        pairs_df.groupBy("case")
        .agg(F.avg(fingerprint_similarity(F.col("one"), F.col("other"))))
        .collect()
    )
    expected = {
        case: np.minimum(*pair).sum() / np.maximum(*pair).sum()
        for case, pair in enumerate(weight_pairs)
    }
    assert collision_rates == pytest.approx(expected, abs=0.02)


def test_every_row_is_fingerprinted_by_its_bag_of_words(spark, many_partitions, capsys):
    rows = plain.build_rows_with_edge_cases(
        [plain.generate_text(0, 100_000), "b a A", "a\ta  b", "a b"]
    )
    text_by_digest = {
        hashlib.md5((text or "").encode()).hexdigest(): text for _, text in rows
    }
    docs_df = plain.create_documents_df(spark, rows).withColumn(
        "digest", F.md5(text_or_empty())
    )
    fingerprints_df = fingerprint(docs_df, key=["doc_id", "tag", "digest"])
    actual = fingerprints_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(
        (doc_id, 7) for doc_id, _ in rows
    )
    pairs = {
        (
            tuple(
                sorted(map(str.lower, plain.split_words(text_by_digest[row.digest])))
            ),
            row.fingerprint,
        )
        for row in actual
    }
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert {len(row.fingerprint) for row in actual} == {256}
    fingerprints_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert fingerprint(plain.create_documents_df(spark, []), samples=2).collect() == []
