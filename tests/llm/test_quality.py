"""Test the quality rules and classifier. All low-quality texts are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import classifier
from shelfcast.llm.quality_rules import (
    METRIC_COLUMNS,
    apply_quality_rules,
    ngram_log_ratios,
)
from tests.llm import plain
from tests.support import assert_rows_equal


def generate_document_text(doc_id: int) -> str:
    """Generate a document's text. Every fourth ID gets one of three low-quality variants."""
    text = plain.generate_text(doc_id, 60 + doc_id % 90)
    low_quality_variants = [
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        f"{text.split()[0]} " * 80,
    ]
    return text if doc_id % 4 else low_quality_variants[doc_id % 3]


@pytest.fixture(scope="module")
def docs(spark):
    return plain.create_documents_df(
        spark, [(doc_id, generate_document_text(doc_id)) for doc_id in range(3000)]
    )


TRUSTED_FILTER = "doc_id % 4 > 0 AND doc_id < 1500"


def test_metrics_match_reference_implementation(spark, capsys):
    boundary_texts = [" ".join(map(str, range(n))) for n in (49, 50)] + [
        "a b c d e " * 5 + plain.generate_text(0, n) for n in (24, 25)
    ]
    multiline_text = "a b c\n \na b c\r\n\n \na b c\n#<|> a a a a b c 5%"
    rows = plain.build_rows_with_edge_cases(
        [
            multiline_text,
            *boundary_texts,
            "x y " * 20_000 + plain.generate_text(1, 150_000),
            "a a a",
            "a a a a",
        ]
    )
    result_df = apply_quality_rules(
        plain.create_documents_df(spark, rows), [0.0], min_log_ratio=0.0
    )
    metrics_per_doc = [plain.compute_quality_metrics(text) for _, text in rows]
    failure_flags = [
        n_words < 50 or 2 * n_repeated > n_words
        for n_words, *_, n_repeated in metrics_per_doc
    ]
    expected = [
        (row[0], 7, *metrics, failed, not failed)
        for row, metrics, failed in zip(rows, metrics_per_doc, failure_flags)
    ]
    assert_rows_equal(
        result_df.select("doc_id", "score", *METRIC_COLUMNS, "base_failed", "kept"),
        expected,
    )
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    docs_df = plain.create_documents_df(spark, [(1, "a b"), (2, "a c"), (3, None)])
    result_df = apply_quality_rules(
        docs_df, ngram_log_ratios(docs_df, docs_df.filter("doc_id = 1"), smoothing=1)
    )
    expected = [(1, 2 * math.log(2 / 1.5) / 3), (2, 2 * math.log(1 / 1.5) / 3), (3, 0)]
    assert dict(result_df.select("doc_id", "log_ratio").collect()) == pytest.approx(
        dict(expected), abs=1e-4
    )


def test_rules_keep_unseen_prose_and_reject_low_quality_text(docs):
    result_df = apply_quality_rules(
        docs.filter("doc_id >= 1500"),
        ngram_log_ratios(docs, docs.filter(TRUSTED_FILTER)),
    )
    assert result_df.filter(F.col("kept") != (F.col("doc_id") % 4 > 0)).count() == 0


def test_classifier_estimates_prior_and_detects_low_quality_without_negative_labels(
    spark, docs, monkeypatch
):
    monkeypatch.setattr(classifier, "_SHARD_ROWS", 1000)
    model = classifier.fit_quality_model(docs, docs.filter(TRUSTED_FILTER))
    assert model.prior == pytest.approx(0.75, abs=0.05)
    predictions_df = classifier.score_quality(docs.filter("doc_id >= 1500"), model)
    assert (
        predictions_df.filter(
            (F.col("predicted") == 1) != (F.col("doc_id") % 4 > 0)
        ).count()
        <= 15
    )
    refitted_model = classifier.fit_quality_model(
        docs.repartition(5),
        docs.filter(TRUSTED_FILTER).union(docs.filter(TRUSTED_FILTER)),
    )
    np.testing.assert_array_equal(refitted_model.weights, model.weights)

    rows = plain.build_rows_with_edge_cases([plain.generate_text(0, 300_000)])
    scored_rows = classifier.score_quality(
        plain.create_documents_df(spark, rows), model
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        {text or "" for _, text in rows}
    )


def test_gradient_corrects_negative_risk_estimate():
    positives = np.array([[1.0]])
    unlabeled = np.array([[-1.0]])
    weights = np.array([2.0])
    assert classifier.risk_gradient(weights, positives, unlabeled, prior=0.9) > 0
    assert classifier.risk_gradient(weights, positives, unlabeled, prior=0.1) < 0


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (None, None)]])
def test_scores_are_neutral_without_trusted_documents(spark, rows):
    docs_df = plain.create_documents_df(spark, rows)
    empty_df = plain.create_documents_df(spark, [])
    scored_df = classifier.score_quality(
        docs_df, classifier.fit_quality_model(docs_df, empty_df)
    )
    result_df = apply_quality_rules(
        scored_df, ngram_log_ratios(docs_df, empty_df, buckets=16)
    )
    assert_rows_equal(
        result_df.select("score", "predicted", "log_ratio"), [(0.5, 1, 0.0)] * len(rows)
    )
