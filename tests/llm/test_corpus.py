"""Test the predefined queries on sample tables, and the pipeline on synthetic documents with injected defects."""

import base64
import hashlib
import struct
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfcast.llm import queries
from tests.llm import plain
from tests.support import assert_rows_equal, get_sample_dir


@pytest.fixture(scope="module")
def sample():
    table = pq.read_table(f"{get_sample_dir('sf0.001')}/documents.parquet").sort_by(
        "doc_id"
    )
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_near_duplicates(spark, sample):
    assert_rows_equal(
        queries.near_duplicates(spark, get_sample_dir("sf0.001")),
        plain.near_duplicate_classes(sample, 3, 85),
    )


def test_repeated_spans(spark, sample):
    spans_per_doc = plain.find_repeated_spans([text for _, text in sample], 400)
    expected = [
        (row[0], sum(end - start for start, end in spans), len(spans))
        for row, spans in zip(sample, spans_per_doc)
    ]
    assert_rows_equal(
        queries.repeated_spans(spark, get_sample_dir("sf0.001")).select(
            "doc_id", "n_removed", "n_spans"
        ),
        expected,
    )


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


def test_token_files(spark, sample):
    encoded = plain.encode_texts("word_bpe_49k.json", [text for _, text in sample], 1)
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], start, len(ids), checksum(ids))
        for row, start, ids in zip(sample, starts, encoded)
    ]
    assert_rows_equal(queries.token_files(spark, get_sample_dir("sf0.001")), expected)


def test_packed_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, sample
):
    doc_ids, texts = zip(*sample)
    tokens_by_doc = dict(
        zip(doc_ids, plain.encode_texts("byte_bpe_50k.json", texts, 0))
    )
    packed_counts = Counter()
    for piece in (
        queries.packed_pieces(spark, get_sample_dir("sf0.001"))
        .sort("sequence_id", "offset")
        .collect()
    ):
        ids = tokens_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(
            packed_counts.total(), 1024
        ) and piece.offset + piece.length <= 1024
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == checksum(
            ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}


def test_quality_metrics(spark, sample):
    metrics_df = queries.quality_verdicts(spark, get_sample_dir("sf0.001")).drop(
        "base_failed", "kept", "log_ratio"
    )
    assert_rows_equal(
        metrics_df,
        [(doc_id, *plain.compute_quality_metrics(text)) for doc_id, text in sample],
    )


def test_archived_pages(spark):
    pages = (
        pq.read_table(f"{get_sample_dir('sf0.001')}/pages.parquet")
        .sort_by("page_id")
        .to_pylist()
    )
    payloads = {page["page_id"]: (page["html"] or "").encode() for page in pages}
    response_id_by_payload = {payload: page_id for page_id, payload in payloads.items()}

    def build_expected_record(page_id: int, payload: bytes) -> tuple:
        type_and_ref = (
            ("response", None)
            if response_id_by_payload[payload] == page_id
            else ("revisit", response_id_by_payload[payload])
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )

    assert_rows_equal(
        queries.archived_pages(spark, get_sample_dir("sf0.001")),
        map(build_expected_record, payloads, payloads.values()),
    )


def test_quality_scores_on_held_out_labels(spark):
    labels = pq.read_table(f"{get_sample_dir('sf0.01')}/labels.parquet").to_pylist()
    scores = {
        row.doc_id: row
        for row in queries.quality_scores(spark, get_sample_dir("sf0.01")).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores.values()
    )
    is_correct = [
        scores[row["doc_id"]].predicted == row["quality"]
        for row in labels
        if scores[row["doc_id"]].held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def write_corpus(spark, output_dir, rows) -> str:
    docs_df = plain.create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    docs_df.filter("doc_id BETWEEN 10 AND 399").selectExpr(
        "doc_id", "1 AS quality"
    ).write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


def test_each_stage_output_propagates_to_packed_sequences(spark, tmp_path, monkeypatch):
    texts = [plain.generate_text(seed, 150) for seed in range(600)]
    passage = plain.generate_text(9000, 55)
    texts[2] = texts[3] + " more"
    texts[4], texts[5] = f"{texts[4]}A{passage}", f"{passage}B{texts[5]}"
    texts[6] += " someone@example.org"
    texts[500:] = [text.upper().replace(" ", "!! ") for text in texts[500:]]
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs_df, data_dir):
            stage_inputs.append(docs_df.collect())
            return stage(spark, docs_df, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, plain.build_rows_with_edge_cases(texts))
    ).collect()
    assert len({tuple(rows[0].asDict()) for rows in stage_inputs}) == 1
    _, filtered, deduplicated, spans_removed, pseudonymized = (
        {row.doc_id: row for row in rows} for rows in stage_inputs
    )
    assert set(range(500)) <= set(filtered) and not set(range(500, 600)) & set(filtered)
    assert (
        set(filtered) - set(deduplicated) == {3}
        and [row.doc_id for row in stage_inputs[2]].count(0) == 1
    )
    assert (spans_removed[4].text, spans_removed[5].text) == (
        texts[4].removesuffix(passage),
        texts[5].removeprefix(passage),
    )
    assert (
        "someone@" in spans_removed[6].text and "someone@" not in pseudonymized[6].text
    )
    assert all(pseudonymized[doc_id].text == texts[doc_id] for doc_id in range(7, 500))
    assert all(
        row.n_chars == len(row.text) for row in stage_inputs[-1] if row.text is not None
    )
    remaining_tokens = Counter()
    for row, ids in zip(
        stage_inputs[-1],
        plain.encode_texts(
            "byte_bpe_50k.json", [row.text for row in stage_inputs[-1]], 0
        ),
    ):
        remaining_tokens[row.doc_id] += len(ids)
    for piece in pieces:
        remaining_tokens[piece.doc_id] -= piece.length
    assert set(remaining_tokens.values()) == {0}


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
