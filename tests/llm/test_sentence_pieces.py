"""Test the chunked SentencePiece encoder against the library's unchunked encoding."""

import itertools
import random
from functools import reduce

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from shelfcast.llm import max_plus
from shelfcast.llm.sentence_pieces import decode_pieces, encode_pieces
from shelfcast.llm.tokenizing import vocabulary_file
from tests.llm import plain
from tests.support import assert_rows_equal

MODEL_FILE = "piece_bpe_32k.model"


def test_max_plus_product_is_associative_and_backtrace_finds_best_path():
    rng = np.random.default_rng(0)
    sizes = [1, 3, 2, 4, 3, 1]
    matrices = [
        rng.integers(-9, 9, shape).astype(float) for shape in itertools.pairwise(sizes)
    ]

    def score_path(path) -> float:
        return sum(
            matrix[transition]
            for matrix, transition in zip(matrices, itertools.pairwise(path))
        )

    best_score = max(map(score_path, itertools.product(*map(range, sizes))))
    regrouped_product = max_plus.product(
        reduce(max_plus.product, matrices[:2]), reduce(max_plus.product, matrices[2:])
    )
    assert (
        regrouped_product.item()
        == reduce(max_plus.product, matrices).item()
        == score_path(max_plus.best_path(matrices, 0, 0))
        == best_score
    )
    with pytest.raises(ValueError, match="No path"):
        max_plus.best_path(
            [np.array([[0.0, -np.inf]]), np.array([[-np.inf], [0.0]])], 0, 0
        )


@pytest.mark.parametrize("chunk_chars", [17, 101])
def test_token_ids_match_sentencepiece_for_any_chunk_boundary(
    spark, many_partitions, chunk_chars
):
    rng = random.Random(1)
    unsegmented_texts = [
        plain.generate_text(3, 200).replace(" ", ""),
        "a" * 333,
        " " * 240 + "x",
        "-=" * 120 + "-" * 99,
        "日本😀語" * 70,
    ]
    mixed_texts = [
        "".join(
            rng.choices(
                [" ", "  ", "\n", "\r", "▁", "the", "é", "in", "\0", "1"], k=200
            )
        )
        for _ in range(8)
    ]
    rows = plain.build_rows_with_edge_cases(
        [plain.generate_text(0, 1500), *unsegmented_texts, *mixed_texts]
    )
    model = SentencePieceProcessor(model_file=str(vocabulary_file(MODEL_FILE)))
    expected = [
        (
            doc_id,
            ids := model.encode(text or ""),
            model.decode(ids),
            "▁" not in (text or ""),
        )
        for doc_id, text in rows
    ]
    encoded_df = encode_pieces(
        plain.create_documents_df(spark, rows),
        vocabulary_file(MODEL_FILE),
        chunk_chars,
        fan_in=4,
        verify=True,
    )
    assert_rows_equal(encoded_df, expected)


def test_decode_handles_edge_case_token_ids(spark):
    rows = [
        (1, [1, 22557, 1526, 2]),
        (2, []),
        (3, None),
        (4, [None, 22557]),
        (5, [3 + 0xFF]),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"),
        vocabulary_file(MODEL_FILE),
    )
    assert_rows_equal(
        decoded_df.drop("ids"),
        [(1, "Hello world"), (2, ""), (3, ""), (4, "Hello"), (5, "�")],
    )


def test_empty_input_returns_no_rows_and_undersized_chunks_are_rejected(spark):
    assert (
        encode_pieces(
            plain.create_documents_df(spark, []), vocabulary_file(MODEL_FILE)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="longest piece"):
        encode_pieces(
            plain.create_documents_df(spark, []),
            vocabulary_file(MODEL_FILE),
            chunk_chars=3,
        )
