"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random

import pytest

from shelfcast.llm.components import find_connected_components
from shelfcast.llm.minhash import (
    Similarity,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm import plain
from tests.support import assert_rows_equal


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Build copies above and below the similarity threshold, a chain of edits, and a pair exactly at each threshold."""
    base_text = plain.generate_text(0, 150)
    edit_chain = [plain.generate_text(1, 150)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    variants = [apply_random_edits(base_text, seed, seed % 7) for seed in range(90)]
    threshold_texts = [
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in (("x", 22), ("x", 19), ("y", 24), ("y", 20))
    ]
    texts = [
        *variants,
        *edit_chain,
        *threshold_texts,
        base_text.upper(),
        "One",
        "two words",
        *(plain.generate_text(n, 60) for n in range(2, 30)),
    ]
    random.Random(0).shuffle(texts)
    return [*plain.build_rows_with_edge_cases(texts), (-5, ""), (2**62, base_text)]


@pytest.mark.parametrize(
    "similarity, block_shingles", [(Similarity(3, 85), 9000), (Similarity(), 1 << 20)]
)
def test_clusters_match_pairwise_comparison(
    spark, many_partitions, rows, similarity, block_shingles
):
    expected = plain.near_duplicate_classes(
        rows, similarity.shingle_words, similarity.percent
    )
    assert_rows_equal(
        cluster_near_duplicates(
            plain.create_documents_df(spark, rows), similarity, block_shingles
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    rows = plain.build_rows_with_edge_cases(
        [
            plain.generate_text(0, 200),
            plain.generate_text(1, 60),
            apply_random_edits(plain.generate_text(0, 200), 1, 1),
        ]
    )
    assert_rows_equal(
        drop_near_duplicates(plain.create_documents_df(spark, rows)),
        plain.create_documents_df(spark, set(rows) - {rows[2]}).collect(),
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(plain.create_documents_df(spark, [])).collect() == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(12), 12)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (7, 7),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 12)] + [
        (node, 100) for node in [*range(101, 130), 200]
    ]
    assert_rows_equal(
        find_connected_components(spark.createDataFrame(edges, "a long, b long")),
        expected,
    )
