"""Test tokenization, the ORC token store and sequence packing against the tokenizer's output on full texts."""

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F

from shelfcast.llm import packing, token_store, tokenizing
from shelfcast.llm.arrays import to_list_array, concat_ranges
from shelfcast.llm.tokenizing import DocumentEncoder, vocabulary_file
from tests.llm import plain
from tests.support import assert_rows_equal

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\r.,;'!-<1aZéÉ×÷ßİΣ日😀\xa0\x85́ \0\x1c",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.mark.parametrize("file_name", [WORD_BPE, BYTE_BPE])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, file_name):
    monkeypatch.setattr(tokenizing, "_SLOTS", 512)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 100_000)
    encoder = DocumentEncoder(vocabulary_file(file_name).read_bytes(), 1)
    rng = np.random.default_rng(0)
    assert encoder._memo is not None
    for _ in range(4):
        texts = [
            "".join(FRAGMENTS[i] for i in rng.integers(len(FRAGMENTS), size=n % 40))
            for n in range(2000)
        ]
        assert to_list_array(
            *encoder.encode(pa.array(texts))
        ).to_pylist() == plain.encode_texts(file_name, texts, 1)
    assert to_list_array(*encoder.encode(pa.array(["", ""]))).to_pylist() == [[1], [1]]


def test_token_store_contains_all_rows_sorted_by_doc_id(
    spark, many_partitions, tmp_path
):
    rows = plain.build_rows_with_edge_cases(
        [plain.generate_text(seed, 60_000 if seed == 3 else 50) for seed in range(30)]
    )
    token_store.write_tokens(
        plain.create_documents_df(spark, rows),
        vocabulary_file(WORD_BPE),
        tmp_path / "ids",
        end_id=1,
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    encoded = plain.encode_texts(WORD_BPE, [text for _, text in rows], 1)
    stored_rows = [
        row
        for path in sorted(tmp_path.glob("ids/*.orc"))
        for row in orc.read_table(path).to_pylist()
    ]
    assert stored_rows == [
        {"doc_id": row[0], "ids": ids} for row, ids in zip(rows, encoded)
    ]
    starts = np.cumsum([0, *map(len, encoded)]).tolist()
    expected = [
        (row[0], start, len(ids), plain.checksum(ids))
        for row, start, ids in zip(rows, starts, encoded)
    ]
    assert_rows_equal(
        token_store.read_token_manifest(spark, tmp_path / "ids"), expected
    )


def count_scanned_rows(df) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(spark, tmp_path):
    docs_df = spark.range(0, 8000, 2).select(
        F.col("id").alias("doc_id"), F.md5(F.col("id").cast("string")).alias("text")
    )
    token_store.write_tokens(
        docs_df,
        vocabulary_file(WORD_BPE),
        tmp_path / "ids",
        1,
        4096,
        rows_per_index_entry=1000,
    )
    (path,) = tmp_path.glob("ids/*.orc")
    assert orc.ORCFile(path).nstripes > 3
    existing_df, missing_df = (
        token_store.read_tokens(spark, tmp_path / "ids", [doc_id])
        for doc_id in (5000, 5001)
    )
    assert existing_df.count() == 1 and 0 < count_scanned_rows(existing_df) <= 1000
    assert count_scanned_rows(missing_df) == 0
    spark.conf.set("spark.sql.files.maxPartitionBytes", path.stat().st_size // 3)
    try:
        partition_sizes = (
            token_store.read_tokens(spark, tmp_path / "ids")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (
        len(partition_sizes) >= 3 and sum(size for _, size in partition_sizes) == 4000
    )


def test_empty_input_produces_empty_store_and_no_pieces(spark, tmp_path):
    token_store.write_tokens(
        plain.create_documents_df(spark, []),
        vocabulary_file(WORD_BPE),
        tmp_path / "ids",
        end_id=1,
    )
    assert token_store.read_token_manifest(spark, tmp_path / "ids").collect() == []
    assert (
        packing.pack_documents(
            plain.create_documents_df(spark, []), vocabulary_file(BYTE_BPE), 0
        ).collect()
        == []
    )


def get_scheduled_queue_ids(
    queue_sizes: list[int], weights: list[float], sequence_length: int
) -> list[int]:
    """Return the queue ID of each token in schedule order."""
    schedule = packing.RoundRobinSchedule(
        np.array(queue_sizes, float), np.array(weights, float), sequence_length
    )
    queue_ids, positions, lengths = schedule.turns(
        np.arange(len(queue_sizes)),
        np.zeros(len(queue_sizes), int),
        np.array(queue_sizes),
    )
    assert sorted(concat_ranges(positions, lengths)) == list(range(sum(queue_sizes)))
    return np.repeat(queue_ids, lengths)[
        np.argsort(concat_ranges(positions, lengths))
    ].tolist()


def test_schedule_matches_sequential_deficit_round_robin():
    queue_sizes = [701, 310, 11, 2]
    sequence_length = 16
    deficits = [Fraction(0)] * len(queue_sizes)
    expected_order = []
    while len(expected_order) < sum(queue_sizes):
        for queue_id, size in enumerate(queue_sizes):
            n_tokens, deficits[queue_id] = divmod(
                deficits[queue_id] + Fraction(sequence_length * size, sum(queue_sizes)),
                1,
            )
            expected_order += [queue_id] * n_tokens
    assert (
        get_scheduled_queue_ids(queue_sizes, queue_sizes, sequence_length)
        == expected_order
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 300), st.floats(1e-9, 1)), min_size=1, max_size=6
    ),
    st.integers(1, 40),
)
def test_schedule_emits_every_token_exactly_once(queues, sequence_length):
    queue_sizes, weights = zip(*queues)
    assert Counter(
        get_scheduled_queue_ids(queue_sizes, weights, sequence_length)
    ) == dict(enumerate(queue_sizes))


@pytest.mark.parametrize("targets", [None, {"web": 0.25, "books": 0.5}])
def test_sequences_are_full_and_match_source_mixture(spark, many_partitions, targets):
    texts = [
        *(plain.generate_text(seed, 4000 if seed == 5 else 80) for seed in range(60)),
        *plain.EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, ["web", "web", "books", "code", None][doc_id % 5])
        for doc_id, text in enumerate(texts)
    ]
    tokens_by_doc = dict(enumerate(plain.encode_texts(BYTE_BPE, texts, 0)))
    packed_df = packing.pack_documents(
        plain.create_documents_df(spark, rows),
        vocabulary_file(BYTE_BPE),
        0,
        128,
        targets,
    )
    pieces = packed_df.withColumn("ids_crc32", F.crc32("ids")).toArrow().to_pylist()
    plain.assert_packed(pieces, tokens_by_doc, 128)

    token_counts = defaultdict(Counter)
    for piece in pieces:
        token_counts[piece["source"]][piece["sequence_id"]] += piece["length"]
    total_tokens = sum(map(len, tokens_by_doc.values()))
    weights = targets or {
        source: counts.total() / total_tokens for source, counts in token_counts.items()
    }
    n_mixed_sequences = (
        int(
            min(
                token_counts[source].total() / weight
                for source, weight in weights.items()
            )
        )
        // 128
        - 1
    )
    for source, weight in weights.items():
        assert (
            np.abs(
                np.cumsum(
                    [
                        token_counts[source][sequence_id] - 128 * weight
                        for sequence_id in range(n_mixed_sequences)
                    ]
                )
            ).max()
            <= 4
        )

    sequences = (
        packing.assemble_sequences(packed_df, pad_id=50256, window=128)
        .orderBy("sequence_id")
        .collect()
    )
    token_stream = np.frombuffer(
        b"".join(sequence.ids for sequence in sequences), "<u4"
    )
    assert len(token_stream) == 128 * len(sequences) and set(
        token_stream[total_tokens:]
    ) <= {50256}
    assert Counter(token_stream[:total_tokens].tolist()) == Counter(
        token for ids in tokens_by_doc.values() for token in ids
    )


def test_packing_duplicate_rows_and_null_ids_is_independent_of_partitioning(spark):
    rows = plain.build_rows_with_edge_cases(
        [plain.generate_text(seed, 40) for seed in range(4)]
    )
    single_partition_df, multi_partition_df = (
        packing.pack_documents(
            plain.create_documents_df(spark, rows, n), vocabulary_file(BYTE_BPE), 0, 32
        )
        for n in (1, 4)
    )
    pieces = single_partition_df.collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, plain.encode_texts(BYTE_BPE, [text for _, text in rows], 0))
    )
    assert_rows_equal(multi_partition_df, pieces)
