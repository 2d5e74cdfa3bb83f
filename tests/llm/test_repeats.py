"""Test repeated-span detection against brute-force substring counts, and test the underlying string merge."""

import os
import random
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import string_merge
from shelfcast.llm.columns import text_or_empty
from shelfcast.llm.repeats import (
    bytes_outside_spans,
    remove_repeated_spans,
    with_repeated_spans,
)
from tests.llm import plain
from tests.support import assert_rows_equal


def merge_string_runs(runs: list[list[bytes]]) -> list[tuple]:
    decoded_runs = [
        string_merge.front_decode(*string_merge.front_code(sorted(run)), sorted(run))
        for run in runs
    ]
    return list(string_merge.merge_runs(decoded_runs))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=7).map(str.encode), max_size=8), max_size=7
    )
)
def test_merge_returns_sorted_strings_with_common_prefix_lengths(runs):
    strings = sorted(string for run in runs for string in run)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)
    ]
    assert merge_string_runs(runs) == list(zip(strings, prefix_lengths, strings))


def test_merge_does_not_recompare_known_prefixes():
    runs = [[b"x" * 500 + bytes([i, run]) for i in range(50)] for run in range(4)]
    decoded_runs = [
        string_merge.front_decode(*string_merge.front_code(run), run) for run in runs
    ]
    with mock.patch.object(
        string_merge, "common_prefix", wraps=string_merge.common_prefix
    ) as common_prefix_spy:
        assert len(list(string_merge.merge_runs(decoded_runs))) == 200
    assert (
        sum(call.args[2] < 500 for call in common_prefix_spy.call_args_list)
        == len(runs) - 1
    )


def build_corpus(min_bytes: int) -> list[tuple]:
    """Build rows with repeats below, at and above ``min_bytes``, frequent passages, overlaps and random matches."""
    rng = random.Random(min_bytes)

    def generate_noise(length: int, alphabet: str = "abcé") -> str:
        return "".join(rng.choices(alphabet, k=length))

    passages = [
        generate_noise(min_bytes + delta, "abc")
        for delta in (-3, -1, 0, 1, 9, 2 * min_bytes)
    ]
    padded_passages = [
        generate_noise(rng.randrange(min_bytes))
        + passage
        + generate_noise(rng.randrange(min_bytes))
        for passage in passages * 12
    ]
    long_text = generate_noise(80_000)
    substrings = [
        long_text[start : start + rng.randrange(2 * min_bytes)]
        for start in rng.sample(range(80_000), 60)
    ]
    periodic_texts = [
        "a" * (min_bytes + 1),
        "b" * min_bytes,
        "word " * min_bytes + "end",
        "xy" * (min_bytes // 4),
    ]
    return plain.build_rows_with_edge_cases(
        [
            generate_noise(2 * min_bytes),
            *padded_passages,
            long_text,
            *substrings,
            *periodic_texts,
            periodic_texts[-1],
            generate_noise(3000, "01"),
        ]
    )


@pytest.mark.parametrize("min_bytes, max_group", [(400, 4), (18, 1024), (8, 2)])
def test_spans_match_reference_implementation(
    spark, many_partitions, min_bytes, max_group
):
    rows = build_corpus(min_bytes)
    result_df = with_repeated_spans(
        plain.create_documents_df(spark, rows), min_bytes, max_group
    )
    spans_per_doc = plain.find_repeated_spans([text for _, text in rows], min_bytes)
    expected = [
        (
            doc_id,
            7,
            repr(spans),
            b"".join(plain.get_segments_outside_spans(text, spans)),
        )
        for (doc_id, text), spans in zip(rows, spans_per_doc)
    ]
    formatted_spans = F.transform(
        "spans", lambda span: F.format_string("(%d, %d)", span["start"], span["end"])
    ).cast("string")
    assert_rows_equal(
        result_df.select(
            "doc_id",
            "doc",
            formatted_spans,
            bytes_outside_spans(text_or_empty(), F.col("spans")),
        ),
        expected,
    )


def test_span_removal_preserves_valid_utf8_and_other_columns(spark):
    # The characters adjacent to the repeated passage differ only in their first or last UTF-8 byte.
    rows = plain.build_rows_with_edge_cases(
        [
            plain.generate_text(1, 9),
            "aé" + plain.generate_text(0, 30) + "日x",
            "bĩ" + plain.generate_text(0, 30) + "旦y",
        ]
    )
    spans_per_doc = plain.find_repeated_spans([text for _, text in rows], 50)
    expected = [
        (
            doc_id,
            text
            and "".join(
                segment.decode(errors="ignore")
                for segment in plain.get_segments_outside_spans(text, spans)
            ),
        )
        for (doc_id, text), spans in zip(rows, spans_per_doc)
    ]
    assert expected[1:3] == [(1, "ax"), (2, "by")]
    assert_rows_equal(
        remove_repeated_spans(plain.create_documents_df(spark, rows), 50),
        plain.create_documents_df(spark, expected).collect(),
    )


def test_empty_input_returns_no_rows(spark):
    assert with_repeated_spans(plain.create_documents_df(spark, [])).collect() == []
