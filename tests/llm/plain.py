"""Brute-force reference implementations of the text operators, and synthetic test data."""

import hashlib
import random
import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations, groupby

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from shelfcast.llm.tokenizing import vocabulary_file

# These names deliberately collide with columns that the operators use or add.
EXTRA_COLUMNS = (
    "row",
    "doc",
    "tag",
    "ids",
    "score",
    "spans",
    "kept",
    "facts",
    "`facts.doc`",
)
SCHEMA = "doc_id long, text string, source string, " + ", ".join(
    f"{name} int" for name in EXTRA_COLUMNS
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "  two  Words ",
    "línea uno\r\nlínea uno\r\n 日本語のテキスト 😀 \x00 end",
    "it's 42, isn't it?\n\n\n<|endoftext|> é ΟΔΟΣ İß",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic sentences with a few high-frequency stop words."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "be",
        "cor",
        "dé",
        "el",
        "fin",
        "gu",
        "ha",
        "in",
        "lo",
        "mü",
        "ra",
        "st",
        "tion",
        "ur",
    ]

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "a"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        for _ in range(n_words)
    ).strip()


def build_rows_with_edge_cases(texts: list) -> list[tuple]:
    """Assign IDs to texts and append edge-case texts, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text(-1001, 60)),
        (None, generate_text(-1002, 60)),
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, adding ``EXTRA_COLUMNS``."""
    return spark.createDataFrame(
        [(*row, "web")[:3] + (7,) * len(EXTRA_COLUMNS) for row in rows], SCHEMA
    ).repartition(num_partitions)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def encode_texts(file_name: str, texts: list, end_id: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(vocabulary_file(file_name)))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


def build_shingles(text: str | None, size: int) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, min(len(words), 1)))
    )


def near_duplicate_classes(
    rows: list[tuple], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = [build_shingles(text, shingle_size) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    eligible_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if shingle_sets[i] and doc_id is not None
    ]
    for left, right in combinations(eligible_indices, 2):
        n_shared = (
            len(shingle_sets[left] & shingle_sets[right])
            if clusters[left] is not clusters[right]
            else 0
        )
        if 100 * n_shared >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
        ):
            merged = clusters[left] | clusters[right]
            for i in merged:
                clusters[i] = merged
    min_ids = [min(rows[i][0] for i in members) for members in clusters]
    return [
        (row[0], len(shingles), min_id, min_id == row[0])
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def find_repeated_spans(texts: list, min_bytes: int) -> list[list[tuple[int, int]]]:
    encoded_texts = [(text or "").encode() for text in texts]
    digest_counts = Counter(
        hashlib.md5(text[offset : offset + min_bytes]).digest()
        for text in encoded_texts
        for offset in _substring_offsets(text, min_bytes)
    )
    spans_per_text = []
    for text in encoded_texts:
        spans = []
        for offset in _substring_offsets(text, min_bytes):
            if (
                digest_counts[hashlib.md5(text[offset : offset + min_bytes]).digest()]
                > 1
            ):
                start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
                spans.append((start, offset + min_bytes))
        spans_per_text.append(spans)
    return spans_per_text


def _substring_offsets(text: bytes, length: int) -> range:
    return range(len(text) - length + 1)


def get_segments_outside_spans(
    text: str | None, spans: list[tuple[int, int]]
) -> list[bytes]:
    text_bytes = (text or "").encode()
    boundaries = [0, *(offset for span in spans for offset in span), len(text_bytes)]
    return [
        text_bytes[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_starts = defaultdict(list)
    for i in range(len(words) - 2):
        trigram_starts[tuple(words[i : i + 3])].append(i)
    repeated_word_indices = {
        i + offset
        for starts in trigram_starts.values()
        if len(starts) > 1
        for i in starts
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_word_indices),
    )


def assert_packed(
    pieces: list[dict], tokens_by_doc: dict[int, list[int]], sequence_length: int
) -> None:
    """Assert that every token is in exactly one piece and every sequence except the last is full."""
    document_order = sorted(pieces, key=lambda piece: (piece["doc_id"], piece["start"]))
    packed_counts = Counter()
    for piece in document_order:
        ids = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(ids),
        ) and piece["length"] > 0
        assert piece["ids_crc32"] == checksum(
            ids[piece["start"] : piece["start"] + piece["length"]]
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    position = 0
    sequence_order = sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    )
    for sequence_id, sequence_pieces in groupby(
        sequence_order, lambda piece: piece["sequence_id"]
    ):
        for piece in sequence_pieces:
            assert (
                sequence_id * sequence_length + piece["offset"] == position
                and piece["offset"] + piece["length"] <= sequence_length
            )
            position += piece["length"]
