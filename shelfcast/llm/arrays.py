"""Array helpers for tasks that process Arrow batches of text.

A ragged array is a flat array of values plus ``offsets``, which holds each row's start followed by the total length.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Ragged = tuple[np.ndarray, np.ndarray]
Batches = Iterable[pa.RecordBatch]

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def split_batches(
    batches: Batches, column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into non-empty chunks with about ``target_size`` bytes or elements in ``column``."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        chunk_ids = (
            lengths_to_offsets(length_fn(batch[column]).fill_null(0).to_numpy())[:-1]
            // target_size
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert a string or binary column to a ragged array of bytes, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_list(lists: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert a list column to a ragged array, treating null lists as empty."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def listed(column: pa.Array | pa.ChunkedArray) -> list:
    """Convert a numeric or binary column to a list. Using NumPy avoids creating an Arrow scalar per value."""
    return (
        column.to_pylist()
        if column.null_count
        else column.to_numpy(zero_copy_only=False).tolist()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a binary column holding each row's raw bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    n_blocks = (ends - starts + 7) >> 3
    block_starts = np.repeat(starts, n_blocks) + 8 * concat_ranges(0, n_blocks)
    remaining_bytes = (np.repeat(ends, n_blocks) - block_starts).view(np.uint64)
    blocks = sliding_uint64(data)[block_starts] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    return np.add.reduceat(
        mix64(mix64(blocks) + remaining_bytes), lengths_to_offsets(n_blocks)[:-1]
    )


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Ragged:
    """Split each text on ASCII whitespace and compute a 64-bit hash of each word."""
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[:-1] | is_space[1:]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
    ends = np.flatnonzero(is_boundary[1:] & ~is_space) + 1
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> Ragged:
    """Hash each shingle of ``shingle_size`` words. A shorter text yields one shingle, or none if it has no words."""
    n_words = np.diff(offsets)
    starts = lengths_to_offsets(n_words + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes
    window_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        window_hashes = (
            window_hashes * GOLDEN_GAMMA + padded[shift : shift + len(window_hashes)]
        )
    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    return mix64(
        window_hashes[concat_ranges(starts[:-1], n_shingles)]
    ), lengths_to_offsets(n_shingles)


def sorted_unique_per_row(values: np.ndarray, offsets: np.ndarray) -> Ragged:
    """Return each row's distinct values in ascending order."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first_occurrence = np.ones(len(values) + 1, bool)
    is_first_occurrence[1:-1] = values[1:] != values[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)
