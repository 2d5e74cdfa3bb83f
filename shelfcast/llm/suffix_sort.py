"""Find repeated substrings with a distributed suffix merge sort and longest common prefix (LCP) lengths.

Each input row is a document span: ``doc_id``, ``tag``, the span's byte offset (``start``), its bytes (``context``),
and the offset of its suffix within those bytes (``lead``). The suffix's first ``core_bytes`` bytes, its core, lie in
every window of the span, so spans that share a window are grouped together in suffix order.
"""

import math
from bisect import bisect, bisect_left
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import Batches, listed, lengths_to_offsets
from shelfcast.llm.string_merge import (
    common_prefix,
    front_code,
    front_decode,
    merge_runs,
)
from shelfcast.operators.batches import map_batches
from shelfcast.session import shuffle_partitions

REPEATED_RANGE_SCHEMA = "doc_id long, tag int, start int, end int"
_REPEATED_RANGE_ARROW_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "tag": pa.int32(), "start": pa.int32(), "end": pa.int32()}
)
_RUN_SCHEMA = (
    "range int, shared array<int>, tail array<binary>, "
    "before array<binary>, doc_id array<long>, tag array<int>, at array<int>"
)
_RUN_TYPES = {
    "shared": pa.int32(),
    "tail": pa.binary(),
    "before": pa.binary(),
    "doc_id": pa.int64(),
    "tag": pa.int32(),
    "at": pa.int32(),
}
_RUN_BYTES = 16 << 20
_RANGE_BYTES = 16 << 20
_SAMPLES_PER_RANGE = 32
_MAX_SAMPLES = 1 << 20


def find_repeats_by_suffix_sort(
    spans: DataFrame, n_rows: int, core_bytes: int, min_bytes: int
) -> DataFrame:
    """Return the byte ranges of ``n_rows`` spans that match another span for at least ``min_bytes`` bytes.

    Tasks sort their suffixes into runs, split the runs at sampled range boundaries, and front-code them. Each range is
    then merged independently. Larger inputs get more ranges rather than larger ones, and each task processes its
    ranges sequentially.
    """
    n_tasks = shuffle_partitions(spans.sparkSession)
    n_ranges = max(n_tasks, math.ceil(n_rows * 2 * min_bytes / _RANGE_BYTES))
    boundaries = _sample_range_boundaries(spans, n_rows, core_bytes, n_ranges)

    def sort_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        entries, buffered_bytes = [], 0
        for batch in batches:
            for doc_id, tag, start, suffix_offset, context in zip(
                *map(listed, batch.columns)
            ):
                entries.append(
                    (
                        context[suffix_offset:],
                        context[:suffix_offset][::-1],
                        doc_id,
                        tag,
                        start + suffix_offset,
                    )
                )
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _RUN_BYTES:
                yield _build_sorted_runs(entries, boundaries)
                entries, buffered_bytes = [], 0
        yield _build_sorted_runs(entries, boundaries)

    def merge_range(runs: pa.Table) -> pa.Table:
        repeats, group, lcp_lengths = [], [], []
        for suffix, lcp, payload in merge_runs(_decode_runs(runs)):
            if lcp < core_bytes:
                repeats += _find_group_repeats(group, lcp_lengths, min_bytes)
                group, lcp_lengths = [], []
            group.append(payload)
            lcp_lengths.append(lcp)
        repeats += _find_group_repeats(group, lcp_lengths, min_bytes)
        return (
            pa.table(
                list(map(list, zip(*repeats))), schema=_REPEATED_RANGE_ARROW_SCHEMA
            )
            if repeats
            else _REPEATED_RANGE_ARROW_SCHEMA.empty_table()
        )

    runs = map_batches(
        spans.select("doc_id", "tag", "start", "lead", "context"),
        sort_partition,
        _RUN_SCHEMA,
    )
    return (
        runs.repartitionById(n_tasks, "range")
        .groupBy("range")
        .applyInArrow(merge_range, REPEATED_RANGE_SCHEMA)
    )


def _sample_range_boundaries(
    spans: DataFrame, n_rows: int, core_bytes: int, n_ranges: int
) -> list[bytes]:
    """Choose range boundaries from a bounded sample. Boundaries are whole cores, so equal cores stay in one range."""
    sample_size = min(n_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
    cores = spans.select(
        F.substring("context", F.col("lead") + 1, core_bytes).alias("core")
    )
    sample = sorted(
        cores.sample(min(1.0, sample_size / n_rows), seed=0)
        .toArrow()["core"]
        .to_pylist()
    )
    step = max(1, len(sample) // n_ranges)
    return sorted(set(sample[step::step]))


def _build_sorted_runs(entries: list[tuple], boundaries: list[bytes]) -> pa.RecordBatch:
    """Sort entries by suffix and return one front-coded row per non-empty range."""
    entries.sort(key=itemgetter(0))
    rows = []
    for range_id, run in groupby(
        entries, key=lambda entry: bisect(boundaries, entry[0])
    ):
        suffixes, *payloads = zip(*run)
        rows.append(
            dict(
                zip(
                    ["range", *_RUN_TYPES], [range_id, *front_code(suffixes), *payloads]
                )
            )
        )
    schema = pa.schema(
        {"range": pa.int32()}
        | {name: pa.list_(dtype) for name, dtype in _RUN_TYPES.items()}
    )
    return pa.RecordBatch.from_pylist(rows, schema)


def _decode_runs(runs: pa.Table) -> list[Iterator]:
    """Return an iterator of entries for each run.

    A range gets more and shorter runs as the corpus grows, so all runs are unpacked in bulk.
    """
    offsets = lengths_to_offsets(
        pc.list_value_length(runs["shared"]).to_numpy()
    ).tolist()
    lcp_lengths, tails, *payload_columns = (
        listed(pc.list_flatten(runs[name])) for name in _RUN_TYPES
    )
    payloads = list(zip(*payload_columns))
    return [
        front_decode(lcp_lengths[start:end], tails[start:end], payloads[start:end])
        for start, end in pairwise(offsets)
    ]


def _find_group_repeats(
    group: list[tuple], lcp_lengths: list[int], min_bytes: int
) -> list[tuple]:
    """Return the repeated byte ranges of at least ``min_bytes`` for sorted suffixes that share a core.

    Adjacent blocks of suffixes are merged in descending LCP order, like a bottom-up suffix tree traversal. Each block
    stays sorted by the reversed bytes *preceding* its suffixes, so an entry's longest backward match is adjacent to it.
    Only pairs that become adjacent are compared.
    """
    if len(group) < 2:
        return []
    backward = [-1] * len(group)
    forward = [0] * len(group)

    def merge_blocks(block_a: list, block_b: list, lcp: int) -> list:
        smaller, larger = sorted((block_a, block_b), key=len)
        for entry in smaller:
            position = bisect_left(larger, entry)
            larger.insert(position, entry)
            for (left, left_index), (right, right_index) in pairwise(
                larger[max(position - 1, 0) : position + 2]
            ):
                backward_lcp = common_prefix(left, right)
                if backward_lcp + lcp >= min_bytes:
                    for i in (left_index, right_index):
                        backward[i], forward[i] = max(backward[i], backward_lcp), max(
                            forward[i], lcp
                        )
        return larger

    stack: list[tuple[list, int]] = []
    for i, lcp in enumerate([*lcp_lengths[1:], -1]):
        block = [(group[i][0], i)]
        while stack and stack[-1][1] >= lcp:
            block = merge_blocks(block, *stack.pop())
        stack.append((block, lcp))
    return [
        (doc_id, tag, offset - bytes_before, offset + bytes_after)
        for (_, doc_id, tag, offset), bytes_before, bytes_after in zip(
            group, backward, forward
        )
        if bytes_before >= 0
    ]
