"""Find all bytes covered by long substrings repeated anywhere in the corpus, using a sparse suffix array.

Each window of ``min_bytes`` bytes is anchored at its minimizer (Schleimer et al., 2003), which depends only on its
content. Identical windows have the same anchor offset, so sorting only the suffixes at anchors and extending matches in
both directions finds every repeat. Windows that share an anchor form a *segment*. Its *core* is the bytes after the
anchor that all of its windows contain, and its *lead* is the anchor's offset within the segment.

Three steps reduce the size and skew of the sort. Identical segments are deduplicated within each task. Segments with a
unique core hash can't match and are filtered out. Segments with a hot core are split into narrower segments with longer
cores, down to single windows. Hashes are only used to prune candidates; every match is verified on the bytes.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.columns import (
    columns_with_replacements,
    doc_key,
    let,
    text_or_empty,
    join_doc_attributes,
)
from shelfcast.llm.suffix_sort import find_repeats_by_suffix_sort
from shelfcast.operators.batches import map_batches, worker_idle_timeout
from shelfcast.session import materialize, materialize_with_metrics

# A null core marks a range that is already known to be repeated.
_SEGMENT_SCHEMA = (
    "doc_id long, tag int, start int, end int, lead int, core long, context binary"
)
_SEGMENT_COLUMNS = [field.split()[0] for field in _SEGMENT_SCHEMA.split(",")]
_SEGMENT_TYPES = (
    pa.int64(),
    pa.int32(),
    pa.int32(),
    pa.int32(),
    pa.int32(),
    pa.int64(),
    pa.binary(),
)
_BLOCK_BYTES = 1 << 16
_MAX_CACHED_SEGMENTS = 1 << 16
_NARROWING_FACTOR = 16

# doc_id, tag, start, lead, context
Segment = tuple[int | None, int, int, int, bytes]


def with_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, max_group_size: int = 1024
) -> DataFrame:
    """Add ``spans``: the maximal UTF-8 byte ranges (``start``, ``end``) of each text that are covered by repeats.

    A repeat is a substring of ``min_bytes`` bytes that also occurs at another position, in the same text or another.
    Overlapping occurrences count, and every occurrence is reported. Cores with more than ``max_group_size`` segments
    are split, which affects the plan but never the result.

    Null, empty or short text has no spans, and long texts are not truncated. Duplicate rows count as repeats of each
    other. Rows with null or duplicate ids are distinguished by their text. An existing ``spans`` column is overwritten,
    and other columns pass through. Empty input produces empty output.
    """
    spans = F.coalesce("facts.spans", F.array())
    return join_doc_attributes(
        docs, _find_repeated_spans(docs, min_bytes, max_group_size)
    ).select(*columns_with_replacements(docs, spans=spans))


def bytes_outside_spans(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Concatenate the bytes of ``text`` outside ``spans``, optionally dropping partial UTF-8 characters."""

    def remove_spans(data: Column) -> Column:
        def align_boundary(offset: Column, step: int) -> Column:
            if not whole_characters:
                return offset
            positions = [offset + step * distance for distance in range(4)]
            continuation_flags = [
                F.substring(data, pos + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))
                for pos in positions
            ]
            return F.coalesce(
                *(
                    F.when(~flag, pos)
                    for pos, flag in zip(positions, continuation_flags)
                ),
                offset,
            )

        starts = F.array_prepend(
            F.transform(spans["end"], lambda end: align_boundary(end, 1)), 0
        )
        ends = F.array_append(
            F.transform(spans["start"], lambda start: align_boundary(start, -1)),
            F.length(data),
        )
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.concat_ws("", parts).cast("binary")

    return let(text.cast("binary"), remove_spans)


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, max_group_size: int = 1024
) -> DataFrame:
    """Remove the spans found by ``with_repeated_spans`` from ``text``, aligned to character boundaries.

    Texts without repeats, including nulls, are unchanged.
    """
    deduplicated = bytes_outside_spans(
        F.col("text"), F.col("facts.spans"), whole_characters=True
    ).cast("string")
    text = F.when(F.col("facts.spans").isNotNull(), deduplicated).otherwise(
        F.col("text")
    )
    return join_doc_attributes(
        docs, _find_repeated_spans(docs, min_bytes, max_group_size)
    ).select(*columns_with_replacements(docs, text=text))


def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, max_group_size: int
) -> DataFrame:
    if min_bytes < 8:
        raise ValueError("min_bytes must be 8 or more")
    with worker_idle_timeout(docs.sparkSession):
        ranges = _find_repeated_ranges(
            docs.select(doc_key().alias("doc"), text_or_empty()),
            min_bytes,
            max_group_size,
        )
    bounds = ranges.groupBy(_segment_doc_key()).agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in ("start", "end"))
    )
    return bounds.select(
        "doc", _merge_intervals(F.col("start"), F.col("end")).alias("spans")
    )


def _segment_doc_key() -> Column:
    return F.struct("doc_id", "tag").alias("doc")


def _merge_intervals(starts: Column, ends: Column) -> Column:
    """Merge intervals given as separately sorted starts and ends. A start after the previous end begins a new one."""
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _find_repeated_ranges(
    texts: DataFrame, min_bytes: int, max_group_size: int
) -> DataFrame:
    """Return the repeated byte ranges, which may overlap."""
    width = 1 << (min(2 * min_bytes // 3, min_bytes - 7).bit_length() - 1)
    segments = _build_initial_segments(texts, min_bytes, width)
    has_bytes = False
    range_dfs = []
    while True:
        range_dfs.append(
            segments.filter(F.col("core").isNull()).select(
                "doc_id", "tag", "start", "end"
            )
        )
        counts = (
            segments.filter(F.col("core").isNotNull())
            .groupBy("core")
            .count()
            .filter(F.col("count") > 1)
        )
        cores, metrics = materialize_with_metrics(
            counts.withColumn(
                "hot", (F.col("count") > max_group_size) & F.lit(width > 1)
            ),
            "shared-cores",
            hot=F.count_if("hot"),
            to_sort=F.sum(F.when(~F.col("hot"), F.col("count"))),
        )
        candidates = segments.join(cores.select("core", "hot"), "core")
        candidates = (
            candidates
            if has_bytes
            else materialize(_with_segment_bytes(candidates, texts), "shared-stretches")
        )
        if metrics["to_sort"]:
            core_length = min_bytes - width + 1
            range_dfs.append(
                materialize(
                    find_repeats_by_suffix_sort(
                        candidates.filter("not hot"),
                        metrics["to_sort"],
                        core_length,
                        min_bytes,
                    ),
                    "marks",
                )
            )
        if not metrics["hot"]:
            return reduce(DataFrame.union, range_dfs)
        width = max(1, width // _NARROWING_FACTOR)
        segments = _split_segments(candidates.filter("hot"), min_bytes, width)
        has_bytes = True


def _build_initial_segments(texts: DataFrame, min_bytes: int, width: int) -> DataFrame:
    """Build all segments, omitting their bytes, which would total several times the corpus size."""
    core_length = min_bytes - width + 1

    def process_batches(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", 1 << 22):
            data, offsets = arrays.flatten_bytes(batch["text"])
            keys = batch.select(["doc_id", "tag"])
            text = data.tobytes()
            for segment_batch in _iter_anchored_batches(
                data, offsets, min_bytes, width
            ):
                yield from _deduplicate_segment_batch(
                    segment_batch, keys, text, core_length
                )

    return materialize(
        map_batches(texts.select("doc.*", "text"), process_batches, _SEGMENT_SCHEMA),
        "stretches",
    )


def _deduplicate_segment_batch(
    batch: np.ndarray, keys: pa.RecordBatch, text: bytes, core_length: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate segments that share a core hash. The rest are unique in the batch and stay in columnar form."""
    doc_idx, start, lead, data_start, data_end = batch.T
    digest = xxhash.xxh3_64_intdigest
    hashes = (
        np.array(
            [
                digest(text[pos : pos + core_length])
                for pos in (data_start + lead).tolist()
            ],
            np.uint64,
        )
        >> 1
    )
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_candidate = counts[inverse] > 1
    numeric_columns = [
        values[~is_candidate]
        for values in (start, start + data_end - data_start, lead, hashes)
    ]
    columns = [
        *keys.take(doc_idx[~is_candidate]).columns,
        *map(pa.array, numeric_columns),
        pa.nulls(len(numeric_columns[0])),
    ]
    yield pa.record_batch(
        [column.cast(dtype) for column, dtype in zip(columns, _SEGMENT_TYPES)],
        _SEGMENT_COLUMNS,
    )

    doc_idx, start, lead, data_start, data_end = batch[is_candidate].T
    contexts = (
        text[low:high] for low, high in zip(data_start.tolist(), data_end.tolist())
    )
    segments = zip(
        *map(arrays.listed, keys.take(doc_idx).columns),
        start.tolist(),
        lead.tolist(),
        contexts,
    )
    yield from _to_record_batches(
        _deduplicate_segments(segments, core_length, keep_bytes=False)
    )


def _iter_anchored_batches(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, width: int
) -> Iterator[np.ndarray]:
    """Yield the rows of ``_find_anchored_segments`` for all blocks, in batches of bounded size."""
    buffer = []
    for block_start in range(0, len(data) - min_bytes + 1, _BLOCK_BYTES):
        buffer.append(
            _find_anchored_segments(data, offsets, block_start, min_bytes, width)
        )
        if sum(map(len, buffer)) >= _MAX_CACHED_SEGMENTS:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _find_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, block_start: int, min_bytes: int, width: int
) -> np.ndarray:
    """Return one row per segment for the windows that start in a block.

    Each row holds the document index, the start in that document, the lead, and the start and end in ``data``.
    """
    block = data[block_start : block_start + _BLOCK_BYTES + min_bytes - 1]
    n_windows = len(block) - min_bytes + 1
    ranks = (
        arrays.sliding_uint64(block) * arrays.GOLDEN_GAMMA >> 32 << 32
    ) | np.arange(len(block), dtype=np.uint64)
    for level in range(width.bit_length() - 1):
        ranks = np.minimum(ranks[: -(1 << level)], ranks[1 << level :])
    anchors = ranks[:n_windows].astype(np.uint32)
    doc_offsets = (
        offsets[
            slice(*np.searchsorted(offsets, [block_start, block_start + len(block)]))
        ]
        - block_start
    )
    anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    bounds = np.unique(
        np.concatenate(
            [[0, n_windows], anchor_changes, doc_offsets, doc_offsets - min_bytes + 1]
        ).clip(0, n_windows)
    )
    data_start = block_start + bounds[:-1]
    data_end = block_start + bounds[1:] + min_bytes - 1
    doc_idx = np.searchsorted(offsets, data_start, side="right") - 1
    rows = np.column_stack(
        [
            doc_idx,
            data_start - offsets[doc_idx],
            anchors[bounds[:-1]] - bounds[:-1],
            data_start,
            data_end,
        ]
    )
    return rows[data_end <= offsets[doc_idx + 1]]


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    segments_by_doc = segments.groupBy(_segment_doc_key()).agg(
        F.collect_set(F.struct("start", "end", "lead", "hot")).alias("wanted")
    )

    def extract_segments(data: Column) -> Column:
        def with_context(segment: Column) -> Column:
            context = F.substring(
                data, segment["start"] + 1, segment["end"] - segment["start"]
            ).alias("context")
            return F.struct(
                *(segment[name].alias(name) for name in ("start", "lead", "hot")),
                context,
            )

        return F.transform("wanted", with_context)

    return texts.join(segments_by_doc, "doc").select(
        "doc.*", F.inline(let(F.col("text").cast("binary"), extract_segments))
    )


def _split_segments(segments: DataFrame, min_bytes: int, width: int) -> DataFrame:
    """Regroup windows by anchor offset into buckets of size ``width``. Identical windows stay in the same bucket."""

    def iter_subsegments(batches: arrays.Batches) -> Iterator[Segment]:
        for batch in batches:
            for doc_id, tag, start, lead, context in zip(
                *map(arrays.listed, batch.columns)
            ):
                min_lead = lead - (len(context) - min_bytes)
                for shift in range(min_lead - min_lead % width, lead + 1, width):
                    offset = max(lead - shift - width + 1, 0)
                    yield doc_id, tag, start + offset, lead - shift - offset, context[
                        offset : lead - shift + min_bytes
                    ]

    def process_batches(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _deduplicate_segments(
                iter_subsegments(batches), min_bytes - width + 1, keep_bytes=True
            )
        )

    parent_segments = segments.select("doc_id", "tag", "start", "lead", "context")
    return materialize(
        map_batches(parent_segments, process_batches, _SEGMENT_SCHEMA), "stretches"
    )


def _deduplicate_segments(
    segments: Iterable[Segment], core_length: int, keep_bytes: bool
) -> Iterator[tuple]:
    """Yield one copy of each segment for matching across tasks, and mark all occurrences of duplicates as repeated."""
    seen: dict[bytes, tuple] = {}
    pending_range = ()
    for doc_id, tag, start, lead, context in segments:
        current_range = doc_id, tag, start, start + len(context)
        first_range = seen.setdefault(context, current_range)
        if first_range is current_range:
            core_hash = (
                xxhash.xxh3_64_intdigest(context[lead : lead + core_length]) >> 1
            )
            yield *current_range, lead, core_hash, context if keep_bytes else None
            if len(seen) > _MAX_CACHED_SEGMENTS:
                seen.clear()
            continue
        if first_range:
            seen[context] = ()
            yield *first_range, None, None, None
        if (
            pending_range[:2] == current_range[:2]
            and pending_range[2] <= start <= pending_range[3]
        ):
            pending_range = *pending_range[:3], max(pending_range[3], current_range[3])
        else:
            if pending_range:
                yield *pending_range, None, None, None
            pending_range = current_range
    if pending_range:
        yield *pending_range, None, None, None


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, 1 << 14)):
        yield pa.record_batch(
            [
                pa.array(column, dtype)
                for column, dtype in zip(zip(*batch_rows), _SEGMENT_TYPES)
            ],
            _SEGMENT_COLUMNS,
        )
