"""Pack documents into training windows that each match the target source mixture.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1995). In each round, a
queue is credited with its share of one window, emits as many whole tokens as its credit allows, and carries the
remainder forward as its deficit. The number of tokens a queue has emitted therefore depends only on the round
index. A task can start anywhere in the schedule with exactly the deficits a sequential packer would have, so only
the last window of the corpus needs padding.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    Batches,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    owners,
    concat_ranges,
    split_batches,
)
from shelfcast.llm.columns import doc_id, text_or_empty
from shelfcast.llm.tokenizing import (
    TEXT_BYTES_PER_CALL,
    DocumentEncoder,
    broadcast_model,
)
from shelfcast.operators.batches import map_batches
from shelfcast.operators.ordering import with_running_total
from shelfcast.session import materialize
from shelfcast.sources.paths import Location

PIECES_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"
# Small enough that a queue with this weight emits nothing until the other queues are exhausted.
_MIN_QUEUE_WEIGHT = 2.0**-80


class RoundRobinSchedule:
    """Deficit round-robin schedule for weighted token queues. An exhausted queue's share is redistributed."""

    def __init__(self, totals: np.ndarray, weights: np.ndarray, window: int):
        self.window = window
        exhausted_at = np.sort(totals / weights)[:-1]
        # Credit is piecewise linear, with a breakpoint wherever a queue is exhausted.
        credit = np.vstack(
            [
                0 * totals,
                np.minimum(totals, np.rint(np.outer(exhausted_at, weights))),
                totals,
            ]
        )
        self._served, unique_idx = np.unique(credit.sum(axis=1), return_index=True)
        self._credit = credit[unique_idx]
        self._rates = np.diff(self._credit, axis=0) / np.diff(self._served)[:, None]
        self._rates = np.vstack([self._rates, 0 * totals])
        self._rounds = int(totals.sum()) // window + 1

    def sent(self, queues, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue emits before a round. The truncated fraction is its deficit."""
        served = rounds * self.window
        phase = np.searchsorted(self._served, served, side="right") - 1
        accrued = np.floor(self._rates[phase, queues] * (served - self._served[phase]))
        return (self._credit[phase, queues] + accrued).astype(np.int64)

    def round_of(self, queues: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        """Return the round in which each queue emits the token at the given index."""
        rounds = np.zeros(len(token_indices), np.int64)
        for bit in reversed(range(self._rounds.bit_length())):
            candidates = rounds + (1 << bit)
            rounds = np.where(
                self.sent(queues, candidates) <= token_indices, candidates, rounds
            )
        return rounds

    def turn_start(self, queues: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens emitted by all queues before a queue's turn in a round."""
        return sum(
            self.sent(other, rounds + (other < queues))
            for other in range(self._credit.shape[1])
        )

    def turns(
        self, queues: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split documents, given by queue offset, into turns. Return document indices, output positions and lengths."""
        first_round = self.round_of(queues, starts)
        n_rounds = self.round_of(queues, starts + lengths - 1) - first_round + 1
        counts = np.minimum(n_rounds, lengths)
        doc_idx = owners(counts)
        step = concat_ranges(0, counts)
        queue = queues[doc_idx]
        start = starts[doc_idx]
        rounds = first_round[doc_idx] + step
        # A queue credited less than one token per round skips most rounds, so step by token instead of by round.
        is_sparse = (n_rounds > lengths)[doc_idx]
        rounds[is_sparse] = self.round_of(queue[is_sparse], (start + step)[is_sparse])
        sent_before = self.sent(queue, rounds)
        begin = np.maximum(sent_before, start)
        length = (
            np.minimum(self.sent(queue, rounds + 1), start + lengths[doc_idx]) - begin
        )
        is_valid = (length > 0) & ((step == 0) | (np.diff(rounds, prepend=-1) != 0))
        return (
            doc_idx[is_valid],
            (self.turn_start(queue, rounds) + begin - sent_before)[is_valid],
            length[is_valid],
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: Location,
    end_id: int,
    window: int = 1024,
    target_shares: Mapping[str, float] | None = None,
    max_queues: int = 64,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill windows of ``window`` tokens without gaps.

    Each piece has its document's ``doc_id``, ``source`` and ``doc_tokens``, its ``start`` in the document, its
    ``length``, its output position (``sequence_id``, ``offset``), and its ``ids`` as little-endian 32-bit integers.

    ``target_shares`` maps sources to their fraction of a window; unlisted sources share one queue with the remaining
    fraction. By default, every window matches the corpus distribution: the ``max_queues`` largest sources each get a
    queue and the rest share one. In both cases every token is packed exactly once, in ``doc_id`` order per queue.

    Null or empty text encodes to just the end id, and long text spans multiple windows. Null sources use the shared
    queue. Null ids sort first, and duplicate rows are all packed. Other columns are ignored. Empty input produces no
    pieces.
    """
    if window < 1 or (
        target_shares
        and (min(target_shares.values()) <= 0 or sum(target_shares.values()) > 1 + 1e-9)
    ):
        raise ValueError(
            "The window and the target shares must be positive, and the shares sum to at most 1"
        )
    get_encoder = broadcast_model(
        docs.sparkSession, tokenizer_file, partial(DocumentEncoder, end_id=end_id)
    )
    id_dtype = np.min_scalar_type(get_encoder().largest_id)

    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", TEXT_BYTES_PER_CALL):
            ids, offsets = get_encoder().encode(batch["text"])
            tokens = batch.drop_columns("text").append_column(
                "doc_tokens", pa.array(np.diff(offsets))
            )
            yield tokens.append_column(
                "ids", to_binary_array(ids.astype(id_dtype), offsets)
            )

    texts = docs.select(
        doc_id(),
        F.col("source").cast("string").alias("source"),
        F.hash(text_or_empty()).alias("tie"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    encoded = map_batches(
        texts,
        encode,
        "doc_id long, source string, tie int, doc_tokens long, ids binary",
    )
    tokens = materialize(
        encoded.withColumn("row", F.monotonically_increasing_id()), "tokens"
    )
    queue, schedule = _assign_queues(tokens, window, target_shares, max_queues)
    lengths = tokens.select("row", "doc_id", "tie", "doc_tokens", queue.alias("queue"))
    positions = with_running_total(
        lengths, "doc_tokens", ["doc_id", "tie", "row"], by=["queue"]
    )
    positions = positions.select(
        "row",
        "queue",
        (F.col("running_total") - F.col("doc_tokens")).alias("queued_at"),
    )

    def split_into_pieces(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids", 2 << 20):
            yield _pieces(
                batch, flatten_bytes(batch["ids"])[0].view(id_dtype), schedule
            )

    return map_batches(tokens.join(positions, "row"), split_into_pieces, PIECES_SCHEMA)


def _assign_queues(
    tokens: DataFrame,
    window: int,
    target_shares: Mapping[str, float] | None,
    max_queues: int,
) -> tuple[Column, RoundRobinSchedule]:
    """Return the queue index column and the schedule. The shared queue has the last index."""
    sizes = tokens.rollup("source").agg(
        F.sum("doc_tokens").alias("size"), F.grouping("source").alias("overall")
    )
    has_queue = (
        F.col("source").isin(list(target_shares))
        if target_shares
        else F.col("source").isNotNull()
    )
    ranked = sizes.filter((F.col("overall") == 1) | has_queue).orderBy(
        F.desc("overall"), F.desc("size"), "source"
    )
    total_row, *source_rows = ranked.limit(
        1 + (len(target_shares) if target_shares else max_queues)
    ).collect() or [{"size": 0}]
    totals = [row["size"] for row in source_rows]
    totals.append(total_row["size"] - sum(totals))
    weights = (
        [
            *(target_shares[row.source] for row in source_rows),
            round(1 - sum(target_shares.values()), 12),
        ]
        if target_shares
        else totals
    )
    position = F.array_position(
        F.lit([row.source for row in source_rows]).cast("array<string>"),
        F.col("source"),
    )
    schedule = RoundRobinSchedule(
        np.array(totals, float), np.maximum(weights, _MIN_QUEUE_WEIGHT), window
    )
    return F.when(position > 0, position - 1).otherwise(len(source_rows)), schedule


def _pieces(
    batch: pa.RecordBatch, ids: np.ndarray, schedule: RoundRobinSchedule
) -> pa.RecordBatch:
    """Split a batch of documents into round-robin turns, then split the turns at window boundaries."""
    doc_tokens = batch["doc_tokens"].to_numpy()
    window = schedule.window
    doc_idx, position, length = schedule.turns(
        batch["queue"].to_numpy(), batch["queued_at"].to_numpy(), doc_tokens
    )
    n_windows = (position + length - 1) // window - position // window + 1
    turn_idx = owners(n_windows)
    sequence_id = concat_ranges(position // window, n_windows)
    begin = np.maximum(position[turn_idx], sequence_id * window)
    length = (
        np.minimum((position + length)[turn_idx], (sequence_id + 1) * window) - begin
    )
    doc_idx, offsets = doc_idx[turn_idx], lengths_to_offsets(length)
    return pa.record_batch(
        {name: batch[name].take(doc_idx) for name in ("doc_id", "source", "doc_tokens")}
        | {
            "start": offsets[:-1] - lengths_to_offsets(doc_tokens)[doc_idx],
            "length": length,
            "sequence_id": sequence_id,
        }
        | {
            "offset": begin - sequence_id * window,
            "ids": to_binary_array(ids.astype("<u4"), offsets),
        }
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 1024) -> DataFrame:
    """Assemble pieces into rows of ``sequence_id``, ``n_tokens``, the pieces' ``offsets``, and the padded ``ids``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(ids, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )
