"""SentencePiece encoding and decoding, with large documents encoded in parallel across tasks.

A large document is split into fixed-length chunks regardless of token boundaries. The state at a chunk boundary is the
vocabulary piece that covers it. Each chunk yields a transfer matrix between the states at its two boundaries, a
max-plus scan selects the states, and each chunk then encodes the text between its selected states.

The ids match the model's output exactly. A sequence of pieces is a text's byte-pair encoding if and only if every
adjacent pair encodes to itself (Berglund and van der Merwe, 2023). A transition between two pieces across a chunk is
therefore valid only if the text spanning them encodes with those two pieces at its ends. The matrix entry is the
pieces' score for a valid transition, and negative infinity otherwise.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfcast.llm import arrays
from shelfcast.llm.columns import DOC_KEY_TYPE, doc_key, text_or_empty
from shelfcast.llm.max_plus import MATRIX_DDL, MATRIX_TYPE, compute_boundary_states
from shelfcast.llm.tokenizing import (
    TEXT_BYTES_PER_CALL,
    CachedWordEncoder,
    broadcast_model,
)
from shelfcast.session import repartition_for_explode, materialize
from shelfcast.sources.paths import Location

_SPACE = "▁"
# No piece contains this character, so no merge crosses it. Also used as a sentinel at both ends of a large document.
_SEPARATOR = "\0"
_WORD_START = re.compile("(?<=[^ ]) ")
_IDS_PER_CALL = 1 << 20
_PROBE_TEXT = "  Two  ﬁne\twords,\nＡ and 42 "


class PieceModel:
    """A SentencePiece BPE model with no text normalization and with byte fallback for unknown characters."""

    def __init__(self, definition: bytes):
        model = self._model = SentencePieceProcessor(model_proto=definition)
        all_ids = list(range(model.vocab_size()))
        self._scores = np.array(model.get_score(all_ids))
        self._pieces = [
            piece.replace(_SPACE, " ") for piece in model.id_to_piece(all_ids)
        ]
        is_special = np.any(
            [
                model.is_byte(all_ids),
                model.is_control(all_ids),
                model.is_unknown(all_ids),
            ],
            axis=0,
        )
        self._ids = {
            self._pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(~is_special).tolist()
        }
        self._fence_ids = len(model.encode(_SEPARATOR))
        self._memo = CachedWordEncoder(self._encode_spans)
        self._surfaces = self._spell_ids()
        self.longest = max(map(len, self._ids))

    def check(self) -> None:
        """Raise ``ValueError`` if the model is not supported."""
        spans_words = any(
            _SEPARATOR in piece or _WORD_START.search(piece) for piece in self._ids
        )
        ids = self._model.encode(_PROBE_TEXT)
        if (
            spans_words
            or self._model.decode(ids) != _PROBE_TEXT
            or self.encode(pa.array([f" {_PROBE_TEXT}"]))[0].tolist() != ids
        ):
            raise ValueError(
                "The model must keep text unchanged, add a leading space, and split at word starts"
            )

    def _encode_spans(self, spans: list[str]) -> list[list[int]]:
        """Encode text spans without the leading space (dummy prefix) that the model adds to a full text."""
        return [
            ids[self._fence_ids :]
            for ids in self._model.encode(
                [_SEPARATOR + span for span in spans], num_threads=1
            )
        ]

    def encode(self, spans: pa.Array) -> arrays.Ragged:
        """Return the token ids for each span."""
        data, offsets = arrays.flatten_bytes(spans)
        return self._memo.encode(
            data, offsets, (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        )

    def states(self, text: str, boundary: int) -> list[tuple[int, int]]:
        """Return (start, end) for each piece that could cover ``text[boundary]``, with the single character first."""
        starts = range(boundary, max(boundary - self.longest, -1), -1)
        spans = (
            (start, end)
            for start in starts
            for end in range(boundary + 1, min(start + self.longest, len(text)) + 1)
        )
        return [
            (start, end)
            for start, end in spans
            if end - start == 1 or text[start:end] in self._ids
        ]

    def transfer_matrix(
        self, text: str, chunk_start: int, chunk_end: int
    ) -> list[list[float]]:
        """Return the transition scores from each entry state to each exit state, up to an additive constant."""
        # Skip whole words inside the chunk, since their encoding doesn't depend on the boundary states.
        word_start = _WORD_START.search(
            text, chunk_start + self.longest, max(chunk_end - self.longest, 0)
        )
        if word_start:
            tail_start = len(
                text[: text.rindex(" ", 0, chunk_end - self.longest)].rstrip(" ")
            )
            text, chunk_end = text[: word_start.start()] + text[
                tail_start:
            ], chunk_end - (tail_start - word_start.start())
        exit_states = self.states(text, chunk_end)
        matrix = []
        for start, end in self.states(text, chunk_start):
            encodings = self._encode_spans(
                [text[start:exit_end] for _, exit_end in exit_states]
            )
            piece_pairs = [
                (
                    (text[start:end], text[exit_start:exit_end])
                    if exit_start >= end
                    else None
                )
                for exit_start, exit_end in exit_states
            ]
            matrix.append(
                [
                    self._score(ids, *pair) if pair else -np.inf
                    for ids, pair in zip(encodings, piece_pairs)
                ]
            )
        return matrix

    def between(
        self,
        text: str,
        chunk_start: int,
        chunk_end: int,
        entry_state: int,
        exit_state: int,
    ) -> str:
        """Return a chunk's text from the start of its ``entry_state`` piece to the start of its ``exit_state`` piece."""
        start = (
            self.states(text, chunk_start)[entry_state][0]
            if chunk_start
            else len(_SEPARATOR)
        )
        return text[start : self.states(text, chunk_end)[exit_state][0]]

    def _score(self, ids: list[int], first_piece: str, last_piece: str) -> float:
        # An out-of-vocabulary character never merges with adjacent characters.
        ends_match = (
            self._ids.get(first_piece, ids[0]) == ids[0]
            and self._ids.get(last_piece, ids[-1]) == ids[-1]
        )
        return float(self._scores[ids[:-1]].sum()) if ends_match else -np.inf

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to UTF-8 bytes, stripping the leading space that the model adds."""
        data, offsets = arrays.flatten_bytes(self._surfaces.take(ids.flatten()))
        decoded = arrays.to_binary_array(
            data,
            offsets[
                arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )

    def _spell_ids(self) -> pa.Array:
        surfaces = [piece.encode() for piece in self._pieces]
        for piece_id in set(range(len(surfaces))) - set(self._ids.values()):
            is_byte, piece = self._model.is_byte(piece_id), self._pieces[piece_id]
            surfaces[piece_id] = (
                bytes.fromhex(piece[3:5])
                if is_byte
                else self._model.decode([piece_id]).encode()
            )
        return pa.array(surfaces, pa.large_binary())


def encode_pieces(
    docs: DataFrame,
    model_file: Location,
    chunk_chars: int = 1 << 14,
    fan_in: int = 256,
    verify: bool = False,
) -> DataFrame:
    """Encode each row's text and return its ``doc_id`` and token ``ids``.

    With ``verify``, also return the ``decoded`` text and a ``round_trip`` flag for whether it matches the input.

    Texts longer than two chunks of ``chunk_chars`` characters are distributed across tasks and scanned ``fan_in``
    matrices at a time. A shorter text is a single chunk with known boundary states, so it is encoded without a shuffle.

    Null or empty text has no ids. Every input row produces one output row, including duplicate rows and rows with null
    or duplicate ids. Other columns are ignored. Empty input produces empty output.
    """
    get_model = broadcast_model(docs.sparkSession, model_file, PieceModel)
    get_model().check()
    if chunk_chars < get_model().longest:
        raise ValueError(
            f"chunk_chars must be at least {get_model().longest}, the length of the longest piece"
        )

    def encode_batches(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", TEXT_BYTES_PER_CALL):
            yield batch.select(["doc"]).append_column(
                "ids", arrays.to_list_array(*get_model().encode(batch["text"]))
            )

    def maybe_decode(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "ids", _IDS_PER_CALL):
            yield (
                batch.append_column("decoded", get_model().decode(batch["ids"]))
                if verify
                else batch
            )

    prefixed_text = F.concat(
        F.lit(" "),
        F.replace(F.make_valid_utf8(text_or_empty()), F.lit(_SPACE), F.lit(" ")),
    )
    columns = doc_key().alias("doc"), F.when(text_or_empty() == "", "").otherwise(
        prefixed_text
    ).alias("text")
    is_large = F.octet_length(text_or_empty()) > 2 * chunk_chars
    schema = f"doc {DOC_KEY_TYPE}, ids array<int>" + (
        ", decoded binary" if verify else ""
    )
    small_docs = (
        docs.filter(~is_large)
        .select(*columns)
        .mapInArrow(lambda batches: maybe_decode(encode_batches(batches)), schema)
    )
    large_docs = _encode_large_documents(
        docs.filter(is_large).select(*columns), get_model, chunk_chars, fan_in
    ).mapInArrow(maybe_decode, schema)
    decoded = F.col("decoded").cast("string")
    verify_columns = (
        [
            decoded.alias("decoded"),
            (F.hash(decoded) == F.col("doc.tag")).alias("round_trip"),
        ]
        if verify
        else []
    )
    return small_docs.union(large_docs).select("doc.doc_id", "ids", *verify_columns)


def _encode_large_documents(
    texts: DataFrame, get_model: Callable[[], PieceModel], chunk_chars: int, fan_in: int
) -> DataFrame:
    """Return each large ``doc`` with its token ``ids``.

    Split it into chunks, compute their transfer matrices, scan for the boundary states, encode each chunk, and
    concatenate the results.
    """

    def split_documents(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch["doc"], batch["text"]):
                *int_columns, chunk_texts = zip(
                    *_split_into_chunks(text.as_py(), chunk_chars, get_model().longest)
                )
                columns = [
                    pa.repeat(doc, len(chunk_texts)),
                    *(pa.array(values, pa.int32()) for values in int_columns),
                    pa.array(chunk_texts),
                ]
                yield pa.record_batch(
                    columns, ["doc", "chunk", "first_cut", "last_cut", "text"]
                )

    def map_chunks(func: Callable, batch: pa.RecordBatch, *extra_columns: str) -> list:
        return list(
            map(
                func,
                *(
                    batch[name].to_pylist()
                    for name in ("text", "first_cut", "last_cut", *extra_columns)
                ),
            )
        )

    def compute_matrices(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", TEXT_BYTES_PER_CALL):
            matrices = pa.array(
                map_chunks(get_model().transfer_matrix, batch), MATRIX_TYPE
            )
            yield batch.select(["doc", "chunk"]).append_column("matrix", matrices)

    def encode_chunks(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", TEXT_BYTES_PER_CALL):
            spans = pa.array(
                map_chunks(get_model().between, batch, "entry", "leave"), pa.string()
            )
            yield batch.select(["doc", "chunk", "copies"]).append_column(
                "ids", arrays.to_list_array(*get_model().encode(spans))
            )

    key_schema = f"doc {DOC_KEY_TYPE}, chunk int"
    chunks = repartition_for_explode(
        texts.mapInArrow(
            split_documents, f"{key_schema}, first_cut int, last_cut int, text string"
        ),
        "doc",
        "chunk",
    )
    chunks = materialize(
        chunks.groupBy(chunks.columns).agg(F.count("*").alias("copies")), "chunks"
    )
    states = compute_boundary_states(
        chunks.mapInArrow(compute_matrices, f"{key_schema}, matrix {MATRIX_DDL}"),
        fan_in,
    )
    encoded_chunks = chunks.join(states, ["doc", "chunk"]).mapInArrow(
        encode_chunks, f"{key_schema}, copies long, ids array<int>"
    )
    ordered_ids = F.flatten(
        F.sort_array(F.collect_list(F.struct("chunk", "ids")))["ids"]
    ).alias("ids")
    encoded_docs = encoded_chunks.groupBy("doc", "copies").agg(ordered_ids)
    return encoded_docs.select("*", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc", "ids"
    )


def _split_into_chunks(
    text: str, chunk_chars: int, overlap: int
) -> Iterator[tuple[int, int, int, str]]:
    """Yield each chunk's index, its two boundary offsets within its text, and that text with overlap on both sides."""
    text = _SEPARATOR + text + _SEPARATOR
    for chunk_idx, chunk_start in enumerate(range(0, len(text) - 1, chunk_chars)):
        slice_start = max(chunk_start - overlap, 0)
        chunk_end = min(chunk_start + chunk_chars, len(text) - 1)
        yield chunk_idx, chunk_start - slice_start, chunk_end - slice_start, text[
            slice_start : chunk_end + overlap
        ]


def decode_pieces(
    encoded: DataFrame, model_file: Location, output_column: str = "text"
) -> DataFrame:
    """Decode each row's ``ids`` into ``output_column``, adding or overwriting it, without a shuffle.

    Decoding reverses encoding, except that the model treats U+2581 as a space. A null or empty array decodes to an
    empty string, null and control ids are skipped, and invalid UTF-8 bytes become U+FFFD. An out-of-vocabulary id
    raises an error. Each row is decoded independently, regardless of length.
    """
    get_model = broadcast_model(encoded.sparkSession, model_file, PieceModel)

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        batches = arrays.split_batches(
            pa.table({"ids": ids}).to_batches(), "ids", _IDS_PER_CALL
        )
        return pa.concat_arrays(
            [
                pa.array([], pa.binary()),
                *(get_model().decode(batch["ids"]) for batch in batches),
            ]
        )

    return encoded.withColumn(
        output_column, F.make_valid_utf8(decode_ids("ids").cast("string"))
    )
