"""Viterbi decoding over long chains of transfer matrices, using a parallel scan in the (max, +) semiring.

Entry ``[i, j]`` of a chunk's matrix is the score of the transition across the chunk from boundary state ``i`` to state
``j``, or negative infinity if it is impossible. The max-plus product is associative, so sections of a chain can be
multiplied in separate tasks.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import materialize

MATRIX_DDL = "array<array<double>>"
MATRIX_TYPE = pa.list_(pa.list_(pa.float64()))


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product of two matrices."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def best_path(chain: list[np.ndarray], entry: int, leave: int) -> list[int]:
    """Return the state at each boundary along the highest-scoring path from ``entry`` to ``leave``."""
    scores, backpointers = chain[0][entry], []
    for matrix in chain[1:]:
        candidate_scores = scores[:, None] + matrix
        backpointers.append(candidate_scores.argmax(axis=0))
        scores = candidate_scores.max(axis=0)
    if scores[leave] == -np.inf:
        raise ValueError("No path leads through the chain")
    states = [leave]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    return [entry, *reversed(states)]


def compute_boundary_states(matrices: DataFrame, fan_in: int = 256) -> DataFrame:
    """Compute each chunk's ``entry`` and ``leave`` states from rows of ``doc``, ``chunk`` (0-based) and ``matrix``.

    Each chain starts and ends in state 0. The up-sweep multiplies sections of ``fan_in`` matrices. One task per chain
    then decodes the states between sections, and the down-sweep decodes the states between each section's chunks.
    """

    def to_matrices(scalar: pa.Scalar) -> list[np.ndarray]:
        return [np.array(matrix) for matrix in scalar.as_py()]

    @F.arrow_udf(MATRIX_DDL)
    def multiply_chains(chains: pa.Array) -> pa.Array:
        return pa.array(
            [reduce(product, to_matrices(chain)).tolist() for chain in chains],
            MATRIX_TYPE,
        )

    @F.arrow_udf("array<int>")
    def find_best_paths(
        chains: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        paths = map(
            best_path,
            map(to_matrices, chains),
            entry_states.to_pylist(),
            exit_states.to_pylist(),
        )
        return pa.array(paths, pa.list_(pa.int32()))

    def group_into_chains(df: DataFrame, order_column: str, *keys) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sort_array(F.collect_list(F.struct(order_column, "matrix")))[
                "matrix"
            ].alias("chain")
        )

    def decode_transitions(chains: DataFrame, *keys: str) -> DataFrame:
        paths = chains.select(
            *keys, find_best_paths("chain", "entry", "leave").alias("path")
        )
        endpoints = [
            F.slice("path", start, F.size("path") - 1).alias(name)
            for start, name in ((1, "entry"), (2, "leave"))
        ]
        exploded = paths.select(
            *keys, F.posexplode(F.arrays_zip(*endpoints)).alias("step", "ends")
        )
        return exploded.select(*keys, "step", "ends.*")

    section = F.floor(F.col("chunk") / fan_in).cast("int").alias("section")
    sections = materialize(
        group_into_chains(matrices, "chunk", "doc", section), "transfer-matrices"
    )
    doc_chains = group_into_chains(
        sections.select("doc", "section", multiply_chains("chain").alias("matrix")),
        "section",
        "doc",
    )
    section_states = decode_transitions(
        doc_chains.withColumns({"entry": F.lit(0), "leave": F.lit(0)}), "doc"
    ).withColumnRenamed("step", "section")
    chunk_states = decode_transitions(
        sections.join(section_states, ["doc", "section"]), "doc", "section"
    )
    return chunk_states.select(
        "doc",
        (F.col("section") * fan_in + F.col("step")).alias("chunk"),
        "entry",
        "leave",
    )
