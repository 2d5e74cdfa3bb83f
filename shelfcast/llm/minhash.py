"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Similar documents match on at least ``T`` of their ``K`` coordinates. Each document is indexed by its
coordinate-value pairs, called tokens here, and collisions are counted as in Li, Lu and Lu (2008), "Efficient Merging
and Filtering Algorithms for Approximate String Searches":

- **Prefix filtering.** With tokens ordered rarest first, two similar documents share one of their first ``K - T + 1``.
  Only those posting lists are merged.
- **Skipping.** The remaining long lists are never scanned, only probed for candidates. Documents that are already
  connected are skipped, so the cost of a duplicate cluster is linear in its size rather than quadratic.

Pairs with at least ``T`` collisions are verified against their full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.columns import (
    DOC_KEY_TYPE,
    doc_key,
    text_or_empty,
    join_doc_attributes,
)
from shelfcast.llm.components import find_connected_components
from shelfcast.session import (
    repartition_for_explode,
    materialize,
    materialize_with_metrics,
)

# Fixed per-document overhead, measured in shingles; it limits the number of documents in a block.
_DOCUMENT_COST = 512
_SHORT_POSTING_LIST_SIZE = 64
_MERGED_SCHEMA = f"leader {DOC_KEY_TYPE}, doc {DOC_KEY_TYPE}, n_shingles long, root {DOC_KEY_TYPE}, joined boolean"


@dataclass(frozen=True)
class Similarity:
    """Documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``%.

    ``miss_chance`` is the maximum false negative probability for a pair exactly at the threshold, due to too few
    collisions in a signature of length ``coordinates``. It is far lower for more similar pairs, and there are no false
    positives.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_chance: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.coordinates <= 256
        ):
            raise ValueError(
                "Shingles need a word or more, the percentage is 1 to 100, and coordinates are 1 to 256"
            )

    @property
    def min_collisions(self) -> int:
        """The collision threshold for candidate pairs: the binomial quantile at ``miss_chance``."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(probability <= self.miss_chance for probability in cdf))

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> arrays.Ragged:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing."""
        words = arrays.hash_words(*arrays.flatten_bytes(pc.ascii_lower(texts)))
        return arrays.sorted_unique_per_row(
            *arrays.hash_shingles(*words, self.shingle_words)
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a MinHash signature per set: one token per permutation, with the coordinate in its lowest byte."""
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        non_empty_rows = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(offsets) - 1, self.coordinates), np.uint64)
        multipliers = arrays.mix64(coordinates + arrays.GOLDEN_GAMMA) | 1
        batch_size = max(1, (1 << 17) // max(len(shingles), 1))
        for start in range(0, self.coordinates, batch_size):
            permuted = multipliers[start : start + batch_size, None] * shingles
            min_hashes[non_empty_rows, start : start + batch_size] = (
                np.minimum.reduceat(permuted, offsets[non_empty_rows], axis=1).T
            )
        return (arrays.mix64(min_hashes) << 8 | coordinates).view(np.int64)


def cluster_near_duplicates(
    docs: DataFrame,
    config: Similarity = Similarity(),
    shingles_per_block: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept`` for each row.

    ``kept`` marks the row with that id. No task holds more than about twice ``shingles_per_block`` shingles.

    A text shorter than the shingle size counts as one shingle. Null, empty or blank texts have no shingles and never
    match, and long texts are not truncated. The similarity threshold is inclusive. Duplicate rows get identical
    results, rows that share an id are compared by their own texts, and rows with a null id never match and are kept.
    Other columns are ignored. Empty input gives empty output.
    """
    clusters = _assign_components(docs, config, shingles_per_block)
    is_representative = (
        F.col("doc.doc_id").eqNullSafe(F.col("root.doc_id")).alias("kept")
    )
    return clusters.select(
        "doc.doc_id",
        "n_shingles",
        F.col("root.doc_id").alias("component_id"),
        is_representative,
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: Similarity = Similarity(),
    shingles_per_block: int = 1 << 18,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from ``cluster_near_duplicates``, preserving all columns.

    If several rows have that id and text, only one is kept. Rows that can't be matched because they have no words or a
    null id are all kept.
    """
    clusters = _assign_components(docs, config, shingles_per_block).filter(
        _is_eligible()
    )
    doc_status = clusters.groupBy("doc").agg(
        F.max(F.col("doc") == F.col("root")).alias("stays"), F.count("*").alias("n")
    )
    duplicates = doc_status.filter(~F.col("stays") | (F.col("n") > 1))
    duplicates, totals = materialize_with_metrics(
        duplicates, "duplicates", repeated=F.count_if("stays")
    )
    unique_docs = join_doc_attributes(docs, duplicates, "left_anti")
    if not totals["repeated"]:
        return unique_docs
    duplicated_roots = join_doc_attributes(
        docs, duplicates.filter("stays"), "left_semi"
    )
    return unique_docs.union(duplicated_roots.dropDuplicates(["doc_id", "text"]))


def _is_eligible() -> Column:
    return (F.col("n_shingles") > 0) & F.col("doc.doc_id").isNotNull()


def _assign_components(
    docs: DataFrame, config: Similarity, shingles_per_block: int
) -> DataFrame:
    """Return ``doc``, ``n_shingles`` and ``root`` per row. Only the first document per shingle set enters the join."""
    texts = docs.select(doc_key().alias("doc"), text_or_empty())
    sketches = materialize(_compute_sketches(texts, config), "sketches")
    eligible = sketches.filter(_is_eligible())
    members = _group_postings_by_leader(
        _build_prefix_postings(eligible, config), config.min_collisions
    )
    roots = find_connected_components(
        _find_similarity_edges(members, texts, config, shingles_per_block)
    )
    representatives = eligible.groupBy("digest").agg(F.min("doc").alias("node"))
    roots_by_digest = materialize(
        representatives.join(roots, "node", "left").select(
            "digest", F.coalesce("root", "node").alias("root")
        ),
        "sets",
    )
    ineligible = sketches.filter(~_is_eligible()).select(
        "doc", "n_shingles", F.col("doc").alias("root")
    )
    return (
        eligible.join(roots_by_digest, "digest")
        .select("doc", "n_shingles", "root")
        .union(ineligible)
    )


def _compute_sketches(texts: DataFrame, config: Similarity) -> DataFrame:
    def sketch_batches(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", 1 << 19):
            shingles, offsets = config.sets(batch["text"])
            tokens = config.signatures(shingles, offsets).ravel()
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "n_shingles": np.diff(offsets),
                    "digest": [
                        xxhash.xxh3_128_digest(shingles[start:end])
                        for start, end in pairwise(offsets.tolist())
                    ],
                    "tokens": arrays.to_list_array(
                        tokens, np.arange(len(offsets)) * config.coordinates
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        f"doc {DOC_KEY_TYPE}, n_shingles long, digest binary, tokens array<long>",
    )


def _build_prefix_postings(sketches: DataFrame, config: Similarity) -> DataFrame:
    """Build the prefix postings for each distinct shingle set, excluding tokens that occur in only one document.

    ``rarity`` is lowest for the document that overlaps most with others, such as the original of many edited copies.
    ``outline`` holds the shared tokens truncated to two bytes, so it collides at least as often as the full signature.
    """
    token_counts = (
        sketches.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    shared_tokens = materialize(
        token_counts.filter(F.col("count") > 1), "shared-tokens"
    )
    distinct_sketches = sketches.groupBy("digest", "n_shingles").agg(
        F.min("doc").alias("doc"), F.first("tokens").alias("tokens")
    )
    postings = distinct_sketches.select(
        "doc.*", "n_shingles", F.explode("tokens").alias("token")
    ).join(shared_tokens, "token")
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("count", "token")))[
        "token"
    ]
    doc_tokens = postings.groupBy("doc_id", "tag", "n_shingles").agg(
        tokens_by_frequency.alias("tokens"), (-F.sum("count")).alias("rarity")
    )
    prefix_length = F.size("tokens") - config.min_collisions + 1
    prefixes = doc_tokens.filter(prefix_length > 0).select(
        F.struct("doc_id", "tag").alias("doc"),
        "n_shingles",
        "rarity",
        F.transform(
            "tokens", lambda token: (token.bitwiseAND(0xFFFF) - 0x8000).cast("short")
        ).alias("outline"),
        F.explode(F.slice("tokens", 1, prefix_length)).alias("token"),
    )
    return materialize(prefixes, "prefixes")


def _group_postings_by_leader(prefixes: DataFrame, min_collisions: int) -> DataFrame:
    """Group posting lists by ``leader``, the document with the lowest ``rarity`` in each list.

    Duplicates share dozens of lists, so grouping shuffles each ``doc`` once per leader, with those lists' ``tokens``.
    In a large corpus most short lists are chance collisions, so their members are prefiltered for an ``outline`` match.
    """
    leader = F.min(F.struct("rarity", "doc"))["doc"].alias("leader")
    size = F.count("*").alias("size")
    list_stats = materialize(
        prefixes.groupBy("token").agg(leader, size).filter("size > 1"), "posting-lists"
    )
    long_postings = prefixes.join(
        list_stats.filter(F.col("size") > _SHORT_POSTING_LIST_SIZE), "token"
    )
    short_postings = repartition_for_explode(
        prefixes.join(
            list_stats.filter(F.col("size") <= _SHORT_POSTING_LIST_SIZE), "token"
        ),
        "leader",
    )
    member = F.struct("rarity", "doc", "n_shingles", "outline")
    short_lists = short_postings.groupBy("leader", "token").agg(
        F.collect_list(member).alias("members")
    )

    def is_candidate_pair(left: Column, right: Column) -> Column:
        collisions = F.size(F.array_intersect(left["outline"], right["outline"]))
        return (left["doc"] != right["doc"]) & (collisions >= min_collisions)

    matched_members = F.filter(
        "members",
        lambda left: F.exists("members", lambda right: is_candidate_pair(left, right)),
    )
    pruned_lists = short_lists.select(
        "token", matched_members.alias("members")
    ).withColumn("leader", F.array_min("members")["doc"])
    columns = "leader", "doc", "n_shingles", "token"
    postings = long_postings.select(*columns).union(
        pruned_lists.select("leader", "token", F.inline("members")).select(*columns)
    )
    return materialize(
        postings.groupBy(*columns[:3]).agg(F.collect_list("token").alias("tokens")),
        "neighbourhoods",
    )


def _find_similarity_edges(
    members: DataFrame, texts: DataFrame, config: Similarity, shingles_per_block: int
) -> DataFrame:
    """Return edges that connect every similar pair within each leader's group.

    Large groups are split into blocks, with the leader replicated to each. Members connected to the leader in their
    block need no further comparison with one another. Unmatched members are then compared against every other block.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("n_shingles") + _DOCUMENT_COST).otherwise(0))
            / shingles_per_block
        )

    def assign_block(count_column: str) -> Column:
        return F.pmod(F.xxhash64("doc"), F.greatest(count_column, F.lit(1)))

    def merge_tiles(tiles: DataFrame) -> DataFrame:
        repartitioned = repartition_for_explode(
            tiles.select("leader", "tile", "doc", "tokens", "text", "joined"),
            "leader",
            "tile",
        )
        return repartitioned.groupBy("leader", "tile").applyInArrow(
            lambda tile: _merge_tile(tile, config), _MERGED_SCHEMA
        )

    is_leader = F.col("doc") == F.col("leader")
    block_counts = materialize(
        members.groupBy("leader").agg(count_blocks(~is_leader).alias("blocks")),
        "block-counts",
    )
    candidates = (
        members.join(block_counts, "leader")
        .join(texts, "doc")
        .dropDuplicates(["doc", "leader"])
    )
    candidates = materialize(candidates, "candidates")
    assigned_blocks = F.when(
        is_leader, F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array(assign_block("blocks")))
    block_results = materialize(
        merge_tiles(
            candidates.select(
                "*", is_leader.alias("joined"), F.explode(assigned_blocks).alias("tile")
            )
        ),
        "blocks",
    )

    multi_block_results = block_results.join(
        block_counts.filter(F.col("blocks") > 1), "leader", "left_semi"
    )
    second_pass_counts = multi_block_results.groupBy("leader").agg(
        count_blocks(~F.col("joined")).alias("strays"),
        count_blocks(F.col("joined")).alias("others"),
    )
    unresolved_groups, totals = materialize_with_metrics(
        second_pass_counts.filter(F.col("strays") > 0), "strays", rows=F.count("*")
    )
    if not totals["rows"]:
        return block_results.select("doc", "root")
    # Blocks of unmatched members are numbered first. A tile pairs one of them with itself or with any later block.
    block = F.when(F.col("joined"), F.col("strays") + assign_block("others")).otherwise(
        assign_block("strays")
    )
    n_paired_blocks = F.when(F.col("joined"), F.col("strays")).otherwise(
        F.col("strays") + F.col("others")
    )
    block_pairs = F.transform(
        F.sequence(F.lit(0), n_paired_blocks - 1),
        lambda other_block: F.sort_array(F.array(block, other_block)),
    )
    second_pass_tiles = (
        block_results.join(unresolved_groups, "leader")
        .join(candidates, ["leader", "doc"])
        .withColumn("tile", F.explode(block_pairs))
    )
    return block_results.select("doc", "root").union(
        materialize(merge_tiles(second_pass_tiles).select("doc", "root"), "tile-links")
    )


def _merge_tile(tile: pa.Table, config: Similarity) -> pa.Table:
    """Merge a tile's posting lists, returning each ``doc``'s local ``root`` and whether it ``joined`` the leader."""
    tile = tile.take(
        pc.sort_indices(
            tile["doc"].combine_chunks(),
            [("doc_id", "ascending"), ("tag", "ascending")],
        )
    )
    shingles, offsets = config.sets(tile["text"])
    signatures = config.signatures(shingles, offsets)
    min_collisions = config.min_collisions
    sizes = np.diff(offsets)
    vocabulary, shingle_ids = np.unique(shingles, return_inverse=True)
    in_probe = np.zeros(len(vocabulary), bool)
    tokens, token_offsets = arrays.flatten_list(tile["tokens"])
    order = np.argsort(tokens)
    posting_docs = arrays.owners(np.diff(token_offsets))[order]
    list_start, list_end = (
        np.searchsorted(tokens[order], tokens, side) for side in ("left", "right")
    )

    connected_to_leader = tile["joined"].to_numpy()
    anchor = np.argmax(connected_to_leader) if connected_to_leader.any() else 0
    roots = np.where(connected_to_leader, anchor, np.arange(len(connected_to_leader)))
    probed = np.zeros(len(roots), bool)
    for probe in [anchor, *range(len(roots))]:
        # Skip documents already connected to the anchor; their edges are found from the other endpoint.
        if probed[anchor] and roots[probe] == roots[anchor]:
            continue
        probed[probe] = True
        token_slice = slice(token_offsets[probe], token_offsets[probe + 1])
        shared_token_counts = np.bincount(
            posting_docs[
                arrays.concat_ranges(
                    list_start[token_slice],
                    list_end[token_slice] - list_start[token_slice],
                )
            ],
            minlength=len(roots),
        )
        candidates = np.flatnonzero(
            (shared_token_counts > 0) & ~probed & (roots != roots[probe])
        )
        collisions = (signatures[candidates] == signatures[probe]).sum(axis=1)
        candidates = candidates[
            np.argsort(-collisions)[: np.count_nonzero(collisions >= min_collisions)]
        ]
        probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_shingles], batch_size = True, 4
        while len(candidates):
            # Verify the most likely candidates first, because one match can eliminate most remaining comparisons.
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = batch_size * 16
            hits = in_probe[
                shingle_ids[arrays.concat_ranges(offsets[batch], sizes[batch])]
            ]
            intersection_sizes = np.add.reduceat(
                hits, arrays.lengths_to_offsets(sizes[batch])[:-1], dtype=np.int64
            )
            matches = batch[
                100 * intersection_sizes
                >= config.percent * (sizes[batch] + sizes[probe] - intersection_sizes)
            ]
            if len(matches):
                roots_to_merge = np.append(roots[matches], roots[probe])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
                candidates = candidates[roots[candidates] != roots[probe]]
        in_probe[probe_shingles] = False
    result_columns = {
        "n_shingles": sizes,
        "root": tile["doc"].take(roots),
        "joined": roots == roots[anchor],
    }
    return pa.table({"leader": tile["leader"], "doc": tile["doc"], **result_columns})
