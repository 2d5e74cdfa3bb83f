"""Document fingerprinting by consistent weighted sampling, using only built-in Spark expressions.

A document is represented as lowercased words weighted by term frequency. Each fingerprint coordinate is one sample,
following Ioffe (2010), "Improved Consistent Sampling, Weighted Minhash and L1 Sketching". Two documents match on a
coordinate with probability ``sum(min(weights)) / sum(max(weights))``, their generalised Jaccard similarity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.columns import let, text_or_empty, split_words

_DIGITS = 8
# The minimum rank is exponential with mean 1 / words. Exceeding this multiple of it is rarer than a hash collision.
_RANK_CUTOFF = 45.0


def fingerprint(
    docs: DataFrame, samples: int = 32, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``key`` columns (expected to be small) and a ``fingerprint`` of eight hex digits per sample.

    Identical texts have the same fingerprint, as do all null, empty or blank texts. Long texts are not truncated.
    Each input row produces one output row, including duplicates and rows with null or non-unique keys. Other columns
    are ignored, and empty input gives empty output. Sampling runs map-side, so only the fingerprints are shuffled.
    """
    hashes = F.sort_array(
        F.transform(
            split_words(text_or_empty()), lambda word: F.xxhash64(F.lower(word))
        )
    )
    key_columns = [f"key_{i}" for i in range(len(key))]
    keyed = docs.select(*key, F.xxhash64(text_or_empty()), "text").toDF(
        *key_columns, "tag", "text"
    )
    terms = keyed.select(
        *key_columns,
        "tag",
        F.posexplode_outer(let(hashes, _weighted_terms)).alias("number", "term"),
    )
    terms = terms.select(*key_columns, "tag", "number", "term.*")
    sample_columns = [f"sample_{sample}" for sample in range(samples)]
    ranks = (
        _weighted_minhash_rank(
            F.col("hash"), F.col("weight"), F.col("hopeless"), sample
        )
        for sample in range(samples)
    )
    row_count = F.count_if(F.coalesce("number", F.lit(0)) == 0).alias("copies")
    sampled = terms.groupBy(*key_columns, "tag").agg(
        row_count,
        *(F.min(rank).alias(name) for rank, name in zip(ranks, sample_columns)),
    )
    # A rank depends only on the term and its level, so the minimum rank identifies the sample.
    hex_digits = F.transform(
        F.array(*sample_columns),
        lambda rank: F.format_string(f"%0{_DIGITS}x", F.hash(rank)),
    )
    with_duplicates = sampled.select("*", F.explode(F.sequence(F.lit(1), "copies")))
    return with_duplicates.select(*key_columns, F.concat_ws("", hex_digits)).toDF(
        *key, "fingerprint"
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, from 0 to 1, or null if either is null."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(_DIGITS))
    matches = F.filter(
        starts,
        lambda pos: F.substring(left, pos, _DIGITS) == F.substring(right, pos, _DIGITS),
    )
    return F.when(
        left.isNotNull() & right.isNotNull(), F.size(matches) / F.size(starts)
    )


def _weighted_terms(ordered: Column) -> Column:
    """Run-length encode sorted word hashes into ``hash`` and ``weight``, with the rank cutoff in ``hopeless``."""

    def build_term(run_ends: Column, end: Column, i: Column) -> Column:
        weight = end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))
        rank_cutoff = (_RANK_CUTOFF / F.size(ordered)).alias("hopeless")
        return F.struct(
            ordered[end].alias("hash"),
            weight.cast("double").alias("weight"),
            rank_cutoff,
        )

    end_markers = F.transform(
        ordered,
        lambda value, i: F.when(value == F.get(ordered, i + 1), -1).otherwise(i),
    )
    return let(
        F.array_remove(end_markers, -1),
        lambda run_ends: F.transform(
            run_ends, lambda end, i: build_term(run_ends, end, i)
        ),
    )


def _uniform_from_bits(bits: Column, bit_offset: int, n_bits: int) -> Column:
    """Convert ``n_bits`` bits of a hash to a uniform value strictly between 0 and 1."""
    return (
        F.shiftright(bits, bit_offset).bitwiseAND((1 << n_bits) - 1) + 0.5
    ) * 2.0**-n_bits


def _weighted_minhash_rank(
    term: Column, weight: Column, rank_cutoff: Column, sample: int
) -> Column:
    """Compute Ioffe's ``a = c / exp(r (t - b + 1))`` with ``t = floor(ln(weight) / r + b)``, for ``weight >= 1``.

    ``r = -ln(u v)`` and ``c`` are Gamma(2, 1), and ``b = ln(u) / ln(u v)`` is uniform and independent of ``r``. Then
    ``a = c v (u v)^t``, and ``t`` is 0 whenever ``weight * v < 1``. A lower bound from ``-ln(x) >= 1 - x`` prunes most
    ranks against ``rank_cutoff`` without computing a logarithm; pruned ranks are null.
    """
    bits = F.xxhash64(term, F.lit(sample))
    u = _uniform_from_bits(F.xxhash64(bits), 0, 32)
    v = _uniform_from_bits(bits, 0, 32)
    product = _uniform_from_bits(bits, 32, 16) * _uniform_from_bits(bits, 48, 16)
    level = F.floor(F.log(u / weight) / F.log(u * v))
    lower_bound = (1 - product) * v * F.when(weight * v < 1, 1.0).otherwise(u / weight)
    return F.when(
        lower_bound < rank_cutoff,
        -F.log(product)
        * v
        * F.when(weight * v < 1, 1.0).otherwise(F.pow(u * v, level)),
    )
