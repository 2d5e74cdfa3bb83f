"""Rule-based quality filtering using only built-in Spark expressions.

Two multinomial models are fitted over hashed unigrams and bigrams, one on trusted text and one on the whole corpus (as
in Xie et al., 2023, "Data Selection for Language Models via Importance Resampling"). A document's score is the mean
log-likelihood ratio of its n-grams under the two models.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.columns import ASCII_WHITESPACE, let, text_or_empty, split_words

SYMBOLS = "[#*$%&|<>]"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def ngram_log_ratios(
    docs: DataFrame,
    trusted_docs: DataFrame,
    buckets: int = 1 << 15,
    smoothing: float = 32.0,
) -> list[float]:
    """Return the log ratio of each hash bucket's probability in ``trusted_docs`` to its probability in ``docs``.

    All n-grams in both tables are counted with map-side aggregation; only the bucket counts reach the driver. Both
    multinomials are smoothed with a uniform prior equivalent to ``smoothing`` trusted n-grams per bucket, so a small
    trusted set gives ratios near 0 rather than noise, and an empty one gives exactly 0.
    """
    combined = docs.select(text_or_empty(), F.lit(0).alias("table")).union(
        trusted_docs.select(text_or_empty(), F.lit(1))
    )
    ngrams = combined.select(
        "table",
        F.explode(let(_hash_words(split_words(F.col("text"))), _hash_ngrams)).alias(
            "ngram"
        ),
    )
    group_key = F.col("table") * buckets + F.pmod("ngram", buckets).cast("int")
    counts = dict(ngrams.groupBy(group_key).count().collect())
    corpus_counts, trusted_counts = (
        [counts.get(offset + bucket, 0) for bucket in range(buckets)]
        for offset in (0, buckets)
    )
    scale = sum(trusted_counts) / max(sum(corpus_counts), 1)
    return [
        math.log((n_trusted + smoothing) / (n_corpus * scale + smoothing))
        for n_trusted, n_corpus in zip(trusted_counts, corpus_counts)
    ]


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: Sequence[float],
    min_log_ratio: float = -0.06,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the quality metrics, ``log_ratio``, ``base_failed`` and ``kept`` to every row, without a shuffle.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by repeated trigrams. A document
    fails the base rules if it is too short or too repetitive. It is kept if it passes them and its ``log_ratio`` is at
    least ``min_log_ratio``; a value equal to any threshold passes. Text similar to the trusted set scores slightly
    above 0, and the default threshold allows for the noisier scores of short texts.

    Null or empty text gets 0 for every metric and fails. Long texts are not truncated. Each row is evaluated
    independently, regardless of its id or any duplicates. Existing columns with the output names are overwritten, and
    other columns pass through. Empty input produces empty output.
    """
    # Pass the ratios as one string so they reach the JVM in a single call; Spark constant-folds it into an array.
    lookup = F.split(F.lit(",".join(f"{ratio:.4f}" for ratio in log_ratios)), ",").cast(
        "array<double>"
    )

    def mean_log_ratio(ngrams: Column) -> Column:
        total = F.aggregate(
            ngrams,
            F.lit(0.0),
            lambda acc, ngram: acc + lookup[F.pmod(ngram, len(log_ratios))],
        )
        return total / F.greatest(F.size(ngrams), F.lit(1))

    def compute_metrics(words: Column, hashes: Column) -> Column:
        counts = [
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text_or_empty(), F.lit(SYMBOLS)),
            _count_duplicate_lines(text_or_empty()),
            _count_repeated_words(words, hashes),
        ]
        fields = [
            count.cast("long").alias(name)
            for name, count in zip(METRIC_COLUMNS, counts)
        ]
        return F.struct(
            *fields, let(_hash_ngrams(hashes), mean_log_ratio).alias("log_ratio")
        )

    metrics = let(
        split_words(text_or_empty()),
        lambda words: let(
            _hash_words(words), lambda hashes: compute_metrics(words, hashes)
        ),
    )
    # Use a generator so that predicate pushdown can't copy the whole expression into later filters and recompute it.
    with_metrics = docs.drop(*METRIC_COLUMNS, "log_ratio").select(
        "*", F.inline(F.array(metrics))
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    flagged = with_metrics.withColumn(
        "base_failed", (F.col("n_words") < min_words) | is_repetitive
    )
    return flagged.withColumn(
        "kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)
    )


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _drop_last(values: Column, count: int) -> Column:
    return F.slice(values, 1, F.greatest(F.size(values) - count, F.lit(0)))


def _hash_ngrams(hashes: Column) -> Column:
    return F.concat(
        hashes,
        F.transform(
            _drop_last(hashes, 1),
            lambda word_hash, i: F.xxhash64(word_hash, hashes[i + 1]),
        ),
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{ASCII_WHITESPACE}]")
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _find_duplicate_values(values: Column, is_match) -> Column:
    """Return the values that match an adjacent value in sorted order, according to ``is_match``."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: is_match(x, F.get(ordered, i - 1))
            | is_match(x, F.get(ordered, i + 1)),
        )

    return let(F.sort_array(values), keep_duplicates)


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are sorted by a 32-bit hash packed with their position, then the few candidates are compared exactly.
    """

    def pack_trigram(word_hash: Column, i: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(word_hash, hashes[i + 1], hashes[i + 2]), 32
        ).bitwiseOR(i)

    def unpack_trigram(packed: Column) -> Column:
        i = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("words"),
            i.alias("at"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(3))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, count: acc + count)

    trigrams = F.transform(_drop_last(hashes, 2), pack_trigram)
    candidates = _find_duplicate_values(
        trigrams, lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
    )
    repeated = _find_duplicate_values(
        F.transform(candidates, unpack_trigram), lambda a, b: a["words"] == b["words"]
    )
    return let(F.sort_array(repeated["at"]), count_covered_words)
