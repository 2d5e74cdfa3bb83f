"""A quality classifier learnt from trusted documents and unlabelled text, without negative examples.

The model is additive over measures of a text's make-up and repetition. It minimises the non-negative unbiased risk
of Kiryo et al. (2017), "Positive-Unlabeled Learning with Non-Negative Risk Estimator". The share of good text in the
corpus, which that risk needs, is found by best-bin estimation (Garg et al., 2021).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import arrays
from shelfcast.llm.columns import text_or_empty
from shelfcast.session import repartition_for_explode, materialize_with_metrics

# Classes of bytes whose shares of a text are measured; the remaining ASCII symbols form one more.
_BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t",
    b"\n\v\f\r",
    b".,;:'\"()-",
    b"!?",
)
_NUM_METRICS = len(_BYTE_CLASSES) + 6
_RAMPS_PER_METRIC = 12
_SCORE_BINS = 512
_SHARD_ROWS = 8192
_BATCH_ROWS = 512
_STEPS_PER_PASS = 300


@dataclass(frozen=True)
class QualityModel:
    """The fitted weights, and the estimated share of good documents in the corpus."""

    weights: np.ndarray
    prior: float


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    max_trusted: int = 20_000,
    passes: int = 3,
    decay: float = 2e-4,
) -> QualityModel:
    """Learn what sets the rows of ``docs`` whose ``doc_id`` is in ``trusted`` apart from the corpus at large.

    Only texts are measured. At most ``max_trusted`` trusted rows, chosen by a hash of their text and id, serve as
    positives; a quarter of them are kept aside while the prior is estimated. All rows of ``docs`` serve as unlabelled
    data: in each of ``passes`` passes, tasks descend from the same weights on shards of bounded size, and their results
    are averaged. ``decay`` is the weight of the L2 penalty.

    Repeated rows of ``docs`` all count, repeated ids in ``trusted`` count once, and null ids are never trusted. With no
    trusted row, or no row at all, the model scores every text 0.5.
    """

    @F.arrow_udf("array<float>")
    def measure(texts: pa.Array) -> pa.Array:
        return arrays.to_list_array(
            _compute_metrics_batched(texts).ravel(),
            np.arange(len(texts) + 1) * _NUM_METRICS,
        )

    measured = docs.select(
        "doc_id",
        F.xxhash64("doc_id", text_or_empty()).alias("draw"),
        measure(text_or_empty()).alias("x"),
    )
    corpus, totals = materialize_with_metrics(
        measured, "text-measures", rows=F.count("*")
    )
    positives = _sample_metrics(
        corpus.join(trusted.select("doc_id"), "doc_id", "left_semi"), max_trusted
    )
    weights = np.zeros(_NUM_METRICS * _RAMPS_PER_METRIC + 1)
    if not len(positives):
        return QualityModel(weights, 0.5)
    shards = corpus.select(
        "draw",
        "x",
        F.pmod("draw", math.ceil(totals["rows"] / _SHARD_ROWS)).alias("shard"),
    )
    aside = np.arange(len(positives)) % 4 == 3
    ranking = _train_epoch(shards, positives[~aside], weights, 0.5, decay)
    prior = _estimate_prior(
        corpus, positives[aside] if aside.any() else positives, ranking
    )
    for _ in range(passes):
        weights = _train_epoch(shards, positives, weights, prior, decay)
    return QualityModel(weights, prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 for a score of 0.5 or more, without a shuffle.

    A null text scores as an empty one, and long texts are measured whole. The score depends on the text alone, so
    repeated rows score alike. Columns named ``score`` or ``predicted`` are replaced; an empty table stays empty.
    """
    return docs.withColumn("score", _score(model)).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep, unchanged, the rows that ``score_quality`` would predict as good."""
    return docs.filter(_score(model) >= 0.5)


def _score(model: QualityModel) -> Column:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                (_expand_features(_compute_metrics_batched(texts)) * model.weights).sum(
                    axis=1
                )
            )
        )

    # Marked so that a filter on the score isn't given a second copy of the function to run.
    return score.asNondeterministic()(text_or_empty())


def _compute_metrics_batched(texts: pa.Array) -> np.ndarray:
    parts = arrays.split_batches(
        pa.table({"text": texts}).to_batches(), "text", 1 << 20
    )
    return np.vstack(
        [
            np.empty((0, _NUM_METRICS), np.float32),
            *(_compute_metrics(part["text"]) for part in parts),
        ]
    )


def _compute_metrics(texts: pa.Array) -> np.ndarray:
    """Per text, numbers from 0 to 1: the share of each byte class, word length, text length and repetition."""
    data, offsets = arrays.flatten_bytes(texts)
    n_bytes = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    class_of = np.full(256, n_classes - 1, np.uint8)
    for number, members in enumerate(_BYTE_CLASSES):
        class_of[list(members)] = number
    cells = np.repeat(np.arange(len(texts)) * n_classes, n_bytes) + class_of[data]
    classes = np.bincount(cells, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    hashes, word_offsets = arrays.hash_words(data, offsets)
    n_words = np.diff(word_offsets)
    text_of = arrays.owners(n_words)
    echoes = np.bincount(
        text_of[1:][(hashes[1:] == hashes[:-1]) & (np.diff(text_of) == 0)],
        minlength=len(texts),
    )
    columns = [
        *(classes.T / np.maximum(n_bytes, 1)),
        n_words / np.maximum(n_bytes, 1),
        np.minimum(np.log1p(n_words) / 10, 1) ** 2,
        echoes / np.maximum(n_words, 1),
        _duplicate_ratio(hashes, word_offsets),
        _duplicate_ratio(*arrays.hash_shingles(hashes, word_offsets, 3)),
    ]
    return np.column_stack(columns).astype(np.float32)


def _duplicate_ratio(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(offsets)
    return (
        counts - np.diff(arrays.sorted_unique_per_row(values, offsets)[1])
    ) / np.maximum(counts, 1)


def _sample_metrics(rows: DataFrame, count: int) -> np.ndarray:
    """The measures of ``count`` rows. Draws are uniform, so all but twice as many are ruled out where they lie."""
    share = min(1.0, (2 * count + 100) / max(rows.count(), 1))
    likely = rows.filter(F.col("draw") <= (2 * share - 1) * 2.0**63)
    return _to_metric_matrix(
        likely.orderBy("draw").limit(count).select("x").toArrow()["x"]
    )


def _to_metric_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return arrays.flatten_list(lists)[0].reshape(-1, _NUM_METRICS)


def _expand_features(measures: np.ndarray) -> np.ndarray:
    """Ramps over each measure, finer near 0, so that a linear model can give it any shape; then a constant."""
    ramps = np.clip(
        np.sqrt(measures)[:, :, None] * _RAMPS_PER_METRIC
        - np.arange(_RAMPS_PER_METRIC, dtype=np.float32),
        0,
        1,
    )
    return np.column_stack(
        [
            ramps.reshape(-1, _NUM_METRICS * _RAMPS_PER_METRIC),
            np.ones(len(measures), np.float32),
        ]
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def risk_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """The direction to descend on the non-negative risk, under the sigmoid loss.

    The risk on negatives is estimated as that on unlabelled rows less the positives' part in it. If the estimate
    falls below 0 the model is overfitting, and the step raises the estimate instead.
    """
    on_positives = _sigmoid(positives @ weights)
    on_unlabelled = _sigmoid(unlabelled @ weights)
    positive_slope = (on_positives * (1 - on_positives)) @ positives / len(positives)
    negative_slope = (on_unlabelled * (1 - on_unlabelled)) @ unlabelled / len(
        unlabelled
    ) - prior * positive_slope
    if on_unlabelled.mean() < prior * on_positives.mean():
        return -negative_slope
    return negative_slope - prior * positive_slope


def _train_epoch(
    shards: DataFrame,
    positives: np.ndarray,
    start: np.ndarray,
    prior: float,
    decay: float,
) -> np.ndarray:
    """Descend with momentum on every shard, and average the weights that are reached."""

    def descend(shard: pa.Table) -> pa.Table:
        good, unlabelled = _expand_features(positives), _expand_features(
            _to_metric_matrix(shard.sort_by("draw")["x"])
        )
        # Measured from the typical trusted text, a feature's weight matters only where texts differ from it.
        centre = np.append(good.mean(axis=0)[:-1], np.float32(0))
        weights = np.append(start[:-1], start[-1] + centre @ start).astype(np.float32)
        velocity = 0
        good, unlabelled = (
            np.array_split(x - centre, math.ceil(len(x) / _BATCH_ROWS))
            for x in (good, unlabelled)
        )
        for step in range(_STEPS_PER_PASS):
            slope = risk_gradient(
                weights,
                good[step % len(good)],
                unlabelled[step % len(unlabelled)],
                prior,
            )
            velocity = 0.9 * velocity + slope + decay * weights
            weights -= velocity
        weights[-1] -= centre @ weights
        return pa.table(
            {"at": np.arange(len(weights)), "weight": weights.astype(float)}
        )

    reached = (
        repartition_for_explode(shards, "shard")
        .groupBy("shard")
        .applyInArrow(descend, "at long, weight double")
    )
    # Decimal sums don't depend on the order in which shards arrive.
    means = dict(
        reached.groupBy("at")
        .agg(F.avg(F.col("weight").cast("decimal(18, 9)")))
        .collect()
    )
    return np.array([float(means[at]) for at in range(len(start))])


def _estimate_prior(
    corpus: DataFrame, positives: np.ndarray, weights: np.ndarray
) -> float:
    """Above a score that only good texts reach, the corpus's share over the positives' share is the prior."""

    def histogram(measures: np.ndarray) -> np.ndarray:
        margins = _expand_features(measures) @ weights
        return np.histogram(np.clip(margins, -16, 16), _SCORE_BINS, (-16, 16))[0]

    def count(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        rows = sum(
            (histogram(_to_metric_matrix(batch["x"])) for batch in batches),
            np.zeros(_SCORE_BINS, np.int64),
        )
        yield pa.record_batch({"bin": np.arange(_SCORE_BINS), "rows": rows})

    counts = dict(
        corpus.select("x")
        .mapInArrow(count, "bin long, rows long")
        .groupBy("bin")
        .sum("rows")
        .collect()
    )
    overall = np.array([counts[at] for at in range(_SCORE_BINS)])
    good = histogram(positives)
    overall_above, good_above = (
        np.cumsum(rows[::-1]) / rows.sum() for rows in (overall, good)
    )
    reached = good_above > 0
    uncertainty = sum(
        math.sqrt(math.log(40) / (2 * rows.sum())) for rows in (overall, good)
    )
    best = np.argmin((overall_above[reached] + uncertainty) / good_above[reached])
    return float(
        np.clip(overall_above[reached][best] / good_above[reached][best], 0.01, 0.99)
    )
