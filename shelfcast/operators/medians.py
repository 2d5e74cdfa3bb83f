"""Exact medians that scale to columns of any size.

Spark's ``median`` merges every distinct value of a column in one task. Here each scan produces only a histogram
of bounded size, and further scans, rarely needed, subdivide the bucket that contains the median.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import magnitude_bucket

_NUM_BUCKETS = 2048


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the median of each column of finite doubles, ignoring nulls, or ``None`` if it has no values."""
    medians: dict[str, float | None] = dict.fromkeys(columns)
    median_ranks: dict[str, np.ndarray] = {}
    bucket_exprs = {
        name: magnitude_bucket(F.col(name), _NUM_BUCKETS) for name in columns
    }
    while bucket_exprs:
        histograms = _compute_histograms(df, bucket_exprs)
        bucket_exprs = {}
        for name, histogram in histograms.groupby("name"):
            counts, lows, highs = (
                histogram[column].to_numpy() for column in ("n", "low", "high")
            )
            cum_counts = counts.cumsum()
            ranks = median_ranks.get(
                name, np.array([(cum_counts[-1] - 1) // 2, cum_counts[-1] // 2])
            )
            lower_bucket, upper_bucket = np.searchsorted(
                cum_counts, ranks, side="right"
            )
            low = float(lows[upper_bucket])
            high = float(highs[lower_bucket])
            if lower_bucket != upper_bucket or low == high:
                medians[name] = (low + high) / 2
            else:
                value = F.col(name)
                median_ranks[name] = ranks - (
                    cum_counts[lower_bucket] - counts[lower_bucket]
                )
                bucket_exprs[name] = F.when(
                    value.between(low, high),
                    F.floor((value - low) / (high - low) * _NUM_BUCKETS),
                )
    return medians


def _compute_histograms(
    df: DataFrame, bucket_exprs: Mapping[str, Column]
) -> pd.DataFrame:
    bucketed_values = [
        F.struct(
            F.lit(name).alias("name"),
            bucket.alias("bucket"),
            F.col(name).alias("value"),
        )
        for name, bucket in bucket_exprs.items()
    ]
    histograms = (
        df.select(F.inline(F.array(*bucketed_values)))
        .where(F.col("bucket").isNotNull())
        .groupBy("name", "bucket")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    return histograms.toArrow().to_pandas().sort_values("bucket")
