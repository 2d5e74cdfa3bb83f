"""Bootstrap confidence intervals for mean stock, which handle skewed quantities better than a normal approximation.

Each resample is a multinomial draw over a category's distinct quantities, so its cost is independent of row count.
Sampling runs in two exact stages, first across blocks of quantities and then within each block, which distributes
a large category over many tasks.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VALUES_PER_BLOCK = 2000


def category_stock_bootstrap(
    snapshot: DataFrame,
    n_resamples: int = 1000,
    seed: int = 42,
    values_per_block: int = _VALUES_PER_BLOCK,
) -> DataFrame:
    """Compute mean stock per row and its 95% percentile bootstrap interval for each category in a cleaned snapshot."""

    def allocate_draws(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for category, key, blocks, row_counts in batch.itertuples(index=False):
                draws = _create_rng(seed, key).multinomial(
                    row_counts.sum(), row_counts / row_counts.sum(), n_resamples
                )
                yield pd.DataFrame(
                    {"category": category, "block": blocks, "draws": list(draws.T)}
                )

    @F.pandas_udf("array<double>")
    def resample_block_totals(
        keys: pd.Series, values: pd.Series, counts: pd.Series, draws: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                _create_rng(seed, key).multinomial(
                    n_draws, row_counts / row_counts.sum()
                )
                @ quantities.astype(float)
                for key, quantities, row_counts, n_draws in zip(
                    keys, values, counts, draws
                )
            ]
        )

    value_counts = snapshot.groupBy(
        "category", F.col("stock_quantity").alias("value")
    ).agg(F.count("*").alias("rows"))
    category_stats = value_counts.groupBy("category").agg(
        F.sum("rows").alias("n_rows"),
        (F.sum(F.col("value").cast("double") * F.col("rows")) / F.sum("rows")).alias(
            "mean_stock"
        ),
        # Reference "rows" so that column pruning leaves every branch with the same columns and they share one scan.
        F.ceil(F.count_if(F.col("rows") > 0) / values_per_block).alias("n_blocks"),
    )
    blocks = (
        value_counts.join(category_stats, "category")
        .groupBy("category", F.pmod(F.xxhash64("value"), "n_blocks").alias("block"))
        .agg(
            F.sort_array(F.collect_list(F.struct("value", "rows"))).alias("cells"),
            F.sum("rows").alias("rows"),
        )
    )
    draws = (
        blocks.groupBy("category")
        .agg(F.sort_array(F.collect_list(F.struct("block", "rows"))).alias("blocks"))
        .select("category", F.xxhash64("category"), "blocks.block", "blocks.rows")
        .mapInPandas(
            allocate_draws, "category string, block bigint, draws array<bigint>"
        )
    )
    totals = resample_block_totals(
        F.xxhash64("category", "block"), "cells.value", "cells.rows", "draws"
    )
    bounds = (
        blocks.join(draws, ["category", "block"])
        .select("category", F.posexplode(totals).alias("resample", "total"))
        .groupBy("category", "resample")
        .agg(F.sum("total").alias("total"))
        .groupBy("category")
        .agg(F.percentile("total", [0.025, 0.975]).alias("bounds"))
    )
    return category_stats.join(bounds, "category").select(
        "category",
        "n_rows",
        "mean_stock",
        (F.col("bounds")[0] / F.col("n_rows")).alias("ci_lower"),
        (F.col("bounds")[1] / F.col("n_rows")).alias("ci_upper"),
    )


def _create_rng(seed: int, key: int) -> np.random.Generator:
    return np.random.default_rng([seed, int(key) % 2**64])
