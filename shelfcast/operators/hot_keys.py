"""Skew join for data where one product id accounts for a large share of the rows, as can happen in an export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import checkpoint

_MAX_HOT_KEYS = 10_000


def skew_join_by_product(
    df: DataFrame, lookup: DataFrame, max_hot_keys: int = _MAX_HOT_KEYS
) -> DataFrame:
    """Left-join ``lookup``, which has at most one row per ``product_id``, to ``df`` using null-safe equality.

    ``lookup.n_rows`` is each key's row count in ``df``. Lookup rows for the ``max_hot_keys`` most frequent keys are
    broadcast to avoid shuffling those keys, and no remaining key has more than ``1 / max_hot_keys`` of the rows.
    """
    lookup = checkpoint(lookup.withColumnRenamed("product_id", "_id"))
    hot_lookup = F.broadcast(
        lookup.orderBy(F.desc("n_rows"), "_id").limit(max_hot_keys)
    )
    join_condition = F.col("product_id").eqNullSafe(F.col("_id"))
    cold_rows = df.join(hot_lookup, join_condition, "left_anti")
    return (
        df.join(hot_lookup, join_condition)
        .unionByName(cold_rows.join(lookup, join_condition, "left"))
        .drop("_id")
    )
