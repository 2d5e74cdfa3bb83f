"""Operations that need a global ordering, without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numbers import null_to_zero
from shelfcast.session import checkpoint, shuffle_partitions

# Blocks are hash-partitioned, so several per partition are needed for an even distribution.
_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 1 << 14
_SAMPLES_PER_BLOCK = 16


def top_rows(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows in the given order, numbered from 1 in a leading ``place`` column."""
    # In a single partition, monotonically_increasing_id numbers the rows consecutively from 0.
    top = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("place"), "*"
    )


def descending_sort_key(name: str) -> Column:
    """Return a key that, sorted ascending, orders a numeric column descending with nulls last."""
    return F.struct(
        F.col(name).isNull().alias("missing"), (-F.col(name)).alias("negated")
    )


def with_running_total(
    df: DataFrame,
    amount_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``amount_col`` within each group, and ``group_total``.

    Rows are range-partitioned into similarly sized blocks on ``by`` and the ascending ``order_by`` keys, which must
    leave no ties. A large group, or a long run of equal amounts, thus spans many blocks. Each block is summed
    independently and offset by the total of the preceding blocks, so the rows are shuffled once. The input is
    checkpointed to sample the range boundaries; select the columns you need first.
    """
    df = checkpoint(df)
    block_number = _block_number(df, [*by, *order_by])
    blocks = df.withColumn(
        "_block", F.struct(F.struct(*by).alias("group"), block_number.alias("number"))
    )
    group_window = Window.partitionBy("_block.group").orderBy("_block.number")
    preceding_total = F.sum("amount").over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_total = F.sum("amount").over(
        group_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    offsets = (
        blocks.groupBy("_block")
        .agg(F.sum(amount_col).alias("amount"))
        .select(
            "_block",
            null_to_zero(preceding_total).alias("_offset"),
            group_total.alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks.withColumn("running_total", F.sum(amount_col).over(running_window))
        .join(offsets, "_block")
        .withColumn("running_total", F.col("_offset") + F.col("running_total"))
        .drop("_block", "_offset")
    )


def _block_number(df: DataFrame, order_by: Sequence[Column | str]) -> Column:
    """Return the number of range boundaries below each row's sort key, using binary search.

    The boundaries come from a sample of bounded size. They affect only the block sizes, never the totals.
    """
    sort_key = F.named_struct(
        *(
            part
            for i, column in enumerate(order_by)
            for part in (F.lit(f"key_{i}"), column)
        )
    )
    n_blocks = min(
        _BLOCKS_PER_PARTITION * shuffle_partitions(df.sparkSession), _MAX_BLOCKS
    )
    sample = df.sample(
        min(1.0, n_blocks * _SAMPLES_PER_BLOCK / max(df.count(), 1)), seed=0
    )
    keys = sample.agg(F.sort_array(F.collect_list(sort_key)).alias("keys"))
    quantiles = F.filter(
        "keys", lambda _, i: (i + 1) % F.ceil(F.size("keys") / n_blocks) == 0
    )
    # Pass the boundaries back to the JVM as JSON in one call; they are then constant-folded into a single literal.
    boundaries = F.sort_array(
        F.from_json(
            F.lit(keys.select(F.to_json(quantiles)).first()[0]),
            keys.schema["keys"].dataType,
        )
    )
    strides = [1 << bit for bit in reversed(range(n_blocks.bit_length()))]

    def advance_search(position: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, position + stride - 1) < sort_key, position + stride
        ).otherwise(position)

    return F.aggregate(F.lit(strides), F.lit(0), advance_search)
