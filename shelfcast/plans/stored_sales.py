"""Incremental loads for the stored daily sales and demand feature tables.

Each update writes only the changed rows. Updates are idempotent, so reruns and retries never double-count.
"""

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import null_to_zero
from shelfcast.operators.cleaning import clean_transactions
from shelfcast.operators.deliveries import read_ledger_files
from shelfcast.operators.demand import (
    ROLLING_WINDOWS,
    daily_sales,
    demand_features,
    product_history_window,
)
from shelfcast.operators.partitions import (
    repartition_by_product,
    use_small_partitions,
    estimate_task_count,
)
from shelfcast.session import cached
from shelfcast.sources.inbox import QUARANTINED_FILES, rejected_files, validate_files
from shelfcast.sources.store import Table, TableStore

DAILY_SALES = Table(
    "daily_sales",
    "product_id string, date date, sales bigint, added_sales bigint",
    ("product_id", "date"),
    summed=True,
)
SEEN_FILES = Table("seen_files", "file_id bigint, n_records bigint, accepted boolean")
DEMAND_FEATURES = Table(
    "demand_features",
    "product_id string, date date, sales bigint, rolling_7 double, rolling_14 double, rolling_30 double,"
    " cumulative bigint, lag_1 bigint, last_load_date date",
    ("product_id", "date"),
    by_month="date",
)
# The trailing running totals before each month in which a product sold, with its latest totals under a sentinel month
# in the year 9999. This is the only state needed from earlier days to compute the features of later ones.
FEATURE_LOOKBACKS = Table(
    "feature_lead_ins",
    "product_id string, month date, totals array<bigint>",
    ("product_id", "month"),
    by_month="month",
)
_SENTINEL_MONTH = dt.date(9999, 12, 1)
_LOOKBACK_ROWS = max(ROLLING_WINDOWS)
# Each task of the initial backfill writes one file per month, so it is given more rows than usual.
_BACKFILL_SIZE_FACTOR = 3


def init_daily_sales(store: TableStore, ledger: DataFrame) -> None:
    """Populate ``DAILY_SALES`` from a raw ledger if the table does not exist yet."""
    if not store.has_table(DAILY_SALES):
        daily = daily_sales(clean_transactions(ledger, keep_time=False))
        store.load("start", {DAILY_SALES: daily.withColumn("added_sales", F.lit(0))})


def append_ledger_files(store: TableStore, files: DataFrame) -> None:
    """Merge inbox ledger files into ``DAILY_SALES``, deduplicating by ``file_id`` within and across loads.

    The changed daily rows, the processed-file log and the quarantined files are committed atomically.
    """
    incoming = files.filter(F.col("kind") == "transactions")
    with cached(
        incoming.join(store.read(SEEN_FILES), "file_id", "left_anti").dropDuplicates(
            ["file_id"]
        )
    ) as new_files:
        sales = clean_transactions(read_ledger_files(new_files), keep_time=False)
        changes = {
            DAILY_SALES: daily_sales(sales, F.sum("sales").alias("added_sales")),
            SEEN_FILES: validate_files(new_files),
            QUARANTINED_FILES: rejected_files(new_files, with_content=True),
        }
        store.load(f"files-{uuid.uuid4().hex}", changes)


def update_demand_features(store: TableStore, batch: DataFrame, load_id: str) -> None:
    """Update ``DEMAND_FEATURES`` from a batch of raw ledger rows, unless ``load_id`` was already applied.

    A late-arriving row affects every later row of its product, so each affected product is rewritten from its
    earliest changed date. Months before the batch's earliest date aren't read: each product resumes from its
    state in ``FEATURE_LOOKBACKS``.
    """
    if not store.has_load(load_id):
        with use_small_partitions(store.spark):
            _apply_load(store, batch, load_id)


def _apply_load(store: TableStore, batch: DataFrame, load_id: str) -> None:
    new_daily = daily_sales(
        clean_transactions(batch, keep_time=False),
        F.max("load_date").alias("last_load_date"),
    )
    if not store.has_table(DEMAND_FEATURES):
        n_tasks = estimate_task_count(batch, _BACKFILL_SIZE_FACTOR)
        with cached(
            demand_features(repartition_by_product(new_daily, n_tasks)),
            keep_partitions=True,
        ) as features:
            changes = {
                DEMAND_FEATURES: features,
                FEATURE_LOOKBACKS: _build_lookbacks(features, F.lit(True)),
            }
            store.load(load_id, changes, regroup=n_tasks is None)
        return
    with cached(new_daily.withColumn("changed", F.lit(True))) as incoming:
        combined = (
            _read_affected_history(store, incoming)
            .unionByName(incoming, allowMissingColumns=True)
            .repartition("product_id")
        )
        merged = daily_sales(
            combined,
            *[
                F.max(name).alias(name)
                for name in ("last_load_date", "changed", "lead_in")
            ],
        )
        merged = merged.withColumn(
            "changed", F.max("changed").over(product_history_window())
        )
        with cached(demand_features(merged), keep_partitions=True) as recomputed:
            lookbacks = _build_lookbacks(recomputed, F.col("lead_in").isNull())
            store.load(
                load_id,
                {
                    DEMAND_FEATURES: recomputed.filter("changed"),
                    FEATURE_LOOKBACKS: lookbacks,
                },
            )


def _read_affected_history(store: TableStore, incoming: DataFrame) -> DataFrame:
    """Read each affected product's stored rows from its first changed month onward.

    Earlier history is represented by placeholder rows reconstructed from ``FEATURE_LOOKBACKS``.
    """
    month = F.trunc(F.min("date"), "month").alias("since")
    start_months = incoming.groupBy("product_id").agg(month)
    min_month = incoming.agg(month).first().since or _SENTINEL_MONTH

    def read_from_start_month(table: Table) -> DataFrame:
        df = store.lookup(table, start_months.select("product_id"), min_month)
        return df.join(start_months, "product_id").filter(
            F.col(table.by_month) >= F.col("since")
        )

    features = read_from_start_month(DEMAND_FEATURES)
    lookbacks = read_from_start_month(FEATURE_LOOKBACKS)
    prior_totals = lookbacks.groupBy("product_id", "since").agg(
        F.min_by("totals", "month").alias("totals")
    )
    placeholders = prior_totals.select(
        "*", F.posexplode("totals").alias("at", "total")
    ).select(
        "product_id",
        F.date_sub("since", F.size("totals") - F.col("at")).alias("date"),
        (F.col("total") - null_to_zero(F.get("totals", F.col("at") - 1))).alias(
            "sales"
        ),
        F.lit(True).alias("lead_in"),
    )
    return features.select("product_id", "date", "sales", "last_load_date").unionByName(
        placeholders, allowMissingColumns=True
    )


def _build_lookbacks(features: DataFrame, is_observed: Column) -> DataFrame:
    """Build the ``FEATURE_LOOKBACKS`` rows for months with observed (non-placeholder) rows and the sentinel month.

    Each collected array has at most one entry per calendar day.
    """
    day_struct = F.struct(
        "date",
        "cumulative",
        F.when(is_observed, F.trunc("date", "month")).alias("month"),
    )
    series = features.groupBy("product_id").agg(
        F.sort_array(F.collect_list(day_struct)).alias("days")
    )
    days = F.col("days")

    def build_lookback(month: Column, index: Column) -> Column:
        n_rows = F.least(index, F.lit(_LOOKBACK_ROWS))
        totals = F.slice(days, index - n_rows + 1, n_rows)["cumulative"]
        return F.when(
            ~month.eqNullSafe(F.get(days, index - 1)["month"]),
            F.struct(month.alias("month"), totals.alias("totals")),
        )

    months = F.array_append(days["month"], F.lit(_SENTINEL_MONTH))
    return series.select(
        "product_id", F.inline(F.array_compact(F.transform(months, build_lookback)))
    )
