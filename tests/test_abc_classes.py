import random
from fractions import Fraction
from itertools import accumulate

import pytest

from shelfcast.operators.abc_classes import approx_classify_abc, classify_abc
from shelfcast.queries import catalogue, catalogue_sql
from tests.support import assert_matches_sql, assert_rows_equal

SCHEMA = "product_id string, annual_revenue double"


def create_revenue_df(spark, values):
    return spark.createDataFrame(
        [(f"P{i:05d}", float(value)) for i, value in enumerate(values)], SCHEMA
    )


def expected_abc_classes(revenues: dict[str, float]) -> dict[str, tuple[float, str]]:
    ids = sorted(revenues, key=lambda pid: (-revenues[pid], pid))
    cumulative_revenue = list(accumulate(Fraction(str(revenues[pid])) for pid in ids))
    shares = [
        float(amount / (cumulative_revenue[-1] or 1)) for amount in cumulative_revenue
    ]
    return {
        pid: (share, "A" if share <= 0.8 else "B" if share <= 0.95 else "C")
        for pid, share in zip(ids, shares)
    }


@pytest.mark.parametrize(
    "values, classes",
    [
        ([80, 15, 5], "ABC"),
        ([96, 4], "CC"),
        ([0, 0], "AA"),
        ([50, 25, 25], "AAC"),
        ([0.07] * 20, "A" * 16 + "BBBC"),
    ],
)
def test_product_crossing_threshold_gets_lower_class(spark, values, classes):
    classified_rows = (
        classify_abc(create_revenue_df(spark, values)).orderBy("product_id").collect()
    )
    assert "".join(row.abc_class for row in classified_rows) == classes


@pytest.mark.parametrize("scale", [1e-15, 1e30])
def test_classification_is_scale_invariant(spark, scale):
    classified_df = classify_abc(
        create_revenue_df(spark, [70 * scale, 20 * scale, 10 * scale])
    )
    assert_rows_equal(
        classified_df.select("abc_class", "cum_pct"),
        [("A", 0.7), ("B", 0.9), ("C", 1.0)],
    )


def test_classifies_groups_and_ties_across_partitions(spark, many_partitions):
    rng = random.Random(5)
    records = [
        (
            f"P{i}",
            rng.choice(["big", "big", None, f"c{i % 40}"]),
            rng.choice([0.0, 7.5, rng.randint(-99, 999) / 10]),
        )
        for i in range(4000)
    ]
    expected = {}
    for group in {category for _, category, _ in records}:
        expected |= expected_abc_classes(
            {pid: revenue for pid, category, revenue in records if category == group}
        )
    df = spark.createDataFrame(
        records, "product_id string, category string, annual_revenue double"
    )
    assert_rows_equal(
        classify_abc(df, by=["category"]),
        [(*record, *expected[record[0]]) for record in records],
    )


def test_abc_migration_matches_sql_when_quarters_span_partitions(
    spark, data_dir, database, many_partitions
):
    assert_matches_sql(
        catalogue.abc_migration(spark, data_dir), database, catalogue_sql.ABC_MIGRATION
    )


def assert_within_tolerance(rows):
    expected = expected_abc_classes(
        {row.product_id: row.annual_revenue for row in rows}
    )
    for row in rows:
        share, exact_class = expected[row.product_id]
        assert row.abc_class in (
            "AB"
            if abs(share - 0.8) <= 0.005
            else "BC" if abs(share - 0.95) <= 0.005 else exact_class
        )
    if all(row.annual_revenue >= 0 for row in rows):
        classes = [
            row.abc_class
            for row in sorted(
                rows, key=lambda row: (-row.annual_revenue, row.abc_class)
            )
        ]
        assert classes == sorted(classes)


@pytest.mark.parametrize(
    "values",
    [
        [1.01**power for power in range(1500)],
        [3.0] * 500,
        [0, 0],
        [5, -5],
        [1, -9, -3],
        [*range(-300, 900)],
        [96, 4],
    ],
    ids=["smooth", "tied", "zero", "cancelling", "negative", "mixed", "dominant"],
)
def test_approx_classes_differ_from_exact_only_near_thresholds(spark, values):
    classified_rows = approx_classify_abc(create_revenue_df(spark, values)).collect()
    assert len(classified_rows) == len(values)
    assert_within_tolerance(classified_rows)


def test_approx_catalogue_classes_are_within_tolerance(spark, data_dir, database):
    classified_df = catalogue.approx_abc_classification(spark, data_dir)
    revenue_sql = (
        f"SELECT product_id, annual_revenue FROM ({catalogue_sql.PRODUCT_REVENUE})"
    )
    assert_matches_sql(classified_df.drop("abc_class"), database, revenue_sql)
    assert_within_tolerance(classified_df.collect())
