"""Tests for parsing numbers and dates from strings. The malformed inputs are synthetic."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shelfcast.functions import dates, numbers
from shelfcast.functions.text import WHITE_SPACE, is_blank, trimmed
from tests import plain
from tests.awkward_tables import BAD_ISO_DATES, EXPORT_DATES, NUMBER_STRINGS


def evaluate_expression(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def generate_mutations(texts, alphabet, count=3000):
    """Yield `count` randomly sampled strings, each with up to one character replaced, inserted or deleted."""
    rng = random.Random(3)
    for text in rng.choices([text for text in texts if text], k=count):
        position = rng.randrange(len(text) + 1)
        yield text[:position] + rng.choice([*alphabet, ""]) + text[
            position + rng.randrange(2) :
        ]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.unset("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_number_parsing_accepts_only_finite_ascii_decimals(spark, either_mode):
    texts = {
        *NUMBER_STRINGS,
        *generate_mutations(NUMBER_STRINGS, "019.eE+- \t\xa0d"),
        "9223372036854775808",
        "-9223372036854775808",
    }
    assert evaluate_expression(
        spark,
        lambda column: numbers.finite_or_null(numbers.parse_number(column)),
        texts,
    ) == {text: plain.parse_float(text) for text in texts}
    assert evaluate_expression(
        spark,
        lambda column: numbers.truncate_to_bigint(numbers.parse_number(column)),
        texts,
    ) == {text: plain.parse_int(text) for text in texts}


def test_iso_dates_must_be_valid_and_in_range(spark, either_mode):
    february_dates = [
        f"{year}-02-{day}" for year in range(1600, 2400) for day in (28, 29)
    ]
    texts = {
        *BAD_ISO_DATES,
        *february_dates,
        *generate_mutations(BAD_ISO_DATES, "01239-: T\xa0\n"),
    }
    expected = {text: plain.parse_timestamp(text) for text in texts}
    assert evaluate_expression(spark, dates.parse_iso_timestamp, texts) == expected
    assert evaluate_expression(spark, dates.parse_iso_day, texts) == {
        text: timestamp and timestamp.date() for text, timestamp in expected.items()
    }


def test_export_dates_use_first_matching_format(spark, either_mode):
    texts = {*EXPORT_DATES, *generate_mutations(EXPORT_DATES, "01239-/ \xa0")}
    parsed_dates = evaluate_expression(spark, dates.parse_export_day, texts)
    assert parsed_dates == {text: plain.parse_export_date(text) for text in texts}
    assert (parsed_dates["1/2/2025"], parsed_dates["13/2/2025"]) == (
        dt.date(2025, 1, 2),
        dt.date(2025, 2, 13),
    )


def test_parses_money_and_percentages(spark):
    money_cases = {
        "$53.82": 53.82,
        "$1,234.50": 1234.5,
        "-$2": -2.0,
        "$ 3": 3.0,
        "abc": None,
        "$": None,
    }
    percent_cases = {
        "089%": 0.89,
        "-033%": -0.33,
        "-161": -1.61,
        "0.5": 0.005,
        "ca 12%": 0.12,
        "-": None,
        "1.2.3": None,
    }
    assert evaluate_expression(spark, numbers.parse_money, money_cases) == money_cases
    assert (
        evaluate_expression(spark, numbers.parse_percent, percent_cases)
        == percent_cases
    )


def test_trimming_and_blank_check_agree_on_whitespace(spark):
    characters = [chr(code_point) for code_point in range(1, 0x3100)]
    assert {
        text
        for text, blank in evaluate_expression(spark, is_blank, characters).items()
        if blank
    } == set(WHITE_SPACE)
    assert {
        text
        for text, trimmed_text in evaluate_expression(
            spark, trimmed, characters
        ).items()
        if not trimmed_text
    } == set(WHITE_SPACE)
