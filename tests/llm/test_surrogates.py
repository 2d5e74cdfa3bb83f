"""Test replacement of PII with surrogates. All names, numbers, addresses and credentials here are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import entities
from shelfcast.llm.entities import GIVEN_NAMES
from shelfcast.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm import plain

KEY = "made-up key"
# Maps each input text to a regex that its pseudonymized output must match.
CASES = {
    "Write to Jo.Doe7@mail.example.com, or jo.doe7@MAIL.example.com!": (
        r"Write to ([A-Z][a-z]\.[A-Z][a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.com), or (?i:\1)!"
    ),
    "Call +1 (202) 555-0143 or 202.555.0143": r"Call \+1 \((\d{3})\) (\d{3})-(\d{4}) or \1\.\2\.\3",
    "Ruf +49 30 5550 1234 an": r"Ruf \+49 \d\d \d{4} \d{4} an",
    "4111 1111 1111 1111 is 4111111111111111": r"(4\d{3}) (\d{4}) (\d{4}) (\d{4}) is \1\2\3\4",
    "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
    "from 192.0.2.17, 2001:db8::7f and 987-65-4320": (
        r"from (\d+\.){3}\d+, [\da-f]{4}:[\da-f]{3}::\w\w and \d{3}-\d\d-\d{4}"
    ),
    'api_token = "0123456789abcdef0123"': r'api_token = "[\da-f]{20}"',
    "Dr. Anna Meyer met John. Later Meyer thanked John in Paris, said Anna.": (
        r"Dr\. (\w+) ([A-Z][aeiou][^aeiou][aeiou][^aeiou]) met (\w+)\. Later \2 thanked \3 in Paris, said \1\."
    ),
    "Ольга Петрова и Иван Петров": r"[А-Я][а-я]+ [А-Я][а-я]{3}ова и [А-Я][а-я]+ [А-Я][а-я]{3}ов",
    "Again +1 202 555 0143": r"Again \+1 \d{3} \d{3} \d{4}",
}
TEXTS_WITHOUT_PII = [
    "Version 1.2.3.4.5 of 2024-05-06 costs 1,000.50 under the Apache License; the token is lost. 999.1.1.1"
]
ROWS = plain.build_rows_with_edge_cases(
    [*CASES, *TEXTS_WITHOUT_PII, plain.generate_text(0, 100_000) + " last@example.org"]
)


@pytest.fixture(scope="module")
def replaced(spark):
    return replace_personal_data(
        plain.create_documents_df(spark, ROWS).selectExpr("*", "text AS before"), KEY
    ).collect()


@pytest.fixture(scope="module")
def after(replaced):
    return {row.before: row.text for row in replaced}


@pytest.mark.parametrize("text", CASES)
def test_surrogates_preserve_format_and_coreference(after, text):
    assert re.fullmatch(CASES[text], after[text]) and after[text] != text
    assert not any(
        value in after[text]
        for value in re.findall(r"\S*\d\S{6,}|Anna|John|Meyer|Петров", text)
    )


def test_surrogates_are_consistent_across_documents(after):
    first_digits, second_digits = (
        re.sub(r"\D", "", after[text]) for text in CASES if "0143" in text
    )
    assert first_digits.startswith(second_digits)


def test_check_digits_are_valid(after):
    card, iban = (after[text] for text in CASES if text.startswith(("4111", "DE89")))
    assert (
        sum(
            sum(divmod(int(digit) * (2 - i % 2), 10))
            for i, digit in enumerate(card[-16:])
        )
        % 10
        == 0
    )
    assert int(iban[4:].replace(" ", "") + "1314" + iban[2:4]) % 97 == 1


def test_given_names_preserve_script_and_gender(after):
    latin_words, cyrillic_words = (
        after[text].split() for text in CASES if text.startswith(("Dr.", "Ольга"))
    )
    assert latin_words[1] in GIVEN_NAMES["Latin", "female"].split()
    assert latin_words[4].rstrip(".") in GIVEN_NAMES["Latin", "male"].split()
    assert cyrillic_words[0] in GIVEN_NAMES["Cyrillic", "female"].split()
    assert cyrillic_words[3] in GIVEN_NAMES["Cyrillic", "male"].split()


def test_all_rows_are_preserved_and_text_without_pii_is_unchanged(replaced):
    assert Counter(
        (row.doc_id, row.before, row.row, row.doc) for row in replaced
    ) == Counter((*row, 7, 7) for row in ROWS)
    for row in replaced:
        is_long = len(row.before or "") > 100_000
        assert (
            (row.text != row.before)
            == (row.n_entities > 0)
            == (row.before in CASES or is_long)
        )
        assert not is_long or row.text[:-16] == row.before[:-16]


def test_surrogates_are_collision_free_and_deterministic_per_key(spark):
    entities_df = spark.range(10, 30).selectExpr("'ssn' AS kind", "string(id) AS value")
    surrogate_map = dict(assign_surrogates(entities_df, KEY).drop("kind").collect())
    assert len(set(surrogate_map.values())) == len(surrogate_map) == 20 and not set(
        surrogate_map.values()
    ) & set(surrogate_map)
    assert (
        dict(assign_surrogates(entities_df.repartition(3), KEY).drop("kind").collect())
        == surrogate_map
    )
    assert (
        dict(assign_surrogates(entities_df, "another").drop("kind").collect())
        != surrogate_map
    )


def test_empty_input_returns_no_rows_and_empty_key_is_rejected(spark):
    assert (
        replace_personal_data(plain.create_documents_df(spark, []), KEY).collect() == []
    )
    with pytest.raises(ValueError, match="key"):
        replace_personal_data(plain.create_documents_df(spark, []), "")


def test_prefilter_matches_all_pii_but_not_plain_prose(spark):
    samples = [
        *(
            "é@日.jp",
            "password:\t'abcdefg1",
            "AKIAabcdefg1",
            "ghp_abcdefg1",
            "sk-abcdefghijklmnop",
            "xoxb-abcdefg1",
        ),
        *(
            "GB00 ABCD 0000 0000",
            "3400 000000 00000",
            "4111-1111-1111-1111",
            "0.0.0.0",
            "a:b:c:d:e:f:a:b",
            "fade::a",
        ),
        *(
            "987-65-4320",
            "(202)555.0143",
            "+4 9 3 0 5 5 5 0",
            "Señor O'Day",
            "Dr. Ek",
            "Anna-Li",
            "Иван А. Ли",
        ),
    ]
    rng, mutated_samples = random.Random(0), []
    for sample in samples * 300:
        position = rng.randrange(len(sample))
        mutated_samples.append(
            sample[:position]
            + rng.choice(["", *" .-:_+1aZ"])
            + sample[position + rng.randrange(3) :]
        )
    texts_df = spark.createDataFrame(
        [(text,) for text in [*samples, *mutated_samples]], "text string"
    )
    pii_df = texts_df.filter(
        F.col("text").rlike(
            entities.whole_word(
                f"{entities.STRUCTURED_PII_PATTERN}|{entities.FULL_NAME}"
            )
        )
    )
    prefilter_results = pii_df.select(
        "text", F.col("text").rlike(entities.PII_PREFILTER_PATTERN)
    ).collect()
    assert set(samples) <= {text for text, _ in prefilter_results} and all(
        matched for _, matched in prefilter_results
    )
    prose = F.lit("Note: the New Year of 2024 was well-known for 1,000.50 reasons.")
    assert (
        not spark.range(1)
        .select(prose.rlike(entities.PII_PREFILTER_PATTERN))
        .first()[0]
    )
