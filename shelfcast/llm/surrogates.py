"""Pseudonymise personal data (PII) with realistic surrogates, using only built-in Spark expressions.

An entity is a kind and a canonical value, such as a phone number's digits. Its surrogate is generated from a hash of a
secret key and the entity, then formatted to match each mention. All mentions of an entity therefore get the same
surrogate across the corpus. A candidate that collides with a real value or another entity's surrogate is regenerated,
so distinct entities stay distinct.
"""

import hashlib
import hmac
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm import entities
from shelfcast.llm.columns import (
    columns_with_replacements,
    doc_key,
    let,
    text_or_empty,
    join_doc_attributes,
)
from shelfcast.llm.entities import whole_word
from shelfcast.session import materialize, materialize_with_metrics

_NUMERIC_KINDS = ("card", "ssn", "phone")
# After this many collisions, assume the format has few free values and add a character on each further attempt.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 6
_MAX_ATTEMPTS = 64


def replace_personal_data(
    docs: DataFrame, key: str, with_count: bool = True
) -> DataFrame:
    """Replace PII in ``text``. If ``with_count`` is set, add ``n_entities``, the number of replaced mentions.

    Email addresses, phone, card, social security and bank account numbers, IP addresses and secrets keep their format
    and get valid check digits. Names are detected when a title or a known given name precedes a capitalised word. The
    words of those names, and all known given names, are then replaced throughout that text. Known given names are
    permuted within their script and gender; other name words keep their script, vowel pattern and any gendered ending.
    The result is deterministic for a given corpus and ``key``.

    Texts without PII, including null and empty ones, are unchanged. Long texts are scanned in full. Duplicate rows and
    rows with null or duplicate ids are each rewritten from their own text. An existing ``n_entities`` column is
    overwritten, other columns pass through, and empty input produces empty output. Intermediate tables in the shared
    folder contain the real values, and query plans contain enough to regenerate the surrogates, so both need the same
    protection as the input.
    """
    if not key:
        raise ValueError("The key must not be empty")
    mentions = materialize(_extract_mentions(docs), "mentions")
    mapping = assign_surrogates(mentions.filter(F.col("kind").isNotNull()), key)
    formatted = _apply_mention_format(
        F.col("kind"), F.col("surrogate"), F.col("surface")
    )
    replaced = mentions.join(mapping, ["kind", "value"]).select(
        "doc", "at", F.concat("before", formatted).alias("part")
    )
    trailing_text = mentions.filter(F.col("kind").isNull()).select(
        "doc", "at", "before"
    )
    rewritten = (
        replaced.union(trailing_text)
        .groupBy("doc")
        .agg(
            F.concat_ws(
                "", F.sort_array(F.collect_list(F.struct("at", "part")))["part"]
            ).alias("rewritten"),
            (F.count("*") - 1).alias("n_entities"),
        )
    )
    count_column = (
        {"n_entities": F.coalesce("facts.n_entities", F.lit(0))} if with_count else {}
    )
    return join_doc_attributes(docs, rewritten).select(
        *columns_with_replacements(
            docs, text=F.coalesce("facts.rewritten", "text"), **count_column
        )
    )


def assign_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a unique ``surrogate`` that matches no real value of that kind.

    Known given names may match real values: they are permuted, which already keeps them distinct. If two entities
    collide on a surrogate, the one already assigned it takes precedence, then the one with the smaller value.
    """
    # Literals appear in query plans and logs, so use a derived key to avoid exposing the secret key.
    derived_key = hmac.new(key.encode(), b"surrogates", hashlib.sha256).hexdigest()
    initial_columns = {"settled": F.lit(False), "surrogate": F.lit(None).cast("string")}
    mapping = mentions.select("kind", "value").distinct().withColumns(initial_columns)
    collision_window = Window.partitionBy("kind", "claim").orderBy(
        F.desc("real"), F.desc("settled"), "value"
    )
    for attempt in range(_MAX_ATTEMPTS):
        seed = F.sha2(
            F.concat_ws("\0", F.lit(derived_key), F.lit(attempt), "kind", "value"), 256
        )
        candidate = let(
            seed,
            lambda seed_col: _generate_candidate(
                F.col("kind"), F.col("value"), seed_col, attempt, derived_key
            ),
        )
        claims = F.array(
            F.struct(
                F.when(F.col("settled"), F.col("surrogate"))
                .otherwise(candidate)
                .alias("claim"),
                F.lit(False).alias("real"),
            ),
            F.struct(F.col("value").alias("claim"), F.lit(True).alias("real")),
        )
        exploded = mapping.select("kind", "value", "settled", F.inline(claims)).filter(
            "not real or kind != 'given name'"
        )
        ranked = exploded.withColumn(
            "won", F.row_number().over(collision_window) == 1
        ).filter("not real")
        mapping, metrics = materialize_with_metrics(
            ranked.select(
                "kind",
                "value",
                F.col("claim").alias("surrogate"),
                F.col("won").alias("settled"),
            ),
            "surrogates",
            collisions=F.count_if(~F.col("settled")),
        )
        if not metrics["collisions"]:
            return mapping.drop("settled")
    raise RuntimeError(
        f"{metrics['collisions']} entities found no free surrogate: their format has too few values"
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention, with its position (``at``) and the preceding text (``before``).

    Each document's final row has a null ``kind`` and holds the trailing text.
    """
    structured_pattern = whole_word(entities.STRUCTURED_PII_PATTERN)
    full_name_pattern = whole_word(entities.FULL_NAME)
    candidate_pattern = whole_word(
        f"{entities.STRUCTURED_PII_PATTERN}|{entities.NAME_WORD}"
    )
    pii_pattern = whole_word(f"{entities.STRUCTURED_PII_PATTERN}|{entities.FULL_NAME}")
    pii_docs = docs.filter(
        text_or_empty().rlike(entities.PII_PREFILTER_PATTERN)
        & text_or_empty().rlike(pii_pattern)
    )
    texts = pii_docs.select(doc_key().alias("doc"), text_or_empty()).distinct()
    name_words = F.split(
        F.concat_ws(" ", F.regexp_extract_all("text", F.lit(full_name_pattern), 0)),
        "[ .-]+",
    )
    texts = texts.select(
        "*",
        F.explode(
            F.array(F.array_except(name_words, F.lit(["", *entities.TITLES])))
        ).alias("names"),
    )
    pattern = F.when(F.size("names") > 0, candidate_pattern).otherwise(
        structured_pattern
    )

    def classify_match(match: Column) -> Column:
        given_names = [
            name for names in entities.GIVEN_NAMES.values() for name in names.split()
        ]
        name_kind = F.when(match.isin(given_names), "given name").when(
            F.array_contains("names", match), "name"
        )
        return F.coalesce(
            *(
                F.when(match.rlike(rf"\A(?:{regex})\z"), kind)
                for kind, regex in entities.PATTERNS.items()
            ),
            name_kind,
        )

    def build_part(gap: Column, match: Column) -> Column:
        return F.struct(
            gap.alias("gap"), match.alias("match"), classify_match(match).alias("kind")
        )

    parts = F.zip_with(
        F.split("text", pattern), F.regexp_extract_all("text", pattern, 0), build_part
    )
    mentions = texts.select("doc", F.inline(let(parts, _merge_non_names_into_gaps)))
    kind, match = F.col("kind"), F.col("match")
    prefix = F.when(kind == "secret", entities.SECRET_PREFIX).when(
        kind == "phone", rf"{entities.COUNTRY_CODE}|1(?=\D)"
    )
    prefix = F.coalesce(
        F.regexp_substr(match, F.concat(F.lit("^(?:"), prefix, F.lit(")"))), F.lit("")
    )
    mentions = mentions.select(
        "doc",
        "at",
        "kind",
        F.concat("gap", prefix).alias("before"),
        F.substr(match, F.length(prefix) + 1).alias("surface"),
    )
    canonical_value = (
        F.when(kind.isin(*_NUMERIC_KINDS), F.regexp_replace("surface", r"\D", ""))
        .when(kind == "iban", F.replace("surface", F.lit(" ")))
        .when(kind.isin("secret", "given name"), F.col("surface"))
        .otherwise(F.lower("surface"))
    )
    return mentions.withColumn("value", canonical_value)


def _merge_non_names_into_gaps(parts: Column) -> Column:
    """Merge capitalised words that were not classified as names back into the text between mentions."""

    def merge_gap(positions: Column, position: Column, i: Column) -> Column:
        start = F.coalesce(F.get(positions, i - 1) + 1, F.lit(0))
        non_names = F.transform(
            F.slice(parts, start + 1, position - start),
            lambda part: F.concat(part["gap"], part["match"]),
        )
        gap = F.concat_ws("", non_names, parts[position]["gap"]).alias("gap")
        return F.struct(
            position.alias("at"),
            gap,
            *(parts[position][name].alias(name) for name in ("match", "kind")),
        )

    retained_positions = F.transform(
        parts,
        lambda part, i: F.when(part["kind"].isNotNull() | part["match"].isNull(), i),
    )
    return let(
        F.array_compact(retained_positions),
        lambda positions: F.transform(
            positions, lambda position, i: merge_gap(positions, position, i)
        ),
    )


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.concat_ws(
        "",
        F.transform(F.split(text, ""), lambda character, index: func(character, index)),
    )


def _pick_character(choices: Column, seed: Column, index: Column) -> Column:
    return F.substring(
        choices, F.pmod(F.xxhash64(seed, index), F.length(choices)).cast("int") + 1, 1
    )


def _mask_text(text: Column, seed: Column) -> Column:
    """Replace each letter and digit with one of the same character class and case.

    Letters outside the known classes are treated as vowels of their script.
    """

    def mask_character(character: Column, index: Column) -> Column:
        lower = F.lower(character)
        class_matches = [
            F.when(F.contains(F.lit(char_class), lower), char_class)
            for char_class in entities.CHARACTER_CLASSES
        ]
        script_vowels = zip(
            (r"\p{IsLatin}", r"\p{IsCyrillic}", r"\p{IsGreek}", r"[\p{L}\p{N}]"),
            entities.CHARACTER_CLASSES[::2],
        )
        replacement = _pick_character(
            F.coalesce(
                *class_matches,
                *(
                    F.when(lower.rlike(script), vowels)
                    for script, vowels in script_vowels
                ),
                lower,
            ),
            seed,
            index,
        )
        return let(
            replacement,
            lambda masked: F.when(character == lower, masked).otherwise(
                F.upper(masked)
            ),
        )

    return _map_characters(text, mask_character)


def _generate_candidate(
    kind: Column, value: Column, seed: Column, attempt: int, key: str
) -> Column:
    """Generate a candidate surrogate for an entity, in canonical form."""
    pad_length = max(0, attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS)
    pad_letters = F.lit(("ta" * pad_length)[:pad_length])
    pad_digits = F.lit("0" * pad_length)

    def mask_except_suffix(pattern: str) -> Column:
        stem = F.regexp_replace(value, pattern, "")
        return F.concat(
            _mask_text(F.concat(pad_letters, stem), seed),
            F.regexp_extract(value, pattern, 0),
        )

    def mask_hex_digit(character: Column, index: Column) -> Column:
        return F.when(character == ":", ":").otherwise(
            _pick_character(F.lit("0123456789abcdef"), seed, index)
        )

    masked_hex = _map_characters(F.concat(value, pad_digits), mask_hex_digit)
    masked = _mask_text(F.concat(value, pad_digits), seed)
    octets = [
        F.pmod(F.xxhash64(seed, F.lit(i)), 254 if i else 223) + 1 for i in range(4)
    ]
    return (
        F.when(kind == "given name", _build_given_name_map(key)[value])
        .when(
            kind == "name",
            mask_except_suffix(f"(?<=...)(?:{'|'.join(entities.GENDERED_ENDINGS)})$"),
        )
        .when(kind == "email", mask_except_suffix(r"\.[^.]+$"))
        .when(kind == "ipv4", F.concat_ws(".", *octets))
        .when(kind.isin("ipv6", "secret") & value.rlike("^[0-9a-f:]+$"), masked_hex)
        .when((kind == "secret") & value.rlike("^[0-9A-F]+$"), F.upper(masked_hex))
        .otherwise(
            let(masked, lambda candidate: _with_check_digits(kind, value, candidate))
        )
    )


def _with_check_digits(kind: Column, value: Column, candidate: Column) -> Column:
    """Recompute Luhn (card) or mod-97 (IBAN) check digits, keeping the original network digit or country code."""
    card = F.concat(F.left(value, F.lit(1)), F.substr(candidate, F.lit(3)))
    luhn_terms = _map_characters(F.reverse(card), _luhn_term)
    luhn_digit = F.pmod(
        -F.aggregate(
            F.split(luhn_terms, ""),
            F.lit(0),
            lambda acc, digit: acc + digit.cast("int"),
        ),
        10,
    )
    country = F.left(value, F.lit(2))
    account = F.substr(candidate, F.lit(5))
    iban_digits = _map_characters(
        F.concat(account, country, F.lit("00")),
        lambda character, _: F.conv(character, 36, 10),
    )
    remainder = F.aggregate(
        F.split(iban_digits, ""),
        F.lit(0),
        lambda acc, digit: (acc * 10 + digit.cast("int")) % 97,
    )
    return (
        F.when(kind == "card", F.concat(card, luhn_digit.cast("string")))
        .when(
            kind == "iban",
            F.concat(country, F.format_string("%02d", 98 - remainder), account),
        )
        .otherwise(candidate)
    )


def _luhn_term(digit: Column, from_right: Column) -> Column:
    return F.when(
        from_right % 2 == 0, F.translate(digit, "123456789", "246813579")
    ).otherwise(digit)


def _build_given_name_map(key: str) -> Column:
    """Map each known given name to another of the same script and gender, using a keyed cyclic permutation."""
    pairs = []
    for names in entities.GIVEN_NAMES.values():
        shuffled = sorted(
            names.split(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        pairs += [
            f"{name}:{successor}"
            for name, successor in zip(shuffled, shuffled[1:] + shuffled[:1])
        ]
    return F.str_to_map(F.lit(",".join(pairs)))


def _apply_mention_format(kind: Column, surrogate: Column, surface: Column) -> Column:
    """Format a canonical surrogate with the separators or capitalisation of the mention it replaces."""

    def count_alphanumeric(text: Column) -> Column:
        return F.regexp_count(text, F.lit("[0-9A-Z]"))

    def replace_alphanumeric(character: Column, index: Column) -> Column:
        return F.when(count_alphanumeric(character) == 0, character).otherwise(
            F.substring(surrogate, count_alphanumeric(F.left(surface, index + 1)), 1)
        )

    def match_case(character: Column, index: Column) -> Column:
        return F.when(
            F.substring(surface, index + 1, 1).rlike(r"\p{Lu}"), F.upper(character)
        ).otherwise(character)

    with_separators = F.concat(
        _map_characters(surface, replace_alphanumeric),
        F.substr(surrogate, count_alphanumeric(surface) + 1),
    )
    return (
        F.when(kind.isin(*_NUMERIC_KINDS, "iban"), with_separators)
        .when(
            kind.isin("name", "email", "ipv6"), _map_characters(surrogate, match_case)
        )
        .otherwise(surrogate)
    )
