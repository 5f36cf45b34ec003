"""Tests for PII pseudonymisation. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import hmac
import ipaddress
import re

from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_document_texts,
    add_conflicting_columns,
)
from tests.support import create_df, rows_of
from txmetrics.llm import pii, pii_surrogates, queries
from txmetrics.llm.pii_entities import GIVEN_NAMES

KEY = "made-up key"

# Synthetic PII values, each mapped to the regex that its surrogate must match.
SURROGATE_PATTERNS = {
    "Kim.Lee7@mail.example.org": r"[A-Z][aeiou][a-z]\.[A-Z][aeiou]{2}\d@[a-z]{4}\.[a-z]{7}\.org",
    "+1 (202) 555-0143": r"\+1 \([2-9]\d\d\) \d{3}-\d{4}",
    "+49 30 5550 1234": r"\+49 \d\d \d{4} \d{4}",
    "+34600555012": r"\+3\d{10}",
    "4111 1111 1111 1111": r"4\d{3}( \d{4}){3}",
    "378282246310005": r"3\d{14}",
    "000-12-3456": r"\d{3}-\d\d-\d{4}",
    "192.0.2.44": r"\d{3}\.\d\.\d\.\d\d",
    "2001:db8::8a2e:370:7334": r"2001:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{3}:[0-9a-f]{4}",
    "2001:db8:0:1:2:3:4:5": r"2001:[0-9a-f]{3}(:[0-9a-f]){6}",
    "GB00 TEST 0000 0012 3456 78": r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d",
    "ES0000000000000000000001": r"ES\d{22}",
    "12 Old Broad Street": r"[1-9]\d [AEIOU][a-z]{2} [A-Z][a-z]{4} Street",
    "7, rue de la Plume": r"[1-9], rue de la [A-Z][a-z]{4}",
    "Calle del Tintero, 30": r"Calle del [A-Z][a-z]{6}, [1-9]\d",
    "Federstraße 5": r"[A-Z][a-z]{4}straße [1-9]",
    'token = "00ff00ff00ff00ff"': r'token = "[0-9a-f]{16}"',
    "db_password=NotReal-123": r"db_password=[A-Z][a-z]{2}[A-Z][a-z]{3}-\d{3}",
    "AKIA" + "X" * 16: r"AKIA[A-Z]{16}",
    "ghp_" + "x" * 20: r"ghp_[a-z]{20}",
}


def pseudonymise_texts(spark, texts, key=KEY) -> list[str]:
    pseudonymised_df = pii.replace_personal_data(make_documents_df(spark, texts), key)
    return [text for _, text in rows_of(pseudonymised_df.select("doc_id", "text"))]


def passes_luhn(number: str) -> bool:
    digits = [int(x) for x in reversed(number) if x.isdigit()]
    return sum(sum(divmod(x * (1 + i % 2), 10)) for i, x in enumerate(digits)) % 10 == 0


def test_query_replaces_pii_and_preserves_other_text(spark, data_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|[0-9a-f]{40}|\d{16}|\d+(?:\.\d+){3}|\(\d+\) \d+-\d+"
    )
    before = read_document_texts(data_dir)
    after = dict(
        rows_of(queries.pii_surrogates(spark, data_dir).select("doc_id", "text"))
    )
    replacements = set()
    for doc_id, text in before.items():
        assert pii_pattern.split(after[doc_id]) == pii_pattern.split(text)
        replacements.update(
            zip(
                pii_pattern.findall(text),
                pii_pattern.findall(after[doc_id]),
                strict=True,
            )
        )
    originals, surrogates = map(set, zip(*replacements))
    assert (
        len(originals) == len(surrogates) == len(replacements) > 50
        and not originals & surrogates
    )


def test_surrogates_preserve_format_and_are_deterministic_per_key(spark):
    surrogates = dict(
        zip(SURROGATE_PATTERNS, pseudonymise_texts(spark, SURROGATE_PATTERNS))
    )
    for value, surrogate in surrogates.items():
        assert surrogate != value and re.fullmatch(SURROGATE_PATTERNS[value], surrogate)
    assert passes_luhn(surrogates["4111 1111 1111 1111"]) and passes_luhn(
        surrogates["378282246310005"]
    )
    assert ipaddress.IPv4Address(surrogates["192.0.2.44"])
    assert pseudonymise_texts(spark, [" ".join(SURROGATE_PATTERNS)]) == [
        " ".join(surrogates.values())
    ]
    assert not set(
        pseudonymise_texts(spark, SURROGATE_PATTERNS, "another made-up key")
    ) & set(surrogates.values())


def test_surrogates_are_consistent_per_entity_and_preserve_gender_and_script(spark):
    texts = [
        "Mary Quill met John Quill, then Ms. Quill left. MARY stayed; the quill too.",
        "Dr. Quill",
        "Анна Петрова и Иван Сидоров",
        "(202) 555-0143 / +1 202.555.0143 / kim@example.org / KIM@EXAMPLE.ORG",
    ]
    english_text, titled_name, russian_text, contacts = pseudonymise_texts(spark, texts)
    expected_pattern = (
        r"(\w+) (\w+) met (\w+) \2, then Ms\. \2 left\. (\w+) stayed; the quill too\."
    )
    female_name, surname, male_name, uppercase_name = re.fullmatch(
        expected_pattern, english_text
    ).groups()
    assert (
        female_name in set(GIVEN_NAMES["latin female"]) - {"Mary"}
        and uppercase_name == female_name.upper()
    )
    assert male_name in set(GIVEN_NAMES["latin male"]) - {"John"}
    assert surname != "Quill" and titled_name == f"Dr. {surname}"

    cyrillic_female_name, cyrillic_male_name = re.fullmatch(
        r"(\w+) [А-Я][а-я]{3}ова и (\w+) [А-Я][а-я]{4}ов", russian_text
    ).groups()
    assert (
        cyrillic_female_name in GIVEN_NAMES["cyrillic female"]
        and cyrillic_male_name in GIVEN_NAMES["cyrillic male"]
    )
    assert not {"Анна", "Петрова", "Иван", "Сидоров"} & set(russian_text.split())
    national_phone, dotted_phone, lowercase_email, uppercase_email = contacts.split(
        " / "
    )
    assert (
        dotted_phone == "+1 " + ".".join(re.findall(r"\d+", national_phone))
        and uppercase_email == lowercase_email.upper()
    )


def test_iban_gets_same_valid_surrogate_regardless_of_spacing(spark):
    clean_text = "At 20:15:30, face::add took 3 Streets in 2009. DE12 3456 is short."
    texts = ["GB00 TEST 0000 0012 3456 78", "GB00TEST00000012345678", clean_text]
    spaced, compact, unchanged = pseudonymise_texts(spark, texts)
    assert spaced.replace(" ", "") == compact != texts[1] and unchanged == clean_text
    assert int("".join(str(int(x, 36)) for x in compact[4:] + compact[:4])) % 97 == 1


def test_colliding_surrogates_are_retried_then_lengthened(spark, monkeypatch):
    monkeypatch.setattr(pii_surrogates, "ATTEMPTS_IN_FORMAT", 2)
    names = [consonant + vowel for consonant in "bcdfghklmnprstvz" for vowel in "eiu"]
    entities_df = create_df(
        spark, [("name", name) for name in names], "kind string, identity string"
    )
    surrogates = dict(
        rows_of(pii.assign_surrogates(entities_df, KEY).select("identity", "surrogate"))
    )
    assert len(set(surrogates.values()) - set(names)) == len(names)
    assert {len(surrogate) for surrogate in surrogates.values()} >= {2, 4}


def test_preserves_edge_case_rows_and_replaces_all_pii_in_long_text(spark, as_if_large):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Version 1.2.3.4.5 of 2009-01-02, password: required.",
        "Mary Mary, Mr. x",
    ]
    long_text = " 192.0.2.44 ".join([generate_text(1, 20)] * 3000)
    rows = [*enumerate(clean_texts), *[(None, long_text)] * 2]
    df = add_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string"), "digest", "entities"
    )
    pseudonymised_df = pii.replace_personal_data(df, KEY)
    assert pseudonymised_df.columns == df.columns

    first, second, *clean_rows = rows_of(
        pseudonymised_df.select("doc_id", "text", "entities", "digest")
    )
    assert clean_rows == [(n, text, (), "mine") for n, text in enumerate(clean_texts)]
    assert first == second and first[2] == ("ip",) * 2999
    assert "192.0.2.44" not in first[1] and len(first[1]) == len(long_text)


def test_empty_input_returns_no_rows(spark):
    assert pseudonymise_texts(spark, []) == []


def test_keyed_seed_matches_standard_hmac(spark):
    seed = spark.range(1).select(pii_surrogates.keyed_seed(KEY, F.lit("é"))).first()[0]
    assert (
        seed
        == hmac.digest(
            hashlib.sha256(KEY.encode()).digest(), "é".encode(), "sha256"
        ).hex()
    )
