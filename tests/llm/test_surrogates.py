"""Tests for replacing PII with surrogates. All names, addresses and numbers here are fake."""

import hmac
import re

import pytest
from pyspark.sql.functions import col, lit, replace

from eventloom.llm import queries
from eventloom.llm.entities import GIVEN_NAMES
from eventloom.llm.lookalikes import hmac_sha256
from eventloom.llm.surrogates import replace_personal_data, build_surrogate_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_dicts, collect_sorted_tuples

KEY = b"made up for the tests"


def run_surrogate_replacement(spark, texts, key=KEY):
    result_df = replace_personal_data(make_corpus_df(spark, texts), key)
    return [
        row[1:]
        for row in collect_sorted_tuples(result_df, "doc_id", "text", "replaced")
    ]


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


def test_hmac_sha256_matches_standard_library(spark):
    digest = (
        make_corpus_df(spark, ["é"]).select(hmac_sha256(KEY, col("text"))).first()[0]
    )
    assert digest == hmac.new(KEY, "é".encode(), "sha256").hexdigest()


def test_surrogates_preserve_format_and_are_consistent_across_entity_variants(spark):
    variants_by_kind = {
        "email": [
            "Jo.Doe7@mail.example.com",
            "jo.doe7@MAIL.example.com",
            "al@mail.example.com",
        ],
        "phone": ["+1 (202) 555-0143", "202.555.0143", "+49 30 1234567"],
        "card": ["4111 1111 1111 1111", "4111111111111111"],
        "iban": ["GB82 WEST 1234 5698 7654 32"],
        "ssn": ["000-12-3456"],
        "ip": ["192.0.2.17"],
    }
    mentions = [
        (kind, text) for kind, texts in variants_by_kind.items() for text in texts
    ]
    results = run_surrogate_replacement(spark, [f"« {text}, »" for _, text in mentions])
    surrogates = {kind: [] for kind in variants_by_kind}
    for (kind, original), (text, kinds) in zip(mentions, results, strict=True):
        assert (
            kinds == [kind]
            and original not in text
            and shape(text) == shape(f"« {original}, »")
        )
        surrogates[kind].append(text[2:-3])

    first_email, second_email, same_domain_email = (
        address.lower() for address in surrogates["email"]
    )
    assert (
        first_email == second_email
        and first_email.split("@")[1] == same_domain_email.split("@")[1]
    )
    assert (
        extract_digits(surrogates["phone"][0])
        == "1" + extract_digits(surrogates["phone"][1])
        and surrogates["phone"][2][:3] == "+49"
    )
    card = surrogates["card"][1]
    assert extract_digits(surrogates["card"][0]) == card
    assert (
        sum(sum(divmod(int(digit) * (2 - i % 2), 10)) for i, digit in enumerate(card))
        % 10
        == 0
    )
    iban = surrogates["iban"][0].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert max(map(int, surrogates["ip"][0].split("."))) < 256


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Maria Lopez met Mr. Okafor ; LOPEZ and Maria left",
        "Ольга Иванова",
        "Νίκος Παπάς",
    ]
    latin, cyrillic, greek = (
        text.split() for text, _ in run_surrogate_replacement(spark, texts)
    )
    given_name, surname = latin[:2]
    assert latin == [
        given_name,
        surname,
        "met",
        "Mr.",
        latin[4],
        ";",
        surname.upper(),
        "and",
        given_name,
        "left",
    ]
    assert not {*latin, *cyrillic, *greek} & {
        "Maria",
        "Lopez",
        "Okafor",
        *" ".join(texts[1:]).split(),
    }
    assert (
        given_name.lower() in GIVEN_NAMES["latin feminine"]
        and shape(surname) == "Aaaaa"
    )
    assert cyrillic[0].lower() in GIVEN_NAMES["cyrillic feminine"]
    assert greek[0].lower() in GIVEN_NAMES["greek masculine"]
    assert re.fullmatch("[А-Я][а-я]{3}ова", cyrillic[1]) and re.fullmatch(
        "[Α-Ω][α-ω]{4}", greek[1]
    )


def test_texts_without_pii_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Apache License, Version 2.0",
        "v1.2.3.4.5 999.1.1.1 2025-06-01 Anna a@b",
    ]
    assert run_surrogate_replacement(spark, texts) == [(text, []) for text in texts]
    assert run_surrogate_replacement(spark, []) == []


def test_surrogates_depend_on_key_and_long_texts_are_fully_scanned(spark):
    filler = "a.b-c 1 (22) " * 50_000 + "x" * 200_000
    (long_text, _), (short_text, _) = run_surrogate_replacement(
        spark, [f"{filler} jo@example.org", "jo@example.org"]
    )
    assert long_text == f"{filler} {short_text}"
    assert (
        run_surrogate_replacement(spark, ["jo@example.org"], b"another key")[0][0]
        != short_text
    )


def test_surrogates_stay_unique_when_format_space_is_exhausted(spark):
    entities = [("ip", f"1.{n // 100}.{n // 10 % 10}.{n % 10}") for n in range(1000)]
    entities += [("surname", first + second) for first in "aeiou" for second in "aeiou"]
    rows = collect_sorted_tuples(
        build_surrogate_table(
            make_df(spark, entities * 2, "kind string, identity string"), KEY
        )
    )
    surrogates = {surrogate for _, _, surrogate in rows}
    assert [row[:2] for row in rows] == sorted(entities) and len(surrogates) == len(
        entities
    )
    assert not surrogates & {identity for _, identity in entities}


def test_handles_entity_skew_duplicate_rows_and_conflicting_columns(
    spark, nothing_fits_broadcast
):
    rows = [(n % 20 or None, f"{n % 40} from jo@example.org") for n in range(400)]
    docs_df = with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))
    result_df = replace_personal_data(docs_df, KEY)
    surrogate_email = result_df.first().text.split()[-1]
    expected_df = docs_df.withColumn(
        "text", replace("text", lit("jo@example.org"), lit(surrogate_email))
    )
    assert surrogate_email != "jo@example.org"
    assert collect_sorted_tuples(result_df.drop("replaced")) == collect_sorted_tuples(
        expected_df.drop("replaced")
    )


def test_replaces_all_emails_phones_cards_and_ips_in_corpus(spark, shop_data):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b(?:\d+\.){3}\d+"
    )
    original_texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(shop_data, "documents")
    }
    with pytest.warns(UserWarning, match="public key"):
        result_rows = collect_dicts(queries.documents_with_surrogates(spark, shop_data))
    pairs = set()
    for row in result_rows:
        original_text = original_texts.pop(row["doc_id"])
        assert pii_pattern.split(original_text) == pii_pattern.split(row["text"])
        pairs |= set(
            zip(
                pii_pattern.findall(original_text.lower()),
                pii_pattern.findall(row["text"].lower()),
            )
        )
    originals, surrogates = map(set, zip(*pairs))
    assert (
        len(originals) == len(surrogates) == len(pairs) and not originals & surrogates
    )
    assert not original_texts
