"""Tests for secret scanning against full-text regex scans. All credentials here are fake."""

import base64
import hashlib
import random
import re
import zlib
from itertools import product

from pyspark.sql.functions import size

from eventloom.llm import checksums, queries
from eventloom.llm.secrets import (
    FORMAT_RULES,
    GENERIC_RULES,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import make_corpus_df, read_table_rows, with_conflicting_columns
from tests.support import collect_sorted_tuples

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_secret_spans(text):
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number, alphabet, length):
    base = len(alphabet)
    return "".join(alphabet[number // base**n % base] for n in reversed(range(length)))


def test_keyword_anchored_scan_matches_full_text_scan():
    rng = random.Random(0)
    scanner = SecretScanner(GENERIC_RULES)
    fragments = """token ToKeN toKen ſecret secre passwd PASSWORD api_key apiKey AKIA akia = : " '
        abc 0123456789ab ABCDEF012345 ZZZZZZZZ İ 😀 . token=""".split() + [
        " ",
        "\n",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert scanner.spans(text) == reference_secret_spans(text), text


def test_format_rules_require_valid_checksum():
    body = "MadeUpForTheTest" + "x" * 14
    key = bytes.fromhex("0488ade4") + bytes(74)
    key += hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
    header = base64.urlsafe_b64encode(b'{"alg":"none"}').decode().rstrip("=")
    fake_secrets = {
        "crc_token": f"npm_{body}{encode_base_n(zlib.crc32(body.encode()), checksums.BASE62, 6)}",
        "wallet_key": encode_base_n(int.from_bytes(key), checksums.BASE58, 111),
        "web_token": f"{header}.{'p' * 12}.{'s' * 20}",
    }
    scanner = SecretScanner(FORMAT_RULES)
    for kind, secret in fake_secrets.items():
        assert scanner.spans(f"é {secret} ") == [(kind, 2, 2 + len(secret))]
        assert scanner.spans(f"{secret[:6]}Q{secret[7:]}") == []


def test_bech32_accepts_spec_example_and_rejects_single_character_substitutions():
    example = "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    mutations = {
        example[:i] + char + example[i + 1 :]
        for i, char in product(range(7, 45), "qpl")
    }
    assert set(filter(checksums.is_bech32, mutations)) == {example}


def test_detects_pem_private_keys_and_url_credentials():
    pem_block = "-----BEGIN EC PRIVATE KEY-----\nmade-up\n-----END EC PRIVATE KEY-----"
    spans = SecretScanner(FORMAT_RULES).spans(
        f"{pem_block} db://me:made-up@host {pem_block[:40]}"
    )
    assert spans == [("private_key", 0, 67), ("url_login", 70, 84)]


def test_scans_and_redacts_edge_case_and_very_long_texts(spark):
    filler = "😀 token " * 100_000
    texts = [None, "", f"a token = '{'ab' * 20}' b {'0' * 24}", filler + "f" * 200_000]
    result_df = find_secrets(
        with_conflicting_columns(make_corpus_df(spark, texts + texts[:1]))
    )
    assert collect_sorted_tuples(
        result_df,
        "doc_id",
        size("secrets"),
        redact_secrets(result_df.text, result_df.secrets),
    ) == [
        (0, 0, None),
        (1, 0, ""),
        (2, 3, "a [SECRET]' b [SECRET]"),
        (3, 1, filler + "[SECRET]"),
        (4, 0, None),
    ]
    assert find_secrets(make_corpus_df(spark, [])).isEmpty()


def test_document_secrets_match_full_text_scan(spark, shop_data):
    expected = []
    for row in read_table_rows(shop_data, "documents"):
        spans = reference_secret_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert collect_sorted_tuples(queries.document_secrets(spark, shop_data)) == sorted(
        expected
    )
