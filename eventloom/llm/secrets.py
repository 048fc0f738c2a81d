"""Detect credentials in text using a keyword prefilter, regex matching and checksum validation."""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    concat,
    greatest,
    lit,
    struct,
    substr,
    substring,
    when,
)

from eventloom.llm import checksums
from eventloom.llm.corpus import sanitize_text
from eventloom.llm.tasks import prepare_session


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. Every `pattern` match must start with a keyword.

    `keywords` are ASCII and case-insensitive, and a hex digit in a keyword matches any hex digit.
    `accepts` validates the named group `value` if the pattern has one, otherwise the whole match.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[str], bool] = bool


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        lambda value: len(value) >= 6,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]{24,}"),
)
# Published credential formats. Those with a checksum are reported only if it is valid.
FORMAT_RULES = (
    SecretRule(
        "crc_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(gh[pousr]|npm)_[A-Za-z0-9]{36}",
        checksums.ends_in_crc32,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv", "tprv"),
        r"[xyzt]prv[1-9A-HJ-NP-Za-km-z]{107}",
        checksums.is_base58check,
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}",
        checksums.is_bech32,
    ),
    SecretRule(
        "web_token",
        ("eyJ",),
        r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{16,}",
        checksums.names_an_algorithm,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----"
        r"(?:[^-]++|-(?!----))++-----END \1-----",
    ),
    SecretRule("url_login", ("://",), r"://[^\s:/@]{1,256}:[^\s/@]{3,256}@"),
)

SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
NORMALIZATION_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else bytes([byte]).lower()[0]
    for byte in range(256)
)


def _normalize_for_keywords(text: str) -> str:
    """Normalize text for keyword matching, preserving character offsets."""
    return text.encode("ascii", "replace").translate(NORMALIZATION_TABLE).decode()


class SecretScanner:
    """Scanner that combines one Aho-Corasick automaton for all keywords with a regex per rule."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rules_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword[_normalize_for_keywords(keyword)].append(rule_id)
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rules_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), rule_ids))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for each secret, sorted by start and then by rule order."""
        keyword_hits = sorted(
            (last_index + 1 - length, rule_id)
            for last_index, (length, rule_ids) in self._automaton.iter(
                _normalize_for_keywords(text)
            )
            for rule_id in rule_ids
        )
        spans, min_start = [], [0] * len(self._rules)
        for start, rule_id in keyword_hits:
            if start >= min_start[rule_id] and (
                match := self._patterns[rule_id].match(text, start)
            ):
                min_start[rule_id] = match.end()
                if self._rules[rule_id].accepts(
                    match.groupdict().get("value", match[0])
                ):
                    spans.append((self._rules[rule_id].kind, start, match.end()))
        return spans


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES,
    text_column: str = "text",
) -> DataFrame:
    """Add a `secrets` column, overwriting any existing one. Does not trigger a shuffle.

    The column lists the `kind`, `start` and `end` of every secret in the full text, sorted by start
    and then by rule order, and is empty for null text. Offsets are zero-based, end-exclusive and
    measured in code points. Matches of a single rule are leftmost and non-overlapping, including
    those that then fail validation. Matches of different rules may overlap.
    """
    prepare_session(docs.sparkSession)

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        scanner = SecretScanner(rules)
        return pa.array(
            [scanner.spans(text.as_py()) for text in texts], pa.list_(SPAN_TYPE)
        )

    return docs.withColumn("secrets", scan(sanitize_text(text_column)))


def redact_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each group of overlapping secrets with a single mask. Null text stays null."""

    def redact_span(acc: Column, secret: Column) -> Column:
        gap = substring(text, acc["done"] + 1, secret["start"] - acc["done"])
        segment = when(
            secret["start"] >= acc["done"], concat(gap, lit(mask))
        ).otherwise("")
        next_offset = greatest(acc["done"], secret["end"])
        return struct(
            concat(acc["text"], segment).alias("text"), next_offset.alias("done")
        )

    def append_remainder(acc: Column) -> Column:
        return concat(acc["text"], substr(text, acc["done"] + 1))

    initial_acc = struct(lit("").alias("text"), lit(0).cast("long").alias("done"))
    return aggregate(secrets, initial_acc, redact_span, append_remainder)
