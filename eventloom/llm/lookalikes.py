"""Drawing, from a secret key, an identity that looks like a given one. Built-in functions only."""

import hmac

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sha2,
    split,
    str_to_map,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
)

from eventloom.llm.entities import GivenNames

# A character is replaced from the pool of the first class that it is in; any other one stays.
CHARACTER_POOLS = {
    r"\p{N}": "0123456789",
    "[aeiouyà-æè-ïò-öø-ýÿ]": "aeiou",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    "[αάεέηήιίοόυύωώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرزسشصطعفقكلمن",
    r"\p{IsHebrew}": "בגדהזחטלסקרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
# Endings of Russian, Polish and Greek surnames that show the bearer's gender.
GENDERED_ENDING = "(?<=..)([ое]ва?|ина?|ск(?:ий|ая)|[oe]va?|sk[ia]|[οηα]ς|ου)$"
SHA256_BLOCK = 64


def hmac_sha256(key: bytes, message: Column) -> Column:
    """HMAC-SHA-256 (RFC 2104) of a string, in hexadecimal."""
    if not 0 < len(key) <= SHA256_BLOCK:
        raise ValueError(f"the key must have from 1 to {SHA256_BLOCK} bytes")
    padded = key.ljust(SHA256_BLOCK, b"\0")
    inner, outer = (lit(bytes(byte ^ pad for byte in padded)) for pad in (0x36, 0x5C))
    digest = unhex(sha2(concat(inner, message.cast("binary")), 256))
    return sha2(concat(outer, digest), 256)


def surrogate_given_name(name: Column, key: bytes, given_names: GivenNames) -> Column:
    """The next name of the same group in an order set by the key: one to one, and never itself."""
    entries = []
    for group in given_names.values():
        ring = sorted(group, key=lambda each: hmac.digest(key, each.encode(), "sha256"))
        entries += [f"{old}:{new}" for old, new in zip(ring, ring[1:] + ring[:1])]
    return str_to_map(lit(",".join(entries)))[name]


def _substitute_characters(value: Column, seed: Column) -> Column:
    def replace(char: Column, place: Column) -> Column:
        draw = xxhash64(seed, place)
        choices = [
            when(
                char.rlike(members), substring(lit(pool), pmod(draw, len(pool)) + 1, 1)
            )
            for members, pool in CHARACTER_POOLS.items()
        ]
        return coalesce(*choices, char)

    return array_join(transform(split(value, ""), replace), "")


def _luhn_remainder(digits: Column) -> Column:
    def weigh(char: Column, place: Column) -> Column:
        product = char.cast("int") * (1 + place % 2)
        return product - when(product > 9, 9).otherwise(0)

    weighed = transform(split(reverse(digits), ""), weigh)
    return aggregate(weighed, lit(0), lambda total, each: total + each) % 10


def _iban_remainder(characters: Column) -> Column:
    def append(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    return aggregate(split(characters, ""), lit(0), append)


def _surrogate_ip_address(identity: Column, seed: Column, extra: int) -> Column:
    """Octets of as many digits as before. Widening first frees that, then lengthens the last."""

    def octet(old: Column, place: Column) -> Column:
        low = when(length(old) == 1, 0).when(length(old) == 2, 10).otherwise(100)
        high = when(length(old) == 1, 10).when(length(old) == 2, 100).otherwise(256)
        if extra:
            low = lit(0)
            high = when(place == 3, 256 * 10 ** (extra - 1)).otherwise(256)
        return (low + pmod(xxhash64(seed, place), high - low)).cast("string")

    return array_join(transform(split(identity, r"\."), octet), ".")


def generate_surrogate(
    kind: Column, identity: Column, key: bytes, attempt: int, extra: int
) -> Column:
    """An identity of the same kind, script and form, with `extra` more characters.

    A phone number and an IBAN keep their country, a card its first digit and Luhn remainder, and a
    surname its gendered ending. IBANs come out valid. An email address keeps its top-level domain,
    and addresses that share a domain go on sharing one.
    """
    seed = hmac_sha256(key, concat_ws(":", kind, lit(attempt), identity))

    def after(kept: Column | int, characters: Column = identity) -> Column:
        rest = concat(substr(characters, lit(kept) + 1), lit("0" * extra))
        return concat(left(characters, lit(kept)), _substitute_characters(rest, seed))

    def lengthened(letters: Column) -> Column:
        return _substitute_characters(
            concat(letters, lit(("an" * extra)[:extra])), seed
        )

    site = regexp_extract(identity, r"(@.*\.)", 1)
    email = concat(
        lengthened(substring_index(identity, "@", 1)),
        _substitute_characters(site, hmac_sha256(key, site)),
        substring_index(identity, ".", -1),
    )
    body = after(1, left(identity, length(identity) - 1))
    shortfall = _luhn_remainder(identity) - _luhn_remainder(concat(body, lit("0")))
    account = substr(after(4), lit(5))
    country = left(identity, lit(2))
    check = 98 - _iban_remainder(concat(account, country, lit("00")))
    stem = regexp_replace(identity, GENDERED_ENDING, "")
    return (
        when(kind == "email", email)
        .when(
            kind == "iban", concat(country, lpad(check.cast("string"), 2, "0"), account)
        )
        .when(kind == "card", concat(body, pmod(shortfall, 10).cast("string")))
        .when(kind == "ssn", after(0))
        .when(kind == "ip", _surrogate_ip_address(identity, seed, extra))
        .when(kind == "phone", after(when(identity.rlike("^[17]"), 1).otherwise(2)))
        .otherwise(
            concat(lengthened(stem), regexp_extract(identity, GENDERED_ENDING, 1))
        )
    )
