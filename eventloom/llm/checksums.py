"""Checksum and format validators that filter out false positives in credential detection."""

import base64
import hashlib
import json
import string
import zlib
from functools import reduce

# The Base62, Base58 and Bech32 alphabets, and the Bech32 checksum generator (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def ends_in_crc32(token: str) -> bool:
    """Check whether a `prefix_body` token ends with its body's CRC-32 as six Base62 digits."""
    body = token[:-6].partition("_")[2]
    checksum = token[-6:]
    return zlib.crc32(body.encode()) == _decode_base_n(checksum, BASE62)


def is_base58check(token: str) -> bool:
    """Check whether the last four decoded bytes are a prefix of the payload's double SHA-256."""
    value = _decode_base_n(token, BASE58)
    decoded = value.to_bytes((value.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def is_bech32(token: str) -> bool:
    """Check whether the Bech32 checksum over a token's human-readable prefix and data is valid."""
    prefix, _, data = token.lower().rpartition("1")
    high_bits = [ord(char) >> 5 for char in prefix]
    low_bits = [ord(char) & 31 for char in prefix]
    checksum = 1
    for value in [*high_bits, 0, *low_bits, *map(BECH32.index, data)]:
        overflow = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            checksum ^= term * (overflow >> bit & 1)
    return checksum == 1


def names_an_algorithm(token: str) -> bool:
    """Check whether a JWT header decodes to a JSON object with an `alg` field."""
    try:
        header = json.loads(base64.urlsafe_b64decode(token.partition(".")[0] + "=="))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header
