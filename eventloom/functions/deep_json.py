"""Slow fallback JSON parser for rare inputs that exceed the limits of Spark's built-in parser.

Spark allows at most 1,000 nesting levels, 1,000-digit numbers and 50,000-character keys. This
parser has no limits: it folds over the tokens with a stack of one state character per open bracket.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    concat,
    from_json,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    str_to_map,
    struct,
    substr,
    substring,
    transform,
    when,
)

# Inputs of up to this many bytes cannot hit any of Spark's parser limits.
MAX_SAFE_LENGTH = 1000

STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
SCALAR = f"{NUMBER}|true|false|null"
# Tokens must be consecutive. Any other input ends tokenization with a final empty token.
TOKEN = rf"(?s)\G[ \t\r\n]*+(?:({STRING}|{SCALAR}|[\[\]{{}}:,])|.++)"

# JSON grammar as a transition table: (top state, token's first character) -> replacement states.
#   root: r, then z      array: [ a value b , c      object: { k key l : m value n , o
STATE_AFTER_VALUE = {"r": "z", "a": "b", "c": "b", "m": "n"}
STATE_PUSHED_BY_TOKEN = {"[": "a", "{": "k"} | dict.fromkeys('"0', "")
TRANSITIONS = {
    **{
        state + token: pushed + next_state
        for state, next_state in STATE_AFTER_VALUE.items()
        for token, pushed in STATE_PUSHED_BY_TOKEN.items()
    },
    **{"a]": "", "b]": "", "b,": "c"},
    **{"k}": "", 'k"': "l", "l:": "m", "n}": "", "n,": "o", 'o"': "l"},
}
_TRANSITION_TABLE = " ".join(f"{key}={states}" for key, states in TRANSITIONS.items())


def may_exceed_limits(text: Column) -> Column:
    """Check whether the text is long enough that Spark's parser could reject it even if valid."""
    return octet_length(text) > MAX_SAFE_LENGTH


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(TOKEN))


def _apply_transition(states: Column, token: Column) -> Column:
    """Return the state stack after a token, innermost first, or null once an error has occurred."""
    token_type = regexp_replace(substring(token, 1, 1), r"[\w-]", "0")
    transitions = str_to_map(lit(_TRANSITION_TABLE), lit(" "), lit("="))
    return concat(
        transitions[concat(substring(states, 1, 1), token_type)], substr(states, lit(2))
    )


def is_valid(text: Column) -> Column:
    """Check whether the text is exactly one JSON value."""
    return aggregate(_tokenize(text), lit("r"), _apply_transition).eqNullSafe("z")


def parse_object_members(text: Column) -> Column:
    """Return an array of alternating keys and values, or null if the text is not a valid object.

    Strings are unescaped and JSON null becomes null. Other values keep their source text, without
    whitespace between tokens.
    """

    def consume_token(acc: Column, token: Column) -> Column:
        depth = length(acc["states"]) - 1
        is_delimiter = (depth == 0) | ((depth == 1) & token.isin(":", ",", "}"))
        lines = concat(acc["lines"], when(is_delimiter, "\n").otherwise(token))
        return struct(
            _apply_transition(acc["states"], token).alias("states"),
            lines.alias("lines"),
        )

    def split_if_valid(acc: Column) -> Column:
        return when(acc["states"] == "z", array_remove(split(acc["lines"], "\n"), ""))

    def decode_value(line: Column) -> Column:
        unescaped = from_json(concat(lit("["), line, lit("]")), "array<string>")[0]
        return when(line.startswith('"'), unescaped).when(line != "null", line)

    initial_acc = struct(lit("r").alias("states"), lit("").alias("lines"))
    tokens = _tokenize(when(text.rlike(r"\A\s*+\{"), text))
    return transform(
        aggregate(tokens, initial_acc, consume_token, split_if_valid), decode_value
    )
