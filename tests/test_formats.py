"""Tests for the strict parsers against Python's standard library. Malformed input is synthetic."""

import json
import random
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from eventloom.functions import clock, deep_json, formats
from eventloom.functions.payload import with_properties
from eventloom.operators import tracking
from eventloom.operators.ingest import parse_lines, get_valid_events
from eventloom.operators.models import fct_orders, stg_events
from eventloom.schemas import CSV_LINES_SCHEMA, TRACKING_PLAN_SCHEMA
from tests.support import (
    assert_same_rows,
    at,
    csv_line,
    event,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
)


def applied(spark, column_fn, texts):
    df = make_df(spark, [(text,) for text in texts], "text string")
    return {
        row["text"]: row["out"]
        for row in collect_dicts(df.withColumn("out", column_fn(df.text)))
    }


def extract_property(spark, name, payloads):
    df = with_properties(
        make_df(spark, [(text,) for text in payloads], "properties string"), name
    )
    return {row["properties"]: row[name] for row in collect_dicts(df)}


def parse_strict_json(text):
    """Return the parsed JSON value in a single-element list, or an empty list if invalid."""
    try:
        return [json.loads(text, parse_constant=int)]
    except ValueError:
        return []


def generate_mutated_json(count):
    rng = random.Random(1)
    seeds = [
        '{"a":"x","b":[1,{"a":null}]}',
        '{"b":-1.5e3,"a":"\\u00e9\\"]"}',
        '[true,"a"]',
        "0",
    ]
    tokens = [*"{}[]\",:\\ 0e.'\t", "", "", "NaN", "null", "]}", '"a":"y"']
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset] + rng.choice(tokens) + text[offset + rng.randrange(2) :]
            )
        yield text


@pytest.mark.parametrize("is_valid", [formats.is_json, deep_json.is_valid])
def test_json_validation_matches_strict_parser(spark, is_valid):
    texts = set(generate_mutated_json(6000))
    assert applied(spark, is_valid, texts) == {
        t: bool(parse_strict_json(t)) for t in texts
    }


def test_property_is_extracted_only_from_valid_json_objects(spark):
    for text, actual in extract_property(
        spark, "a", set(generate_mutated_json(6000))
    ).items():
        objects = [
            value for value in parse_strict_json(text) if isinstance(value, dict)
        ]
        value = objects[0].get("a") if objects else None
        if value is None or isinstance(value, str):
            assert actual == (value or None), text


def test_extracts_string_properties(spark):
    expected = {
        '{"promo_id":" A\\n"}': " A\n",
        '{"promo_id":"A","promo_id":"B"}': "B",
        '{"promo_id":"A","promo_id":null}': None,
        '{"\\u0070romo_id":"A"}': "A",
        '{"promo_id":40417}': "40417",
        '{"promo_id":10000000.5}': "10000000.5",
        '{"promo_id": 1e400 }': "1e400",
        '{"promo_id":12345678901234567.2}': "12345678901234567.2",
        '{"promo_id":[1.50,"1.5",-0]}': '[1.50,"1.5",-0]',
        '{"promo_id":"A",1.5:2}': None,
        '{"promo_id":{"z":1,"a":[true]}}': '{"z":1,"a":[true]}',
        '{"context":{"promo_id":"A"}}': None,
        '{"Promo_ID":"A"}': None,
        '[{"promo_id":"A"}]': None,
    }
    assert extract_property(spark, "promo_id", expected) == expected


def test_amounts_keep_18_digit_precision_and_round_half_up(spark):
    expected = {
        "123456789012.1234565": "123456789012.123457",
        "999999999999.999999": "999999999999.999999",
        "-0.0000005": "-0.000001",
        "0.00000049999999999999999999": "0",
        '" 1.5E+2 "': "150",
        "1000000000000": None,
        '"19,99"': None,
        '"١٢"': None,
        '"1e-999999999"': "0",
        '"1e-10000"': "0",
        f"1e-{'9' * 400}": "0",
        '"0e50"': "0",
        "1e2147483647": None,
        f"0.{'0' * 2000}5e2001": "5",
        "1.23456789012123456e11": "123456789012.123456",
        "true": None,
    }
    payloads = {
        f'{{"revenue":{text}}}': value and Decimal(value)
        for text, value in expected.items()
    }
    assert extract_property(spark, "revenue", payloads) == payloads


def test_integer_parsing_rejects_decimals_exponents_and_overflow(spark):
    expected = {
        "3": 3,
        '" +3 "': 3,
        "-1": -1,
        "2.0": None,
        "1e2": None,
        "2147483648": None,
    }
    payloads = {f'{{"items":{text}}}': value for text, value in expected.items()}
    assert extract_property(spark, "items", payloads) == payloads


class RawJsonNumber(str):
    """The original source text of a JSON number."""


def json_text(value):
    if isinstance(value, tuple):
        return (
            "{"
            + ",".join(f"{json_text(key)}:{json_text(item)}" for key, item in value)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return (
        str(value)
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def reference_parse_payload(payload):
    """Parse order_id, revenue and items from a payload using only `json` and `Decimal`."""
    if not any(isinstance(value, dict) for value in parse_strict_json(payload)):
        return None, None, None
    pairs = json.loads(
        payload,
        parse_float=RawJsonNumber,
        parse_int=RawJsonNumber,
        object_pairs_hook=tuple,
    )
    order_id, revenue, items = (
        (
            ""
            if value is None
            else str(value) if isinstance(value, str) else json_text(value)
        )
        for value in map(dict(pairs).get, ("order_id", "revenue", "items"))
    )
    amount = item_count = None
    if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", revenue):
        if abs(Decimal(revenue)) < Decimal("999999999999.9999995"):
            amount = Decimal(revenue).quantize(Decimal("1e-6"), ROUND_HALF_UP)
    if re.fullmatch(r" *[+-]?\d+ *", items) and -(2**31) <= int(items) < 2**31:
        item_count = int(items)
    return order_id or None, amount, item_count


def random_payloads(count):
    rng = random.Random(2)

    def make_number():
        integer = rng.choice(["", "-"]) + str(
            rng.randrange(10 ** rng.choice([0, 2, 9, 12, 19]))
        )
        fraction = rng.choice(["", f".{rng.randrange(10 ** rng.choice([2, 7, 20]))}"])
        return (
            integer
            + fraction
            + rng.choice(["", "", f"e{rng.randint(-30, 30)}", "E+400"])
        )

    def make_value(depth):
        scalars = [
            make_number(),
            make_number(),
            f'"{make_number()}"',
            "null",
            "true",
            '""',
            '"é\\":1.50,"',
        ]
        if depth and rng.random() < 0.25:
            return rng.choice(
                [
                    make_object(depth - 1),
                    f"[{make_value(depth - 1)} ,{make_value(depth - 1)}]",
                ]
            )
        return rng.choice(scalars)

    def make_object(depth):
        keys = rng.choices(
            ["order_id", "revenue", "items", "price"], k=rng.randrange(5)
        )
        return "{" + ", ".join(f'"{key}": {make_value(depth)}' for key in keys) + "}"

    for _ in range(count):
        text = make_object(3)
        offset = rng.randrange(4 * len(text))
        yield text[:offset] + text[offset + 1 :]


@pytest.mark.parametrize(("count", "depth"), [(5000, 1), (400, 1200)])
def test_staged_properties_match_reference_parser_at_any_depth(spark, count, depth):
    nested_prefix = '{"nested":' + "[" * depth + "]" * depth + ","
    payloads = [text.replace("{", nested_prefix, 1) for text in random_payloads(count)]
    events = make_df(
        spark, [event("01", "u", "app_open", properties=text) for text in payloads]
    )
    actual = collect_sorted_tuples(
        stg_events(events), "event_id", "order_id", "revenue", "items"
    )
    for payload, row in zip(payloads, actual, strict=True):
        assert row[1:] == reference_parse_payload(payload), payload[
            len(nested_prefix) :
        ]


@pytest.mark.parametrize(
    ("member", "odd_keys"),
    [
        ('"price":{"x":{"a":1,"a":2}}', []),
        ('"price":' + "[" * 5000 + "]" * 5000, []),
        ('"note":' + '{"a":' * 1500 + "1" + "}" * 1500, []),
        (f'"note":{"7" * 3000}', []),
        (f'"{"K" * 60_000}":1', ["K" * 60_000]),
    ],
    ids=["repeated inner key", "deep array", "deep object", "long number", "long key"],
)
def test_parsers_preserve_order_fields_with_pathological_json_member(
    spark, member, odd_keys
):
    payload = f'{{{member},"order_id":"a","revenue":999999999999.999999}}'
    events = make_df(
        spark, [event("01", "u", "purchase_completed", properties=payload)]
    )
    plan = make_df(
        spark,
        [("purchase_completed", "revenue", "numeric", True, None)],
        TRACKING_PLAN_SCHEMA,
    )
    expected = [("a", Decimal("999999999999.999999"))]
    assert collect_sorted_tuples(stg_events(events), "order_id", "revenue") == expected
    assert collect_sorted_tuples(fct_orders(events), "order_id", "revenue") == expected
    violations = collect_sorted_tuples(
        tracking.tracking_violations(events, plan), "rule", "property"
    )
    assert violations == [("key_style", key) for key in odd_keys]
    expected_validity = {payload: True, payload[:-1]: False}
    assert applied(spark, formats.is_json, expected_validity) == expected_validity


def test_long_escaped_text_is_parsed_without_truncation(spark):
    payload = json.dumps({"note": 'a"\\,]' * 100_000, "country": "LT"})
    row = event("01 10:00", "u", "a_" * 100_000 + "a", properties=payload)
    lines = make_df(spark, [(1, 2, csv_line(row))], CSV_LINES_SCHEMA)
    events = get_valid_events(parse_lines(lines)).drop("file_id")
    assert_same_rows(events, [row])
    assert collect_sorted_tuples(stg_events(events), "country") == [("LT",)]
    empty_plan = make_df(spark, [], TRACKING_PLAN_SCHEMA)
    assert collect_sorted_tuples(
        tracking.tracking_violations(events, empty_plan), "rule"
    ) == [("unknown_event",)]
    assert collect_sorted_tuples(
        tracking.property_drift(events, empty_plan), "strings"
    ) == [(1,), (1,)]


def test_timestamp_parsing(spark):
    expected = {
        "2025-06-03T12:00:00Z": at("03 12:00"),
        "2025-06-03 12:00:00.5": at("03 12:00:00.500"),
        "2025-06-03T12:00:00.000001-03:30": at("03 15:30:00.000001"),
        "2025-06-04T11:00:00+23:00": at("03 12:00"),
        "2024-02-29T00:00:00": datetime(2024, 2, 29, tzinfo=UTC),
        "2025-02-29T00:00:00": None,
        "2025-06-03T24:00:00": None,
        "2025-06-03T12:00:60": None,
        "2025-06-03T12:00:00.1234567": None,
        "2025-06-03T12:00:00+0200": None,
        "2025-06-03T12:00:00Z\n": None,
        "2025-06-03": None,
        "": None,
    }
    assert applied(spark, formats.read_instant, expected) == expected


def test_snake_case_validation(spark):
    valid = ["a", "a1_2b", "add_to_cart"]
    invalid = ["", "1a", "_a", "a_", "a__b", "aB", "é", "a\n"]
    actual = applied(spark, formats.is_snake_case, valid + invalid)
    assert [text for text in valid + invalid if actual[text]] == valid


def test_utc_day_and_hour_truncate_pre_epoch_timestamps(spark):
    df = make_df(
        spark, [(datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),)], "ts timestamp"
    )
    assert collect_sorted_tuples(df, clock.utc_day("ts"), clock.utc_hour("ts")) == [
        (date(1969, 12, 31), datetime(1969, 12, 31, 23, tzinfo=UTC))
    ]
