"""Parse the JSON payload in an event's `properties` column.

A property is a top-level key. It is null if the payload is not a valid JSON object, the key is
missing, or the value is JSON null, an empty string or an unparseable number. For duplicate keys,
the last value is used.
"""

from functools import cache, reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    reverse,
    struct,
    transform,
    when,
)

from eventloom.functions import deep_json
from eventloom.functions.formats import (
    STRICT_JSON,
    parses_as_json,
    parse_integer,
    parse_money,
)
from eventloom.functions.labels import blank_to_null

# Numeric properties. All other properties are strings.
MONEY_PROPERTIES = ("price", "cart_value", "revenue")
INTEGER_PROPERTIES = ("quantity", "items")

# Spark parses unquoted decimals as doubles. To preserve their exact text, quote them first and
# prefix a marker that occurs in no payload. Short integers are safe and are skipped.
SKIP_PATTERN = r"""[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?:0|-?[1-9]\d{0,17}+)(?![\d.eE])"""
NEXT_NUMBER_PATTERN = rf"\G((?:{SKIP_PATTERN})*+)({deep_json.NUMBER})(?=\s*+[,\]}}])"
NUMBER_MARKER = f"~{uuid4().hex[:12]}~"


def may_have_properties(events: DataFrame, *names: str) -> Column:
    """Build a cheap prefilter that is false only for events with none of these properties.

    This avoids JSON parsing for most rows. Payloads containing a backslash always pass because
    keys can use escape sequences.
    """
    if "properties" not in events.columns:
        return reduce(or_, [col(name).isNotNull() for name in names])
    return reduce(
        or_, [col("properties").contains(substring) for substring in (*names, "\\")]
    )


def _strip_number_markers(value: Column) -> Column:
    """Remove the markers and quotes added to numbers, including numbers nested in the value."""
    stripped = regexp_replace(value, f'"?{NUMBER_MARKER}([^"]*+)"?', "$1")
    return when(value.contains(NUMBER_MARKER), stripped).otherwise(value)


def _with_parsed_payload(df: DataFrame, text: Column, object_type: str) -> DataFrame:
    """Parse JSON into a `_payload` struct or map column; null unless it is exactly one object.

    For text without "]", parsing it successfully inside an array is sufficient validation. Only
    the rare rows containing "]" are parsed again.
    """
    quoted = regexp_replace(text, NEXT_NUMBER_PATTERN, f'$1"{NUMBER_MARKER}$2"')
    wrapped = concat(lit('{"objects":['), quoted, lit("]}"))
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": "flaw"}
    parsed = from_json(wrapped, f"objects array<{object_type}>, flaw string", options)
    objects = col("_payload.objects")
    payload = col("properties")
    is_fully_parsed = ~payload.contains("]") | parses_as_json(payload)
    is_valid = (
        (array_size(objects) == 1) & col("_payload.flaw").isNull() & is_fully_parsed
    )
    return df.withColumn("_payload", parsed).withColumn(
        "_payload", when(is_valid, objects[0])
    )


def _pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown with a single-element explode that preserves the row count.

    When Spark pushes a filter below a parse, it repeats the parse for each property reference. The
    explode prevents that, but also stops Spark from pruning an unused parse.
    """
    return explode_outer(array(value))


def _reverse_members(keys: Column, values: Column) -> Column:
    return struct(reverse(keys).alias("keys"), reverse(values).alias("values"))


def _parse_oversized_members(text: Column) -> Column:
    """Parse oversized JSON into an array of one `keys`/`values` struct; null for shorter text."""

    def split_members(members: Column) -> Column:
        keys = F.filter(members, lambda _, index: index % 2 == 0)
        values = F.filter(members, lambda _, index: index % 2 == 1)
        return when(members.isNotNull(), _reverse_members(keys, values))

    parsed = transform(array(deep_json.parse_object_members(text)), split_members)
    return when(deep_json.may_exceed_limits(text), parsed)


def _lookup_value(keys: Column, values: Column, key: Column | str) -> Column:
    return get(values, array_position(keys, key).cast("int") - 1)


def with_members(events: DataFrame, text: Column) -> DataFrame:
    """Add the payload's top-level `keys` and `values` as arrays; null if it is not a valid object.

    Both arrays are reversed so that looking up a duplicate key finds its last value.
    """
    payload = col("_payload")
    members = when(
        payload.isNotNull(), _reverse_members(map_keys(payload), map_values(payload))
    )
    return (
        _with_parsed_payload(events, text, "map<string,string>")
        .withColumn(
            "_payload",
            _pushdown_barrier(coalesce(members, _parse_oversized_members(text)[0])),
        )
        .withColumns({"keys": payload["keys"], "values": payload["values"]})
        .drop("_payload")
    )


def get_member(key: Column) -> Column:
    """Return a key's value as a string. Requires the columns added by `with_members`."""
    return _strip_number_markers(_lookup_value(col("keys"), col("values"), key))


@cache
def _typed_property(name: str) -> Column:
    value = col("_payload")[name]
    if name in MONEY_PROPERTIES:
        return parse_money(replace(value, lit(NUMBER_MARKER)))
    if name in INTEGER_PROPERTIES:
        return parse_integer(replace(value, lit(NUMBER_MARKER)))
    return blank_to_null(_strip_number_markers(value))


@cache
def _parse_oversized_fields(*names: str) -> Column:
    def extract_fields(members: Column) -> Column:
        return struct(
            [
                _lookup_value(members["keys"], members["values"], key).alias(key)
                for key in names
            ]
        )

    return transform(_parse_oversized_members(col("properties")), extract_fields)[0]


def with_properties(
    events: DataFrame, *names: str, for_filtering: bool = False
) -> DataFrame:
    """Add the named properties as typed columns, parsing a typical event at most once.

    Existing columns are left unchanged, so operators accept both raw and staged events.
    Set `for_filtering` if the result will be filtered on one of the properties.
    """
    missing = [name for name in names if name not in events.columns]
    if not missing:
        return events
    is_candidate = may_have_properties(events, *missing)
    fields_ddl = ",".join(f"`{name}`:string" for name in missing)
    payload = coalesce(
        "_payload", when(is_candidate, _parse_oversized_fields(*missing))
    )
    return (
        _with_parsed_payload(
            events, when(is_candidate, col("properties")), f"struct<{fields_ddl}>"
        )
        .withColumn(
            "_payload", _pushdown_barrier(payload) if for_filtering else payload
        )
        .withColumns({name: _typed_property(name) for name in missing})
        .drop("_payload")
    )


def filter_by_property(events: DataFrame, name: str, *extra_names: str) -> DataFrame:
    """Filter to events with a non-null `name` property, adding it and `extra_names` as columns."""
    candidates_df = events.where(may_have_properties(events, name))
    parsed_df = with_properties(candidates_df, name, *extra_names, for_filtering=True)
    return parsed_df.where(col(name).isNotNull())
