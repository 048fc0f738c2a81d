"""Strict parsers for external input: ids, timestamps, numbers, CSV and JSON.

Spark's casts and JSON parser are lenient (single quotes, trailing text, partial dates), so each
parser validates the format first. Malformed input yields null and never fails the job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    concat,
    from_json,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    struct,
    substring,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from eventloom.functions import deep_json
from eventloom.functions.clock import HOUR, MINUTE, to_micros
from eventloom.schemas import MONEY_TYPE

# Accepted formats. Anchored with \A and \z because $ would allow a trailing newline.
UUID = r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
SNAKE_CASE = r"[a-z][a-z0-9]*+(?:_[a-z0-9]++)*+"
INTEGER = r"\A *+[+-]?\d++ *+\z"
DECIMAL = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++) *+\z"
SCIENTIFIC = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)[eE]([+-]?\d++) *+\z"
CSV_CELL = r'(?:"(?:[^"\r\n]++|"")*+"|[^",\r\n]*+)'
ISO_INSTANT = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)

# Timestamp options for CSV and JSON output.
ISO_OUTPUT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx", "timeZone": "UTC"}
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
MAX_DECIMAL_DIGITS = 38


def is_uuid(text: Column) -> Column:
    """Check whether the text is a UUID (8-4-4-4-12 hex digits, case-insensitive)."""
    return text.rlike(UUID)


def is_snake_case(text: Column) -> Column:
    """Check whether the text is lowercase ASCII words joined by single underscores."""
    return text.rlike(rf"\A{SNAKE_CASE}\z")


def are_snake_case(texts: Column) -> Column:
    """Check whether every array element satisfies `is_snake_case`, using a single regex match."""
    joined_matches = array_join(texts, " ").rlike(
        rf"\A{SNAKE_CASE}(?: {SNAKE_CASE})*+\z"
    )
    return (size(texts) == 0) | (joined_matches & ~array_join(texts, "").contains(" "))


def split_csv_record(line: Column, num_cells: int) -> Column:
    """Split a CSV line into raw cells; null unless it has exactly `num_cells` well-formed cells.

    A cell is well formed if it contains no quotes, or is quoted with inner quotes doubled.
    `from_csv` is too permissive and alters cells that contain certain control characters.
    """
    is_well_formed = line.rlike(rf"\A{CSV_CELL}(?:,{CSV_CELL}){{{num_cells - 1}}}\z")
    cells = regexp_extract_all(concat(line, lit(",")), lit(f"({CSV_CELL}),"))
    return when(is_well_formed, cells)


def parse_csv_cell(cell: Column) -> Column:
    """Unquote a well-formed cell. An empty cell is null if unquoted, an empty string if quoted."""
    inner = substring(cell, 2, length(cell) - 2)
    unquoted = replace(inner, lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).when(cell != "", cell)


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed string of digits as an int."""
    return when(text.rlike(INTEGER), text.try_cast("int"))


def parse_money(text: Column) -> Column:
    """Parse an amount in decimal or scientific notation, rounding half up to six places."""
    exponent = regexp_extract(text, SCIENTIFIC, 1).try_cast("double")
    # A cast would expand every digit. Beyond this bound, the value rounds to 0 or overflows.
    max_exponent = length(text) + MAX_DECIMAL_DIGITS
    is_zero = exponent.isNotNull() & text.rlike(r"\A[ +0.-]++[eE]")
    return (
        when(text.rlike(DECIMAL), text)
        .when(is_zero | (exponent < -max_exponent), "0")
        .when(exponent <= max_exponent, text)
        .try_cast(MONEY_TYPE)
    )


def read_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    local_ts = concat(regexp_extract(text, ISO_INSTANT, 1), lit("Z")).try_cast(
        "timestamp"
    )
    sign = substring(text, -6, 1)
    hours, minutes = (substring(text, start, 2).try_cast("long") for start in (-5, -2))
    abs_offset = hours * to_micros(HOUR) + minutes * to_micros(MINUTE)
    offset = when(sign == "+", abs_offset).when(sign == "-", -abs_offset).otherwise(0)
    return timestamp_micros(unix_micros(local_ts) - offset)


def parses_as_json(text: Column) -> Column:
    """Check whether Spark parses the text as exactly one JSON value. False for null.

    The parser stops after the first value, so the text is wrapped in brackets to make trailing
    content an error. Only an unmatched "]" could close the wrapper early, so text containing "]"
    must also parse when wrapped in an object.
    """
    parsed_array = from_json(
        concat(lit("["), text, lit("]")), "array<string>", STRICT_JSON
    )
    parsed_object = from_json(
        concat(lit('{"":'), text, lit("}")), "map<string,string>", STRICT_JSON
    )
    return array_size(parsed_array).eqNullSafe(1) & (
        ~text.contains("]") | parsed_object.isNotNull()
    )


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type or size. False for null."""
    is_valid_oversized = when(
        deep_json.may_exceed_limits(text), deep_json.is_valid(text)
    )
    return parses_as_json(text) | is_valid_oversized.otherwise(False)


def to_json_text(*fields: Column | str) -> Column:
    """Serialize fields as a compact JSON object, keeping nulls and using ISO 8601 timestamps."""
    return to_json(struct(*fields), {**ISO_OUTPUT, "ignoreNullFields": "false"})
