"""Parsing, type conversion and serialization for the route JSON wire format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeloom.schemas import WIRE_NAMES

TIME_FORMAT = "yyyy-MM-dd HH:mm"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNumLen", "maxStringLen", "maxNestingDepth"), str(2**31 - 1)),
}
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
# The closing quote is optional to avoid rescanning an unterminated string from each quote in it.
_STRING_OR_NUMBER = rf'"({_STRING_CONTENT})"?|(-?\d[\d.eE+-]*+)'
_TOKEN = rf'"{_STRING_CONTENT}"?|[\[\]{{}}]|[^"\[\]{{}}]++'
_LEGAL_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
# Payloads up to this length cannot exceed the parser's nesting depth or key length limits.
_SAFE_PAYLOAD_LENGTH = 1000
_PADDING = r"[\x00-\x20]*+"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"\d\d:\d\d"


def _anchor_with_padding(pattern: str) -> str:
    return rf"\A{_PADDING}{pattern}{_PADDING}\z"


def json_members(payload: Column) -> Column:
    """Parse the top-level members of a JSON object into a string-to-string map.

    Returns null unless ``payload`` starts with a strict JSON object. Trailing text is ignored.
    """
    return F.from_json(payload, "map<string,string>", _STRICT_JSON)


def truncate_to_parser_limits(payload: Column) -> Column:
    """Truncate a strict JSON object to fit the parser's key length and nesting depth limits.

    Top-level members are preserved, but long keys are truncated and nested containers are emptied.
    Returns null if ``payload`` is too short to need this or does not start with a strict JSON
    object.
    """
    long_key_pattern = (
        rf'("{_LEGAL_CHARACTER}{{{_SAFE_PAYLOAD_LENGTH}}}+){_LEGAL_CHARACTER}*+("\s*+:)'
    )
    truncated = F.regexp_replace(
        payload, rf'{long_key_pattern}|("{_STRING_CONTENT}"?)', "$1$2$3"
    )
    # Members not in the schema are validated but not copied, which works at any nesting depth.
    options = _STRICT_JSON | {"columnNameOfCorruptRecord": "fault"}
    parsed = F.from_json(truncated, "fault string", options)

    def keep_top_level(acc: Column, token: Column) -> Column:
        depth_delta = (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        depth = acc["depth"] + depth_delta
        text = acc["text"]
        text = F.when(
            F.least(depth, acc["depth"]) <= 1, F.concat(text, token)
        ).otherwise(text)
        return F.struct(depth.alias("depth"), text.alias("text"))

    initial = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    top_level = F.aggregate(
        F.regexp_extract_all(truncated, F.lit(_TOKEN), 0), initial, keep_top_level
    )
    exceeds_safe_length = F.octet_length(payload) > _SAFE_PAYLOAD_LENGTH
    return F.when(exceeds_safe_length & parsed["fault"].isNull(), top_level["text"])


def marked_values(payload: Column) -> Column:
    """Return the values of a strict JSON object with type markers, in :func:`json_members` order.

    Parsing values as strings makes ``"[1]"`` indistinguishable from the array ``[1]`` and rounds
    numbers. To avoid this, strings are prefixed with an apostrophe before parsing, and numbers are
    quoted and suffixed with one.
    """
    return F.map_values(
        json_members(F.regexp_replace(payload, _STRING_OR_NUMBER, '"$2\'$1"'))
    )


def json_type(marked: Column) -> Column:
    """Return the JSON type of an element of :func:`marked_values`."""
    return (
        F.when(marked.isNull(), "null")
        .when(marked.startswith("'"), "string")
        .when(marked.startswith("{"), "object")
        .when(marked.startswith("["), "array")
        .when(marked.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def json_member_types(payload: Column) -> Column:
    """Return an array of each member's JSON type, in :func:`json_members` order."""
    return F.transform(marked_values(payload), json_type)


def parse_integer_from_number(marked: Column) -> Column:
    """Truncate a number from :func:`marked_values` toward zero; return null on 32-bit overflow.

    Truncates the digit string, since casting to double first could round to the next integer.
    """
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(marked, r"\A(-?)(\d++)\.?(\d*+)[eE]?([+-]?\d*+)'", group)
        for group in range(1, 5)
    )
    digits = F.regexp_replace(F.concat(integer_part, fraction), r"\A0++", "")
    integer_length = (
        F.length(digits)
        - F.length(fraction)
        + F.zeroifnull(exponent.try_cast("double"))
    )
    # Cap at 11 digits, which already overflows a 32-bit integer.
    integer_digits = F.rpad(
        digits,
        F.least(F.greatest(integer_length, F.lit(0)), F.lit(11)).cast("int"),
        "0",
    )
    return F.concat(sign, F.lit("0"), integer_digits).try_cast("int")


def may_hold_container_or_fraction(payload: Column) -> Column:
    """Check whether any member may be an object, an array, or a number with decimals or an exponent.

    False positives are possible, but false negatives are not.
    """
    return payload.rlike(r":\s*+(?:[\[{]|-?\d++[.eE])")


def is_absent(text: Column) -> Column:
    """Check whether a number or timestamp is missing: null, empty or only padding."""
    return text.isNull() | text.rlike(_anchor_with_padding(""))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer; return null for anything else."""
    return F.when(text.rlike(_anchor_with_padding(r"[+-]?\d++")), text.try_cast("int"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp that exactly matches :data:`TIME_FORMAT`; otherwise return null."""
    return F.when(
        text.rlike(_anchor_with_padding(f"{_DATE} {_TIME_OF_DAY}")),
        text.try_cast("timestamp_ntz"),
    )


def normalize_time_format(text: Column) -> Column:
    """Normalize timestamps with a ``T`` or seconds to :data:`TIME_FORMAT`; keep other text as is."""
    return F.regexp_replace(
        text,
        _anchor_with_padding(rf"({_DATE})[T ]({_TIME_OF_DAY})(?::[0-5]\d)?"),
        "$1 $2",
    )


def to_json_string(text: Column) -> Column:
    """Serialize ``text`` as a quoted and escaped JSON string."""
    json_array = F.to_json(F.array(text))
    return F.substring(json_array, 2, F.length(json_array) - 2)


def route_to_json() -> Column:
    """Serialize a row's route columns as a compact JSON object, omitting null fields."""
    members = (F.col(field).alias(name) for field, name in WIRE_NAMES.items())
    options = {"timestampNTZFormat": TIME_FORMAT, "ignoreNullFields": "true"}
    return F.to_json(F.struct(*members), options)
