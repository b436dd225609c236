"""Strict JSON parsing and type coercion for loosely typed JSON values.

Values are variants, which, unlike struct fields, preserve their JSON type and distinguish null from missing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmill.functions.evaluation import let
from threadmill.functions.text import parse_strict_integer

# Type tags: the first three letters of Spark's type names for JSON values.
NULL = "VOI"
BOOLEAN = "BOO"
STRING = "STR"
ARRAY = "ARR"
OBJECT = "OBJ"
INT64, DECIMAL, DOUBLE = "BIG", "DEC", "DOU"
NUMERIC_TAGS = (INT64, DECIMAL, DOUBLE)

UINT64_SQL_TYPE = "decimal(20,0)"

# Allow strings and numbers of any length. Keep the parser's nesting limit of 1,000 levels, since Spark traverses
# variants recursively and a stack overflow would crash the executor.
JSON_LENGTH_OPTIONS = dict.fromkeys(("maxStringLen", "maxNumLen"), str(2**31 - 1))
_STRICT_JSON_OPTIONS = {
    **JSON_LENGTH_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

_BACKSLASH_OR_SURROGATE_PAIR = r"\\\\|\\u[dD][89abAB]..\\u[dD][c-fC-F].."
_SURROGATE = r"\\u[dD][89a-fA-F]"


def _is_valid_unicode(text: Column) -> Column:
    """Return whether the text is valid UTF-8 with no escaped lone surrogates, which UTF-8 cannot encode."""
    has_lone_surrogate = F.regexp_replace(
        text, _BACKSLASH_OR_SURROGATE_PAIR, "_"
    ).rlike(_SURROGATE)
    return F.is_valid_utf8(text) & ~(text.contains("\\u") & has_lone_surrogate)


def parse_strict_object(text: Column) -> Column:
    """Parse the text into a map of variants; return null unless it is exactly one JSON object with unique keys.

    Spark stops after the first JSON value and ignores trailing content. To detect this, the text is
    wrapped in an array whose second element is a sentinel containing the text's hash. The parser
    reaches the sentinel in that position only if the text is exactly one value.
    """
    sentinel = F.xxhash64(text).cast("string")
    envelope = F.concat(
        F.lit('{"items":['), text, F.lit(',{"'), sentinel, F.lit('":0}]}')
    )

    def unwrap_envelope(parsed: Column) -> Column:
        fields = F.get(parsed["items"], 0)
        trailer = F.get(parsed["items"], 1)
        has_unique_keys = F.size(F.array_distinct(F.map_keys(fields))) == F.size(fields)
        return F.when(
            parsed["unreadable"].isNull()
            & F.map_contains_key(trailer, sentinel)
            & has_unique_keys,
            fields,
        )

    parsed = F.from_json(
        envelope,
        "items array<map<string, variant>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )
    return F.when(_is_valid_unicode(text), let(parsed, unwrap_envelope))


def type_tag(value: Column) -> Column:
    """Return the variant's three-letter type tag, or null for a missing value."""
    return F.substring(F.schema_of_variant(value), 1, 3)


def _extract_raw_json(record_json: Column, field_name: Column) -> Column:
    """Extract a field's JSON text, preserving integers of any length exactly. This reparses the record."""
    return F.try_element_at(
        F.from_json(record_json, "map<string, string>", JSON_LENGTH_OPTIONS), field_name
    )


def is_integer(value: Column, field_name: Column, record_json: Column) -> Column:
    """Return whether ``field_name`` in ``record_json`` is a number written without a fraction or exponent.

    Variants lose the original notation of numbers beyond 64 bits, so the raw JSON is checked only for those.
    """
    exceeds_int64 = type_tag(value).isin(DECIMAL, DOUBLE) & (
        F.abs(value.try_cast("double")) >= 2.0**63
    )
    return F.when(
        exceeds_int64, _extract_raw_json(record_json, field_name).rlike(r"\A-?[0-9]+\z")
    ).otherwise(type_tag(value) == INT64)


def json_type(value: Column, field_name: Column, record_json: Column) -> Column:
    """Return the type name: ``null``, ``boolean``, ``string``, ``array``, ``object``, ``integer`` or ``float``."""
    names_by_tag = {
        STRING: "string",
        INT64: "integer",
        NULL: "null",
        BOOLEAN: "boolean",
        ARRAY: "array",
        OBJECT: "object",
    }
    type_map = F.create_map(
        *(F.lit(part) for entry in names_by_tag.items() for part in entry)
    )
    numeric_type = F.when(
        is_integer(value, field_name, record_json), "integer"
    ).otherwise("float")
    return F.coalesce(F.try_element_at(type_map, type_tag(value)), numeric_type)


def json_text(value: Column, field_name: Column, record_json: Column) -> Column:
    """Serialize the value to JSON, or return null if it is missing or JSON null."""
    serialized = F.to_json(value)
    may_have_lost_precision = serialized.rlike("[0-9]E[0-9]{2}") & (
        type_tag(value) != STRING
    )
    return F.when(
        may_have_lost_precision, _extract_raw_json(record_json, field_name)
    ).when(serialized != "null", serialized)


def seconds(value: Column) -> Column:
    """Convert a timestamp encoded as a number, string or boolean to epoch seconds.

    Fractions are truncated toward zero. Booleans and strings that are not 64-bit integers become 0.
    All other JSON types, and numbers beyond 64 bits, become null.
    """
    tag = type_tag(value)
    return (
        F.when(tag == INT64, value.try_cast("bigint"))
        .when(tag == BOOLEAN, 0)
        .when(
            tag == STRING,
            F.coalesce(
                parse_strict_integer(value.try_cast("string"), "bigint"), F.lit(0)
            ),
        )
        .otherwise(value.try_cast("double").try_cast("bigint"))
    )


def time_fallback_reason(value: Column) -> Column:
    """Return the reason ``seconds`` falls back to 0 for this value, or null if it does not."""
    tag = type_tag(value)
    text = value.try_cast("string")
    return F.when(tag == BOOLEAN, F.concat(F.lit("boolean_"), text)).when(
        (tag == STRING) & parse_strict_integer(text, "bigint").isNull(),
        "unreadable_string",
    )


def unsigned_seconds(value: Column) -> Column:
    """Convert a timestamp to unsigned 64-bit epoch seconds.

    Negative integers wrap around, and other numbers are truncated toward zero and clamped. Booleans and
    strings that are not unsigned 64-bit integers become 0.
    """
    tag = type_tag(value)
    integer = value.try_cast("bigint")
    text = value.try_cast("string")
    parsed = F.when(text.rlike(r"\A\+?[0-9]+\z"), text.try_cast(UINT64_SQL_TYPE))
    return (
        F.when(
            tag == INT64,
            F.when(integer < 0, integer + F.lit(Decimal(2**64))).otherwise(integer),
        )
        .when(tag.isin(DECIMAL, DOUBLE), _clamp_to_uint64(value.try_cast("double")))
        .when((tag == STRING) & (parsed < F.lit(Decimal(2**64))), parsed)
        .otherwise(0)
        .cast(UINT64_SQL_TYPE)
    )


def _clamp_to_uint64(number: Column) -> Column:
    # Casting double to decimal keeps only 17 digits, so the upper half of the uint64 range is also cast via bigint.
    return (
        F.when(number <= 0, 0)
        .when(number < 2.0**63, number.try_cast("bigint"))
        .when(
            number < 2.0**64,
            (number - 2.0**63).try_cast("bigint") + F.lit(Decimal(2**63)),
        )
        .otherwise(F.lit(Decimal(2**64 - 1)))
    )


def normalize_parent_id(value: Column) -> Column:
    """Convert a comment's parent_id to a string. An integer ``n`` has no type prefix and becomes ``unknown-n``."""
    text = value.try_cast("string")
    return F.when(
        type_tag(value) == INT64, F.concat(F.lit("unknown-"), text)
    ).otherwise(text)
