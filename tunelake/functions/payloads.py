"""JSON payload parsing with strict syntax validation and lenient casting of individual fields."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

JSON_KINDS = ("null", "string", "number", "boolean", "nested")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "end_of_payload"

# Accepted literal format for each type, whether or not the value is quoted.
_TYPE_PATTERNS = {
    "boolean": r"^(true|false)\z",
    "int": r"^-?[0-9]+\z",
    "bigint": r"^-?[0-9]+\z",
    "double": r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z",
}
FIELD_TYPES = ("string", *_TYPE_PATTERNS)

# Matches Spark's formatting of a decimal that was parsed as a string.
_RENDERED_DECIMAL_PATTERN = r'^(-?[0-9]+\.[0-9]+(E-?[0-9]+)?|"-?Infinity")\z'
# Captures the text before the next JSON number, then the number itself, skipping string literals.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9.eE+-]++)'


def _compute_sentinel(payload: Column) -> Column:
    return F.xxhash64(payload).cast("string")


def _wrap_with_sentinel(payload: Column) -> Column:
    """Wrap the payload in a JSON array, followed by a sentinel element.

    Spark stops parsing after the first JSON value and would accept ``{"a":1} junk``. The parser
    reaches the sentinel, which contains the payload's hash, only if the payload is exactly one
    JSON value.
    """
    return F.concat(
        F.lit("["),
        payload,
        F.lit(f',{{"{_SENTINEL_KEY}":"'),
        _compute_sentinel(payload),
        F.lit('"}]'),
    )


def parse_with_sentinel(payload: Column, keys: Iterable[str]) -> Column:
    """Parse the top-level ``keys`` as strings. Pass the result to :func:`extract_single_object`."""
    element_schema = StructType(
        [StructField(key, StringType()) for key in [*keys, _SENTINEL_KEY]]
    )
    return F.from_json(
        _wrap_with_sentinel(payload), ArrayType(element_schema), _STRICT_JSON_OPTIONS
    )


def extract_single_object(parsed: Column, payload: Column) -> Column:
    """Return an array of one struct (the parsed fields, then the sentinel) if the payload is one object, else null."""
    is_valid = (F.size(parsed) == 2) & (
        F.get(parsed, 1)[_SENTINEL_KEY] == _compute_sentinel(payload)
    )
    return F.when(is_valid & F.get(parsed, 0).isNotNull(), F.slice(parsed, 1, 1))


def parse_single_value(payload: Column) -> Column:
    """Parse the payload as a variant. Return null unless it is exactly one JSON value of any type."""

    def validate_and_unwrap(parsed: Column) -> Column:
        is_valid = F.try_variant_get(
            parsed, f"$[1].{_SENTINEL_KEY}", "string"
        ) == _compute_sentinel(payload)
        return F.when(is_valid, F.try_variant_get(parsed, "$[0]", "variant"))

    return F.transform(
        F.array(F.try_parse_json(_wrap_with_sentinel(payload))), validate_and_unwrap
    )[0]


def json_kind(variant_type: Column) -> Column:
    """Map a type returned by ``schema_of_variant`` to one of :data:`JSON_KINDS`."""
    return (
        F.when(variant_type == "VOID", "null")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(
            variant_type.startswith("ARRAY") | variant_type.startswith("OBJECT"),
            "nested",
        )
        .otherwise("number")
    )


def extract_raw_literals(
    payload: Column, parsed: Column, keys: Iterable[str]
) -> Column:
    """Return a map of the raw top-level literals if any of ``keys`` is ambiguous in ``parsed``, else null.

    When parsed as strings, decimals are reformatted, and arrays and objects are indistinguishable from strings.
    Only these rare payloads are reparsed, with their numbers quoted. Arrays and objects map to null.
    """

    def is_ambiguous(value: Column) -> Column:
        return (
            value.startswith("[")
            | value.startswith("{")
            | ((value < ":") & value.rlike(_RENDERED_DECIMAL_PATTERN))
        )

    def scalar_to_string(key: Column, value: Column) -> Column:
        return F.when(
            json_kind(F.schema_of_variant(value)) != "nested", value.cast("string")
        )

    parsed_values = F.array(*(F.get(parsed, 0)[key] for key in keys)).cast(
        "array<string>"
    )
    raw_fields = F.try_parse_json(
        F.regexp_replace(payload, _NEXT_NUMBER_PATTERN, '$1"$2"')
    ).try_cast("map<string, variant>")
    return F.when(
        F.exists(parsed_values, is_ambiguous),
        F.transform_values(raw_fields, scalar_to_string),
    )


def build_cast_sql(source_col: str, data_type: str, key: str, literals_col: str) -> str:
    """Build SQL that casts ``source_col``, parsed from JSON ``key``, to ``data_type``. Invalid values become null.

    Numbers and booleans may be quoted. ``literals_col`` must hold the output of :func:`extract_raw_literals`.
    """
    if data_type == "string":
        return (
            f"if(`{literals_col}` IS NULL, `{source_col}`, `{literals_col}`['{key}'])"
        )
    cast_sql = f"try_cast(`{source_col}` AS {data_type})"
    finite_check_sql = (
        f" AND abs({cast_sql}) < double('inf')" if data_type == "double" else ""
    )
    return f"CASE WHEN `{source_col}` RLIKE r'{_TYPE_PATTERNS[data_type]}'{finite_check_sql} THEN {cast_sql} END"
