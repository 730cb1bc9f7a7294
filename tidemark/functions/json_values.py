"""Strict decoding of JSON values stored as ``VARIANT``. Type mismatches return null and are never coerced.

Numbers are cast from their JSON text where possible, which is faster than casting the variant itself.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.json_outline import simplify_json
from tidemark.functions.times import EARLIEST_MS, LATEST_MS

_HIGH_SURROGATE = r"\\u[dD][89abAB]\p{XDigit}{2}"
_LOW_SURROGATE = r"\\u[dD][c-fC-F]\p{XDigit}{2}"
_UNPAIRED_SURROGATE = (
    f"{_HIGH_SURROGATE}(?!{_LOW_SURROGATE})|(?<!{_HIGH_SURROGATE}){_LOW_SURROGATE}"
)


def parse(text: Column) -> Column:
    """Parse the first JSON value in a string, or return null if there is none.

    Input that Spark's parser rejects is retried through :func:`~tidemark.functions.json_outline.simplify_json`, so
    deep nesting, long numbers and long keys are not treated as malformed, and duplicate keys keep their last value.

    Unpaired surrogate escapes are replaced with U+FFFD. If left in a key, they would pass Spark's parser and then
    raise an error when the value is read.
    """
    # Rewrite escaped backslashes as Unicode escapes so that every backslash starts an escape sequence.
    normalized = F.replace(text, F.lit("\\\\"), F.lit("\\u005c"))
    sanitized = F.regexp_replace(normalized, _UNPAIRED_SURROGATE, "\ufffd")
    parsed = F.try_parse_json(F.when(text.contains("\\u"), sanitized).otherwise(text))
    return F.coalesce(parsed, F.try_parse_json(simplify_json(sanitized)))


def member(document: Column, field_name: str) -> Column:
    """Return a top-level field of a JSON object, or null if it is missing or the document is not an object."""
    return F.try_variant_get(document, f'$["{field_name}"]', "variant")


def as_string(value: Column) -> Column:
    """Decode a JSON string, resolving its escape sequences."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_int32(value: Column) -> Column:
    """Decode a JSON number that has no fraction or exponent and fits in a 32-bit integer."""
    return _as_int64(value).try_cast("int")


def as_double(value: Column) -> Column:
    """Decode any JSON number as the nearest double."""
    return F.when(
        _is_number(value),
        F.coalesce(F.to_json(value).try_cast("double"), value.try_cast("double")),
    )


def as_epoch_ms(value: Column) -> Column:
    """Decode a JSON number as epoch milliseconds, truncating toward zero. Returns null outside the years 1 to 9999."""
    time_ms = F.coalesce(
        _as_int64(value),
        F.when(as_double(value) >= EARLIEST_MS, value.try_cast("bigint")),
    )
    return F.when(time_ms.between(EARLIEST_MS, LATEST_MS), time_ms)


def json_type(value: Column) -> Column:
    """Return the type name: ``int32``, ``number``, ``string``, ``boolean``, ``null``, ``array`` or ``object``."""
    return (
        F.when(as_int32(value).isNotNull(), "int32")
        .when(_is_number(value), "number")
        .when(F.is_variant_null(value), "null")
        .otherwise(F.lower(F.substring_index(F.schema_of_variant(value), "<", 1)))
    )


def json_string(text: Column) -> Column:
    """Encode text as a JSON string literal, or as JSON ``null`` if it is null."""
    json_array = F.to_json(F.array(text))
    return F.substr(json_array, F.lit(2), F.length(json_array) - 2)


def _as_int64(value: Column) -> Column:
    return F.when(
        F.schema_of_variant(value) == "BIGINT", F.to_json(value).try_cast("bigint")
    )


def _is_number(value: Column) -> Column:
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )
