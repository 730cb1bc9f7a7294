"""Simplify JSON that Spark's parser rejects because of deep nesting, long numbers, or long or duplicate keys.

Contracts only validate top-level fields. No step is recursive, so deep nesting cannot overflow a task's stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.binding import let

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_BRACKET_PATTERN = rf'(?s)\G(?:[^"\[\]{{}}]++|{_STRING_PATTERN})*+[\[\]{{}}]'
_MEMBER_PATTERN = (
    rf"(?s)({_STRING_PATTERN})\s*+:\s*+({_STRING_PATTERN}|\{{\}}|[^\s,}}]++)"
)
_NEXT_VALID_STRING_PATTERN = (
    r'\G([^"]*+)"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
)
_LONGEST_NUMBER = 500
_LONGEST_NAME_BYTES = 100_000

# Spark's JSON record reader skips unknown fields without recursion and allows its limits to be raised.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}


def simplify_json(text: Column) -> Column:
    """Return the leading JSON object with nested values emptied, long numbers rounded and keys deduplicated.

    Keys over 50,000 UTF-16 code units exceed the variant parser's limit and are replaced by their SHA-256 digest.
    Returns an empty array if the text starts with an array, and null for malformed JSON or any other input.
    """
    return let(
        F.regexp_extract_all(text, F.lit(_NEXT_BRACKET_PATTERN), 0), _simplify_segments
    )


def _simplify_segments(pieces: Column) -> Column:
    """Simplify JSON that has been split into segments, each ending in a bracket.

    A segment's nesting depth is derived from its overall index and its index among the opening or closing segments.
    """
    indexed = F.transform(
        pieces, lambda piece, idx: F.struct(piece.alias("text"), idx.alias("at"))
    )
    opening = F.filter(indexed, lambda piece: piece["text"].rlike(r"[\[{]\z"))
    closing = F.filter(indexed, lambda piece: piece["text"].rlike(r"[\]}]\z"))

    def simplify_root(root_end: Column) -> Column:
        record = F.concat_ws(
            "", F.lit('{"":'), F.slice(pieces, 1, root_end["at"] + 1), F.lit("}")
        )
        # The reader's key length limit cannot be raised, so empty every string before the first malformed one.
        masked_record = F.regexp_replace(record, _NEXT_VALID_STRING_PATTERN, '$1""')
        is_valid = F.from_json(masked_record, "broken string", _STRICT_JSON_OPTIONS)[
            "broken"
        ].isNull()
        top_level = F.filter(
            opening,
            lambda piece, open_idx: (2 * open_idx - piece["at"] == 1)
            & (piece["at"] < root_end["at"]),
        )
        emptied = F.transform(top_level["text"], _close_bracket)
        fields = F.regexp_extract_all(
            F.concat_ws("", emptied, root_end["text"]), F.lit(_MEMBER_PATTERN), 0
        )
        return F.when(
            is_valid,
            F.when(pieces[0].endswith("{"), _build_json_object(fields)).otherwise("[]"),
        )

    return let(
        F.get(
            F.filter(
                closing, lambda piece, close_idx: piece["at"] - 2 * close_idx == 1
            ),
            0,
        ),
        simplify_root,
    )


def _close_bracket(piece: Column) -> Column:
    return F.concat(piece, F.when(piece.endswith("["), "]").otherwise("}"))


def _build_json_object(fields: Column) -> Column:
    def normalize_field(field: Column, idx: Column) -> Column:
        key = F.regexp_extract(field, _MEMBER_PATTERN, 1)
        value = F.regexp_extract(field, _MEMBER_PATTERN, 2)
        rounded = F.when(
            F.length(value) > _LONGEST_NUMBER, value.try_cast("double").cast("string")
        )
        decoded_key = F.try_parse_json(key).try_cast("string")
        is_too_long = F.length(F.encode(decoded_key, "UTF-16LE")) > _LONGEST_NAME_BYTES
        key = F.when(
            is_too_long, F.format_string('"%s"', F.sha2(decoded_key, 256))
        ).otherwise(key)
        text = F.concat(
            key,
            F.lit(":"),
            F.coalesce(F.replace(rounded, F.lit("Infinity"), F.lit("1e999")), value),
        )
        return F.struct(decoded_key.alias("name"), idx.alias("at"), text.alias("text"))

    def keep_last_per_key(sorted_fields: Column) -> Column:
        return F.filter(
            sorted_fields,
            lambda field, idx: ~field["name"].eqNullSafe(
                F.get(sorted_fields, idx + 1)["name"]
            ),
        )["text"]

    unique_fields = let(
        F.sort_array(F.transform(fields, normalize_field)), keep_last_per_key
    )
    return F.concat(F.lit("{"), F.array_join(unique_fields, ","), F.lit("}"))
