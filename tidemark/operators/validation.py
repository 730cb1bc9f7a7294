"""Validate and decode raw messages against an event contract, and encode events as messages.

An invalid payload never fails the job: the error is recorded in the message's ``reason``. Most payloads use the
compact JSON format written by :func:`encode_events` and take a fast path, where one regex match validates syntax and
types and the values are extracted as substrings, at a fraction of the cost of parsing. The rest are fully parsed.
"""

import re
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.contract import EVENT_CONTRACT, VERSION_FIELD, Contract, ContractField
from tidemark.functions import json_values
from tidemark.operators.columns import with_columns_barrier

MALFORMED = "malformed JSON"

# Payloads that the parser rejects but that do not count as malformed: blank strings and scalars with trailing text.
_BLANK_OR_SCALAR_PATTERN = r"\A[ \t\r\n]*+(?:\z|-?[0-9]|true|false|null)"


def validate(messages: DataFrame, contract: Contract = EVENT_CONTRACT) -> DataFrame:
    """Validate each message, keeping its columns and adding the following:

    * ``parsed``: whether the payload is neither null nor malformed JSON;
    * ``schema_version`` and one column per field: the decoded value, or null if missing or of the wrong type;
    * ``patched``: whether a field with an alias or a default in the contract was missing;
    * ``reason``: the first validation failure, or null if the message is valid.
    """
    return _apply_validation(messages, contract).drop("_compact", "_document")


def explode_payload_fields(
    messages: DataFrame, contract: Contract = EVENT_CONTRACT
) -> DataFrame:
    """Like :func:`validate`, but return one row per top-level field, with its ``member_name`` and ``json_type``."""
    fields = (VERSION_FIELD, *contract.members)
    names = F.array(*[F.lit(field.name) for field in fields])
    types = F.array(
        *[_compact_field_type(field, last=field is fields[-1]) for field in fields]
    )
    parsed_fields = F.explode_outer(
        F.col("_document").try_cast("map<string,variant>")
    ).alias("_name", "_value")
    types_by_name = F.when(F.col("_compact"), F.map_from_arrays(names, types)).when(
        F.col("_name").isNotNull(),
        F.create_map("_name", json_values.json_type(F.col("_value"))),
    )
    return (
        _apply_validation(messages, contract)
        .select("*", parsed_fields)
        .select("*", F.explode(types_by_name).alias("member_name", "json_type"))
        .drop("_compact", "_document", "_name", "_value")
    )


def valid_events(messages: DataFrame, contract: Contract = EVENT_CONTRACT) -> DataFrame:
    """Return the messages that pass validation, with the payload replaced by its decoded fields."""
    envelope_cols = [name for name in messages.columns if name != "payload"]
    valid_df = validate(messages, contract).filter(F.col("reason").isNull())
    return valid_df.select(
        *envelope_cols, *[field.column for field in contract.members]
    )


def encode_events(
    events: DataFrame,
    contract: Contract = EVENT_CONTRACT,
    arrival_col: str | None = None,
) -> DataFrame:
    """Serialize each event as a message, with its entity ID as ``msg_key`` and versioned compact JSON as ``payload``.

    If given, ``arrival_col`` is passed through as the message's ``arrival_ms``.
    """
    json_parts = [F.lit(f'{{"{VERSION_FIELD.name}":{contract.version}')]
    for field in contract.members:
        value = field.type.write(F.col(field.column).cast(field.type.data_type))
        json_parts += [F.lit(f',"{field.name}":'), F.coalesce(value, F.lit("null"))]
    extra_cols = [F.col(arrival_col).alias("arrival_ms")] if arrival_col else []
    return events.select(
        F.col("entity_id").alias("msg_key"),
        F.concat(*json_parts, F.lit("}")).alias("payload"),
        *extra_cols,
    )


def version_failure_reason(contract: Contract) -> Column:
    """Return the parse or schema version error for rows from :func:`validate`, or null if there is none."""
    version = F.col(VERSION_FIELD.column)
    unknown_version_reason = F.concat(
        F.lit(f"unknown {VERSION_FIELD.name} "),
        version.cast("string"),
        F.lit(f" (this job speaks v{contract.version})"),
    )
    return (
        F.when(~F.col("parsed"), MALFORMED)
        .when(version.isNull(), f"missing/invalid {VERSION_FIELD.name}")
        .when(version != contract.version, unknown_version_reason)
    )


def _apply_validation(messages: DataFrame, contract: Contract) -> DataFrame:
    compact_cols, document_cols, field_cols, value_cols, reason_cols = (
        _build_validation_steps(contract)
    )
    parsed = with_columns_barrier(messages, compact_cols).withColumns(document_cols)
    return with_columns_barrier(
        with_columns_barrier(parsed, field_cols), value_cols
    ).withColumns(reason_cols)


@cache
def _build_validation_steps(contract: Contract) -> tuple[dict[str, Column], ...]:
    """Build the columns for each validation step. Cached because this takes longer than validating a small batch."""
    payload = F.col("payload")
    is_compact = F.col("_compact")
    document = F.col("_document")
    fields = (VERSION_FIELD, *contract.members)
    values = {
        field.column: F.when(
            is_compact,
            _extract_compact_field(field, last=field is fields[-1]).try_cast(
                field.type.data_type
            ),
        ).otherwise(field.type.read(F.col(field.column)))
        for field in fields
    }
    is_parsed = payload.isNotNull() & (
        is_compact | document.isNotNull() | payload.rlike(_BLANK_OR_SCALAR_PATTERN)
    )
    is_patched = document.isNotNull() & F.greatest(
        F.lit(False), *[_needs_patch(document, field) for field in fields]
    )

    return (
        {"_compact": payload.rlike(_compact_json_pattern(fields))},
        {"_document": F.when(~is_compact, json_values.parse(payload))},
        {field.column: _extract_field_value(document, field) for field in fields},
        {"parsed": is_parsed, **values, "patched": is_patched},
        {"reason": _first_failure_reason(contract)},
    )


def _first_failure_reason(contract: Contract) -> Column:
    reason = version_failure_reason(contract)
    for field in contract.members:
        reason = reason.when(F.col(field.column).isNull(), field.complaint)
    return reason


def _compact_json_pattern(fields: tuple[ContractField, ...]) -> str:
    pairs = (
        f'"{re.escape(field.name)}":{field.type.quote}{field.type.plain}{field.type.quote}'
        for field in fields
    )
    return r"\A\{" + ",".join(pairs) + r"\}\z"


def _extract_compact_field(field: ContractField, last: bool) -> Column:
    """Extract a field's text from a compact payload. Values contain no quotes, so the quoted name occurs only once."""
    suffix = F.substring_index("payload", f'"{field.name}":{field.type.quote}', -1)
    return F.substring_index(suffix, field.type.quote or ("}" if last else ","), 1)


def _compact_field_type(field: ContractField, last: bool) -> Column:
    """Return the JSON type of a field in a compact payload, where numbers never have an exponent."""
    if field.type.quote:
        return F.lit("string")
    is_int32 = F.col(field.column).between(
        -(2**31), 2**31 - 1
    ) & ~_extract_compact_field(field, last).contains(".")
    return F.when(is_int32, "int32").otherwise("number")


def _extract_field_value(document: Column, field: ContractField) -> Column:
    value = json_values.member(document, field.name)
    if field.alias is not None:
        value = F.coalesce(value, json_values.member(document, field.alias))
    if field.default is not None:
        value = F.when(
            value.isNull() | F.is_variant_null(value),
            F.parse_json(F.lit(field.default)),
        ).otherwise(value)
    return value


def _needs_patch(document: Column, field: ContractField) -> Column:
    value = json_values.member(document, field.name)
    if field.default is not None:
        return value.isNull() | F.is_variant_null(value)
    return value.isNull() if field.alias is not None else F.lit(False)
