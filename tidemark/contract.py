"""The versioned data contract that events must satisfy before they are aggregated into features."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column

from tidemark.functions import json_values
from tidemark.functions.text import decimal_text


@dataclass(frozen=True)
class FieldType:
    """A contract field's type, with its type mismatch label (``misfit``) and its JSON decoder and encoder.

    ``plain`` is a regex for the common literal formats, which need only a cast to ``data_type`` once the
    surrounding ``quote`` is stripped.
    """

    misfit: str
    data_type: str
    read: Callable[[Column], Column]
    write: Callable[[Column], Column]
    plain: str
    quote: str = ""


def _format_integer(value: Column) -> Column:
    return value.cast("string")


STRING = FieldType(
    "non-string",
    "string",
    json_values.as_string,
    json_values.json_string,
    r'[^"\\\x00-\x1f]*+',
    '"',
)
NUMBER = FieldType(
    "non-numeric",
    "double",
    json_values.as_double,
    decimal_text,
    r"-?(?:0|[1-9][0-9]{0,20}+)(?:\.[0-9]{1,20}+)?",
)
INT32 = FieldType(
    "non-int", "int", json_values.as_int32, _format_integer, r"-?(?:0|[1-9][0-9]{0,8}+)"
)
EPOCH_MS = FieldType(
    "non-numeric",
    "bigint",
    json_values.as_epoch_ms,
    _format_integer,
    r"-?(?:0|[1-9][0-9]{0,12}+)",
)


@dataclass(frozen=True)
class ContractField:
    """A required top-level payload field and the column it is decoded into.

    Two options relax the requirement. ``alias`` names a fallback field to read when this one is missing, and
    ``default`` is the JSON literal to use when it is missing or null.
    """

    name: str
    type: FieldType
    column: str
    alias: str | None = None
    default: str | None = None

    @property
    def complaint(self) -> str:
        """The rejection reason reported when this field fails validation."""
        return f"missing/{self.type.misfit} {self.name}"


@dataclass(frozen=True)
class Contract:
    """A single accepted schema version and its fields, in validation order."""

    version: int
    members: tuple[ContractField, ...]

    def next_version(self, *new_fields: ContractField) -> "Contract":
        """Return the next version of the contract, with additional required fields."""
        return Contract(self.version + 1, (*self.members, *new_fields))

    def relaxed(
        self, field_name: str, alias: str | None = None, default: str | None = None
    ) -> "Contract":
        """Return a copy of the contract with an alias or default value for one field."""
        if field_name not in (field.name for field in self.members):
            raise ValueError(f"version {self.version} has no member {field_name!r}")
        fields = (
            (
                replace(field, alias=alias, default=default)
                if field.name == field_name
                else field
            )
            for field in self.members
        )
        return Contract(self.version, tuple(fields))


# Field names must match the producers' wire format.
VERSION_FIELD = ContractField("schemaVersion", INT32, "schema_version")
EVENT_CONTRACT = Contract(
    version=1,
    members=(
        ContractField("entityId", STRING, "entity_id"),
        ContractField("amount", NUMBER, "amount"),
        ContractField("eventType", INT32, "event_type"),
        ContractField("timestamp", EPOCH_MS, "event_ms"),
    ),
)
