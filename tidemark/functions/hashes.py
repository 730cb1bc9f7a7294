"""Serialization for the online store, which holds one hash of string fields per entity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import decimal_text

# The key prefix and field names that the store's other clients expect.
KEY_PREFIX = "features:"
AMOUNT_FIELD = "totalAmount"
TYPE_FIELD = "eventType"
TIME_FIELD = "timestamp"

# Spark's casts also accept "NaN", "1d" and padded integers, so validate the string before casting.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def store_key(entity_id: Column) -> Column:
    """Build the online store key for an entity's hash."""
    return F.concat(F.lit(KEY_PREFIX), entity_id)


def is_feature_key(key: Column) -> Column:
    """Check whether a key has the feature prefix; the store may also contain unrelated keys."""
    return key.startswith(KEY_PREFIX)


def extract_entity_id(key: Column) -> Column:
    """Extract the entity ID from a feature key."""
    return F.substr(key, F.lit(len(KEY_PREFIX) + 1))


def encode_hash() -> Column:
    """Encode a feature row's three values as a map of string fields."""
    return F.create_map(
        F.lit(AMOUNT_FIELD),
        decimal_text(F.col("total_amount")),
        F.lit(TYPE_FIELD),
        F.col("event_type").cast("string"),
        F.lit(TIME_FIELD),
        F.col("feature_timestamp").cast("string"),
    )


def decode_hash(fields: Column) -> dict[str, Column]:
    """Decode a hash into three feature columns, keyed by name. Missing fields become 0, malformed fields null."""

    def parse_numeric_field(field: str, pattern: str, data_type: str) -> Column:
        raw_value = F.coalesce(fields[field], F.lit("0"))
        return F.when(raw_value.rlike(pattern), raw_value.try_cast(data_type))

    amount = parse_numeric_field(AMOUNT_FIELD, _DECIMAL_PATTERN, "double")
    return {
        "total_amount": F.when(F.abs(amount) < float("inf"), amount),
        "event_type": parse_numeric_field(TYPE_FIELD, _INTEGER_PATTERN, "int"),
        "feature_timestamp": parse_numeric_field(
            TIME_FIELD, _INTEGER_PATTERN, "bigint"
        ),
    }


def missing_fields(fields: Column) -> Column:
    """Count how many of the three feature fields are missing from a hash."""
    return sum(
        fields[field].isNull().cast("int")
        for field in (AMOUNT_FIELD, TYPE_FIELD, TIME_FIELD)
    )
