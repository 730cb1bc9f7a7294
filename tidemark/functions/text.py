"""String formatting for numbers and feature rows, independent of locale and Java version."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_text(value: Column) -> Column:
    """Format a double as the shortest decimal string that round-trips: ``2.0``, ``5.0E-4``, ``1.25E7``.

    A string cast uses this format, but before Java 19 it can emit extra digits in scientific notation (2e23 becomes
    ``1.9999999999999998E23``). Long results in that notation are therefore reformatted with fewer digits.
    """
    cast_text = value.cast("string")
    sci_15, sci_16, sci_17 = (
        F.format_string(f"%.{decimals}E", value) for decimals in (14, 15, 16)
    )
    # The spacing between doubles is twice as wide above a power of two, so a decimal other than the nearest may round-trip.
    mantissa = F.substring_index(sci_16, "E", 1).try_cast("decimal(17,15)")
    next_mantissa = (
        mantissa + (F.signum(value) * 1e-15).try_cast("decimal(17,15)")
    ).cast("string")
    candidates = [
        sci_15,
        sci_16,
        F.concat(next_mantissa, F.lit("E"), F.substring_index(sci_16, "E", -1)),
        sci_17,
    ]
    shortest = F.coalesce(
        *[
            F.when(candidate.cast("double") == value, candidate)
            for candidate in candidates
        ],
        cast_text,
    )
    normalized = F.regexp_replace(shortest, r"(\.\d+?)0*E\+?(-?)0*", "$1E$2")
    return F.when(
        (F.length(cast_text) > 17) & cast_text.contains("E"), normalized
    ).otherwise(cast_text)


def feature_log_line() -> Column:
    """Format a feature row as a human-readable log line."""
    return F.concat(
        F.lit("user="),
        F.col("entity_id"),
        F.lit(" totalAmount="),
        decimal_text(F.col("total_amount")),
        F.lit(" eventType="),
        F.col("event_type").cast("string"),
        F.lit(" timestamp="),
        F.col("feature_timestamp").cast("string"),
    )
