"""Column expressions shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text produces an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def shingle(tokens: Column, start: Column, length: int) -> Column:
    """Build a space-separated shingle of up to ``length`` words beginning at index ``start``."""
    return F.concat_ws(
        " ", *[F.get(tokens, start + offset) for offset in range(length)]
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one row per key, as ``key`` and a ``row`` struct containing all input columns.

    Duplicates are dropped map-side before the shuffle. Which row is kept depends only on row contents.
    """
    # Make every key field nullable to match keys read from files, so that a later join avoids a second shuffle.
    ((_, key_type),) = docs.select(key).dtypes
    keyed_docs = docs.select(
        F.coalesce(key, F.lit(None).cast(key_type)).alias("key"),
        F.struct("*").alias("row"),
    )
    tiebreaker = F.to_json(F.col("row").withField("text", F.lit("")))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    return (
        keyed_docs.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .drop("place")
    )


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Flatten a struct into columns, evaluating it once and replacing any existing columns listed in ``names``."""
    return df.drop(*names).select("*", F.inline(F.array(struct)))
