"""A Bloom filter over entity ids, stored as a table of 64-bit words so that it can scale beyond a single machine.

This is a blocked Bloom filter: all bits for an id fall in one word (Putze, Sanders and Singler, 2007). Building it
therefore takes one aggregation, and querying it takes one join.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.files import Files

# About 21 bits per id, for a false positive rate of roughly 0.2%.
_IDS_PER_WORD = 3
_BITS_PER_ID = 7


class EntityBloomFilter:
    """A Bloom filter that tests entity membership without storing the ids."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._files = Files(spark, path)

    def build(self, entities: DataFrame) -> None:
        """Build and write the filter from the ``entity_id`` column. The directory must not already contain a filter."""
        num_words = max(1, math.ceil(entities.count() / _IDS_PER_WORD))
        filter_words = (
            _with_bloom_bits(entities, num_words)
            .groupBy("word_no")
            .agg(F.bit_or("bits").alias("word"))
        )
        filter_words.write.parquet(self._files.path("words"))
        self._files.write_text("word_count", str(num_words))

    def test(self, entities: DataFrame) -> DataFrame:
        """Return each distinct ``entity_id`` with ``maybe_stored``, which is false only if the id is not in the set."""
        filter_words = self._spark.read.schema("word_no bigint, word bigint").parquet(
            self._files.path("words")
        )
        probes = _with_bloom_bits(
            entities.select("entity_id").distinct(),
            int(self._files.read_text("word_count")),
        )
        all_bits_set = F.col("word").bitwiseAND(F.col("bits")).eqNullSafe(F.col("bits"))
        return probes.join(filter_words, "word_no", "left").select(
            "entity_id", all_bits_set.alias("maybe_stored")
        )


def _with_bloom_bits(entities: DataFrame, num_words: int) -> DataFrame:
    # A shift uses only the low six bits of the shift amount, so one hash provides all the bit positions.
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(spread, {6 * i}) & 63))"
        for i in range(_BITS_PER_ID)
    )
    return entities.withColumn("spread", F.xxhash64(F.lit("bits"), "entity_id")).select(
        "entity_id",
        F.pmod(F.xxhash64("entity_id"), F.lit(num_words)).alias("word_no"),
        F.expr(bitmask_sql).alias("bits"),
    )
