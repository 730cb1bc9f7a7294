"""Quarantine (dead-letter) storage that retains every rejected payload for inspection and replay."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.contract import Contract
from tidemark.schemas import MESSAGE_ID_COLUMNS
from tidemark.sources.table_folder import TableFolder

_MESSAGE_ID_SCHEMA = "msg_partition bigint, msg_offset bigint"
_REJECT_SCHEMA = f"{_MESSAGE_ID_SCHEMA}, arrival_ms bigint, contract_version int, reason string, payload string"


class Quarantine:
    """Stores rejected messages under a directory. Repaired messages are marked as released but never deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self._rejects = TableFolder(
            spark, posixpath.join(path, "rejects"), _REJECT_SCHEMA
        )
        self._released = TableFolder(
            spark, posixpath.join(path, "released"), _MESSAGE_ID_SCHEMA
        )
        self._rejects.create()

    def add(
        self, validated_df: DataFrame, contract: Contract, write_id: str | None = None
    ) -> None:
        """Append the messages that failed validation.

        Writes are idempotent: a micro-batch is deduplicated by its ``write_id``. Without one, messages are
        deduplicated against those already quarantined.
        """
        rejected_df = validated_df.filter(F.col("reason").isNotNull()).select(
            *MESSAGE_ID_COLUMNS,
            "arrival_ms",
            F.lit(contract.version).alias("contract_version"),
            "reason",
            "payload",
        )
        self._rejects.append(
            (
                rejected_df
                if write_id
                else _exclude_existing_messages(rejected_df, self._rejects)
            ),
            write_id,
        )

    def release(self, messages: DataFrame) -> None:
        """Mark messages as released from quarantine."""
        self._released.append(
            _exclude_existing_messages(
                messages.select(*MESSAGE_ID_COLUMNS), self._released
            )
        )

    def read(self) -> DataFrame:
        """Return all rejected messages, including released ones."""
        return self._rejects.read()

    def held(self) -> DataFrame:
        """Return the rejected messages that have not been released."""
        return _exclude_existing_messages(self.read(), self._released)


def _exclude_existing_messages(messages: DataFrame, table: TableFolder) -> DataFrame:
    return (
        messages.join(table.read(), list(MESSAGE_ID_COLUMNS), "left_anti")
        if table.entries()
        else messages
    )
