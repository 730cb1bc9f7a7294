"""Batch jobs that quarantine rejected messages and replay those that can be repaired."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.contract import EVENT_CONTRACT, Contract
from tidemark.functions.times import period_start
from tidemark.operators.narrowing import prefilter_by_keys
from tidemark.operators.validation import valid_events, validate
from tidemark.operators.windows import WINDOW_MS, event_aggregates, tumbling_windows
from tidemark.schemas import ENTITY_KEY_COLUMNS, EVENT_COLUMNS, MESSAGE_ID_COLUMNS
from tidemark.sources.quarantine import Quarantine
from tidemark.sources.scratch import materialize


def quarantine_rejects(
    messages: DataFrame, quarantine: Quarantine, contract: Contract = EVENT_CONTRACT
) -> None:
    """Validate messages and quarantine the rejected ones, skipping any that are already quarantined."""
    quarantine.add(validate(messages, contract), contract)


def quarantine_and_replay(
    messages: DataFrame, quarantine: Quarantine, repair_contract: Contract
) -> DataFrame:
    """Combine :func:`quarantine_rejects` and :func:`replay_repaired`, reading and parsing the messages only once."""
    is_rejected = F.col("reason").isNotNull()
    payload = F.when(is_rejected, F.col("payload")).alias("payload")
    validated = validate(messages).select(
        *MESSAGE_ID_COLUMNS, "arrival_ms", *EVENT_COLUMNS, "reason", payload
    )
    validated = materialize(validated, "judged")
    quarantine.add(validated, EVENT_CONTRACT)
    return replay_repaired(validated.filter(~is_rejected), quarantine, repair_contract)


def replay_repaired(
    accepted: DataFrame, quarantine: Quarantine, repair_contract: Contract
) -> DataFrame:
    """Revalidate quarantined payloads against a relaxed contract and release those that pass.

    ``accepted`` contains the events that passed the original validation. Returns every arrival-time window that
    gains a repaired event, with its recomputed features and its ``previous_amount``.
    """
    rejects = quarantine.read().select(*MESSAGE_ID_COLUMNS, "arrival_ms", "payload")
    repaired = materialize(valid_events(rejects, repair_contract), "repaired")
    quarantine.release(repaired)

    window_columns = {"window_start": period_start("arrival_ms", WINDOW_MS)}
    accepted = prefilter_by_keys(
        accepted.withColumns(window_columns),
        repaired.withColumns(window_columns),
        [*ENTITY_KEY_COLUMNS, *window_columns],
    )
    columns = ["arrival_ms", *EVENT_COLUMNS]
    events = repaired.select(*columns, F.lit(True).alias("repaired")).union(
        accepted.select(*columns, F.lit(False))
    )
    aggregates = [
        F.count_if("repaired").alias("repaired_events"),
        *event_aggregates(),
        F.sum(F.when(~F.col("repaired"), F.col("amount"))).alias("previous_amount"),
    ]
    return tumbling_windows(events, clock="arrival_ms", aggregates=aggregates).filter(
        F.col("repaired_events") > 0
    )
