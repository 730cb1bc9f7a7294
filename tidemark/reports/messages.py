"""Data quality reports for the event topic: rejected messages, schema drift, late events and duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.contract import EVENT_CONTRACT, Contract
from tidemark.functions.times import HOUR_MS, MINUTE_MS, period_start
from tidemark.operators.ordered import running_sum, with_window_columns
from tidemark.operators.percentiles import exact_percentiles
from tidemark.operators.validation import (
    explode_payload_fields,
    validate,
    version_failure_reason,
)
from tidemark.operators.windows import WINDOW_MS, tumbling_windows
from tidemark.schemas import ENTITY_KEY_COLUMNS, EVENT_COLUMNS, MESSAGE_ID_COLUMNS
from tidemark.sources.scratch import materialize


def evaluate_rules(messages: DataFrame) -> DataFrame:
    """Return the result of every validation rule for each message, not just the first failure."""
    return validate(messages).select(
        *MESSAGE_ID_COLUMNS,
        "parsed",
        F.col("schema_version").eqNullSafe(EVENT_CONTRACT.version).alias("version_ok"),
        F.col("entity_id").isNotNull().alias("entity_ok"),
        F.col("amount").isNotNull().alias("amount_ok"),
        F.col("event_type").isNotNull().alias("type_ok"),
        F.col("event_ms").isNotNull().alias("time_ok"),
    )


def count_rejects_by_reason(validated: DataFrame) -> DataFrame:
    """Count rejects per reason, plus a ``total`` row, with each count's share of all messages."""
    counts = materialize(
        validated.groupBy("reason").agg(F.count("*").alias("rejected")), "verdicts"
    )
    by_reason = counts.filter(F.col("reason").isNotNull())
    total = by_reason.select(F.lit("total"), F.coalesce(F.sum("rejected"), F.lit(0)))
    message_count = counts.agg(F.sum("rejected")).scalar()
    return by_reason.union(total).withColumn("share", F.col("rejected") / message_count)


def add_running_reject_count(rejects: DataFrame) -> DataFrame:
    """Add ``rejected_so_far``, the running count of rejects per topic partition in offset order."""
    return with_window_columns(
        rejects,
        ["msg_partition"],
        "msg_offset",
        {"rejected_so_far": running_sum(F.lit(1))},
    )


def compare_contract_verdicts(
    messages: DataFrame, current: Contract, proposed: Contract
) -> DataFrame:
    """Count messages for each pair of validation results under the current and proposed contracts."""
    # The version check alone decides the proposed result for most messages, so only the rest are parsed again.
    version_failure = version_failure_reason(proposed)
    validated = validate(messages, current).select(
        F.col("reason").alias("current"),
        version_failure.alias("settled"),
        F.when(version_failure.isNull(), F.col("payload")).alias("payload"),
    )
    return (
        validate(validated, proposed)
        .groupBy(
            F.coalesce("current", F.lit("valid")).alias("current_verdict"),
            F.coalesce("settled", "reason", F.lit("valid")).alias("proposed_verdict"),
        )
        .agg(F.count("*").alias("messages"))
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level payload fields by name and JSON type, with counts and first and last seen times."""
    return (
        explode_payload_fields(messages)
        .groupBy("member_name", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.count("reason").alias("rejected"),
            F.min("arrival_ms").alias("first_seen_ms"),
            F.max("arrival_ms").alias("last_seen_ms"),
        )
    )


def detect_reject_incidents(
    validated: DataFrame,
    slot_ms: int = 15 * MINUTE_MS,
    min_rejects: int = 3,
    min_percent: int = 10,
) -> DataFrame:
    """Find runs of consecutive arrival-time slots where a reject reason meets both the count and rate thresholds."""
    counts = materialize(
        validated.groupBy(
            period_start("arrival_ms", slot_ms).alias("slot"), "reason"
        ).agg(F.count("*").alias("rejected")),
        "slots",
    )
    slot_totals = counts.groupBy("slot").agg(F.sum("rejected").alias("messages"))
    incident_slots = (
        counts.filter(F.col("reason").isNotNull() & (F.col("rejected") >= min_rejects))
        .join(slot_totals, "slot")
        .filter(100 * F.col("rejected") >= min_percent * F.col("messages"))
    )
    # There is one row per reason and slot, so window partitions grow with the time range, not with message volume.
    row_number = (
        F.row_number().over(Window.partitionBy("reason").orderBy("slot")).cast("bigint")
    )
    return (
        incident_slots.withColumn("run", F.col("slot") - row_number * slot_ms)
        .groupBy("reason", "run")
        .agg(
            F.min("slot").alias("start_ms"),
            (F.max("slot") + slot_ms).alias("end_ms"),
            F.sum("rejected").alias("rejected"),
            F.sum("messages").alias("messages"),
        )
        .drop("run")
    )


def partition_stats(validated: DataFrame) -> DataFrame:
    """Count accepted and rejected messages, missing offsets, and null or mismatched keys per topic partition."""
    is_accepted = F.col("reason").isNull()
    return validated.groupBy("msg_partition").agg(
        F.count("*").alias("messages"),
        F.count_if(is_accepted).alias("accepted"),
        F.count("reason").alias("rejected"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        (F.max("msg_offset") - F.min("msg_offset") - F.count("*") + 1).alias(
            "missing_offsets"
        ),
        F.count_if(F.col("msg_key").isNull()).alias("null_keys"),
        F.count_if(is_accepted & (F.col("msg_key") != F.col("entity_id"))).alias(
            "wrong_keys"
        ),
    )


def missing_amount_impact(messages: DataFrame) -> DataFrame:
    """Report the false zeros per entity that a consumer would store and serve if missing amounts defaulted to 0."""
    events_with_defaults = validate(
        messages, EVENT_CONTRACT.relaxed("amount", default="0")
    ).filter(F.col("reason").isNull())
    windows = tumbling_windows(
        events_with_defaults,
        clock="arrival_ms",
        aggregates=[
            F.sum("amount").alias("amount"),
            F.count_if("patched").alias("defaulted"),
            F.bool_and("patched").alias("false_zero"),
        ],
    )
    return (
        windows.groupBy(*ENTITY_KEY_COLUMNS)
        .agg(
            F.sum("defaulted").alias("defaulted_events"),
            F.count_if("false_zero").alias("false_zero_rows"),
            F.max_by("amount", "window_start").alias("unchecked_amount"),
            F.max_by(
                "amount", F.when(~F.col("false_zero"), F.col("window_start"))
            ).alias("checked_amount"),
        )
        .filter(F.col("defaulted_events") > 0)
    )


def lateness_by_hour(events: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Report delay percentiles and counts of early and late (past window end) events per arrival hour."""
    delays = events.select(
        period_start("arrival_ms", HOUR_MS).alias("hour_start"),
        (F.col("arrival_ms") - F.col("event_ms")).alias("delay_ms"),
        (F.col("arrival_ms") >= period_start("event_ms", window_ms) + window_ms).alias(
            "late"
        ),
    )
    return exact_percentiles(
        materialize(delays, "delays"),
        ["hour_start"],
        "delay_ms",
        {"p50_delay_ms": 50, "p99_delay_ms": 99, "max_delay_ms": 100},
        event_count=F.lit(True),
        early_events=F.col("delay_ms") < 0,
        late_events=F.col("late"),
    )


def grace_tradeoff(
    events: DataFrame, graces_ms: Sequence[int], window_ms: int = WINDOW_MS
) -> DataFrame:
    """Count the late events and the incomplete or lost windows under each candidate grace period."""
    lateness_ms = F.col("arrival_ms") - period_start("event_ms", window_ms) - window_ms
    grace_by_column = {f"late_{grace_ms}": grace_ms for grace_ms in graces_ms}
    late_counts = [
        F.count_if(lateness_ms >= grace_ms).alias(name)
        for name, grace_ms in grace_by_column.items()
    ]
    windows = tumbling_windows(
        events,
        length_ms=window_ms,
        aggregates=[F.count("*").alias("events"), *late_counts],
    )
    grace_metrics = [
        F.struct(
            F.lit(grace_ms).cast("bigint").alias("grace_ms"),
            F.coalesce(F.sum(name), F.lit(0)).alias("late_events"),
            (F.sum(name) / F.sum("events")).alias("late_share"),
            F.count_if(F.col(name) > 0).alias("short_windows"),
            F.count_if(F.col(name) == F.col("events")).alias("lost_windows"),
        )
        for name, grace_ms in grace_by_column.items()
    ]
    return windows.agg(F.array(*grace_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def find_window_mismatches(events: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Find windows whose events differ between arrival-time (live) and event-time (replay) windowing."""
    live_start = period_start("arrival_ms", window_ms)
    replay_start = period_start("event_ms", window_ms)
    in_live = F.col("window_start") == live_start
    in_replay = F.col("window_start") == replay_start
    window_starts = F.when(live_start == replay_start, F.array(live_start)).otherwise(
        F.array(live_start, replay_start)
    )
    return (
        events.withColumn("window_start", F.explode(window_starts))
        .groupBy(*ENTITY_KEY_COLUMNS, "window_start")
        .agg(
            F.count_if(in_live).alias("live_events"),
            F.sum(F.when(in_live, F.col("amount"))).alias("live_amount"),
            F.count_if(in_replay).alias("replay_events"),
            F.sum(F.when(in_replay, F.col("amount"))).alias("replay_amount"),
            F.count_if(in_live & in_replay).alias("shared_events"),
        )
        .filter(F.col("shared_events") < F.greatest("live_events", "replay_events"))
    )


def duplicate_event_impact(events: DataFrame) -> DataFrame:
    """Count duplicated events per affected entity and measure how much the duplicates inflate its totals."""
    duplicate_counts = events.groupBy(*EVENT_COLUMNS).agg(
        (F.count("*") - 1).alias("extra"),
        (F.max("arrival_ms") - F.min("arrival_ms")).alias("resend_ms"),
    )
    return (
        duplicate_counts.filter(F.col("extra") > 0)
        .groupBy(*ENTITY_KEY_COLUMNS)
        .agg(
            F.count("*").alias("resent_events"),
            F.sum("extra").alias("extra_messages"),
            F.sum(F.col("extra") * F.col("amount")).alias("extra_amount"),
            F.max("resend_ms").alias("longest_resend_ms"),
        )
    )
