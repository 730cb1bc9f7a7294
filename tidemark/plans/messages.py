"""Queries over the raw event topic: validation, quarantine and data quality."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.contract import EVENT_CONTRACT, STRING, ContractField
from tidemark.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from tidemark.jobs.ingest import publish_events
from tidemark.jobs.rejects import quarantine_and_replay, quarantine_rejects
from tidemark.operators.validation import (
    encode_events,
    valid_events,
    validate,
    version_failure_reason,
)
from tidemark.reports import messages as reports
from tidemark.schemas import EVENT_COLUMNS, MESSAGE_ID_COLUMNS
from tidemark.sources.quarantine import Quarantine
from tidemark.sources.scratch import materialize, new_scratch_dir
from tidemark.sources.tables import read_table
from tidemark.sources.topics import FolderTopic


def contract_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's first event contract violation, or null if it is valid."""
    return validate(_read_messages(spark, data_dir)).select(
        *MESSAGE_ID_COLUMNS, "reason"
    )


def contract_version_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's declared schema version and the reason it fails the version check, if any."""
    validated = validate(_read_messages(spark, data_dir))
    return validated.select(
        *MESSAGE_ID_COLUMNS,
        "schema_version",
        version_failure_reason(EVENT_CONTRACT).alias("reason")
    )


def contract_field_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every rule on every message to report all violations, not just the first."""
    return reports.evaluate_rules(_read_messages(spark, data_dir))


def contract_bump_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation results under the current contract and a version 2 that also requires ``unit``."""
    proposed_contract = EVENT_CONTRACT.next_version(
        ContractField("unit", STRING, "unit")
    )
    return reports.compare_contract_verdicts(
        _read_messages(spark, data_dir), EVENT_CONTRACT, proposed_contract
    )


def filter_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw messages that pass validation, unchanged, for downstream consumers."""
    messages = _read_messages(spark, data_dir)
    return validate(messages).filter("reason IS NULL").select(*messages.columns)


def json_decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all messages, including invalid ones. Missing or wrongly typed fields are null."""
    return validate(_read_messages(spark, data_dir)).select(
        *MESSAGE_ID_COLUMNS, *EVENT_COLUMNS
    )


def decode_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's valid events into typed columns."""
    return valid_events(_read_messages(spark, data_dir)).select(
        *MESSAGE_ID_COLUMNS, *EVENT_COLUMNS
    )


def json_encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the stored events as JSON messages without publishing them."""
    return encode_events(read_table(spark, data_dir, "entity_events"))


def publish_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored events to a topic, and read its messages back."""
    return _publish_to_topic(spark, data_dir).read(spark).select("msg_key", "payload")


def sink_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored events to a topic, and decode them as a consumer would."""
    return valid_events(_publish_to_topic(spark, data_dir).read(spark)).select(
        *EVENT_COLUMNS
    )


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages by reason and in total."""
    return reports.count_rejects_by_reason(validate(_read_messages(spark, data_dir)))


def reject_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected messages with a running count per topic partition."""
    rejects = (
        validate(_read_messages(spark, data_dir))
        .filter("reason IS NOT NULL")
        .select(*MESSAGE_ID_COLUMNS, "reason")
    )
    return reports.add_running_reject_count(materialize(rejects, "rejects"))


def sink_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected messages and return the quarantine table as stored."""
    return _populate_quarantine(spark, data_dir).read()


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected messages and return them with their reason, payload and running count."""
    return reports.add_running_reject_count(
        _populate_quarantine(spark, data_dir).read().drop("arrival_ms")
    )


def reject_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined messages that use ``amt`` for ``amount`` and recompute their windows."""
    quarantine = Quarantine(spark, new_scratch_dir(spark, "quarantine"))
    relaxed_contract = EVENT_CONTRACT.relaxed("amount", "amt")
    return quarantine_and_replay(
        _read_messages(spark, data_dir), quarantine, relaxed_contract
    )


def schema_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload field names and JSON types to detect renamed fields and type changes."""
    return reports.profile_payload_fields(_read_messages(spark, data_dir))


def schema_break_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when an upstream change caused a reject rate of at least 10%, by reason."""
    return reports.detect_reject_incidents(validate(_read_messages(spark, data_dir)))


def silent_default_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing amounts that would be stored and served as zeros without validation."""
    return reports.missing_amount_impact(_read_messages(spark, data_dir))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile message counts and offsets per topic partition."""
    return reports.partition_stats(validate(_read_messages(spark, data_dir)))


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event lateness by hour to help choose a grace period for event-time windows."""
    return reports.lateness_by_hour(valid_events(_read_messages(spark, data_dir)))


def grace_period_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late data that event-time windows would drop with grace periods from zero to one day."""
    grace_periods_ms = [0, 10 * SECOND_MS, MINUTE_MS, 10 * MINUTE_MS, HOUR_MS, DAY_MS]
    return reports.grace_tradeoff(
        valid_events(_read_messages(spark, data_dir)), grace_periods_ms
    )


def window_clock_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows that differ between the live job and an event-time replay."""
    return reports.find_window_mismatches(valid_events(_read_messages(spark, data_dir)))


def resent_message_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate messages inflate each entity's totals."""
    return reports.duplicate_event_impact(valid_events(_read_messages(spark, data_dir)))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_messages")


def _publish_to_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    topic = FolderTopic(new_scratch_dir(spark, "topic"))
    publish_events(read_table(spark, data_dir, "entity_events"), topic)
    return topic


def _populate_quarantine(spark: SparkSession, data_dir: str) -> Quarantine:
    quarantine = Quarantine(spark, new_scratch_dir(spark, "quarantine"))
    quarantine_rejects(_read_messages(spark, data_dir), quarantine)
    return quarantine
