"""Maintenance jobs for the date-partitioned history. Each touches only the relevant partitions and is safe to retry."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import date_from_epoch_ms, span_ms, utc_date
from tidemark.operators.versions import daily_snapshots, apply_retention
from tidemark.operators.windows import tumbling_windows
from tidemark.schemas import FEATURE_SCHEMA
from tidemark.sources.history import History
from tidemark.sources.table_folder import TableFolder


def append_features(history: History, features: DataFrame) -> DataFrame:
    """Append feature rows and return the rows added, rows stored and total amount stored for each date."""
    history.append(features)
    added_rows = features.select(
        utc_date("feature_timestamp").alias("feature_date"), F.lit(True).alias("added")
    )
    return (
        added_rows.unionByName(
            history.read_dated().select("feature_date", "total_amount"),
            allowMissingColumns=True,
        )
        .groupBy("feature_date")
        .agg(
            F.count("added").alias("rows_added"),
            F.count("total_amount").alias("rows_stored"),
            F.sum("total_amount").alias("amount_stored"),
        )
    )


def reconcile_writes(history: History) -> DataFrame:
    """Return the reported ``rows_written`` per writer and date, with that date's ``rows_stored`` across all writers.

    ``rows_written`` is a net count: rows added minus rows replaced. Entries with a net count of zero are omitted.
    """
    written_counts = (
        history.write_reports()
        .groupBy("writer", "feature_date")
        .agg(F.sum("rows_written").alias("rows_written"))
    )
    written_counts = written_counts.filter(F.col("rows_written") != 0)
    stored_counts = (
        history.read_dated()
        .groupBy("feature_date")
        .agg(F.count("*").alias("rows_stored"))
    )
    return (
        written_counts.join(stored_counts, "feature_date", "left")
        .select(*written_counts.columns, "rows_stored")
        .fillna(0)
    )


def backfill(
    history: History, events: DataFrame, first_day: date, last_day: date
) -> None:
    """Recompute a date range from stored events. Partitions for dates with no events are cleared."""
    in_range = F.col("event_ms").between(*span_ms(first_day, last_day))
    history.rewrite(
        lambda _: tumbling_windows(events.filter(in_range)), first_day, last_day
    )


def compact(
    history: History, first_day: date = date.min, last_day: date = date.max
) -> None:
    """Compact a range of date partitions (all by default) and remove duplicates left by retried writes."""
    history.rewrite(lambda df: df.distinct(), first_day, last_day)


def expire(history: History, cutoff_ms: int) -> None:
    """Delete rows that are not needed for point-in-time lookups at or after the cutoff."""
    history.rewrite(
        lambda df: apply_retention(df, cutoff_ms),
        last_day=date_from_epoch_ms(cutoff_ms - 1),
    )


def export_snapshots(
    history: DataFrame, first_day: date, last_day: date, output_path: str
) -> DataFrame:
    """Write and return each entity's end-of-day features, partitioned by date. Overwrites any previous export."""
    table = TableFolder(
        history.sparkSession,
        output_path,
        f"{FEATURE_SCHEMA}, snapshot_date date",
        partition_by="snapshot_date",
    )
    snapshots = daily_snapshots(history, first_day, last_day)
    table.replace(snapshots.hint("rebalance", "snapshot_date"))
    return table.read().select(*snapshots.columns)
