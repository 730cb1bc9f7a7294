"""Track the ingest job's topic consumption and window flush progress. All timestamps are arrival times."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Progress:
    """Ingest job state carried between micro-batches.

    ``reached`` maps each non-idle topic partition to its latest message timestamp. Open windows hold approximately
    ``open_events`` events, with timestamps from ``open_from`` to ``open_to``; ``open_from`` is None if there are none.
    No window starting at or after ``landed_until`` has been flushed. ``last_batch`` is the write id of the last
    completed batch. ``batch``, ``flush`` and ``replay`` are the write ids of in-progress steps, and ``flush_until``
    is the upper bound of the range currently being flushed.
    """

    reached: Mapping[str, int] = field(default_factory=dict)
    open_from: int | None = None
    open_to: int | None = None
    open_events: int = 0
    landed_until: int | None = None
    last_batch: str | None = None
    batch: str | None = None
    flush: str | None = None
    flush_until: int | None = None
    replay: str | None = None

    def with_messages(
        self, latest_timestamps: Mapping[str, int], idle_ms: int
    ) -> "Progress":
        """Return the progress updated with a batch's latest message timestamp per partition.

        A partition missing from the batch is dropped as idle if it lags the latest timestamp by at least ``idle_ms``.
        """
        max_ts = max([*self.reached.values(), *latest_timestamps.values()])
        retained = {
            partition: ts
            for partition, ts in self.reached.items()
            if ts > max_ts - idle_ms
        }
        active = {
            partition: max(ts, self.reached.get(partition, ts))
            for partition, ts in latest_timestamps.items()
        }
        return replace(self, reached=retained | active)

    def with_events(
        self, count: int, min_ts: int | None, max_ts: int | None
    ) -> "Progress":
        """Return the progress after adding ``count`` events between ``min_ts`` and ``max_ts`` to the open windows."""
        if not count:
            return self
        if self.open_from is None:
            return replace(self, open_from=min_ts, open_to=max_ts, open_events=count)
        min_ts = min(min_ts, self.open_from)
        max_ts = max(max_ts, self.open_to)
        return replace(
            self, open_from=min_ts, open_to=max_ts, open_events=self.open_events + count
        )

    def with_landed(self, until: int) -> "Progress":
        """Return the progress after flushing all windows that start before ``until``, which must be a window start."""
        updated = replace(
            self,
            landed_until=(
                until if self.landed_until is None else max(until, self.landed_until)
            ),
        )
        if not self.has_open_before(until):
            return updated
        if until > self.open_to:
            return replace(updated, open_from=None, open_to=None, open_events=0)
        remaining_fraction = (self.open_to + 1 - until) / (
            self.open_to + 1 - self.open_from
        )
        return replace(
            updated,
            open_from=until,
            open_events=round(remaining_fraction * self.open_events),
        )

    def has_open_before(self, timestamp: int | None) -> bool:
        """Return whether an open window may contain an event earlier than ``timestamp``."""
        return None not in (timestamp, self.open_from) and self.open_from < timestamp
