import random

from tests.rows import assert_rows
from tidemark.operators.trailing import trailing_features
from tidemark.schemas import EVENT_SCHEMA, LABEL_SCHEMA


def test_trailing_features_match_brute_force(table, either_path):
    rng = random.Random(1)
    entities = ["hot", "hot", "hot", "a", None]
    timestamps = rng.choices(range(-20, 21), k=600)
    events = [
        (rng.choice(entities), float(rng.randrange(9)), rng.randrange(99), ts)
        for ts in timestamps
    ]
    labels = [
        (rng.choice([*entities, "nobody"]), rng.choice([None, *range(-25, 35)]), None)
        for _ in range(400)
    ]

    def compute_expected_row(entity, label_ts, label):
        window_events = [
            row
            for row in events
            if None not in (entity, label_ts)
            and row[0] == entity
            and label_ts - 7 < row[3] <= label_ts
        ]
        if not window_events:
            return entity, label_ts, label, 0, None, None, None
        _, amounts, event_types, timestamps = zip(*window_events)
        return (
            entity,
            label_ts,
            label,
            len(window_events),
            sum(amounts),
            max(event_types),
            max(timestamps),
        )

    assert_rows(
        trailing_features(table(LABEL_SCHEMA, labels), table(EVENT_SCHEMA, events), 7),
        [compute_expected_row(*row) for row in labels],
    )


def test_large_amount_outside_window_causes_no_rounding_error(table):
    events = table(
        EVENT_SCHEMA, [("a", 1e300, 9, 3), ("a", 0.1, 1, 4), ("a", 1e300, 9, 11)]
    )
    assert_rows(
        trailing_features(table(LABEL_SCHEMA, [("a", 10, 1)]), events, 7),
        [("a", 10, 1, 1, 0.1, 1, 4)],
    )
