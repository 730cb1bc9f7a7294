"""Point-in-time (as-of) joins: match each row with the values known for its key at its timestamp.

Both sides are unioned into one timeline per key, and a running maximum forward-fills the best candidate. This
takes one shuffle and one sort, and never matches a row with more than one candidate.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordered import group_max, running_max, with_window_columns
from tidemark.schemas import ENTITY_KEY_COLUMNS

KNOWN_FROM = "known_from"


def asof_join(
    labels: DataFrame,
    features: DataFrame,
    keys: Sequence[str] = ENTITY_KEY_COLUMNS,
    label_time_col: str = "label_ts",
    feature_time_col: str = "feature_timestamp",
    max_age_ms: int | None = None,
    total: int | None = None,
) -> DataFrame:
    """Join each label to the latest feature row for its key at or before its timestamp, with no age limit by default.

    Every label row is returned exactly once. Its feature columns all come from one row, and are null if there is no
    match, if the match is older than ``max_age_ms``, or if the label's key or timestamp is null. Timestamp ties between
    feature rows are broken by the largest values, comparing columns from left to right. Pass ``total``, the
    combined row count of both sides, to skip counting them.
    """
    feature_cols = [name for name in features.columns if name not in keys]
    conflicting_cols = sorted(set(feature_cols) & set(labels.columns))
    if conflicting_cols:
        raise ValueError(
            f"labels and features both have the columns {conflicting_cols}"
        )
    feature_ts = F.col(feature_time_col)
    feature_struct = F.struct(
        feature_ts, *[name for name in feature_cols if name != feature_time_col]
    )
    candidates = features.select(
        *keys, feature_ts.alias(KNOWN_FROM), feature_struct.alias("_match")
    )
    joined = join_asof(labels, label_time_col, candidates, keys, total=total)
    match = F.col("_match")
    if max_age_ms is not None:
        match = F.when(
            F.col(label_time_col) - match[feature_time_col] <= max_age_ms, match
        )
    return joined.select(
        *labels.columns, *[match[name].alias(name) for name in feature_cols]
    )


def join_asof(
    df: DataFrame,
    time_col: str,
    candidates: DataFrame,
    keys: Sequence[str] = ENTITY_KEY_COLUMNS,
    hindsight: Mapping[str, str] | None = None,
    like: DataFrame | None = None,
    total: int | None = None,
) -> DataFrame:
    """Join each row to the maximum candidate values known for its key as of the timestamp in ``time_col``.

    ``candidates`` has the join keys, a ``known_from`` timestamp and any number of value columns, usually structs whose
    leading fields rank the candidates. Value columns are resolved independently, so several point-in-time lookups
    share one shuffle. Candidates with a null key, timestamp or value are ignored.

    ``hindsight`` maps extra output columns to the value columns whose all-time maximum they hold. ``like`` is a
    cheaper proxy used for hot key detection when ``candidates`` is expensive to compute.
    """
    value_cols = [
        name for name in candidates.columns if name not in (*keys, KNOWN_FROM)
    ]
    queries = df.withColumns({KNOWN_FROM: F.col(time_col), "_asks": F.lit(True)})
    timeline = queries.unionByName(
        candidates.dropna(subset=[*keys, KNOWN_FROM]), allowMissingColumns=True
    )
    skew_proxy = queries.select(*keys, KNOWN_FROM).union(
        (candidates if like is None else like).select(*keys, KNOWN_FROM)
    )
    window_funcs = {name: running_max(F.col(name)) for name in value_cols}
    window_funcs |= {
        name: group_max(F.col(value_col))
        for name, value_col in (hindsight or {}).items()
    }
    joined = with_window_columns(
        timeline,
        keys,
        KNOWN_FROM,
        window_funcs,
        keep=F.col("_asks"),
        like=skew_proxy,
        total=total,
    )
    return joined.select(*df.columns, *window_funcs)
