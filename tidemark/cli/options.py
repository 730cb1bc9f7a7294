"""Shared CLI option definitions. An option has the same meaning in every command that accepts it."""

from datetime import date, datetime

from tidemark.plans.catalog import QUERIES

OPTIONS = {
    # Inputs
    "topic": {
        "help": "a folder of messages, or kafka://HOST:PORT/NAME[?OPTION=VALUE&...]"
    },
    "events": {"help": "Parquet table of typed events"},
    "updates": {"help": "Parquet table of new feature rows"},
    "labels": {"help": "Parquet table of labels"},
    "requests": {"help": "Parquet table of lookup requests"},
    "timings": {"help": "Parquet table of lookup timings"},
    "entities": {"nargs": "+", "metavar": "ID", "help": "entity ids"},
    "data": {"help": "folder that holds the input tables as NAME.parquet"},
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "a name that the command 'queries' lists",
    },
    # Outputs
    "history": {"help": "root folder of the dated history"},
    "store": {"help": "the online store: a folder, or redis://HOST:PORT"},
    "log": {"help": "folder for one line of text per feature row"},
    "console": {
        "action": "store_true",
        "help": "print every feature row to its executor's standard error",
    },
    "output": {
        "help": "folder for the whole result; if it is optional and left out, a preview is printed"
    },
    "training_set": {"help": "folder of an exported training set"},
    "state": {
        "help": "the job's own folder, for its checkpoint and tables; the same folder resumes the job"
    },
    # Time
    "first_day": {
        "type": date.fromisoformat,
        "help": "first UTC day, such as 2025-03-01",
    },
    "last_day": {"type": date.fromisoformat, "help": "last UTC day, included"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "a moment such as 2025-03-15T00:00, by default in UTC",
    },
    "window_ms": {"type": int, "help": "length of a window (default: %(default)s)"},
    "grace_ms": {
        "type": int,
        "help": "how long a window waits before late events are diverted or dropped",
    },
    "disorder_ms": {
        "type": int,
        "help": "how far out of arrival order the topic can deliver messages",
    },
    "look_back_ms": {
        "type": int,
        "help": "length of the period before a label (default: a week)",
    },
    "arrival": {
        "metavar": "COLUMN",
        "help": "let messages arrive in a folder at the times in this column, not now",
    },
    # Behaviour
    "keep_open": {
        "action": "store_true",
        "help": "leave the last windows for the next run instead of landing them",
    },
    "member": {"help": "the payload member that was sent under another name"},
    "alias": {"help": "that other name"},
    "overwrite_ties": {
        "action": "store_true",
        "help": "also rewrite hashes with the history's time but other values",
    },
    "follow": {
        "action": "store_true",
        "help": "keep running until SIGINT or SIGTERM, not just until caught up",
    },
    "wall_clock": {
        "action": "store_true",
        "help": "cut windows by processing time instead of stored arrival time",
    },
    "time_ordered": {
        "action": "store_true",
        "help": "order the rows by label time across all files",
    },
    "policy": {
        "choices": ["correct", "resend-free", "divert", "drop"],
        "help": "late events correct their window (resend-free: unless seen before), go to a side table or are dropped",
    },
}
