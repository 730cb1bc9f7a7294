"""Heuristic quality rules after Rae et al. (2021), compiled from a table of thresholds into one projection.

Only built-in functions are used. Each text is split once, nothing is shuffled, and the work per text grows no
faster than sorting its words.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.binding import let
from tidemark.llm.columns import WORD_PATTERN, shingle, with_struct_fields, words

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = (
    *"a and are as at be by for from have in is it of on that the this to was with".split(),
    *"als auf das dem den der des die ein eine für im ist mit nicht sich und von zu".split(),
    *"au avec dans de du en est et la le les par pas pour que qui sur un une".split(),
    *"al con del el es las lo los no para por se su una y".split(),
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
_WINDOW_WORDS = 3
_POSITION_BITS = 31


@dataclass(frozen=True)
class Rule:
    """A text passes if one of its ``COUNTS``, as a percentage of another if ``per`` is given, is within the bounds."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self):
        if self.count not in COUNT_COLUMNS or self.per not in (*COUNT_COLUMNS, None):
            raise ValueError(f"rule {self.name!r} must use the counts {COUNT_COLUMNS}")

    def broken(self, counts: Column) -> Column:
        """Compares without dividing, so a value exactly on a bound passes, and so does a ratio of zero to zero."""
        value, unit = (
            (100 * counts[self.count], counts[self.per])
            if self.per
            else (counts[self.count], F.lit(1))
        )
        too_low = (
            F.lit(False) if self.at_least is None else value < self.at_least * unit
        )
        too_high = F.lit(False) if self.at_most is None else value > self.at_most * unit
        return too_low | too_high


BASE_RULES = (
    Rule("length", "n_words", at_least=50),
    Rule("repeated_words", "n_repeat_words", per="n_words", at_most=50),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=300, at_most=1200),
    Rule("symbols", "n_symbols", per="n_words", at_most=10),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=3),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=70),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=90),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=30),
)


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNTS`` of each ``text``, the names of its ``broken_rules``, and ``kept``: whether it broke none.

    A null text counts as empty: all its counts are zero. Every row is judged alone and whole, so repeated rows get
    equal verdicts and an empty table stays empty. Input columns with the names of these results are replaced.
    """
    return with_struct_fields(
        docs,
        _evaluate_text(F.col("text"), rules, stop_words),
        (*COUNT_COLUMNS, "broken_rules", "kept"),
    )


def filter_by_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that :func:`judge_documents` keeps, with their columns untouched."""
    return docs.filter(
        _evaluate_text(F.col("text"), rules, stop_words)["kept"].eqNullSafe(True)
    )


def _evaluate_text(
    text: Column, rules: Sequence[Rule], stop_words: Sequence[str]
) -> Column:
    def judged(counts: Column) -> Column:
        names = F.array(
            *[F.when(rule.broken(counts), rule.name) for rule in rules]
        ).cast("array<string>")
        broken = F.array_compact(names)
        return F.struct(
            *[counts[name].alias(name) for name in COUNT_COLUMNS],
            broken.alias("broken_rules"),
            (F.size(broken) == 0).alias("kept"),
        )

    return let(_compute_text_counts(F.coalesce(text, F.lit("")), stop_words), judged)


def _compute_text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    spellings = sorted(
        {spelling for word in stop_words for spelling in (word, word.capitalize())}
    )

    def counted(parts: Column) -> Column:
        sequence, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(sequence),
            "word_chars": F.length(F.concat_ws("", sequence)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(sequence),
            "n_stop_words": F.size(
                F.filter(sequence, lambda word: word.isin(spellings))
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"\A\s*+[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(
            *[counts[name].cast("long").alias(name) for name in COUNT_COLUMNS]
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        F.struct(words(text).alias("words"), worded_lines.alias("lines")), counted
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(sequence: Column) -> Column:
    """The number of words that lie in a window which occurs more than once.

    Sorting puts equal windows side by side. All are first sorted as numbers, a hash above a position, and only the
    few whose hash recurs are sorted again by their words.
    """

    def hashed(word: Column, start: Column) -> Column:
        following = [F.get(sequence, start + step) for step in range(1, _WINDOW_WORDS)]
        return F.shiftleft(
            F.xxhash64(F.concat(word, *following)), _POSITION_BITS
        ).bitwiseOR(start)

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            shingle(sequence, start, _WINDOW_WORDS).alias("words"), start.alias("start")
        )

    def covered(starts: Column) -> Column:
        gains = F.transform(
            starts,
            lambda start, at: F.least(
                start - F.get(starts, at - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    firsts = F.slice(
        sequence, 1, F.greatest(F.size(sequence) - _WINDOW_WORDS + 1, F.lit(0))
    )
    suspects = _find_duplicates(
        F.transform(firsts, hashed), lambda number: F.shiftright(number, _POSITION_BITS)
    )
    repeated = _find_duplicates(
        F.transform(suspects, spelled), lambda window: window["words"]
    )
    return let(F.sort_array(repeated["start"]), covered)


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values that share their key with another. The key must be what they sort by first."""

    def with_twin(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda one, at: key(one).isin(
                [key(F.get(ordered, at + step)) for step in (-1, 1)]
            ),
        )

    return let(F.sort_array(values), with_twin)
