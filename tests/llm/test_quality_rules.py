import random
import re
from collections import Counter

import pytest

from tests.llm.texts import (
    TEXTS_SCHEMA,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.rows import assert_rows, read_input_rows
from tidemark.llm.quality_rules import (
    Rule,
    evaluate_quality_rules,
    filter_by_quality_rules,
)
from tidemark.llm.queries import quality_rule_verdicts

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def base_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(table):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "ab",
        "A",
        "#",
        "<é>",
        "\U0001f600",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        " ",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(80))))
        for doc_id in range(600)
    ]
    rows += [*make_edge_case_rows(), (700, "a bc d ab c d"), (701, "again " * 50_000)]
    evaluated = evaluate_quality_rules(table(TEXTS_SCHEMA, rows)).select(
        "doc_id", *BASE_COUNTS
    )
    assert_rows(evaluated, [(doc_id, *base_counts(text)) for doc_id, text in rows])


def test_each_rule_rejects_violating_documents(table):
    rng = random.Random(2)
    lines = [generate_prose(rng, 12) for _ in range(10)]
    repeated_phrase = generate_prose(rng, 15)
    # The low-quality texts are synthetic.
    expected = {
        generate_prose(rng, 50): [],
        generate_prose(rng, 49): ["length"],
        f"{repeated_phrase} x {generate_prose(rng, 28)} y {repeated_phrase}": [],
        f"{repeated_phrase} x {generate_prose(rng, 27)} y {repeated_phrase}": [
            "repeated_words"
        ],
        generate_prose(rng, 60) + " " + "x" * 600: ["word_length"],
        generate_prose(rng, 60) + " ###$$$&&&": ["symbols"],
        generate_prose(rng, 60).upper(): ["stop_words"],
        generate_prose(rng, 60) + "\nmore" * 9: ["repeated_lines"],
        "\n".join(f" - {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}… \r" for line in lines): ["ellipsis_lines"],
        None: ["length"],
    }
    evaluated = evaluate_quality_rules(
        table(TEXTS_SCHEMA, enumerate(expected))
    ).collect()
    assert {row.text: row.broken_rules for row in evaluated} == expected
    assert all(row.kept == (not row.broken_rules) for row in evaluated)


def test_supports_custom_rules(table):
    docs = table(TEXTS_SCHEMA, [(1, "uno due"), (2, "tre quattro")])
    rules = [Rule("stop_words", "n_stop_words", per="n_words", at_least=50)]
    assert_rows(
        filter_by_quality_rules(docs, rules, stop_words=["uno"]), [(1, "uno due")]
    )
    assert filter_by_quality_rules(docs, rules=[]).count() == 2
    with pytest.raises(ValueError, match="must use"):
        Rule("vowels", "n_vowels")


def test_conflicting_columns_are_overwritten_by_evaluation_and_preserved_by_filter(
    table,
):
    docs = table(TEXTS_SCHEMA, [(1, generate_prose(random.Random(3), 60))]).selectExpr(
        "*", "'mine' AS kept", "-1 AS N_WORDS"
    )
    assert_rows(evaluate_quality_rules(docs).select("kept", "n_words"), [(True, 60)])
    assert filter_by_quality_rules(docs).collect() == docs.collect()


def test_empty_input_returns_no_rows(table):
    assert evaluate_quality_rules(table(TEXTS_SCHEMA, [])).collect() == []


def test_query_is_single_pass_without_shuffles_or_python_udfs(spark, small_dir, capsys):
    quality_rule_verdicts(spark, small_dir).filter("kept").explain("formatted")
    plan = capsys.readouterr().out
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("split(") == 1


def test_query_keeps_high_quality_documents_that_pass_base_rules(spark, medium_dir):
    verdicts = {
        row.doc_id: row for row in quality_rule_verdicts(spark, medium_dir).collect()
    }
    for row in read_input_rows(medium_dir, "documents"):
        counts = base_counts(row["text"])
        assert verdicts[row["doc_id"]][1:7] == (
            *counts,
            counts[0] < 50 or 2 * counts[4] > counts[0],
        )
    for row in read_input_rows(medium_dir, "labels"):
        verdict = verdicts[row["doc_id"]]
        assert verdict.kept == (row["quality"] == 1 and not verdict.base_failed)
