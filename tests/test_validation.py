"""Payload validation tests. All payloads are synthetic, and many are intentionally corrupted."""

import hashlib
import json
import random

import pytest

from tests.odd_tables import AMOUNTS, OUTLIER_TIMESTAMPS, IDS, EVENT_TYPES
from tests.rows import assert_rows
from tidemark.contract import EVENT_CONTRACT, STRING, ContractField
from tidemark.functions.times import EARLIEST_MS, LATEST_MS
from tidemark.operators.validation import (
    encode_events,
    explode_payload_fields,
    valid_events,
    validate,
)
from tidemark.schemas import EVENT_COLUMNS, EVENT_SCHEMA

VALID_PAYLOAD = (
    '{"schemaVersion":1,"entityId":"u-1","amount":12.5,"eventType":2,"timestamp":1000}'
)

MALFORMED = "malformed JSON"
BAD_VERSION = "missing/invalid schemaVersion"
BAD_ENTITY = "missing/non-string entityId"
BAD_AMOUNT = "missing/non-numeric amount"
BAD_TYPE = "missing/non-int eventType"
BAD_TIME = "missing/non-numeric timestamp"

PAYLOAD_MUTATIONS = [
    ("12.5", "-12", None),
    ("12.5", "1.25E+1", None),
    ("12.5", "1" + "0" * 45, None),
    ('"u-1"', '""', None),
    ("1000", '1000,"extra":true', None),
    ("1000", "1000.9", None),
    ("1000", str(LATEST_MS), None),
    ("1000", str(EARLIEST_MS), None),
    (":2,", ":-2147483648,", None),
    ("}", "} and more", None),
    ("12.5", '"x","amount":1', None),
    ("12.5", '12.5,"amount":"x"', BAD_AMOUNT),
    ("schemaVersion", "version", BAD_VERSION),
    (":1,", ':"1",', BAD_VERSION),
    (":1,", ":1.0,", BAD_VERSION),
    (":1,", ":1e0,", BAD_VERSION),
    (":1,", ":-2,", "unknown schemaVersion -2 (this job speaks v1)"),
    ('"u-1"', "7", BAD_ENTITY),
    ('"u-1","amount"', 'null,"amt"', BAD_ENTITY),
    ("amount", "amt", BAD_AMOUNT),
    ("amount", "Amount", BAD_AMOUNT),
    ("12.5", '"12.5"', BAD_AMOUNT),
    ("12.5", "true", BAD_AMOUNT),
    ('"amount":12.5', '"inner":{"amount":12.5}', BAD_AMOUNT),
    (":2,", ":2.0,", BAD_TYPE),
    (":2,", ":2147483648,", BAD_TYPE),
    ("1000", "null", BAD_TIME),
    ("1000", str(LATEST_MS + 1), BAD_TIME),
    ("1000", str(EARLIEST_MS - 1), BAD_TIME),
    ("1000", "1e300", BAD_TIME),
    ("}", "", MALFORMED),
    ("}", ",}", MALFORMED),
    ("12.5", "NaN", MALFORMED),
    ("12.5", "012", MALFORMED),
    ("u-1", "u\t1", MALFORMED),
    ('"', "'", MALFORMED),
    (VALID_PAYLOAD, " \n", BAD_VERSION),
    (VALID_PAYLOAD, f"[{VALID_PAYLOAD}]", BAD_VERSION),
    (VALID_PAYLOAD, "7up", BAD_VERSION),
]


@pytest.fixture
def payloads(table):
    return lambda texts: table("payload string", [(text,) for text in texts])


def test_reject_reason_is_first_failed_rule(payloads):
    expected = {
        VALID_PAYLOAD.replace(old, new): reason
        for old, new, reason in PAYLOAD_MUTATIONS
    } | {None: MALFORMED}
    assert (
        dict(validate(payloads(expected)).select("payload", "reason").collect())
        == expected
    )


def parse_top_level_fields(text: str) -> dict | None:
    """Return the top-level fields using Python's JSON parser, or None if the JSON is malformed."""
    text = text.lstrip(" \t\r\n")
    try:
        value = (
            json.JSONDecoder(parse_constant=int).raw_decode(text)[0] if text else None
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else {}


def json_type_name(value: object) -> str:
    if type(value) is int and -(2**31) <= value < 2**31:
        return "int32"
    type_names = {
        int: "number",
        float: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    return type_names.get(type(value), "null")


def reference_validate(text: str) -> str | tuple:
    """Validate a payload in pure Python and return the reject reason, or the decoded event if it is valid."""
    if (fields := parse_top_level_fields(text)) is None:
        return MALFORMED
    version, entity, amount, event_type, ts = map(fields.get, json.loads(VALID_PAYLOAD))
    numeric_types = ("int32", "number")
    rules = [
        (json_type_name(version) == "int32", BAD_VERSION),
        (version == 1, f"unknown schemaVersion {version} (this job speaks v1)"),
        (json_type_name(entity) == "string", BAD_ENTITY),
        (json_type_name(amount) in numeric_types, BAD_AMOUNT),
        (json_type_name(event_type) == "int32", BAD_TYPE),
        (
            json_type_name(ts) in numeric_types and EARLIEST_MS <= ts < LATEST_MS + 1,
            BAD_TIME,
        ),
    ]
    return next((reason for passed, reason in rules if not passed), None) or (
        entity,
        float(amount),
        event_type,
        int(ts),
    )


@pytest.fixture(scope="module")
def mutants():
    rng = random.Random(3)
    fragments = [
        *'{}[]",:.-+eE019 \n\\é',
        "",
        "null",
        "true",
        "\\u00e9",
        "9" * 9,
        '"amount":3,',
        '"x":{"y":[]},',
    ]

    def mutate_payload() -> str:
        text = VALID_PAYLOAD
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(fragments)
                + text[pos + rng.choice([0, 0, 1, 4]) :]
            )
        return text

    return {mutate_payload() for _ in range(30_000)}


def test_validation_results_match_python_parser(payloads, mutants):
    validated_rows = (
        validate(payloads(mutants))
        .select("payload", "reason", *EVENT_COLUMNS)
        .collect()
    )
    results = {text: reason or tuple(event) for text, reason, *event in validated_rows}
    assert {
        text: result
        for text, result in results.items()
        if result != reference_validate(text)
    } == {}
    assert len(results) == len(mutants) and len(set(results.values())) > 200


def test_field_types_match_python_parser(payloads, mutants):
    expected = [
        (text, name, json_type_name(value))
        for text in mutants
        for name, value in (parse_top_level_fields(text) or {}).items()
    ]
    assert_rows(
        explode_payload_fields(payloads(mutants)).select(
            "payload", "member_name", "json_type"
        ),
        expected,
    )


def test_numbers_of_any_length_decode_to_nearest_double(payloads):
    rng = random.Random(13)

    def generate_digits() -> int:
        return rng.randrange(10 ** rng.randint(1, 25))

    numbers = ["1e999", "-0.0", "9007199254740993", "0." + "0" * 37 + "1"]
    numbers += [
        f"{generate_digits()}{rng.choice(['', f'.{generate_digits()}'])}{rng.choice(['', '', 'e-7'])}"
        for _ in range(3000)
    ]
    texts = [
        space + VALID_PAYLOAD.replace("12.5", number)
        for number in numbers
        for space in ("", " ")
    ]
    assert_rows(
        valid_events(payloads(texts)).select("amount"),
        [(float(number),) for number in numbers] * 2,
    )


def test_field_names_have_no_length_limit(payloads):
    names = [
        "n" * 50_000,
        "n" * 50_001,
        "\U0001f600" * 25_001,
        "\\u00e9" * 60_000,
        '\\"{' * 40_000,
    ]
    names += [
        "n" * 60_000 + invalid_suffix for invalid_suffix in ("\\x", "\\u12", "\t", '"')
    ]
    extra_fields = [
        template % name
        for name in names
        for template in ('"%s":1', '"inner":[{"%s":1}]')
    ]
    texts = [VALID_PAYLOAD.replace("1000", f"1000,{field}") for field in extra_fields]
    validated_rows = (
        validate(payloads(texts)).select("payload", "reason", *EVENT_COLUMNS).collect()
    )
    results = {text: reason or tuple(event) for text, reason, *event in validated_rows}
    assert [results[text] for text in texts] == [
        reference_validate(text) for text in texts
    ]
    long_names_df = (
        explode_payload_fields(payloads(texts[:4]))
        .filter("length(member_name) > 20")
        .select("member_name")
    )
    assert_rows(
        long_names_df, [(names[0],), (hashlib.sha256(names[1].encode()).hexdigest(),)]
    )


def test_deep_nesting_and_long_numbers_are_not_malformed(payloads):
    nested_array = "[" * 1001 + '"]"' + "]" * 1001
    nested_object = '{"amount":' * 12_000 + "1" + "}" * 12_000
    mutations = [
        ("}", f',"extra":{nested_array}}} ]', 12.5),
        ("{", f'{{"extra":{nested_object},', 12.5),
        ("}", f',"extra":{"7" * 1001}}}', 12.5),
        ("12.5", "12.5" + "0" * 1000 + "1", 12.5),
        ("12.5", "-" + "9" * 1001, float("-inf")),
        ("12.5", f'{nested_array},"am\\u006funt":3', 3.0),
        ("12.5", nested_object, BAD_AMOUNT),
        (":2,", f":2.{'0' * 1001},", BAD_TYPE),
        ("}", f',"extra":{nested_array.replace("[[", "[1[", 1)}}}', MALFORMED),
        ("}", f',"extra":{nested_object.replace("1", "01")}}}', MALFORMED),
        ("}", f',"extra":{nested_array[:-1]}}}}}', MALFORMED),
        (VALID_PAYLOAD, nested_array, BAD_VERSION),
    ]
    expected = {
        VALID_PAYLOAD.replace(old, new): result for old, new, result in mutations
    }
    results = {
        row.payload: row.reason or row.amount
        for row in validate(payloads(expected)).collect()
    }
    assert [results[text] for text in expected] == list(expected.values())


def test_validation_leaves_session_config_unchanged(spark, payloads):
    validate(payloads([VALID_PAYLOAD])).collect()
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_decodes_payload_with_many_extra_fields(payloads):
    wide_payload = json.dumps(
        {f"{name}{i}": i for name in IDS for i in range(9)} | json.loads(VALID_PAYLOAD)
    )
    assert_rows(valid_events(payloads([wide_payload])), [("u-1", 12.5, 2, 1000)])


def test_unpaired_surrogates_do_not_fail_job(payloads):
    surrogate_fields = r'"\ud800":1,"\uD801":2,"\udc00":3'
    texts = [
        VALID_PAYLOAD.replace("12.5", f"{{{surrogate_fields}}}"),
        VALID_PAYLOAD.replace(
            '"u-1"', rf'"\ud83d\ude00\\ud800\\\ud800",{surrogate_fields}'
        ),
    ]
    expected = [("u-1", BAD_AMOUNT), ("\U0001f600\\ud800\\\ufffd", None)]
    assert_rows(validate(payloads(texts)).select("entity_id", "reason"), expected)
    assert len(explode_payload_fields(payloads(texts)).collect()) == 11


def test_event_encoding_round_trips(table):
    rng = random.Random(4)
    ids = [*IDS, "\x00\x1f\x7f", '","amount":1,"', "}", "/ "]
    events = [
        (entity, amount, rng.choice(EVENT_TYPES), rng.choice(OUTLIER_TIMESTAMPS))
        for entity in ids
        for amount in AMOUNTS
    ]
    assert_rows(
        valid_events(encode_events(table(EVENT_SCHEMA, events))).select(*EVENT_COLUMNS),
        events,
    )


def test_encoding_is_compact_with_minimal_escaping(table):
    messages = encode_events(
        table(EVENT_SCHEMA, [(entity, 12.5, 2, 1000) for entity in (None, 'é/"\n')])
    )
    assert_rows(
        messages,
        [
            (None, VALID_PAYLOAD.replace('"u-1"', "null")),
            ('é/"\n', VALID_PAYLOAD.replace("u-1", 'é/\\"\\n')),
        ],
    )


def test_next_contract_version_requires_new_field(payloads):
    contract = EVENT_CONTRACT.next_version(ContractField("unit", STRING, "unit"))
    v2_payload = VALID_PAYLOAD.replace(":1,", ":2,")
    validated_df = validate(
        payloads([VALID_PAYLOAD, v2_payload, v2_payload.replace("}", ',"unit":"ct"}')]),
        contract,
    )
    expected = [
        (None, "unknown schemaVersion 1 (this job speaks v2)"),
        (None, "missing/non-string unit"),
        ("ct", None),
    ]
    assert_rows(validated_df.select("unit", "reason"), expected)


def test_alias_is_used_only_when_field_is_missing(payloads):
    texts = [
        VALID_PAYLOAD.replace('"amount"', new)
        for new in ('"amt"', '"amount":1,"amt"', '"amount":null,"amt"')
    ]
    validated_df = validate(
        payloads(texts), EVENT_CONTRACT.relaxed("amount", alias="amt")
    )
    assert_rows(
        validated_df.select("amount", "patched"),
        [(12.5, True), (1.0, False), (None, False)],
    )


def test_relaxing_unknown_field_raises():
    with pytest.raises(ValueError, match="no member 'amt'"):
        EVENT_CONTRACT.relaxed("amt", default="0")
