"""Fuzz JSON validation with thousands of corrupted inputs, using Python's parser as the reference.

All inputs are synthetic and deliberately corrupted.
"""

import json
from collections import Counter
from random import Random

from quotelake.operators.documents import flatten_series
from quotelake.operators.manifests import (
    COUNT_KEY_TO_DATASET,
    REQUIRED_OBJECTS,
    validate_manifests,
)
from quotelake.operators.messages import classify_messages
from quotelake.operators.topic_health import profile_payload_schema_drift
from quotelake.schemas import PRICES
from tests.builders import (
    AS_OF,
    make_manifest,
    message,
    assign_offsets,
    make_observation,
    make_payload,
    table,
)
from tests.support import sort_rows, collect_rows

EDGE_CASE_STRINGS = ["", "7", 'a" b', "[{}]", "{}"]
EDGE_CASE_VALUES = [
    None,
    True,
    0,
    -7,
    1.5,
    2**64,
    *EDGE_CASE_STRINGS,
    [],
    [{}],
    {"a": [1]},
    {},
]
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def make_corrupted_copies(text, count=2000, spare=()):
    """Return copies of a JSON string with fields randomly dropped or replaced.

    Values under ``spare`` keys are never replaced, but may be dropped. Some copies are truncated.
    """
    rng = Random(11)

    def mutate(value):
        if rng.random() < 0.06:
            return rng.choice(EDGE_CASE_VALUES)
        if isinstance(value, list):
            return [mutate(element) for element in value]
        if isinstance(value, dict):
            keys = [
                key
                for key in rng.sample(list(value), len(value))
                if rng.random() > 0.03
            ]
            return {
                key: value[key] if key in spare else mutate(value[key]) for key in keys
            }
        return value

    documents = (
        json.dumps(mutate(json.loads(text)), indent=n % 2 or None) for n in range(count)
    )
    return [doc[: rng.randrange(1, len(doc) * 20)] for doc in documents]


def as_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_typed_field(value, key, expected_type):
    """Return a JSON object's field if it has exactly the expected type, otherwise None."""
    field = value.get(key) if isinstance(value, dict) else None
    return field if type(field) is expected_type else None


def test_message_parsing_matches_python_parser(spark):
    def is_malformed(fields):
        if fields is None:
            return True
        prices = [fields.get(name) for name in (*PRICES, "adjusted_close")]
        volume = fields.get("volume")
        is_valid_volume = volume is None or (type(volume) is int and volume < 2**63)
        return not is_valid_volume or any(
            type(p) not in (int, float) for p in prices if p is not None
        )

    payloads = make_corrupted_copies(
        make_payload(extra={"a": 1}), spare=("event_time", "ingested_at")
    )
    messages_df = table(spark, "price_messages", assign_offsets(map(message, payloads)))
    objects = list(map(as_object, payloads))

    actual = collect_rows(classify_messages(messages_df), "kafka_offset", "malformed")
    assert actual == list(enumerate(map(is_malformed, objects)))

    members = (member for fields in objects if fields for member in fields.items())
    type_counts = Counter(
        (name, JSON_TYPES.get(type(value), "number")) for name, value in members
    )
    actual = collect_rows(
        profile_payload_schema_drift(messages_df), "field", "json_type", "messages"
    )
    assert actual == sorted((*member, count) for member, count in type_counts.items())


def test_manifest_validation_matches_python_parser(spark):
    def get_expected_verdict(fields):
        if fields is None:
            return "UNREADABLE"
        if fields.get("as_of") != str(AS_OF):
            return "AS_OF_MISMATCH"
        for name, error_code in zip(
            COUNT_KEY_TO_DATASET, ("NO_PRICE_COUNT", "NO_OBSERVATION_COUNT")
        ):
            if get_typed_field(fields.get("counts"), name, int) in (None, 2**64):
                return error_code
        listed_objects = get_typed_field(fields, "objects", dict) or {}
        return (
            "READY"
            if set(REQUIRED_OBJECTS) <= set(listed_objects)
            else "MISSING_OBJECTS"
        )

    bodies = make_corrupted_copies(make_manifest())
    rows = [{"bucket_name": text, "as_of": AS_OF, "body": text} for text in bodies]
    actual_df = validate_manifests(table(spark, "audit_manifests", rows))
    expected = [(text, get_expected_verdict(as_object(text))) for text in bodies]
    assert collect_rows(actual_df, "bucket_name", "verdict") == sorted(expected)


def test_series_flattening_matches_python_parser(spark):
    entry = {
        "metadata": {"title": "A"},
        "observations": [make_observation(), make_observation("2026-08-01")],
    }
    bodies = make_corrupted_copies(
        json.dumps({"A": entry, "b": entry}), spare=("date",)
    )

    expected = []
    for doc_id, entries in enumerate(map(as_object, bodies)):
        if entries and all(
            series is None or isinstance(series, dict) for series in entries.values()
        ):
            for key, series in entries.items():
                observations = enumerate(
                    get_typed_field(series, "observations", list) or [], 1
                )
                expected += [
                    (doc_id, key, pos, get_typed_field(item, "date", str))
                    for pos, item in observations
                ]

    rows = [{"document_id": doc_id, "body": text} for doc_id, text in enumerate(bodies)]
    actual_df = flatten_series(table(spark, "series_documents", rows))
    assert collect_rows(
        actual_df, "document_id", "series_key", "position", "date"
    ) == sort_rows(expected)
