import json
import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from quotelake.operators.messages import classify_messages, deduplicate_accepted_bars
from quotelake.plans import messages as queries
from quotelake.plans.messages_sql import (
    EXACT_DISTINCT_BARS_SQL,
    SORTED_DELIVERY_LAGS_SQL,
)
from tests.builders import (
    ABSENT,
    NOON,
    message,
    minutes,
    assign_offsets,
    make_payload,
    table,
)
from tests.support import collect_rows, sql_rows


def get_rejection_reasons(spark, messages, extra_rules=None):
    classified_df = classify_messages(
        table(spark, "price_messages", assign_offsets(messages)), extra_rules
    )
    return [row.rejection_reason for row in classified_df.collect()]


def test_highest_priority_violation_sets_rejection_reason(spark):
    violations = {
        "MALFORMED_JSON": {"adjusted_close": "9"},
        "MISSING_OR_INVALID_FIELD": {"event_id": None},
        "KEY_SYMBOL_MISMATCH": {"symbol": "acme"},
        "UNSUPPORTED_INTERVAL": {"interval": "1d"},
        "UNSUPPORTED_SOURCE": {"source": "other"},
        "NON_POSITIVE_PRICE": {"low": 0},
        "NEGATIVE_VOLUME": {"volume": -1},
        "INVALID_OHLC": {"high": 9.99},
        None: {},
    }
    messages, overrides = [], {}
    for violation in reversed(violations.values()):
        overrides |= violation
        messages.insert(0, message(make_payload(**overrides)))
    assert get_rejection_reasons(spark, messages) == list(violations)


def test_all_fields_except_adjusted_close_are_required(spark):
    fields = json.loads(make_payload())
    null_field_messages = [
        message(json.dumps(fields | {name: None})) for name in fields
    ]
    expected = [
        None if name == "adjusted_close" else "MISSING_OR_INVALID_FIELD"
        for name in fields
    ]
    assert get_rejection_reasons(spark, null_field_messages) == expected


def test_edge_case_payloads_are_classified_without_error(spark):
    # Synthetic, deliberately corrupted payloads.
    wrong_types = [{"high": "NaN"}, {"high": True}, {"volume": 1.0}, {"volume": 2**63}]
    wrong_types += [
        {"event_time": "just now"},
        {"event_time": ""},
        {"ingested_at": 1_790_000_000},
    ]
    blank_payloads = ["", " \n", "\xa0\v\f"]
    cases = {
        "MALFORMED_JSON": [
            "null",
            "5",
            "[]",
            make_payload()[:-1],
            *(make_payload(**overrides) for overrides in wrong_types),
        ],
        "MISSING_OR_INVALID_FIELD": [
            None,
            *blank_payloads,
            "{}",
            make_payload(close=ABSENT, Close=10),
        ],
        None: [
            make_payload(unparsed="x"),
            make_payload(volume=0, open=10),
            make_payload(adjusted_close=-1),
        ],
    }
    messages = [message(payload) for payloads in cases.values() for payload in payloads]
    assert get_rejection_reasons(spark, messages) == [
        reason for reason, payloads in cases.items() for _ in payloads
    ]


def test_message_without_key_is_accepted(spark):
    assert get_rejection_reasons(spark, [message(make_payload(), key=None)]) == [None]


def test_custom_validation_rules_are_applied(spark):
    extra_rules = {"FUTURE_BAR": col("event_time") > col("kafka_timestamp")}
    payloads = [
        make_payload(),
        make_payload(NOON + minutes(5)),
        make_payload(NOON + minutes(5), volume=-1),
    ]
    assert get_rejection_reasons(spark, map(message, payloads), extra_rules) == [
        None,
        "FUTURE_BAR",
        "NEGATIVE_VOLUME",
    ]


def test_deduplication_keeps_earliest_sent_valid_message(spark):
    messages = [
        message(make_payload(volume=1), sent=NOON + minutes(1)),
        message(make_payload(volume=2), kafka_partition=1),
        message(make_payload(volume=3, event_time="2026-09-22 23:30:00")),
        message(make_payload(volume=4)),
        message(make_payload(volume=-5), sent=NOON - minutes(1)),
    ]
    classified_df = classify_messages(
        table(spark, "price_messages", assign_offsets(messages))
    )
    bars_df = deduplicate_accepted_bars(classified_df)
    event_time = datetime(2026, 9, 22, 23, 30)
    assert collect_rows(bars_df, "volume", "event_time", "event_date") == [
        (3, event_time, event_time.date())
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    approx_rows = collect_rows(queries.approx_distinct_bars(spark, data_dir))
    exact_rows = sorted(sql_rows(EXACT_DISTINCT_BARS_SQL, data_dir))
    for actual, expected in zip(approx_rows, exact_rows, strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_approx_lag_quantiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    approx_rows = collect_rows(queries.approx_delivery_lag(spark, data_dir))
    exact_rows = sorted(sql_rows(SORTED_DELIVERY_LAGS_SQL, data_dir))
    for (hour, count, *quantiles, max_lag), (expected_hour, lags) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert (hour, count, max_lag) == (expected_hour, len(lags), lags[-1])
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count) + 1, count)
            assert lags[min_rank - 1] <= lag <= lags[max_rank - 1]
