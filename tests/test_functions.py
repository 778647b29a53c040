import json
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import lit, struct

from quotelake.functions.identity import event_id, observation_id
from quotelake.functions.json_text import (
    canonical_json,
    member_types,
    parse_json_strict,
)
from quotelake.functions.text import normalize_identifier, parse_number, strip_space
from quotelake.functions.times import (
    timestamp_literal,
    iso_utc,
    localize,
    parse_day,
    to_utc,
    utc_date,
)
from tests.builders import sha256
from tests.support import evaluate_column_function, to_naive_utc


def test_strip_space_trims_all_unicode_whitespace(spark):
    texts = [f"{chr(code)}a b{chr(code) * 2}" for code in (*range(0x3001), 0xFEFF)]
    assert evaluate_column_function(spark, strip_space, texts) == [
        text.strip() for text in texts
    ]


def test_normalize_identifier_trims_and_uppercases(spark):
    names = ["", " \t\n\xa0", "brk.b\n", " crème", "straße"]
    assert evaluate_column_function(spark, normalize_identifier, names) == [
        "",
        "",
        "BRK.B",
        "CRÈME",
        "STRASSE",
    ]


def test_numbers_are_parsed_strictly(spark):
    valid = {
        "5": 5,
        " -1.50 ": -1.5,
        "+.5": 0.5,
        "7.": 7,
        "1.7596E+02": 175.96,
        "1e-999": 0,
    }
    invalid = [
        None,
        "",
        ".",
        "1.5d",
        "NaN",
        "inf",
        "1e999",
        "1,204.5",
        "0x10",
        "1\n",
        "\t1",
        "٣",
    ]
    assert evaluate_column_function(spark, parse_number, valid) == list(valid.values())
    assert set(evaluate_column_function(spark, parse_number, invalid)) == {None}


def test_dates_are_parsed_strictly(spark):
    valid = ["0001-01-01", "1582-10-10", "2024-02-29", "9999-12-31"]
    invalid = [None, "2026-9", "2026-9-01", "2026-02-29", "0000-01-01"]
    invalid += ["2026-09-01\n", "2026-09-01T"]
    expected = [*map(date.fromisoformat, valid), *[None] * len(invalid)]
    assert evaluate_column_function(spark, parse_day, [*valid, *invalid]) == expected


def test_timestamps_are_parsed_strictly(spark):
    valid = {
        "2026-09-22": datetime(2026, 9, 22),
        "2026-09-22 16:00:00": datetime(2026, 9, 22, 16),
        "2026-09-22T16:00:00.1Z": datetime(2026, 9, 22, 16, 0, 0, 100_000),
        "2026-09-22 16:00:00-04:00": datetime(2026, 9, 22, 20),
        "2026-09-22T00:00:00.000001+05:45": datetime(2026, 9, 21, 18, 15, 0, 1),
    }
    suffixes = (
        "Z",
        " 16:00",
        " 24:00:00",
        " 23:59:60",
        " 16:00:00.1234567",
        " 16:00:00-04",
    )
    suffixes += (" 16:00:00+25:00", " 16:00:00 UTC", " 16:00:00Z\n")
    invalid = [
        None,
        "",
        "now",
        "2026-02-30",
        *(f"2026-09-22{suffix}" for suffix in suffixes),
    ]
    assert evaluate_column_function(spark, to_utc, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize("zone", ["America/New_York", "Australia/Sydney"])
def test_localize_returns_null_for_nonexistent_or_ambiguous_dst_times(spark, zone):
    def get_expected_utc(local_time):
        first, second = (
            local_time.replace(tzinfo=ZoneInfo(zone), fold=fold) for fold in (0, 1)
        )
        return to_naive_utc(first) if first.utcoffset() == second.utcoffset() else None

    dst_transitions = ((3, 8), (4, 5), (10, 4), (11, 1))
    local_times = [
        datetime(2026, month, day, tzinfo=UTC) + timedelta(minutes=offset)
        for month, day in dst_transitions
        for offset in range(-1500, 1800, 15)
    ]
    actual = evaluate_column_function(
        spark, lambda local_time: localize(local_time, zone), local_times, "timestamp"
    )
    assert actual == [get_expected_utc(local_time) for local_time in local_times]
    assert None in actual


def test_timestamp_formatting_and_date_extraction_use_utc(spark):
    timestamps = [
        datetime(2026, 9, 22, 23, 59, 59, tzinfo=UTC),
        datetime(2026, 10, 4, 2, 15, 0, 100, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
        datetime(987, 1, 2, tzinfo=UTC),
    ]
    assert evaluate_column_function(spark, iso_utc, timestamps, "timestamp") == [
        ts.isoformat() for ts in timestamps
    ]
    assert evaluate_column_function(spark, utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


def test_timestamp_literal_requires_time_zone(spark):
    with pytest.raises(ValueError, match="no time zone"):
        timestamp_literal(datetime(2026, 9, 22))


def test_event_id_is_independent_of_timestamp_format(spark):
    suffixes = (" 16:00:00-04:00", "T20:00:00.000Z", "T20:00:00.1Z")
    timestamps = [*(f"2026-09-22{suffix}" for suffix in suffixes), None]
    ids = evaluate_column_function(
        spark, lambda text: event_id(lit("ACME"), lit("5m"), to_utc(text)), timestamps
    )
    expected_id = sha256("yfinance|ACME|5m|2026-09-22T20:00:00+00:00")
    assert ids == [
        expected_id,
        expected_id,
        sha256("yfinance|ACME|5m|2026-09-22T20:00:00.100000+00:00"),
        None,
    ]


def test_observation_id_is_unique_per_vintage(spark):
    def build_id(start_date):
        return observation_id(
            lit("RATE"), lit(date(2026, 9, 1)), start_date, lit(date.max)
        )

    start_dates = [date(2026, 9, 2), date(2026, 10, 2)]
    expected = [
        sha256(f"fred|RATE|2026-09-01|{start_date}|9999-12-31")
        for start_date in start_dates
    ]
    assert evaluate_column_function(spark, build_id, start_dates, "date") == expected


def test_parse_json_strict_requires_single_complete_value(spark):
    # Synthetic, deliberately malformed JSON.
    suffixes = (" x", "}", ',"b":2', '{"a":2}', ',"b":null}} x')
    malformed = [
        None,
        "",
        "null",
        "[]",
        '{"a":1',
        "{'a':1}",
        '{"a":"1"}',
        '{"a":1,"b":NaN}',
    ]
    malformed += [f'{{"a":1}}{suffix}' for suffix in suffixes]
    parsed = evaluate_column_function(
        spark,
        lambda t: parse_json_strict(t, "struct<a: int>"),
        [' {"a": 1}\n', *malformed],
    )
    assert parsed == [(1,), *[None] * len(malformed)]


def test_member_types_reports_quoted_values_as_strings(spark):
    values = ["5", 5, 1e300, "true", True, "{}", {}, "[]", [], "", None]
    types = "string number number string boolean string object string array string null".split()
    payload = json.dumps(dict(enumerate(values)))
    expected = [(str(key), json_type) for key, json_type in enumerate(types)]
    assert evaluate_column_function(spark, member_types, [payload, "[1]"]) == [
        expected,
        None,
    ]


def test_canonical_json_sorts_keys_and_uses_minimal_escaping(spark):
    text = "".join(map(chr, range(0x100))) + ' 😀 \\u001F \\\x1f\x1f "'
    value = {
        "z": text,
        "m": {"b": 1, "a": None},
        "a": [{"y": None, "x": 2}, None],
        "n": None,
    }
    df = spark.createDataFrame(
        [value],
        "z string, m map<string, int>, a array<struct<y int, x int>>, n struct<k int>",
    )
    (serialized,) = df.select(canonical_json(struct("*"), df.schema)).first()
    assert serialized == json.dumps(
        value, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
