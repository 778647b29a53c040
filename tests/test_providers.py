import traceback
from datetime import datetime
from uuid import uuid4

import pandas as pd
import pytest

from quotelake.errors import ProviderError, RunRefused
from quotelake.operators.bars import normalize_bars, standardize_bars
from quotelake.operators.documents import flatten_series, profile_series
from quotelake.sources.providers import fetch_bars, fetch_series
from tests import fake_providers
from tests.builders import AS_OF, table
from tests.fake_providers import API_KEY
from tests.support import collect_rows


def make_symbol_scope(spark, *names):
    return table(spark, "symbol_scope", [{"symbol": name} for name in names])


def series(spark, *names):
    return table(spark, "series_scope", [{"series_id": name} for name in names])


def test_fetches_one_year_of_bars_once_per_symbol(spark, tmp_path):
    def recording_client(symbol, **kwargs):
        (tmp_path / f"{symbol}.{uuid4()}").touch()
        return fake_providers.bars(symbol, **kwargs)

    scope = make_symbol_scope(spark, "ACME", " acme", "BOLT")
    responses_df = fetch_bars(
        scope, recording_client, AS_OF, extra_columns={"stock_splits": "double"}
    )
    normalized_df = normalize_bars(standardize_bars(responses_df, "1d"))

    assert collect_rows(
        normalized_df,
        "symbol",
        "row_no",
        "event_time",
        "adjusted_close",
        "stock_splits",
    ) == [
        (symbol, *row, 0.0)
        for symbol in ("ACME", "BOLT")
        for row in [
            (1, datetime(2025, 9, 25, 4), 2.4),
            (2, datetime(2026, 9, 25, 4), None),
        ]
    ]
    assert len(set(collect_rows(responses_df, "fetch_id"))) == 2
    assert sorted(path.stem for path in tmp_path.iterdir()) == ["ACME", "BOLT"]


def test_five_minute_responses_may_omit_timezone_and_adjusted_close(spark):
    responses_df = fetch_bars(
        make_symbol_scope(spark, "ACME"), fake_providers.bars, AS_OF, "5m"
    )
    normalized_df = normalize_bars(standardize_bars(responses_df, "5m"))
    assert collect_rows(normalized_df, "event_time", "adjusted_close") == [
        (datetime(2026, 9, 12, 14), None),
        (datetime(2026, 9, 25, 14), None),
    ]


def test_fetches_five_sessions_in_holiday_week(spark):
    def holiday_client(symbol, *, start, end, **_):
        trading_days = pd.bdate_range(start, end, inclusive="left").drop("2026-09-23")
        return pd.DataFrame({"Close": 1.0}, trading_days + pd.Timedelta(hours=10))

    responses_df = fetch_bars(
        make_symbol_scope(spark, "ACME"), holiday_client, AS_OF, "5m"
    )
    expected = (f"2026-09-{day} 10:00:00" for day in (18, 21, 22, 24, 25))
    assert collect_rows(responses_df, "row_no", "datetime") == list(
        enumerate(expected, 1)
    )


def test_empty_response_fails_run(spark):
    with pytest.raises(RunRefused, match="GONE"):
        fetch_bars(make_symbol_scope(spark, "ACME", "GONE"), fake_providers.bars, AS_OF)


def test_fetches_series_vintage_for_as_of_date(spark):
    documents_df = fetch_series(
        series(spark, "rate", "RATE"), fake_providers.series, API_KEY, AS_OF
    )
    date_cols = ("date", "realtime_start", "realtime_end")
    observations = collect_rows(flatten_series(documents_df), "series_key", *date_cols)
    assert observations == [("RATE", "2025-09-25", "2026-09-25", "2026-09-25")]
    assert collect_rows(profile_series(documents_df), "title", "missing_markers") == [
        ("About RATE", 1)
    ]


@pytest.mark.parametrize(
    "name, problem", [("BUSY", "HTTP 429"), ("DOWN", "ConnectionError")]
)
def test_failed_request_raises_without_leaking_api_key(spark, name, problem):
    with pytest.raises(ProviderError, match=f"{problem}.*{name}") as exc_info:
        fetch_series(series(spark, "RATE", name), fake_providers.series, API_KEY, AS_OF)
    assert API_KEY not in "".join(traceback.format_exception(exc_info.value))
