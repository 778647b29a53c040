"""Fetch provider data on the executors, using caller-supplied clients.

Responses are materialized in the shared workspace as they arrive, so rereading the result does
not repeat any requests. ``parallel_requests`` limits the load on the provider.
"""

import json
import time
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quotelake.errors import ProviderError
from quotelake.operators.bars import standard_header
from quotelake.operators.selection import require_all_symbols, get_scope_names
from quotelake.scaling.running import with_global_row_number
from quotelake.schemas import (
    DAILY,
    FIVE_MINUTES,
    PROVIDER_VALUES_SCHEMA,
    WINDOW_DAYS,
    Schema,
    to_ddl,
    get_response_schema,
)
from quotelake.workspace import materialize

# Default lookback per interval. Two weeks cover five trading sessions even with holidays.
LOOKBACK_DAYS = {DAILY: WINDOW_DAYS, FIVE_MINUTES: 13}
INTRADAY_SESSIONS = 5


class BarClient(Protocol):
    """A client that returns one symbol's bars from ``start`` (inclusive) to ``end`` (exclusive).

    Timestamps are in the DataFrame's index, or in a ``Date`` or ``Datetime`` column.
    """

    def __call__(
        self, symbol: str, *, interval: str, start: date, end: date, auto_adjust: bool
    ) -> pd.DataFrame: ...


class Response(Protocol):
    """The minimal HTTP response interface shared by common client libraries."""

    status_code: int

    def json(self) -> Any: ...


# Makes a GET request to a path of the provider's API, with query parameters.
SeriesClient = Callable[[str, dict[str, str]], Response]


def fetch_bars(
    scope: DataFrame,
    client: BarClient,
    as_of: date,
    interval: str = DAILY,
    *,
    lookback_days: int | None = None,
    extra_columns: Schema | None = None,
    parallel_requests: int | None = None,
) -> DataFrame:
    """Fetch each configured symbol's unadjusted bars through ``as_of``, as a response table.

    Raises ``RunRefused`` if a response is empty. ``extra_columns`` are kept in addition to
    the prices. Without ``lookback_days``, five-minute responses are limited to each symbol's last
    five trading sessions.
    """
    start = as_of - timedelta(
        LOOKBACK_DAYS[interval] if lookback_days is None else lookback_days
    )
    end = as_of + timedelta(1)
    schema = get_response_schema(interval) | (extra_columns or {})
    max_sessions = (
        INTRADAY_SESSIONS
        if interval == FIVE_MINUTES and lookback_days is None
        else None
    )

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for symbol, request_id in batch.itertuples(index=False):
                response = client(
                    symbol, interval=interval, start=start, end=end, auto_adjust=False
                )
                if not response.empty:
                    metadata = {
                        "fetch_id": request_id,
                        "as_of": as_of,
                        "symbol": symbol,
                    }
                    yield _normalize_response(response, max_sessions).assign(
                        **metadata
                    ).reindex(columns=list(schema))

    requests_df = _build_requests(scope, "symbol", parallel_requests)
    responses_df = materialize(requests_df.mapInPandas(fetch_partition, to_ddl(schema)))
    require_all_symbols(responses_df, scope)
    return responses_df


def _normalize_response(
    response: pd.DataFrame, max_sessions: int | None
) -> pd.DataFrame:
    """Standardize a response's headers, convert its timestamps to strings and number its rows."""
    pdf = response.rename(columns=lambda header: standard_header(str(header)))
    timestamps = next(
        (pdf[name] for name in ("datetime", "date") if name in pdf), pdf.index
    )
    timestamp_strings = [None if pd.isna(ts) else str(ts) for ts in timestamps]
    numeric_dtypes = {name: "float64" for name in PROVIDER_VALUES_SCHEMA if name in pdf}
    pdf = pdf.astype(numeric_dtypes).assign(
        date=timestamp_strings, datetime=timestamp_strings
    )
    if max_sessions:
        # Keep rows with unparseable dates so that validation reports them.
        dates = (
            pdf["date"]
            .astype("string")
            .str.extract(r"^(\d{4}-\d\d-\d\d)", expand=False)
        )
        pdf = pdf[
            ~dates.isin(sorted(dates.dropna().unique())[:-max_sessions]).to_numpy()
        ]
    return pdf.assign(row_no=range(1, len(pdf) + 1))


def fetch_series(
    scope: DataFrame,
    client: SeriesClient,
    api_key: str,
    as_of: date,
    *,
    window_days: int = WINDOW_DAYS,
    parallel_requests: int | None = None,
) -> DataFrame:
    """Fetch each configured series' metadata and trailing window as known on ``as_of``.

    Returns one document per series. Raises ``ProviderError`` if any request fails.
    """
    point_in_time = {
        "observation_start": str(as_of - timedelta(window_days)),
        **dict.fromkeys(
            ("observation_end", "realtime_start", "realtime_end"), str(as_of)
        ),
        "sort_order": "asc",
    }

    def fetch_document(series_id: str) -> str:
        params = {"api_key": api_key, "file_type": "json", "series_id": series_id}
        metadata = _get(client, "series", params)["seriess"]
        observations = _get(client, "series/observations", params | point_in_time)[
            "observations"
        ]
        entry = {"metadata": next(iter(metadata), None), "observations": observations}
        return json.dumps({series_id: entry})

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Return errors as rows: raising would make Spark retry the task and repeat its requests.
        for batch in batches:
            for series_id, request_id in batch.itertuples(index=False):
                try:
                    yield pd.DataFrame([(request_id, fetch_document(series_id), None)])
                except ProviderError as exc:
                    yield pd.DataFrame([(request_id, None, f"{exc} ({series_id})")])
                    return

    requests_df = _build_requests(scope, "series_id", parallel_requests)
    responses_df = materialize(
        requests_df.mapInPandas(
            fetch_partition, "document_id long, body string, error string"
        )
    )
    (error,) = responses_df.agg(F.min("error")).first()
    if error is not None:
        raise ProviderError(error)
    return responses_df.select("document_id", lit(as_of).alias("as_of"), "body")


def _get(client: SeriesClient, path: str, params: dict[str, str]) -> Any:
    try:
        response = client(path, params)
        if response.status_code < 400:
            return response.json()
        reason = f"HTTP {response.status_code}"
    except Exception as exc:
        # Report only the exception type: its message may include the URL and leak the API key.
        reason = type(exc).__name__
    raise ProviderError(f"the request for {path} failed with {reason}")


def _build_requests(
    scope: DataFrame, key: str, parallel_requests: int | None
) -> DataFrame:
    """Build one request per name in scope. IDs are time-based, so later requests get higher IDs."""
    numbered_df = with_global_row_number(get_scope_names(scope, key), [key], "position")
    request_id = col("position") + time.time_ns() // 1_000
    num_partitions = (
        parallel_requests or scope.sparkSession.sparkContext.defaultParallelism
    )
    return numbered_df.select(key, request_id.alias("request_id")).repartition(
        num_partitions
    )
