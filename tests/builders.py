"""Builders for valid input rows with overridable fields. All names and values are synthetic."""

import hashlib
import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quotelake.sources.tables import TABLE_SCHEMAS, table_path
from quotelake.workspace import create_small_df

AS_OF = date(2026, 9, 25)
NOON = datetime(2026, 9, 22, 16, tzinfo=UTC)

# Sentinel for a field to omit from a payload.
ABSENT = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def minutes(count: float) -> timedelta:
    return timedelta(minutes=count)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema; missing columns are null."""
    schema = TABLE_SCHEMAS[name]
    return create_small_df(
        spark, ([row.get(column) for column in schema] for row in rows), schema
    )


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory as Parquet; unspecified tables are written empty."""
    for name, column_types in TABLE_SCHEMAS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            table_path(directory, name),
        )
    return str(directory)


def prices(close: float = 10.0) -> dict:
    return {"open": close, "high": close * 1.5, "low": close / 2, "close": close}


def make_bar(time: str | None = "2026-09-22 00:00:00-04:00", **overrides) -> dict:
    """Build a provider row that is valid for both the daily and five-minute tables."""
    row = {"fetch_id": 1, "row_no": 1, "as_of": AS_OF, "symbol": "ACME", **prices()}
    return (
        row
        | {"date": time, "datetime": time, "adj_close": 9.5, "volume": 100.0}
        | overrides
    )


def make_response(
    symbol: str, fetch_id: int, bars: Iterable[dict], as_of: date = AS_OF
) -> list[dict]:
    """Convert bars to the numbered rows of one provider response."""
    request = {"symbol": symbol, "fetch_id": fetch_id, "as_of": as_of}
    return [row | request | {"row_no": row_no} for row_no, row in enumerate(bars, 1)]


def make_observation(
    day: str | None = "2026-09-01", value: str | None = "4.25", **overrides
) -> dict:
    vintage = {"realtime_start": "2026-09-02", "realtime_end": "9999-12-31"}
    return {"series_id": "RATE", "date": day, "value": value, **vintage} | overrides


def make_payload(time: datetime = NOON, symbol: str = "ACME", **overrides) -> str:
    """Build a five-minute bar's JSON payload, with the correct event id unless overridden."""
    fields = {
        "symbol": symbol,
        "interval": "5m",
        "event_time": time.isoformat(),
        **prices(),
        "adjusted_close": None,
        "volume": 100,
        "source": "yfinance",
        "ingested_at": "2026-09-22T16:06:00.5Z",
        "event_id": sha256(f"yfinance|{symbol}|5m|{time.isoformat()}"),
    }
    return json.dumps(
        {name: v for name, v in (fields | overrides).items() if v is not ABSENT}
    )


def message(
    raw_value: str | None, key: str | None = "ACME", sent: datetime = NOON, **more
) -> dict:
    lineage = {
        "kafka_topic": "market-prices",
        "kafka_partition": 0,
        "kafka_timestamp": sent,
    }
    return {"message_key": key, "raw_value": raw_value, **lineage} | more


def assign_offsets(messages: Iterable[dict], first_offset: int = 0) -> list[dict]:
    """Assign consecutive Kafka offsets to messages that have none."""
    return [
        {"kafka_offset": offset} | row
        for offset, row in enumerate(messages, first_offset)
    ]


def write_message_file(topic_dir: Path, messages: Iterable[dict]) -> None:
    """Write messages to a new JSON Lines file in a topic directory."""
    topic_dir.mkdir(parents=True, exist_ok=True)
    lines = (json.dumps(row, default=datetime.isoformat) + "\n" for row in messages)
    (topic_dir / f"{len(list(topic_dir.iterdir()))}.json").write_text("".join(lines))


def make_manifest(day: date = AS_OF, **overrides) -> str:
    objects = dict.fromkeys(
        ("market_raw", "fred_raw", "market_curated", "economic_curated"), "x"
    )
    counts = {"market_prices": 7, "economic_observations": 3}
    fields = {
        "run_id": "batch-1",
        "as_of": str(day),
        "counts": counts,
        "objects": objects,
    }
    return json.dumps(
        {name: v for name, v in (fields | overrides).items() if v is not ABSENT}
    )
