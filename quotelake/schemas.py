"""Record layouts and the fixed values that other systems rely on."""

# Source labels. They are part of every record id and of the raw layer's folder names.
PRICE_SOURCE = "yfinance"
SERIES_SOURCE = "fred"

DAILY = "1d"
FIVE_MINUTES = "5m"
INTERVALS = (DAILY, FIVE_MINUTES)
BAR_SECONDS = 300

# What the price provider calls a bar's time at each interval.
TIME_COLUMNS = {DAILY: "date", FIVE_MINUTES: "datetime"}

EXCHANGE_ZONE = "America/New_York"
DEFAULT_TOPIC = "market-prices"

# A snapshot covers its own date and this many days before it.
WINDOW_DAYS = 365

# What the economic provider writes for a period without a value.
MISSING_MARKER = "."

MAX_SYMBOL_LENGTH = 20
MAX_SERIES_ID_LENGTH = 50

PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "adjusted_close", "volume")

# Later requests have greater ids, and a reply's later rows supersede its earlier ones.
RESPONSE_ORDER = ("fetch_id", "row_no")

KAFKA_COORDINATES = ("kafka_topic", "kafka_partition", "kafka_offset")
ARRIVAL_ORDER = ("kafka_timestamp", *KAFKA_COORDINATES)

# A layout maps column names to SQL types, in column order.
Schema = dict[str, str]

PROVIDER_VALUES_SCHEMA: Schema = {
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "adj_close": "double",
    "volume": "double",
}

# A curated price, which is also the payload of a price message.
PRICE_RECORD_SCHEMA: Schema = {
    "symbol": "string",
    "interval": "string",
    "event_time": "timestamp",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "adjusted_close": "double",
    "volume": "bigint",
    "source": "string",
    "ingested_at": "timestamp",
    "event_id": "string",
}

# An observation as the provider sends it.
RAW_OBSERVATION_SCHEMA: Schema = {
    "date": "string",
    "value": "string",
    "realtime_start": "string",
    "realtime_end": "string",
}

OBSERVATION_RECORD_SCHEMA: Schema = {
    "series_id": "string",
    "observation_date": "date",
    "value": "double",
    "realtime_start": "date",
    "realtime_end": "date",
    "source": "string",
    "ingested_at": "timestamp",
    "observation_id": "string",
}

SERIES_METADATA_SCHEMA: Schema = {
    "id": "string",
    "realtime_start": "string",
    "realtime_end": "string",
    "observation_start": "string",
    "observation_end": "string",
    "last_updated": "string",
    "title": "string",
    "frequency": "string",
    "frequency_short": "string",
    "units": "string",
    "units_short": "string",
    "seasonal_adjustment": "string",
    "seasonal_adjustment_short": "string",
    "popularity": "bigint",
    "notes": "string",
}

# Where on the topic a message was found, and when it was sent.
LINEAGE_SCHEMA: Schema = {
    "kafka_topic": "string",
    "kafka_partition": "int",
    "kafka_offset": "bigint",
    "kafka_timestamp": "timestamp",
}

MESSAGE_SCHEMA: Schema = {
    "message_key": "string",
    "raw_value": "string",
    **LINEAGE_SCHEMA,
}

ACCEPTED_BAR_SCHEMA: Schema = {
    **PRICE_RECORD_SCHEMA,
    **LINEAGE_SCHEMA,
    "event_date": "date",
}

QUARANTINED_MESSAGE_SCHEMA: Schema = {
    "message_key": "string",
    "raw_value": "string",
    "rejection_reason": "string",
    **LINEAGE_SCHEMA,
    "quarantined_at": "timestamp",
}


def get_response_schema(interval: str) -> Schema:
    """The layout of a table of provider replies, whose time column depends on the interval."""
    return {
        "fetch_id": "bigint",
        "row_no": "bigint",
        "as_of": "date",
        "symbol": "string",
        TIME_COLUMNS[interval]: "string",
        **PROVIDER_VALUES_SCHEMA,
    }


def to_ddl(layout: Schema) -> str:
    """A layout as the schema text that readers and ``from_json`` take."""
    return ", ".join(f"`{name}` {kind}" for name, kind in layout.items())


def to_struct_ddl(layout: Schema) -> str:
    """A layout as the type of a nested column."""
    return f"struct<{to_ddl(layout)}>"


# What a provider document holds for one series.
SERIES_ENTRY_SCHEMA: Schema = {
    "metadata": to_struct_ddl(SERIES_METADATA_SCHEMA),
    "observations": f"array<{to_struct_ddl(RAW_OBSERVATION_SCHEMA)}>",
}
