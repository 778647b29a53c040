"""Live views of the prices on the topic. All of their streaming queries are stateless."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct, unix_micros

from quotelake.analytics.intraday import hourly_bars, price_jumps, sector_turnover
from quotelake.functions.times import HOUR, MINUTE
from quotelake.operators.messages import accepted_bars, classify_messages
from quotelake.scaling.keyed import first_per_key
from quotelake.schemas import ARRIVAL_ORDER, BAR_SECONDS, PRICES
from quotelake.sinks.layered import HASH_BUCKET, hash_bucket
from quotelake.streaming.views import (
    DAYS,
    Derivation,
    DerivedTable,
    LiveView,
    TimePartitioning,
    TimeSeriesKey,
    read_current_rows,
    get_state_table,
)


def latest_prices_view(messages: DataFrame, root: str) -> LiveView:
    """Build a view of each symbol's latest bar by event time. Ties keep the first to arrive."""
    bar_columns = ("symbol", "event_id", "event_time", "close", "volume")
    bars = accepted_bars(classify_messages(messages), *bar_columns, *ARRIVAL_ORDER)
    bars = bars.select(
        "*", (-unix_micros("event_time")).alias("age"), hash_bucket("symbol")
    )
    table = get_state_table(bars, f"{root}/prices", HASH_BUCKET, ["symbol"])
    sort_columns = ["age", *ARRIVAL_ORDER]

    def upsert_batch(batch_df: DataFrame) -> None:
        latest_bars = first_per_key(batch_df, ["symbol"], sort_columns)
        table.upsert(table.improvements(latest_bars, struct(*sort_columns)))

    def read() -> DataFrame:
        return read_current_rows(table).select(*bar_columns, "kafka_timestamp")

    return LiveView(root, bars, upsert_batch, read)


def hourly_bars_view(
    messages: DataFrame, root: str, periods: TimePartitioning = DAYS
) -> LiveView:
    """Build a view of each symbol's hourly bars, including incomplete hours."""
    rule = Derivation(
        hourly_bars, TimeSeriesKey(["symbol"], "hour_start"), ["symbol"], HOUR
    )
    return _build_deduplicated_bar_view(
        messages, root, (*PRICES, "volume"), rule, periods
    )


def sector_turnover_view(
    messages: DataFrame, root: str, scope: DataFrame, periods: TimePartitioning = DAYS
) -> LiveView:
    """Build a view of each sector's traded value per 30-minute window."""
    window_seconds = 30 * MINUTE
    compute = partial(sector_turnover, scope=scope, seconds=window_seconds)
    rule = Derivation(
        compute, TimeSeriesKey(["sector"], "window_start"), [], window_seconds
    )
    return _build_deduplicated_bar_view(
        messages, root, ("close", "volume"), rule, periods
    )


def price_jumps_view(
    messages: DataFrame, root: str, periods: TimePartitioning = DAYS
) -> LiveView:
    """Build a view of price jumps between consecutive bars, detected once both have arrived."""
    result_key = TimeSeriesKey(["event_id", "previous_id"], "event_time")
    rule = Derivation(price_jumps, result_key, ["symbol"], BAR_SECONDS, reach=-1)
    return _build_deduplicated_bar_view(messages, root, ("close",), rule, periods)


def _build_deduplicated_bar_view(
    messages: DataFrame,
    root: str,
    value_columns: Sequence[str],
    rule: Derivation,
    periods: TimePartitioning,
) -> LiveView:
    """Build a view deduplicated by event id, keeping the first valid message in arrival order.

    A state table keyed by id holds that message. One sent earlier but delivered later replaces it,
    and can change the bar's symbol or event time. The state table is updated last, so a
    micro-batch rerun after a restart computes the same changes.
    """
    columns = ("event_id", "symbol", "event_time", *value_columns)
    bars = accepted_bars(classify_messages(messages), *columns, *ARRIVAL_ORDER)
    bars = bars.select("*", hash_bucket("event_id"))
    dedup_table = get_state_table(bars, f"{root}/firsts", HASH_BUCKET, ["event_id"])
    row_key = TimeSeriesKey(["event_id"], "event_time")
    results = DerivedTable(bars.select(*columns), row_key, root, rule, periods)

    def upsert_batch(batch_df: DataFrame) -> None:
        earliest_bars = first_per_key(batch_df, ["event_id"], ARRIVAL_ORDER)
        upserts = dedup_table.improvements(earliest_bars, struct(*ARRIVAL_ORDER))
        superseded = upserts.filter(isnotnull("displaced")).select("displaced.*")
        results.update(upserts.select(*columns), superseded.select(*columns))
        dedup_table.upsert(upserts)

    return LiveView(root, bars, upsert_batch, results.read)
