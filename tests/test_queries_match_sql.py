"""Compare each SQL-expressible query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quotelake.plans import (
    bars,
    bars_sql,
    history,
    history_sql,
    intraday,
    intraday_sql,
    lake,
    lake_sql,
    market,
    market_sql,
    messages,
    messages_sql,
    series,
    series_sql,
    snapshots,
    snapshots_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    bars.validate_bars: bars_sql.VALIDATE_BARS_SQL,
    bars.normalize_bars: bars_sql.NORMALIZE_BARS_SQL,
    bars.missing_symbols: bars_sql.MISSING_SYMBOLS_SQL,
    bars.profile_bar_columns: bars_sql.PROFILE_BAR_COLUMNS_SQL,
    history.upsert_daily_bars: history_sql.UPSERT_DAILY_BARS_SQL,
    history.daily_bar_versions: history_sql.DAILY_BAR_VERSIONS_SQL,
    history.snapshot_diff: history_sql.SNAPSHOT_DIFF_SQL,
    history.missing_trading_days: history_sql.MISSING_TRADING_DAYS_SQL,
    history.adjustment_events: history_sql.ADJUSTMENT_EVENTS_SQL,
    series.flatten_series_documents: series_sql.FLATTEN_SERIES_DOCUMENTS_SQL,
    series.profile_series: series_sql.PROFILE_SERIES_SQL,
    series.validate_observations: series_sql.VALIDATE_OBSERVATIONS_SQL,
    series.normalize_observations: series_sql.NORMALIZE_OBSERVATIONS_SQL,
    series.observations_as_of: series_sql.OBSERVATIONS_AS_OF_SQL,
    series.latest_observations: series_sql.LATEST_OBSERVATIONS_SQL,
    series.merge_series_history: series_sql.MERGE_SERIES_HISTORY_SQL,
    series.vintage_conflicts: series_sql.VINTAGE_CONFLICTS_SQL,
    series.observation_revisions: series_sql.OBSERVATION_REVISIONS_SQL,
    series.series_freshness: series_sql.SERIES_FRESHNESS_SQL,
    series.series_monthly_change: series_sql.SERIES_MONTHLY_CHANGE_SQL,
    snapshots.daily_snapshot: snapshots_sql.DAILY_SNAPSHOT_SQL,
    snapshots.backfill_snapshots: snapshots_sql.BACKFILL_SNAPSHOTS_SQL,
    snapshots.rebuild_prices_from_raw: snapshots_sql.REBUILD_PRICES_FROM_RAW_SQL,
    snapshots.rebuild_observations_from_raw: snapshots_sql.REBUILD_OBSERVATIONS_FROM_RAW_SQL,
    snapshots.verify_manifests: snapshots_sql.VERIFY_MANIFESTS_SQL,
    snapshots.dates_to_backfill: snapshots_sql.DATES_TO_BACKFILL_SQL,
    snapshots.manifest_count_drops: snapshots_sql.MANIFEST_COUNT_DROPS_SQL,
    messages.classify_messages: messages_sql.CLASSIFY_MESSAGES_SQL,
    messages.first_accepted_bars: messages_sql.FIRST_ACCEPTED_BARS_SQL,
    messages.message_outcome_counts: messages_sql.MESSAGE_OUTCOME_COUNTS_SQL,
    messages.dropped_corrections: messages_sql.DROPPED_CORRECTIONS_SQL,
    messages.audit_accepted_bars: messages_sql.AUDIT_ACCEPTED_BARS_SQL,
    messages.watermark_delay_losses: messages_sql.WATERMARK_DELAY_LOSSES_SQL,
    messages.lost_bars_by_symbol: messages_sql.LOST_BARS_BY_SYMBOL_SQL,
    messages.future_dated_bars: messages_sql.FUTURE_DATED_BARS_SQL,
    messages.sample_quarantine: messages_sql.SAMPLE_QUARANTINE_SQL,
    messages.replay_quarantine: messages_sql.REPLAY_QUARANTINE_SQL,
    messages.offset_gaps: messages_sql.OFFSET_GAPS_SQL,
    messages.payload_field_drift: messages_sql.PAYLOAD_FIELD_DRIFT_SQL,
    messages.heavy_message_keys: messages_sql.HEAVY_MESSAGE_KEYS_SQL,
    intraday.reconcile_stream_with_provider: intraday_sql.RECONCILE_STREAM_WITH_PROVIDER_SQL,
    intraday.reconcile_intraday_with_daily: intraday_sql.RECONCILE_INTRADAY_WITH_DAILY_SQL,
    intraday.symbol_freshness: intraday_sql.SYMBOL_FRESHNESS_SQL,
    intraday.fill_intraday_grid: intraday_sql.FILL_INTRADAY_GRID_SQL,
    intraday.session_vwap: intraday_sql.SESSION_VWAP_SQL,
    intraday.price_spikes: intraday_sql.PRICE_SPIKES_SQL,
    market.daily_returns: market_sql.DAILY_RETURNS_SQL,
    market.rolling_price_stats: market_sql.ROLLING_PRICE_STATS_SQL,
    market.resample_daily_bars: market_sql.RESAMPLE_DAILY_BARS_SQL,
    market.sector_daily_summary: market_sql.SECTOR_DAILY_SUMMARY_SQL,
    market.top_movers: market_sql.TOP_MOVERS_SQL,
    market.max_drawdown: market_sql.MAX_DRAWDOWN_SQL,
    market.exponential_averages: market_sql.EXPONENTIAL_AVERAGES_SQL,
    market.prices_with_economic_context: market_sql.PRICES_WITH_ECONOMIC_CONTEXT_SQL,
    market.market_and_rate_betas: market_sql.MARKET_AND_RATE_BETAS_SQL,
    market.correlated_pairs: market_sql.CORRELATED_PAIRS_SQL,
    market.comovement_groups: market_sql.COMOVEMENT_GROUPS_SQL,
    streams.stream_hourly_bars: streams_sql.STREAM_HOURLY_BARS_SQL,
    streams.stream_latest_prices: streams_sql.STREAM_LATEST_PRICES_SQL,
    streams.stream_sector_turnover: streams_sql.STREAM_SECTOR_TURNOVER_SQL,
    streams.stream_price_jumps: streams_sql.STREAM_PRICE_JUMPS_SQL,
    streams.stream_rejection_rates: streams_sql.STREAM_REJECTION_RATES_SQL,
    streams.stream_feed_sessions: streams_sql.STREAM_FEED_SESSIONS_SQL,
    streams.stream_recovered_messages: streams_sql.STREAM_RECOVERED_MESSAGES_SQL,
    lake.restore_snapshots: lake_sql.RESTORE_SNAPSHOTS_SQL,
    lake.load_warehouse: lake_sql.LOAD_WAREHOUSE_SQL,
}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since small Spark jobs mostly sit idle."""
    data_dir = request.getfixturevalue(request.param)
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_queries = dict.fromkeys(
        item.callspec.params["query"] for item in module_items
    )

    def compare(query):
        assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)

    with ThreadPoolExecutor(5) as pool:
        yield {query: pool.submit(compare, query) for query in selected_queries}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
