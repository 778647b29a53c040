"""Test the numerical and ML jobs against brute-force references or held-out data."""

from datetime import UTC, date, datetime, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from quotelake.analytics.anomalies import score_bar_anomalies
from quotelake.analytics.clustering import SHARE_COLUMNS, cluster_profiles
from quotelake.analytics.correlation import find_correlated_pairs
from quotelake.analytics.daily import exponential_averages, rolling_price_stats
from quotelake.analytics.factors import leading_return_factor
from quotelake.analytics.forecasting import forecast_volume
from quotelake.plans import market as queries
from quotelake.plans.market_sql import TRADING_PROFILES_SQL, VOLUME_TARGETS_SQL
from quotelake.schemas import PRICES
from quotelake.workspace import create_small_df
from tests.builders import table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    settings,
    to_naive_utc,
)

DAYS = [date(2026, 1, 1) + timedelta(n) for n in range(80)]


def make_panel(values):
    """Build a wide pandas DataFrame with one column per symbol and one row per day."""
    return pd.DataFrame(values, DAYS, [f"S{n:02}" for n in range(values.shape[1])])


def to_long_df(spark, panel, value_col):
    rows = [
        (symbol, day, x)
        for symbol in panel
        for day, x in panel[symbol].dropna().items()
    ]
    return create_small_df(
        spark, rows, {"symbol": "string", "trade_date": "date", value_col: "double"}
    )


@pytest.fixture
def returns():
    """Daily returns correlated at about 0.8, with gaps, short histories and constant periods."""
    rng = np.random.default_rng(5)
    values = rng.normal(size=(len(DAYS), 1)) + 0.5 * rng.normal(size=(len(DAYS), 30))
    values[:, 10:][rng.random((len(DAYS), 20)) < 0.3] = np.nan
    values[:, 0] = 0.1
    values[:45, 1], values[45:, 2], values[29:, 3] = 0.3, np.nan, np.nan
    values[:, 4] *= -1
    values[70, 5] = 1e4
    return make_panel(values / 100)


@pytest.mark.parametrize("block_symbols", [4, 1000])
def test_correlated_pairs_match_brute_force(spark, returns, block_symbols):
    expected = []
    for a, b in combinations(returns, 2):
        overlap = returns[[a, b]].dropna()
        if (
            len(overlap) >= 30
            and (overlap.nunique() > 1).all()
            and overlap[a].corr(overlap[b]) >= 0.8
        ):
            expected.append((a, b, "All", len(overlap), overlap[a].corr(overlap[b])))
    assert {("S02", "S05")} < {pair[:2] for pair in expected}

    scope = table(
        spark,
        "symbol_scope",
        [{"symbol": symbol, "sector": "All"} for symbol in returns],
    )
    returns_df = to_long_df(spark, returns, "simple_return")
    assert_same_rows(
        find_correlated_pairs(returns_df, scope, block_symbols=block_symbols).collect(),
        expected,
    )


@pytest.mark.parametrize("max_basis_cells", [2**20, 25 * len(DAYS)])
def test_leading_factor_matches_first_singular_vector(spark, returns, max_basis_cells):
    usable_returns = returns.drop(columns=["S00", "S03"])
    matrix = (
        ((usable_returns - usable_returns.mean()) / usable_returns.std()).fillna(0).T
    )
    left_vectors, singular_values, _ = np.linalg.svd(matrix)
    loadings = left_vectors[:, 0] * np.sign(left_vectors[:, 0].sum())

    returns_df = to_long_df(spark, returns, "simple_return")
    result = (
        leading_return_factor(returns_df, max_basis_cells=max_basis_cells)
        .sort("symbol")
        .toPandas()
    )

    assert dict(zip(result.symbol, result.days)) == usable_returns.count().to_dict()
    assert result.loading.tolist() == pytest.approx(loadings, abs=1e-9)
    assert set(result.explained_share) == {result.explained_share[0]}
    assert result.explained_share[0] == pytest.approx(
        singular_values[0] ** 2 / (singular_values**2).sum()
    )


def test_exponential_averages_keep_state_across_arrow_batches(spark):
    closes = make_panel(np.random.default_rng(6).uniform(9, 11, (len(DAYS), 3)))
    history_df = to_long_df(spark, closes, "close").selectExpr(
        "*", "close AS adjusted_close"
    )
    expected = []
    for symbol in closes:
        ema, variance, prev_close = None, None, None
        for day, close in closes[symbol].items():
            ema = close if prev_close is None else 0.4 * close + 0.6 * ema
            if prev_close is not None:
                squared_return = (close / prev_close - 1) ** 2
                variance = (
                    squared_return
                    if variance is None
                    else 0.94 * variance + 0.06 * squared_return
                )
            expected.append((symbol, day, ema, variance and variance**0.5))
            prev_close = close

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        assert_same_rows(
            exponential_averages(history_df, spans=[4]).collect(), expected
        )


def test_year_high_and_low_match_rolling_window_over_multiple_years(spark):
    rng = np.random.default_rng(10)
    days = pd.date_range("1968-01-01", "1973-01-01")
    highs = pd.Series(100 + rng.normal(size=len(days)).cumsum() / 5, days)
    highs = highs[rng.random(len(days)) < 0.7].drop(days[700:1100], errors="ignore")
    history_df = to_long_df(
        spark, highs.set_axis(highs.index.date).to_frame("ACME"), "high"
    ).selectExpr("*", "high - 1 AS low", "high AS close", "high AS adjusted_close")
    year_window = highs.rolling("366D")
    actual = collect_rows(
        rolling_price_stats(history_df), "trade_date", "year_high", "year_low"
    )
    assert actual == list(
        zip(highs.index.date, year_window.max(), year_window.min() - 1)
    )


def test_volume_forecast_beats_previous_day_baseline_on_holdout(spark, sample_dir):
    forecast_df = queries.forecast_volume(spark, sample_dir)
    assert_matches_sql(forecast_df.drop("predicted"), VOLUME_TARGETS_SQL, sample_dir)
    pdf = forecast_df.toPandas()
    errors = {
        column: np.linalg.norm(pdf[column] - pdf.actual)
        for column in ("predicted", "baseline")
    }
    assert errors["predicted"] <= 0.95 * errors["baseline"]


@pytest.mark.parametrize("first_day", [DAYS[60], DAYS[0]])
def test_volume_forecast_has_no_lookahead_bias(spark, first_day):
    def collect_predictions(volumes):
        forecast_df = forecast_volume(to_long_df(spark, volumes, "volume"), first_day)
        return collect_rows(forecast_df, "trade_date", "symbol", "predicted")

    volumes = make_panel(
        np.random.default_rng(7).integers(0, 999, (len(DAYS), 2)).astype(float)
    )
    before = collect_predictions(volumes)
    volumes.loc[DAYS[-2], "S01"] = 1e9
    after = collect_predictions(volumes)
    assert np.isfinite([predicted for *_, predicted in after]).all()
    assert after[:-1] == before[:-1] and after[-1] != before[-1]


@pytest.mark.parametrize("examples", [1, 5])
def test_volume_forecast_fits_small_training_set(spark, examples):
    history_df = to_long_df(
        spark, make_panel(np.expm1(np.arange(len(DAYS))[:, None] / 10)), "volume"
    )
    first_row = (
        forecast_volume(history_df, DAYS[20 + examples]).sort("trade_date").first()
    )
    assert first_row.predicted == pytest.approx(first_row.actual, abs=0.01)


def test_constant_volumes_are_forecast_exactly(spark):
    history_df = to_long_df(spark, make_panel(np.zeros((len(DAYS), 2))), "volume")
    assert set(collect_rows(forecast_volume(history_df, DAYS[60]), "predicted")) == {
        (0.0,)
    }


def assert_valid_clusters(clustered_df):
    pdf = clustered_df.sort(SHARE_COLUMNS[0], "symbol").toPandas()
    points = pdf[list(SHARE_COLUMNS)]
    centroids = points.groupby(pdf.cluster).mean()
    distances = np.linalg.norm(points.values[:, None] - centroids.values, axis=2)
    assigned_distances = np.linalg.norm(
        points.values - centroids.loc[pdf.cluster].values, axis=1
    )
    quartiles = [group for group in np.array_split(points.values, 4) if len(group)]

    assert set(pdf.cluster) <= {0, 1, 2, 3}
    assert len(centroids) >= min(4, len(points.drop_duplicates()))
    assert pdf.distance.tolist() == pytest.approx(assigned_distances, abs=1e-12)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.99
    assert (assigned_distances**2).sum() <= sum(
        len(group) * group.var(axis=0).sum() for group in quartiles
    ) + 1e-12


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_trading_profile_clusters_are_valid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clustered_df = queries.cluster_trading_profiles(spark, data_dir)
    assert_matches_sql(
        clustered_df.drop("cluster", "distance"), TRADING_PROFILES_SQL, data_dir
    )
    assert_valid_clusters(clustered_df)


@pytest.mark.parametrize("copies", [(30, 1, 1, 1), (5, 4), (1,), (1,) * 60])
def test_clustering_is_independent_of_row_order(spark, copies):
    points = (
        np.random.default_rng(8)
        .dirichlet(np.ones(7), len(copies))
        .repeat(copies, axis=0)
    )
    rows = [(f"S{i:02}", *point) for i, point in enumerate(points.tolist())]
    schema = {"symbol": "string", **dict.fromkeys(SHARE_COLUMNS, "double")}
    clustered_df = cluster_profiles(create_small_df(spark, rows, schema))
    assert_valid_clusters(clustered_df)
    assert collect_rows(
        cluster_profiles(create_small_df(spark, rows[::-1], schema))
    ) == collect_rows(clustered_df)


def test_injected_anomalies_rank_first_and_market_wide_drop_is_not_flagged(spark):
    rng, rows = np.random.default_rng(9), []
    for symbol_idx in range(12):
        for day_idx, day in enumerate(DAYS):
            close = 50 * (0.9 if day_idx == 60 else 1) * (1 + rng.normal(0, 0.005))
            high, low = max(close, 50) + rng.uniform(0.1, 0.4), min(close, 50) - 0.2
            scale = 10 if (symbol_idx, day_idx) == (1, 20) else 1
            volume = int(rng.lognormal(10, 0.2)) * (
                1000 if (symbol_idx, day_idx) == (2, 30) else 1
            )
            high *= 2 if (symbol_idx, day_idx) == (3, 40) else 1
            event_time = datetime(day.year, day.month, day.day, 5, tzinfo=UTC)
            prices = (price * scale for price in (50.0, high, low, close))
            rows.append(("1d", f"S{symbol_idx}", event_time, *prices, volume))
    schema = {"interval": "string", "symbol": "string", "event_time": "timestamp"}
    schema |= dict.fromkeys(PRICES, "double") | {"volume": "bigint"}

    ranked = (
        score_bar_anomalies(create_small_df(spark, rows, schema)).sort("rank").collect()
    )

    assert [row.rank for row in ranked] == list(range(1, len(rows) + 1))
    flagged = {(row.symbol, row.main_cause) for row in ranked if row.suspect}
    assert flagged == {("S1", "level"), ("S2", "activity"), ("S3", "range")}
    assert [row.suspect for row in ranked[:4]] == [True, True, True, False]


def test_price_outlier_is_flagged_at_any_position_in_history(spark):
    rng = np.random.default_rng(10)
    start = datetime(2026, 6, 1, 14, tzinfo=UTC)
    weekdays = [start + timedelta(n) for n in range(70) if n % 7 < 5]
    # symbol -> (interval, bar timestamps, index of the bar whose prices are inflated 100x)
    histories = {f"NEWEST{n}": ("1d", weekdays[: 40 + n], -1) for n in range(5)}
    histories |= {
        "FIRST": ("1d", weekdays, 0),
        "TEN": ("1d", weekdays[:10], 4),
        "FOUR": ("1d", weekdays[:4], 3),
        "THIN": ("5m", [start + timedelta(hours=7 * n) for n in range(12)], 5),
        "ALONE": ("5m", [start], 0),
    }
    rows, outliers = [], set()
    for symbol, (interval, times, outlier_idx) in histories.items():
        outliers.add((symbol, to_naive_utc(times[outlier_idx])))
        for event_time in times:
            low, open_, close, high = np.sort(rng.normal(50, 0.3, 4)).tolist()
            prices = (
                p * (100 if event_time == times[outlier_idx] else 1)
                for p in (open_, high, low, close)
            )
            rows.append(
                (interval, symbol, event_time, *prices, int(rng.lognormal(10, 0.2)))
            )
    schema = {"interval": "string", "symbol": "string", "event_time": "timestamp"}
    schema |= dict.fromkeys(PRICES, "double") | {"volume": "bigint"}

    ranked = (
        score_bar_anomalies(create_small_df(spark, rows, schema)).sort("rank").collect()
    )

    top_ranked = ranked[: len(outliers) - 1]
    assert {(row.symbol, row.event_time) for row in top_ranked} == outliers - {
        ("ALONE", to_naive_utc(start))
    }
    assert all(row.suspect and row.main_cause == "level" for row in top_ranked)
    assert [row.symbol for row in ranked if row.suspect is None] == ["ALONE"]


def test_anomaly_scores_are_finite_for_edge_case_bars(spark, odd_dir):
    scores = queries.score_bar_anomalies(spark, odd_dir).toPandas()
    assert set(scores.bar_interval) == {"1d", "5m"}
    assert np.isfinite(scores.score).all()


@pytest.mark.parametrize(
    "query",
    [
        queries.leading_return_factor,
        queries.forecast_volume,
        queries.cluster_trading_profiles,
        queries.score_bar_anomalies,
    ],
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
