"""DuckDB SQL equivalents of the queries in :mod:`quotelake.plans.market`."""

from quotelake.plans.inputs_sql import (
    LATEST_INTRADAY_BARS_SQL,
    LATEST_VINTAGES_SQL,
    OBSERVATIONS_SQL,
    PRICE_HISTORY_SQL,
    SECTORS_SQL,
    to_new_york_time,
)

DAILY_RETURNS_SQL = f"""
WITH steps AS (
    SELECT symbol, trade_date, lag(trade_date) OVER days AS previous_date,
        adjusted_close IS NOT NULL AND lag(adjusted_close) OVER days IS NOT NULL AS adjusted,
        CASE WHEN adjusted THEN adjusted_close / lag(adjusted_close) OVER days
             ELSE close / lag(close) OVER days END AS growth
    FROM ({PRICE_HISTORY_SQL})
    WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT * EXCLUDE (growth), growth - 1 AS simple_return, ln(growth) AS log_return
FROM steps WHERE previous_date IS NOT NULL
"""

_BARS_WITH_RETURNS = f"""
SELECT * FROM ({PRICE_HISTORY_SQL}) LEFT JOIN ({DAILY_RETURNS_SQL}) USING (symbol, trade_date)
"""

ROLLING_PRICE_STATS_SQL = f"""
SELECT symbol, trade_date,
    CASE WHEN count(*) OVER recent = 20 THEN avg(close) OVER recent END AS mean_close_20,
    CASE WHEN count(simple_return) OVER recent = 20
         THEN stddev_samp(simple_return) OVER recent * sqrt(252) END AS volatility_20,
    max(high) OVER past_year AS year_high, min(low) OVER past_year AS year_low
FROM ({_BARS_WITH_RETURNS})
WINDOW recent AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING),
    past_year AS (PARTITION BY symbol ORDER BY trade_date RANGE INTERVAL 365 DAY PRECEDING)
"""

RESAMPLE_DAILY_BARS_SQL = f"""
SELECT symbol, period, date_trunc(period, trade_date)::DATE AS period_start,
    first(open ORDER BY trade_date) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY trade_date) AS close,
    last(adjusted_close ORDER BY trade_date) AS adjusted_close,
    TRY_CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM (SELECT *, unnest(['week', 'month']) AS period FROM ({PRICE_HISTORY_SQL}))
GROUP BY 1, 2, 3
"""

SECTOR_DAILY_SUMMARY_SQL = f"""
WITH members AS (
    SELECT * REPLACE (coalesce(sector, 'Unknown') AS sector)
    FROM ({_BARS_WITH_RETURNS}) JOIN ({SECTORS_SQL}) USING (symbol) WHERE simple_return IS NOT NULL
)
SELECT trade_date, level, sector, count(*) AS symbols,
    count(*) FILTER (simple_return > 0) AS advancers,
    count(*) FILTER (simple_return < 0) AS decliners,
    avg(simple_return) AS mean_return, sum(close * volume) AS turnover
FROM (
    SELECT 'sector' AS level, * FROM members
    UNION ALL SELECT 'market', * REPLACE ('All' AS sector) FROM members
)
GROUP BY 1, 2, 3
"""

TOP_MOVERS_SQL = f"""
SELECT trade_date, CASE WHEN simple_return > 0 THEN 'gainer' ELSE 'loser' END AS side,
    (row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(simple_return) DESC, symbol)
    )::INTEGER AS position,
    symbol, simple_return
FROM ({DAILY_RETURNS_SQL}) WHERE simple_return <> 0 QUALIFY position <= 5
"""

MAX_DRAWDOWN_SQL = f"""
WITH prices AS (
    SELECT symbol, trade_date,
        CASE WHEN count(adjusted_close) OVER (PARTITION BY symbol) > 0
             THEN adjusted_close ELSE close END AS price
    FROM ({PRICE_HISTORY_SQL}) QUALIFY price IS NOT NULL
), falls AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak,
        1 - price / peak AS fall
    FROM prices
), worst AS (
    SELECT symbol, fall, peak, CASE WHEN fall > 0 THEN trade_date END AS trough_date FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, trade_date) = 1
)
SELECT symbol, fall AS max_drawdown,
    min(trade_date) FILTER (trade_date <= trough_date AND price = peak) AS peak_date, trough_date,
    min(trade_date) FILTER (trade_date > trough_date AND price >= peak) AS recovery_date
FROM worst JOIN prices USING (symbol) GROUP BY symbol, fall, trough_date
"""

EXPONENTIAL_AVERAGES_SQL = f"""
WITH RECURSIVE bars AS MATERIALIZED (
    SELECT symbol, trade_date, close, simple_return * simple_return AS squared,
        row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS number
    FROM ({_BARS_WITH_RETURNS})
), averages AS (
    SELECT symbol, trade_date, number, close AS ema_12, close AS ema_26, squared AS variance
    FROM bars WHERE number = 1
    UNION ALL
    SELECT bars.symbol, bars.trade_date, bars.number,
        2 / 13 * close + 11 / 13 * ema_12, 2 / 27 * close + 25 / 27 * ema_26,
        coalesce(0.94 * variance + 0.06 * squared, squared)
    FROM averages JOIN bars ON bars.symbol = averages.symbol AND bars.number = averages.number + 1
)
SELECT symbol, trade_date, ema_12, ema_26, sqrt(variance) AS volatility FROM averages
"""

PRICES_WITH_ECONOMIC_CONTEXT_SQL = f"""
WITH history AS ({PRICE_HISTORY_SQL}), known AS (
    SELECT trade_date, series_id, observation_date, value
    FROM (SELECT DISTINCT trade_date FROM history) JOIN ({OBSERVATIONS_SQL})
        ON observation_date <= trade_date AND trade_date BETWEEN realtime_start AND realtime_end
    WHERE series_id IN ('ZRATE10Y', 'ZPRICEIDX') AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_date, series_id
        ORDER BY observation_date DESC, realtime_start DESC, value DESC) = 1
)
SELECT symbol, trade_date, close, r.value AS rate, r.observation_date AS rate_date,
    p.value AS price_index, p.observation_date AS price_index_date,
    close * 100 / nullif(p.value, 0) AS real_close
FROM history
LEFT JOIN (FROM known WHERE series_id = 'ZRATE10Y') r USING (trade_date)
LEFT JOIN (FROM known WHERE series_id = 'ZPRICEIDX') p USING (trade_date)
"""

# The rate beta is a simple regression of return residuals on rate-change residuals,
# after regressing each on the market return.
MARKET_AND_RATE_BETAS_SQL = f"""
WITH returns AS ({DAILY_RETURNS_SQL}), rate AS (
    SELECT observation_date AS trade_date, value - lag(value) OVER (ORDER BY observation_date) AS x2
    FROM ({LATEST_VINTAGES_SQL}) WHERE series_id = 'ZRATE10Y' AND value IS NOT NULL
), points AS (
    SELECT symbol, simple_return AS y, x1, x2
    FROM returns JOIN rate USING (trade_date)
    JOIN (SELECT trade_date, simple_return AS x1 FROM returns WHERE symbol = 'ZQBENCH')
        USING (trade_date)
    WHERE symbol <> 'ZQBENCH' AND x2 IS NOT NULL
), unexplained AS (
    SELECT *, y - x1 * regr_slope(y, x1) OVER own AS y_rest,
        x2 - x1 * regr_slope(x2, x1) OVER own AS x2_rest
    FROM points WINDOW own AS (PARTITION BY symbol)
    QUALIFY count(*) OVER own >= 30 AND abs(corr(x1, x2) OVER own) < 1 - 1e-12
), net_of_rate AS (
    SELECT *, regr_slope(y_rest, x2_rest) OVER (PARTITION BY symbol) AS rate_beta,
        y - rate_beta * x2 AS net
    FROM unexplained
)
SELECT symbol, count(*) AS days, regr_intercept(net, x1) AS alpha,
    regr_slope(net, x1) AS market_beta, any_value(rate_beta) AS rate_beta,
    1 - var_pop(y_rest - net_of_rate.rate_beta * x2_rest) / nullif(var_pop(y), 0) AS r_squared
FROM net_of_rate GROUP BY symbol
"""

CORRELATED_PAIRS_SQL = f"""
WITH members AS (SELECT * FROM ({DAILY_RETURNS_SQL}) JOIN ({SECTORS_SQL}) USING (symbol))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, sector, count(*) AS common_days,
    corr(a.simple_return, b.simple_return) AS correlation
FROM members a JOIN members b USING (sector, trade_date)
WHERE a.symbol < b.symbol
GROUP BY 1, 2, 3
HAVING common_days >= 30 AND correlation >= 0.8 AND NOT isnan(correlation)
"""

COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS other
    FROM ({CORRELATED_PAIRS_SQL})
), reached AS (
    SELECT symbol, other FROM links
    UNION SELECT reached.symbol, links.other FROM reached JOIN links ON links.symbol = reached.other
)
SELECT symbol, min(other) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.symbol = reached.symbol) AS links
FROM reached GROUP BY symbol
"""

# Model-independent columns of the forecasting and clustering queries.
VOLUME_TARGETS_SQL = f"""
SELECT symbol, trade_date, ln(1 + volume::DOUBLE) AS actual, lag(actual) OVER days AS baseline
FROM ({PRICE_HISTORY_SQL})
WINDOW days AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY row_number() OVER days > 20 AND trade_date >= '2026-09-01'
"""

_HOURLY_SHARES = ", ".join(
    f"coalesce(sum(volume) FILTER (clock_hour = {hour}), 0) / sum(volume) AS share_{hour}"
    for hour in range(9, 16)
)

TRADING_PROFILES_SQL = f"""
SELECT symbol, {_HOURLY_SHARES}
FROM (SELECT *, hour({to_new_york_time("event_time")}) AS clock_hour FROM ({LATEST_INTRADAY_BARS_SQL}))
WHERE clock_hour BETWEEN 9 AND 15 GROUP BY symbol HAVING sum(volume) > 0
"""
