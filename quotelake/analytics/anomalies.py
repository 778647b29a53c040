"""Anomaly scoring for bars that pass every validation rule.

Each bar has four features. They are detrended against the symbol's neighbouring bars, adjusted
for the market mean in the same period, and normalized by the symbol's robust scale. A bar's score
is its Mahalanobis distance under the covariance estimated for its interval, which also detects
unusual combinations, such as a wide range with no volume.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    get,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    median,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from quotelake.functions.times import DAY, period_number
from quotelake.scaling.keyed import join_lookup
from quotelake.scaling.running import with_global_row_number
from quotelake.schemas import BAR_SECONDS, DAILY
from quotelake.workspace import materialize

# Derived from the close, the open-to-close change, the high-low range, and the volume.
FEATURES = ("level", "move", "range", "activity")

ANOMALY_SCORE_THRESHOLD = 6.0

_OUTPUT_COLUMNS = ("interval", "symbol", "event_time", "close", "volume")
_SERIES_KEYS = ("interval", "symbol")

# Number of bars on each side of a bar that are included in its rolling median.
_NEIGHBOUR_RADIUS = 3

# Weight, in bars, of the prior that shrinks a symbol's scale towards that of all symbols.
_PRIOR_BARS = 10
_MAD_SCALE_FACTOR = 1.4826

# Scaled features are clipped to this magnitude when estimating the covariance.
_CLIP_THRESHOLD = 4.0

# Added to each feature's variance so that a constant feature cannot make the covariance singular.
_RIDGE = 1e-6


def score_bar_anomalies(
    bars: DataFrame, score_threshold: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Score and ``rank`` every bar, most anomalous first, and report its most extreme feature.

    A symbol with a single bar has no neighbours to compare against. That bar is scored on ``move``
    alone, and ``suspect`` is null unless the score exceeds the threshold.
    """
    residuals = _extract_features(bars)
    for step in (_subtract_rolling_median, _subtract_market_mean, _scale_by_symbol):
        residuals = materialize(
            step(residuals).select(*_OUTPUT_COLUMNS, "compared", *FEATURES)
        )
    magnitudes = (
        struct(F.abs(name).alias("size"), lit(name).alias("name")) for name in FEATURES
    )
    scored = residuals.select(
        *_OUTPUT_COLUMNS,
        _mahalanobis_distance(residuals).alias("score"),
        greatest(*magnitudes)["name"].alias("main_cause"),
        "compared",
    )
    ranked = with_global_row_number(
        scored, [desc("score"), *_SERIES_KEYS, "event_time"], "rank"
    )
    is_suspect = when(col("score") > score_threshold, True).when(col("compared"), False)
    return ranked.select(
        "rank", *_OUTPUT_COLUMNS, "score", "main_cause", is_suspect.alias("suspect")
    )


def _extract_features(bars: DataFrame) -> DataFrame:
    return bars.select(
        *_OUTPUT_COLUMNS,
        log("close").alias("level"),
        (log("close") - log("open")).alias("move"),
        sqrt(log("high") - log("low")).alias("range"),
        log1p("volume").alias("activity"),
    )


def _subtract_rolling_median(features: DataFrame) -> DataFrame:
    """Subtract the median of the symbol's neighbouring bars, regardless of time gaps.

    ``move`` is already centred on zero and is left unchanged.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy("event_time")
    offsets = [
        offset for offset in range(-_NEIGHBOUR_RADIUS, _NEIGHBOUR_RADIUS + 1) if offset
    ]

    def collect_neighbours(name: str) -> Column:
        values = array(*(lag(name, offset).over(series_window) for offset in offsets))
        return sort_array(array_compact(values))

    def compute_residual(name: str) -> Column:
        values = col(f"nearby_{name}")
        median_low, median_high = (
            get(values, ((size(values) - n) / 2).cast("int")) for n in (1, 0)
        )
        return coalesce(col(name) - (median_low + median_high) / 2, lit(0))

    detrend_cols = [name for name in FEATURES if name != "move"]
    return features.withColumns(
        {f"nearby_{name}": collect_neighbours(name) for name in detrend_cols}
    ).withColumns(
        {
            "compared": size("nearby_level") > 0,
            **{name: compute_residual(name) for name in detrend_cols},
        }
    )


def _subtract_market_mean(features: DataFrame) -> DataFrame:
    """Subtract each period's cross-sectional mean, computed with the extremes set to zero.

    This stops one outlier from skewing the other bars, or from cancelling itself out when it is
    the only bar in its period.
    """

    def robust_mean(name: str) -> Column:
        extremes = least(F.min(name), lit(0)) + greatest(F.max(name), lit(0))
        return ((F.sum(name) - extremes) / count("*")).alias(name)

    event_time = col("event_time")
    join_keys = ["interval", "period"]
    period = when(col("interval") == DAILY, period_number(event_time, DAY))
    with_period = features.withColumn(
        "period", period.otherwise(period_number(event_time, BAR_SECONDS))
    )
    market_means = with_period.groupBy(*join_keys).agg(
        struct(*map(robust_mean, FEATURES)).alias("market")
    )
    return join_lookup(with_period, market_means, join_keys).withColumns(
        {name: col(name) - col("market")[name] for name in FEATURES}
    )


def _scale_by_symbol(features: DataFrame) -> DataFrame:
    """Divide each feature by the symbol's MAD about zero, shrunk towards its interval's prior.

    The shrinkage is geometric, so an outlier cannot mask itself even in a two-bar history.
    """
    symbol_stats = materialize(
        features.groupBy(*_SERIES_KEYS).agg(
            count("*").alias("bars"),
            *(
                (median(F.abs(name)) * _MAD_SCALE_FACTOR).alias(name)
                for name in FEATURES
            ),
        )
    )
    num_bars = col("bars")

    def prior_scale(name: str) -> Column:
        weight = when(col(name) > 0, num_bars)
        return coalesce(exp(F.sum(weight * log(name)) / F.sum(weight)), lit(_RIDGE))

    def shrunk_scale(name: str) -> Column:
        prior = col("usual")[name]
        return prior * greatest(col(name) / prior, lit(0.25)) ** (
            num_bars / (num_bars + _PRIOR_BARS)
        )

    def build_feature_struct(expr_fn: Callable[[str], Column]) -> Column:
        return struct(*(expr_fn(name).alias(name) for name in FEATURES))

    priors = symbol_stats.groupBy("interval").agg(
        build_feature_struct(prior_scale).alias("usual")
    )
    scales = join_lookup(symbol_stats, priors, ["interval"]).select(
        *_SERIES_KEYS, build_feature_struct(shrunk_scale).alias("spread")
    )
    return join_lookup(features, scales, _SERIES_KEYS).withColumns(
        {name: col(name) / col("spread")[name] for name in FEATURES}
    )


def _mahalanobis_distance(residuals: DataFrame) -> Column:
    """Estimate each interval's zero-mean covariance and return each row's Mahalanobis distance."""
    clipped = [
        least(greatest(name, lit(-_CLIP_THRESHOLD)), lit(_CLIP_THRESHOLD))
        for name in FEATURES
    ]
    covariance_rows = (array(*(avg(a * b) for b in clipped)) for a in clipped)
    sq_distance = lit(None).cast("double")
    for interval, covariance in (
        residuals.groupBy("interval").agg(array(*covariance_rows)).collect()
    ):
        whitening = np.linalg.inv(
            np.linalg.cholesky(covariance + _RIDGE * np.eye(len(FEATURES)))
        )
        whitened = [
            sum(col(n) * w for n, w in zip(FEATURES, row) if w)
            for row in whitening.tolist()
        ]
        sq_norm = sum(component * component for component in whitened)
        sq_distance = when(col("interval") == interval, sq_norm).otherwise(sq_distance)
    return sqrt(sq_distance)
