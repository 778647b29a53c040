"""Forecast daily volume as a reference for detecting incomplete or inflated bars."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, log1p, row_number

from quotelake.analytics.daily import symbol_date_window
from quotelake.operators.price_history import BAR_KEY
from quotelake.workspace import materialize

# Number of prior bars required for a forecast, and the length of the trailing mean window.
HISTORY_BARS = 20

_WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday")
FEATURES = ("last_bar", "last_week", "long_run", *_WEEKDAYS)

# A small ridge penalty keeps the fit solvable on small or degenerate training sets.
_RIDGE = 1e-3

# Task completion order affects the weights' last digits. Rounding makes the fit reproducible.
_WEIGHT_DIGITS = 6


@dataclass(frozen=True)
class VolumeModel:
    """Linear model of the deviation of a bar's log volume from its symbol's trailing mean."""

    intercept: float
    weights: dict[str, float]

    def prediction(self) -> Column:
        """Return the predicted log volume for a row of :func:`build_volume_features`."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, col("usual") + self.intercept)


def build_volume_features(history: DataFrame) -> DataFrame:
    """Return each bar's log volume as ``actual``, with features known as of the previous day.

    Features are relative to the symbol's trailing mean, so one model fits symbols of any size.
    """
    actual = col("actual")

    def trailing_mean(start: int) -> Column:
        return avg(actual).over(symbol_date_window().rowsBetween(start, -1))

    recent_mean = trailing_mean(-HISTORY_BARS)
    baseline = lag(actual).over(symbol_date_window())
    weekday = F.weekday("trade_date")
    return (
        history.select(*BAR_KEY, log1p("volume").alias("actual"))
        .withColumns(
            {
                "number": row_number().over(symbol_date_window()),
                "usual": recent_mean,
                "baseline": baseline,
                "last_bar": baseline - recent_mean,
                "last_week": trailing_mean(-5) - recent_mean,
                "long_run": trailing_mean(Window.unboundedPreceding) - recent_mean,
                **{
                    name: (weekday == day).cast("double")
                    for day, name in enumerate(_WEEKDAYS)
                },
            }
        )
        .filter(col("number") > HISTORY_BARS)
    )


def fit_volume_model(features: DataFrame) -> VolumeModel:
    """Fit the model in one pass. With no training data, it predicts the trailing mean."""
    if features.isEmpty():
        return VolumeModel(0.0, {})
    training_data = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(features.withColumn("label", col("actual") - col("usual")))
    model = LinearRegression(solver="normal", regParam=_RIDGE).fit(training_data)
    weights = model.coefficients.toArray().round(_WEIGHT_DIGITS).tolist()
    return VolumeModel(
        round(model.intercept, _WEIGHT_DIGITS), dict(zip(FEATURES, weights))
    )


def forecast_volume(history: DataFrame, split_date: date) -> DataFrame:
    """Train on the bars before ``split_date`` and make one-day-ahead forecasts for the rest.

    ``baseline`` is the naive forecast: the previous bar's log volume.
    """
    features = materialize(build_volume_features(history))
    is_holdout = col("trade_date") >= split_date
    model = fit_volume_model(features.filter(~is_holdout))
    return features.filter(is_holdout).select(
        *BAR_KEY, "actual", "baseline", model.prediction().alias("predicted")
    )
