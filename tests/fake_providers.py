"""Fake provider clients that return synthetic data."""

from dataclasses import dataclass

import pandas as pd

# Dummy key for tests, not a real credential.
API_KEY = "not-a-real-key"


def bars(symbol, *, interval, start, end, auto_adjust):
    """Return bars for the first and last requested days, or none for the symbol GONE."""
    assert not auto_adjust
    if symbol == "GONE":
        return pd.DataFrame()
    days = pd.DatetimeIndex([start, end - pd.Timedelta(days=1)], name="Date")
    values = {
        "Open": 2,
        "High": 3.0,
        "Low": 1.0,
        "Close": 2.5,
        "Volume": 70,
        "Stock Splits": 0.0,
    }
    if interval == "1d":
        localized_days = days.tz_localize("America/New_York")
        return pd.DataFrame(values | {"Adj Close": [2.4, None]}, localized_days)
    return pd.DataFrame(values | {"Datetime": days + pd.Timedelta(hours=10)})


@dataclass
class FakeResponse:
    body: dict
    status_code: int = 200

    def json(self):
        return self.body


def series(path, parameters):
    """Return series metadata or one observation at the start date. Series BUSY and DOWN fail."""
    series_id = parameters["series_id"]
    if series_id == "DOWN":
        raise ConnectionError(f"no route to {path}?api_key={parameters['api_key']}")
    if series_id == "BUSY" or parameters["api_key"] != API_KEY:
        return FakeResponse({}, 429)
    if path == "series":
        return FakeResponse(
            {"seriess": [{"id": series_id, "title": f"About {series_id}"}]}
        )
    vintage = {field: parameters[field] for field in ("realtime_start", "realtime_end")}
    observation = {"date": parameters["observation_start"], "value": ".", **vintage}
    return FakeResponse({"observations": [observation]})
