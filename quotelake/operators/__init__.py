"""DataFrame transformations that validate, parse and audit market data."""
