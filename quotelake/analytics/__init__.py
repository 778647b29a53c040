"""Metrics and models built on the curated prices and economic series."""
