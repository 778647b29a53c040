"""Sinks for date-partitioned datasets, merged tables and the price topic."""
