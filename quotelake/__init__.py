"""Ingest, audit and analyse market prices and economic series on Apache Spark."""

__version__ = "0.1.0"
