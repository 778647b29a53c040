"""Data sources: input tables, exported files, providers and the price topic."""
