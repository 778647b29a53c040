"""Column expressions for strict parsing, identifiers, timestamps, record ids and JSON."""
