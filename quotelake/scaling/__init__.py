"""Aggregations, joins and sorts that stay parallel under heavy key skew."""
