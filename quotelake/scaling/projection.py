"""Helpers that prevent repeated evaluation of expensive column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, transform


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive columns for a ``select`` so downstream filters do not re-evaluate them.

    Catalyst's predicate pushdown inlines a projected expression once per reference, so a set of
    validation rules would parse the same text many times. Filters are not pushed below the
    generator that produces their columns, and a single-row generator has negligible overhead.
    """
    return inline(array(struct(*(expr.alias(name) for name, expr in columns.items()))))


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once however often ``func`` references it."""
    return transform(array(expr), func)[0]
