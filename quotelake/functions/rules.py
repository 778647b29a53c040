"""Ordered validation rule sets, each mapping error codes to their violation conditions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, when

Rules = Mapping[str, Column]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def first_violation(rules: Rules) -> Column:
    """Return the code of the first rule that a row violates, or null."""
    return coalesce(*(when(is_violated, code) for code, is_violated in rules.items()))


def all_violations(rules: Rules) -> Column:
    """Return the comma-separated codes of all rules that a row violates, or an empty string."""
    return concat_ws(
        ",", *(when(is_violated, code) for code, is_violated in rules.items())
    )
