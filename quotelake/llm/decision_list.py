"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

Follows Cohen, "Fast Effective Rule Induction" (1995), without the rule optimisation phase.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_GROW_SET_FRACTION = 2 / 3
# Stop only after several consecutive failures, so one bad random split does not end training.
_TRIES = 3


@dataclass(frozen=True)
class Condition:
    """A predicate that compares one feature with a threshold using ``>`` or ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on a record array or a struct column."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string representation is a valid SQL predicate."""

    conditions: tuple[Condition, ...]

    def holds(self, features: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the rule on a record array or a struct column."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule], features: Column) -> Column:
    """Build a ``CASE`` expression that returns the text of the first matching rule, or null."""
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_decision_list(
    features: np.ndarray,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
    seed: int = 0,
) -> list[Rule]:
    """Learn rules that match the rows of a record array whose boolean ``labels`` are true.

    Each rule is grown on two thirds of the rows not yet covered and pruned on the remaining third.
    It is accepted if it covers ``min_support`` positive rows and reaches ``min_precision``, both
    overall and on the pruning set.
    """
    rng = np.random.default_rng(seed)
    rules = []
    failures = 0
    while failures < _TRIES and labels.sum() >= min_support:
        grow_mask = rng.random(len(labels)) < _GROW_SET_FRACTION
        conditions = _grow_rule(features[grow_mask], labels[grow_mask])
        failures += 1
        if not conditions:
            continue
        rule = _prune_rule(conditions, features[~grow_mask], labels[~grow_mask])
        covered = rule.holds(features)
        meets_precision = all(
            labels[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & ~grow_mask)
        )
        if meets_precision and labels[covered].sum() >= min_support:
            rules.append(rule)
            features, labels, failures = features[~covered], labels[~covered], 0
    return rules


def _grow_rule(features: np.ndarray, labels: np.ndarray) -> list[Condition]:
    """Greedily add the highest-gain condition until only positive rows are covered."""
    conditions = []
    while labels.any() and not labels.all():
        condition = _find_best_condition(features, labels)
        if condition is None:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features = features[covered]
        labels = labels[covered]
    return conditions


def _find_best_condition(features: np.ndarray, labels: np.ndarray) -> Condition | None:
    """Find the split with the highest FOIL gain, breaking ties by the widest margin."""
    best_condition, best_score = None, (0.0, np.inf)
    for name in features.dtype.names:
        values, ranks = np.unique(features[name], return_inverse=True)
        if len(values) < 2:
            continue
        cum_rows = np.bincount(ranks).cumsum()[:-1]
        cum_positives = np.bincount(ranks, labels).cumsum()[:-1]
        for above, n, p in (
            (False, cum_rows, cum_positives),
            (True, len(labels) - cum_rows, labels.sum() - cum_positives),
        ):
            gains = (p * np.log(np.maximum(p, 1) / n / labels.mean())).round(9)
            low, high = values[gains.argmax() :][:2]
            score = gains.max(), (high - low) / features[name].std()
            if score > best_score:
                best_condition = Condition(
                    name, above, _choose_round_threshold(low, high)
                )
                best_score = score
    return best_condition


def _choose_round_threshold(low: float, high: float) -> float:
    """Return the value with the fewest significant digits near the midpoint of an interval."""
    midpoint = (low + high) / 2
    for digits in range(1, 17):
        if (
            abs((rounded := float(f"{midpoint:.{digits}g}")) - midpoint)
            < (high - low) / 8
        ):
            return rounded if rounded < high else float(low)
    return float(low)


def _prune_rule(
    conditions: list[Condition], features: np.ndarray, labels: np.ndarray
) -> Rule:
    """Keep the shortest prefix of conditions with the best smoothed precision on held-out rows."""

    def smoothed_precision(rule: Rule) -> float:
        covered_labels = labels[rule.holds(features)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (Rule(tuple(conditions[: n + 1])) for n in range(len(conditions))),
        key=smoothed_precision,
    )
