"""Decision lists learned by sequential covering (based on Cohen, 1995).

A rule is a conjunction of threshold conditions. It is grown on two thirds of the examples and
pruned on the remaining third. The examples it covers are removed before the next rule is grown.

Tie-breaking: among a feature's splits with equal gain, the lowest threshold is used. Remaining ties
are broken by the widest relative gap, then by feature order, and then in favor of "above".
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Maps each feature name to an array with one value per example.
Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on either NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features):
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null."""
    null_case = when(lit(False), lit(None).cast("string"))
    return reduce(
        lambda acc, rule: acc.when(rule.holds(features), str(rule)), rules, null_case
    )


def learn_rules(
    examples: Examples, labels: np.ndarray, min_precision: float, min_support: int
) -> tuple[Rule, ...]:
    """Learn rules that cover the positive examples (``labels`` is true), most general first.

    Learning stops at the first rule that covers fewer than ``min_support`` of the remaining
    positives or has a precision below ``min_precision``.
    """
    rules = []
    while labels.any():
        is_held_out = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0
        conditions = _grow_rule(
            _filter_examples(examples, ~is_held_out), labels[~is_held_out]
        )
        if not conditions:
            break
        rule = _prune_rule(
            conditions, _filter_examples(examples, is_held_out), labels[is_held_out]
        )
        is_covered = rule.holds(examples)
        if (
            labels[is_covered].sum() < min_support
            or labels[is_covered].mean() < min_precision
        ):
            break
        rules.append(rule)
        examples = _filter_examples(examples, ~is_covered)
        labels = labels[~is_covered]
    return tuple(rules)


def _filter_examples(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}


def _grow_rule(examples: Examples, labels: np.ndarray) -> list[Condition]:
    """Add the highest-gain condition until only positives are covered or no split has any gain."""
    conditions = []
    while not labels.all():
        splits = [
            split
            for name, values in examples.items()
            for above in (True, False)
            if (split := _find_best_split(name, above, values, labels))
        ]
        if not splits:
            break
        conditions.append(max(splits, key=operator.itemgetter(0))[1])
        is_covered = conditions[-1].holds(examples)
        examples, labels = _filter_examples(examples, is_covered), labels[is_covered]
    return conditions


def _find_best_split(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, float], Condition] | None:
    """Find the threshold with the highest FOIL gain.

    Returns ``((gain, relative_gap), condition)``, or ``None`` if no threshold has a positive gain.
    """
    unique_values, bins = np.unique(values, return_inverse=True)
    n_positive = np.cumsum(np.bincount(bins, labels))[:-1]
    n_covered = np.cumsum(np.bincount(bins))[:-1]
    if above:
        n_positive = labels.sum() - n_positive
        n_covered = len(labels) - n_covered
    gains = n_positive * np.log2(np.maximum(n_positive, 1) / n_covered / labels.mean())
    if not (gains > 0).any():
        return None
    low, high = unique_values[gains.argmax() :][:2].tolist()
    relative_gap = (high - low) / (abs(high) + abs(low))
    return (gains.max(), relative_gap), Condition(feature, above, (low + high) / 2)


def _prune_rule(
    conditions: Sequence[Condition], examples: Examples, labels: np.ndarray
) -> Rule:
    """Keep the prefix of ``conditions`` with the best smoothed precision, the shortest on ties."""

    def smoothed_precision(rule: Rule) -> float:
        covered_labels = labels[rule.holds(examples)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    prefix_rules = (Rule(tuple(conditions[: n + 1])) for n in range(len(conditions)))
    return max(prefix_rules, key=smoothed_precision)
