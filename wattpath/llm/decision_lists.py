"""Decision lists learned by sequential covering, with reduced-error pruning (Cohen, 1995).

A rule is grown on two thirds of the examples, one threshold at a time by FOIL's information gain,
and pruned on the held-out third. The examples that it covers are removed, and the next rule is
learned from the rest. Examples are never collected to the driver: each step is one aggregation,
whose result has a bounded number of rows because values are binned to two significant digits.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wattpath.workspace import stage


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold test (``>`` or ``<=``) on one feature. Always false for null or NaN."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Column) -> Column:
        """Evaluate the condition on a struct of features."""
        value = F.nanvl(features[self.feature], F.lit(None))
        predicate = value > self.threshold if self.above else value <= self.threshold
        return F.coalesce(predicate, F.lit(False))

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions under which a row is rejected."""

    conditions: tuple[Condition, ...] = ()

    def covers(self, features: Column) -> Column:
        """Return whether all conditions hold on a struct of features."""
        return reduce(
            operator.and_, (c.holds(features) for c in self.conditions), F.lit(True)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order. Rows that match no rule are kept."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Column) -> Column:
        """Build a ``CASE WHEN`` that returns the text of the first matching rule, or null."""
        cases = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            cases = cases.when(rule.covers(features), str(rule))
        return cases


def learn_decision_list(
    examples: DataFrame,
    *,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_precision: float = 0.9,
    min_support: int = 2,
) -> DecisionList:
    """Learn a list of rejection rules. The list is empty unless both labels are present.

    Args:
        examples: an ``id``, a ``label`` (0: reject, 1: keep) and a struct of numeric ``features``.
        min_precision, min_support: the minimum fraction and count of correctly rejected examples
            among those a rule newly covers. Learning stops at the first rule below either minimum.
    """
    features = examples.schema["features"].dataType.names
    remaining = stage(
        examples.select(
            "features",
            (F.col("label") == 0).alias("bad"),
            (F.pmod(F.hash("id"), 3) == 0).alias("for_pruning"),
        )
    )
    rules = []
    while len(rules) < max_rules:
        grown_rule = _grow_rule(
            remaining.filter("NOT for_pruning"), features, max_conditions
        )
        if not (rule := _prune_rule(grown_rule, remaining, min_precision, min_support)):
            break
        rules.append(rule)
        remaining = remaining.filter(~rule.covers(F.col("features")))
    return DecisionList(tuple(rules))


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int
) -> Rule:
    """Greedily add the highest-gain condition until the rule covers no good examples."""
    rule = Rule()
    while len(rule.conditions) < max_conditions:
        bins = _compute_histograms(
            examples.filter(rule.covers(F.col("features"))), features
        )
        splits = [
            s
            for _, group in groupby(bins, lambda b: b.feature)
            for s in _iter_candidate_splits(list(group))
        ]
        if not splits:
            break
        _, _, n_good, condition = max(splits)
        rule = Rule((*rule.conditions, condition))
        if not n_good:
            break
    return rule


def _compute_histograms(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    """Return each feature's bins in ascending order, with ``low``, ``high`` and label counts."""
    values = F.array(*(F.col("features")[name].cast("double") for name in features))
    exploded = F.explode(F.map_from_arrays(F.lit(list(features)), values)).alias(
        "feature", "value"
    )
    finite = examples.select("bad", exploded).filter(F.abs("value") < math.inf)
    bin_key = F.format_string("%.1e", F.col("value") + 0.0)
    bins = finite.groupBy("feature", bin_key.alias("bin")).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count_if("bad").alias("n_bad"),
        F.count_if(~F.col("bad")).alias("n_good"),
    )
    return sorted(bins.drop("bin").collect())


def _iter_candidate_splits(
    bins: list[Row],
) -> Iterator[tuple[float, float, int, Condition]]:
    """Yield (gain, relative gap, good examples covered, condition) for each positive-gain split."""
    total_bad = sum(b.n_bad for b in bins)
    total_good = sum(b.n_good for b in bins)
    bad_below = good_below = 0
    for lower, upper in pairwise(bins):
        bad_below = bad_below + lower.n_bad
        good_below = good_below + lower.n_good
        gap = (upper.low - lower.high) / (bins[-1].high - bins[0].low)
        sides = {
            False: (bad_below, good_below),
            True: (total_bad - bad_below, total_good - good_below),
        }
        for above, (n_bad, n_good) in sides.items():
            if n_bad * total_good > n_good * total_bad:
                lift = n_bad / (n_bad + n_good) * (total_bad + total_good) / total_bad
                condition = Condition(
                    lower.feature, above, _choose_threshold(lower.high, upper.low)
                )
                yield n_bad * math.log2(lift), gap, n_good, condition


def _choose_threshold(low: float, high: float) -> float:
    """Return the value with the fewest significant digits in the middle half of the interval."""
    midpoint = low / 2 + high / 2
    margin = (high - low) / 4
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (value for value in rounded if low + margin < value < high - margin), low
    )


def _prune_rule(
    grown_rule: Rule, examples: DataFrame, min_precision: float, min_support: int
) -> Rule | None:
    """Return the eligible rule prefix that scores best on the pruning set; shortest wins ties."""
    prefixes = [
        Rule(grown_rule.conditions[:n])
        for n in range(1, len(grown_rule.conditions) + 1)
    ]
    if not prefixes:
        return None

    def aggregate_stats(rule: Rule) -> Column:
        covered = rule.covers(F.col("features"))
        bad = F.col("bad")
        score = F.when(
            covered & F.col("for_pruning"), 2 * bad.cast("int") - 1
        ).otherwise(0)
        return F.struct(F.count_if(covered & bad), F.count_if(covered), F.sum(score))

    prefix_stats = examples.agg(*map(aggregate_stats, prefixes)).first()
    eligible = [
        (score, rule)
        for rule, (n_bad, n_covered, score) in zip(prefixes, prefix_stats)
        if n_bad >= max(min_support, min_precision * n_covered)
    ]
    return max(eligible, key=operator.itemgetter(0), default=(0, None))[1]
