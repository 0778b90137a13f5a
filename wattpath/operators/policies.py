"""Bandit policies that convert a cost belief (mean and variance) into a routing weight.

Each policy subtracts ``z`` standard deviations from the mean to encourage exploration of uncertain
roads. They differ in how they choose ``z``.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattpath.functions.gaussian import (
    EXTREME_DRAW_THRESHOLD,
    digest_normal,
    keyed_normal,
    may_be_extreme,
)
from wattpath.functions.numeric import floored

POLICY_KINDS = ("greedy", "ucb", "thompson")
DEFAULT_SEED = 42
# The number of arms over which the confidence bound should hold simultaneously.
DEFAULT_ARMS = 2704


def thompson_draw(seed: int | Column, round_no: int | Column) -> Column:
    """Return a deterministic standard normal draw keyed by seed, round and ``segment_id``."""
    return keyed_normal(_draw_key(seed, round_no))


def confidence_width(round_no: int | Column, n_arms: int = DEFAULT_ARMS) -> Column:
    """Return the confidence bound's width in standard deviations; it grows slowly with time."""
    return F.sqrt(
        2 * floored(F.log(n_arms * F.lit(round_no) ** 2 / math.sqrt(2 * math.pi)))
    )


def weight_at(z: Column) -> Column:
    """Return the cost ``z`` standard deviations below the belief's mean, floored at zero."""
    return floored(F.col("mean") - z * F.sqrt("variance"))


@dataclass(frozen=True)
class Policy:
    """``greedy`` uses the mean, ``ucb`` a lower confidence bound, ``thompson`` a random draw."""

    kind: str
    seed: int = DEFAULT_SEED
    n_arms: int = DEFAULT_ARMS

    def __post_init__(self):
        if self.kind not in POLICY_KINDS:
            raise ValueError(
                f"unknown policy {self.kind!r}; choose from {POLICY_KINDS}"
            )

    def z(self, round_no: int | Column) -> Column:
        """Return the standard deviations to subtract from each edge's mean in a one-based round."""
        if self.kind == "thompson":
            return thompson_draw(self.seed, round_no)
        return (
            confidence_width(round_no, self.n_arms)
            if self.kind == "ucb"
            else F.lit(0.0)
        )

    def all_z(self, rounds: range) -> Column:
        """Return an array with the value of :meth:`z` for each round."""
        round_nos = F.sequence(F.lit(rounds[0]), F.lit(rounds[-1]))
        if self.kind != "thompson":
            return F.transform(round_nos, lambda t: self.z(t))
        # Spark does no subexpression elimination in lambdas, so hash first to avoid hashing twice.
        digests = F.transform(round_nos, lambda t: F.md5(_draw_key(self.seed, t)))
        return F.transform(digests, digest_normal)

    def greatest_z(self, rounds: range) -> Column:
        """Return a close upper bound on :meth:`all_z` that is much cheaper to compute."""
        if self.kind != "thompson":
            return self.z(rounds[-1])
        round_nos = F.sequence(F.lit(rounds[0]), F.lit(rounds[-1])).cast(
            "array<string>"
        )
        candidate_rounds = F.filter(
            round_nos, lambda t: may_be_extreme(_draw_key(self.seed, t))
        )
        draws = F.transform(candidate_rounds, lambda t: self.z(t))
        return F.greatest(F.array_max(draws), F.lit(EXTREME_DRAW_THRESHOLD))

    def weight(self, round_no: int) -> Column:
        """Return each edge's routing weight for a round."""
        return weight_at(self.z(round_no))


def value_per_scenario(
    policies: Policy | Mapping[str, Policy], value_fn: Callable[[Policy], Column]
) -> Column:
    """Apply ``value_fn`` to a single policy, or to the one mapped to each row's ``scenario``."""
    if isinstance(policies, Policy):
        return value_fn(policies)
    scenario = F.col("scenario")
    return F.coalesce(
        *(
            F.when(scenario == name, value_fn(policy))
            for name, policy in policies.items()
        )
    )


def _draw_key(seed: int | Column, round_no: int | Column) -> Column:
    return F.concat_ws(":", F.lit(seed), F.lit("ts"), F.lit(round_no), "segment_id")
