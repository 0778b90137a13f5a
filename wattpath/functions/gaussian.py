"""Expressions for Gaussian beliefs stored in ``mean``, ``variance`` and ``noise_variance``."""

import math
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattpath.functions.numeric import is_finite, is_non_negative, is_positive

# A draw stays below EXTREME_DRAW_THRESHOLD if its digest's first byte is at least this value.
_EXTREME_BYTE_THRESHOLD = 4
EXTREME_DRAW_THRESHOLD = math.sqrt(-2.0 * math.log(_EXTREME_BYTE_THRESHOLD / 256))


@cache
def can_route() -> Column:
    """Return true for beliefs that yield a valid routing weight."""
    return is_finite("mean") & is_non_negative("variance")


@cache
def can_learn() -> Column:
    """Return true for beliefs that observations can update. Zero variance means a known cost."""
    return is_finite("mean") & is_positive("variance") & is_positive("noise_variance")


def posterior(n: Column, total: Column) -> dict[str, Column]:
    """Return the posterior ``mean`` and ``variance`` after ``n`` observations summing to ``total``.

    Uses the closed-form conjugate update, so the result is independent of observation order.
    The belief is unchanged where ``n`` is zero or null.
    """
    mean = F.col("mean")
    variance = F.col("variance")
    noise = F.col("noise_variance")
    scale = noise + n * variance
    is_observed = n > 0
    return {
        "mean": F.when(
            is_observed, (mean * noise + total * variance) / scale
        ).otherwise(mean),
        "variance": F.when(is_observed, variance * noise / scale).otherwise(variance),
    }


def keyed_normal(key: Column) -> Column:
    """Return a deterministic standard normal draw for the string ``key``.

    Applies the Box-Muller transform to the first two 32-bit words of the key's MD5 digest.
    Unlike ``randn``, the result is unaffected by partitioning and task retries.
    """
    return digest_normal(F.md5(key))


def digest_normal(digest: Column) -> Column:
    """Compute :func:`keyed_normal` from a key's precomputed MD5 ``digest``."""
    u_radius, u_angle = (
        (F.conv(F.substring(digest, start, 8), 16, 10).cast("long") + 0.5) / 2.0**32
        for start in (1, 9)
    )
    return F.sqrt(-2.0 * F.log(u_radius)) * F.cos(2.0 * math.pi * u_angle)


def may_be_extreme(key: Column) -> Column:
    """Return true for the few keys whose :func:`keyed_normal` can exceed ``EXTREME_DRAW_THRESHOLD``."""
    return F.md5(key) < f"{_EXTREME_BYTE_THRESHOLD:02x}"
