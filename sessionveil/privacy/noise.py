"""Noise that is deterministic across Spark recomputation.

Spark retries tasks and re-evaluates lazy plans, and two noise samples for one group reveal more
than one. Noise is therefore derived from SHA-256 over a secret, a label and the group key instead
of ``rand()``.

Laplace noise is discretised on a fine grid, because the low bits of floating-point Laplace noise
leak the underlying value (Mironov, CCS 2012).
"""

from __future__ import annotations

import hashlib
import math
import secrets
from collections.abc import Sequence
from statistics import NormalDist

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, floor

from sessionveil.privacy.budget import Budget

# The grid is about this many times finer than the sensitivity.
GRID_STEPS = 2**14

# JSON drops microseconds by default, so keys that differ only there would get the same noise.
_FULL_PRECISION_TIMESTAMP_OPTIONS = """map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX',
                           'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"""


def _uniform_sql(start: int) -> str:
    """Build SQL for a uniform sample in (0, 1]. Using 120 digest bits gives its log a long tail."""
    high, low = (
        f"double(conv(substr(digest, {pos}, 15), 16, 10))"
        for pos in (start, start + 15)
    )
    return f"(({high} + ({low} + 0.5D) / {2**60}D) / {2**60}D)"


_FIRST = _uniform_sql(1)
_SECOND = _uniform_sql(31)


class Noise:
    """A noise source that produces one independent sample per label and group.

    Use a new source for every release: noise reused on changed data can be cancelled by
    differencing. The secret never appears in query plans or event logs, provided that noisy
    columns are aliased. Passing a known ``secret`` makes results reproducible but not private.
    """

    def __init__(self, secret: str | None = None):
        self._secret = secrets.token_hex(32) if secret is None else secret

    def child(self, label: str) -> Noise:
        """Derive an independent noise source for one part of a release."""
        return Noise(hashlib.sha256(f"{self._secret}/{label}".encode()).hexdigest())

    def seed(self, label: str) -> int:
        """Derive a seed for randomness that the privacy guarantee doesn't depend on."""
        return int(self.child(label)._secret[:15], 16)

    def uniform(self, label: str, keys: Sequence[str]) -> Column:
        return self._draw(label, keys, _FIRST)

    def gaussian(self, label: str, keys: Sequence[str]) -> Column:
        """Sample standard normal noise. Use it only for thresholding; don't publish it."""
        return self._draw(
            label, keys, f"sqrt(-2 * ln({_FIRST})) * cos(2 * pi() * {_SECOND})"
        )

    def geometric(self, label: str, keys: Sequence[str], scale: float) -> Column:
        """Sample an integer ``k`` with probability proportional to ``exp(-|k| / scale)``."""
        terms = [
            f"floor(-{float(scale)!r}D * ln({uniform}))"
            for uniform in (_FIRST, _SECOND)
        ]
        return self._draw(label, keys, " - ".join(terms))

    def laplace(
        self,
        label: str,
        keys: Sequence[str],
        value: Column,
        sensitivity: float,
        epsilon: float,
        max_cells: int = 1,
    ) -> Column:
        """Add Laplace noise to ``value``.

        One unit may change up to ``max_cells`` values, by ``sensitivity`` in total. Rounding to
        the grid can add one step to each change, which the noise scale accounts for.
        """
        step = 2.0 ** math.floor(math.log2(sensitivity)) / GRID_STEPS
        scale = (math.ceil(sensitivity / step) + max_cells) / epsilon
        return (floor(value / step + 0.5) + self.geometric(label, keys, scale)) * step

    def _draw(self, label: str, keys: Sequence[str], sample_sql: str) -> Column:
        fields = ", ".join("`" + key.replace("`", "``") + "`" for key in keys)
        key = f"to_json(struct({fields}), {_FULL_PRECISION_TIMESTAMP_OPTIONS})"
        digest = f"sha2(concat(secret, binary({key})), 256)"
        # The one-element array binds the digest to a lambda variable, so it is computed once.
        sampler = expr(
            f"secret -> transform(array({digest}), digest -> {sample_sql})[0]"
        )
        return call_function(
            "transform", _redacted_literal(self.child(label)._secret), sampler
        )[0]


def _redacted_literal(secret: str) -> Column:
    """Wrap the secret's bytes in an array literal, which query plans print by address only."""
    gateway = SparkContext._gateway
    java_array = gateway.new_array(gateway.jvm.byte, 1, 0)
    java_array[0] = secret.encode()
    return Column(gateway.jvm.functions.lit(java_array))


def normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def normal_tail_inverse(probability: float) -> float:
    return -NormalDist().inv_cdf(probability)


def calibrate_gaussian_sigma(budget: Budget) -> float:
    """Return the smallest Gaussian sigma that satisfies ``budget`` at L2 sensitivity 1.

    Solves the exact condition of Balle and Wang (ICML 2018) by bisection.
    """
    if not budget.delta:
        raise ValueError("Gaussian noise needs delta > 0")
    epsilon = min(budget.epsilon, 100.0)

    def compute_delta(sigma: float) -> float:
        centre = epsilon * sigma
        half_width = 1 / (2 * sigma)
        return normal_tail(centre - half_width) - math.exp(epsilon) * normal_tail(
            centre + half_width
        )

    low, high = 0.0, 1.0
    while compute_delta(high) > budget.delta:
        low, high = high, 2 * high
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if compute_delta(mid) > budget.delta else (low, mid)
    return high
