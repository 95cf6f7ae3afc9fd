"""Privacy budgets."""

from __future__ import annotations

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class Budget:
    epsilon: float
    delta: float = 0.0

    def __post_init__(self):
        if not (0 < self.epsilon < math.inf and 0 <= self.delta < 1):
            raise ValueError(f"{self} needs epsilon > 0 and 0 <= delta < 1")

    def part(self, fraction: float) -> Budget:
        return Budget(self.epsilon * fraction, self.delta * fraction)


# Default budgets per analysis, with and without private group selection.
DEFAULT_BUDGET = Budget(5.0, 1e-6)
PURE_BUDGET = Budget(5.0)
