"""Hyperparameters of the FTRL-Proximal learner."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class FtrlParams:
    """Settings of one training run.

    ``alpha`` and ``beta`` shape the per-feature learning rate
    ``alpha / (beta + sqrt(n))``; ``l1`` and ``l2`` are the regularisation
    strengths. ``passes`` counts passes over each batch. ``num_shards`` is the
    number of independent local learners whose states are averaged after
    every pass; it changes the result, so it is explicit and never derived
    from the cluster size. ``reconcile`` realigns ``z`` with the averaged
    ``w`` after each merge. ``fit_bias`` prepends the bias feature (id 0).
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0
    fit_bias: bool = True
    reconcile: bool = False
    passes: int = 1
    num_shards: int = 8

    def __post_init__(self) -> None:
        if self.alpha <= 0:
            raise ValueError("alpha must be positive")
        if self.beta < 0 or self.l1 < 0 or self.l2 < 0:
            raise ValueError("beta, l1 and l2 must not be negative")
        if self.passes < 1:
            raise ValueError("passes must be at least 1")
        if self.num_shards < 1:
            raise ValueError("num_shards must be at least 1")

    def with_(self, **changes) -> "FtrlParams":
        return replace(self, **changes)


# The example configuration:
# alpha 0.15, beta 1, L1 1, L2 1, bias on, reconcile off, one pass.
EXAMPLE_PARAMS = FtrlParams(alpha=0.15, beta=1.0, l1=1.0, l2=1.0, fit_bias=True, reconcile=False, passes=1)
