"""Exact binomial confidence bounds (Clopper and Pearson, 1934)."""

from math import exp, isqrt, lgamma, log, log1p

import numpy as np

_BISECTIONS = 50


def upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the upper confidence bound: the rate at which P(X <= events) equals `alpha`, for `alpha` below 0.5.

    The true rate exceeds this bound with probability at most `alpha`. The bound is 1 if there are no trials.
    """
    if events >= trials:
        return 1.0
    low, high = events / trials, 1.0
    for _ in range(_BISECTIONS):
        rate = (low + high) / 2
        low, high = (
            (rate, high) if _lower_tail(events, trials, rate) > alpha else (low, rate)
        )
    return high


def _lower_tail(events: int, trials: int, rate: float) -> float:
    """Compute P(X <= events) for rate > events / trials, summing downwards until terms are negligible in float64."""
    log_binom_coeff = (
        lgamma(trials + 1) - lgamma(events + 1) - lgamma(trials - events + 1)
    )
    last_term = exp(
        log_binom_coeff + events * log(rate) + (trials - events) * log1p(-rate)
    )
    counts = np.arange(events, max(events - 40 * isqrt(events) - 40, 0), -1)
    return last_term * (
        1 + np.cumprod(counts * (1 - rate) / ((trials - counts + 1) * rate)).sum()
    )
