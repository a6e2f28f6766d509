"""Linear fits under a choice of loss: squared, absolute, or Huber.

All are found by least squares with weights that are refitted to the last
errors. An absolute or Huber loss gives a large error a small weight, so that a
few spikes hardly move the fit.
"""

from __future__ import annotations

import numpy as np

LOSSES = ("mse", "mae", "huber")

#: Refits at most, and the gain per refit, as a share of the loss, below which a fit has settled.
MOST_REFITS, SETTLED = 500, 1e-9


def mean_loss(errors: np.ndarray, loss: str, delta: float = 1.0) -> float:
    """Mean of e^2, |e|, or the Huber loss, which is square up to ``delta`` and linear beyond."""
    size = np.abs(errors)
    if loss == "mae":
        return float(size.mean())
    if loss == "mse":
        return float((errors**2).mean())
    return float(np.where(size < delta, 0.5 * errors**2, delta * (size - 0.5 * delta)).mean())


def fit_linear(x: np.ndarray, y: np.ndarray, loss: str, delta: float = 1.0) -> tuple[np.ndarray, float]:
    """(coefficients, mean loss) of the fit of ``y`` on the columns of ``x`` with the least mean loss.

    Columns that others determine get the smallest coefficients that do no harm.
    """
    if loss not in LOSSES:
        raise ValueError(f"loss must be one of {LOSSES}, not {loss!r}")
    scale = np.abs(x).max(axis=0)
    scale[scale == 0] = 1.0
    scaled = x / scale

    def weighted(weights: np.ndarray) -> np.ndarray:
        root = np.sqrt(weights)
        return np.linalg.lstsq(scaled * root[:, None], y * root, rcond=1e-12)[0]

    best = weighted(np.ones(len(y)))
    least = mean_loss(y - scaled @ best, loss, delta)
    # Errors below the floor weigh alike; for the absolute loss the floor sinks until it no longer matters.
    floor = delta if loss == "huber" else max(least, 1e-12)
    now = best
    for _ in range(0 if loss == "mse" else MOST_REFITS):
        now = weighted(1 / np.maximum(np.abs(y - scaled @ now), floor))
        found = mean_loss(y - scaled @ now, loss, delta)
        gain, best, least = (least - found, now, found) if found < least else (0.0, best, least)
        if gain <= SETTLED * least:
            if loss == "huber" or floor <= 1e-7 * max(least, 1e-12):
                break
            floor /= 4
    return best / scale, least
