"""Pure-Python reference implementations of the recursive indicators."""

from __future__ import annotations

from collections.abc import Iterable


def ewm(
    values: Iterable[float | None], alpha: float, min_samples: int = 1
) -> list[float | None]:
    means, mean, weight, n_samples = [], 0.0, 0.0, 0
    for value in values:
        weight *= 1 - alpha
        if value is not None:
            mean = (weight * mean + alpha * value) / (weight + alpha)
            weight = 1.0
            n_samples = n_samples + 1
        means.append(mean if value is not None and n_samples >= min_samples else None)
    return means


def trailing_stop(
    closes: Iterable[float], widths: Iterable[float | None]
) -> list[tuple]:
    """Return (trend, stop) for each bar, where trend is 1 (up) or -1 (down)."""
    results, trend, stop = [], 1, float("-inf")
    for close, width in zip(closes, widths):
        if width is None:
            results.append((None, None))
            continue
        if trend == 1:
            trend, stop = (
                (-1, close + width) if close < stop else (1, max(stop, close - width))
            )
        else:
            trend, stop = (
                (1, close - width) if close > stop else (-1, min(stop, close + width))
            )
        results.append((trend, stop))
    return results
