"""Exponential smoothing, vectorized across many series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from barloom.kernels.recurrence import Columns, Recurrence


def _solve_linear_recurrence(
    decay: np.ndarray, increment: np.ndarray, rank: np.ndarray
) -> np.ndarray:
    """Solve ``y[i] = decay[i] * y[i - 1] + increment[i]``, resetting wherever ``rank`` is 0.

    Uses a prefix scan (Hillis and Steele, 1986). Each pass doubles the number of rows accumulated into
    every entry, so n rows take log n array operations instead of n Python iterations.
    """
    decay, total = decay.copy(), increment.copy()
    for level in range(int(rank.max(initial=0)).bit_length()):
        stride = 1 << level
        total[stride:] += np.where(
            rank[stride:] >= stride, decay[stride:] * total[:-stride], 0.0
        )
        decay[stride:] *= decay[:-stride]
    return total


@dataclass(frozen=True)
class Ewm(Recurrence):
    """The exponentially weighted mean of ``source``, or of ``source - minus``.

    The first sample initializes the mean. A sample x that comes k rows after the previous one updates the mean y
    to ``(d * y + alpha * x) / (d + alpha)`` with ``d = (1 - alpha) ** k``, so null rows decay the mean's weight
    without contributing a value. The output is null on null rows and before the ``min_samples``-th sample.

    The state is the mean, the sample count, and the number of null rows since the last sample.
    """

    source: str
    name: str
    alpha: float
    min_samples: int = 1
    minus: str | None = None

    cold_state = (0.0, 0.0, 0.0)

    def __post_init__(self) -> None:
        if not 0 < self.alpha <= 1:
            raise ValueError(f"alpha must be above 0 and at most 1, not {self.alpha}")

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.source, self.minus) if self.minus else (self.source,)

    @property
    def outputs(self) -> tuple[str, ...]:
        return (self.name,)

    def _samples(self, columns: Columns) -> tuple[np.ndarray, np.ndarray]:
        values = (
            columns[self.source] - columns[self.minus]
            if self.minus
            else columns[self.source]
        )
        return np.flatnonzero(~np.ma.getmaskarray(values)), values.compressed()

    def _weights(self, distance: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights of the previous mean and of a sample ``distance`` rows after the previous sample."""
        decayed_weight = np.power(1.0 - self.alpha, distance)
        return decayed_weight / (decayed_weight + self.alpha), self.alpha / (
            decayed_weight + self.alpha
        )

    def run(
        self, columns: Columns, offsets: np.ndarray, states: np.ndarray
    ) -> tuple[Columns, np.ndarray]:
        mean, n_seen, trailing_nulls = states.T.copy()
        rows, samples = self._samples(columns)
        sample_offsets = np.searchsorted(rows, offsets)
        counts = np.diff(sample_offsets)
        has_samples = counts > 0
        first = sample_offsets[:-1][has_samples]
        last = sample_offsets[1:][has_samples] - 1

        distance = np.diff(rows, prepend=0).astype(float)
        cross_segment_distance = (
            trailing_nulls[has_samples] + rows[first] - offsets[:-1][has_samples] + 1
        )
        distance[first] = np.where(
            n_seen[has_samples] > 0, cross_segment_distance, np.inf
        )
        decay, sample_weight = self._weights(distance)
        increment = sample_weight * samples
        increment[first] += decay[first] * mean[has_samples]
        rank = np.arange(len(rows)) - np.repeat(sample_offsets[:-1], counts)
        means = _solve_linear_recurrence(decay, increment, rank)

        has_min_samples = np.repeat(n_seen, counts) + rank + 1 >= self.min_samples
        output = np.ma.array(np.zeros(offsets[-1]), mask=True)
        output[rows[has_min_samples]] = means[has_min_samples]

        mean[has_samples] = means[last]
        trailing_nulls += np.diff(offsets)
        trailing_nulls[has_samples] = offsets[1:][has_samples] - 1 - rows[last]
        return {self.name: output}, np.column_stack(
            [mean, n_seen + counts, trailing_nulls]
        )

    def summarize(self, columns: Columns) -> np.ndarray:
        """Summarize a segment as its first sample followed by an affine update of the mean.

        Only the first sample's weight depends on earlier rows.
        """
        length = len(columns[self.source])
        rows, samples = self._samples(columns)
        if not len(rows):
            return np.array([0.0, length])
        decay, sample_weight = self._weights(np.diff(rows))
        cumulative_decay = np.append(np.cumprod(decay[::-1])[::-1], 1.0)
        intercept = (sample_weight * samples[1:]) @ cumulative_decay[1:]
        return np.array(
            [
                len(rows),
                rows[0],
                length - 1 - rows[-1],
                samples[0],
                cumulative_decay[0],
                intercept,
            ]
        )

    def carry(
        self, state: Sequence[float], summary: Sequence[float]
    ) -> Sequence[float]:
        mean, n_seen, prev_trailing_nulls = state
        count, leading_nulls, *rest = summary
        if not count:
            return mean, n_seen, prev_trailing_nulls + leading_nulls
        trailing_nulls, first_sample, slope, intercept = rest
        decay, sample_weight = self._weights(
            prev_trailing_nulls + leading_nulls + 1 if n_seen else np.inf
        )
        return (
            slope * (decay * mean + sample_weight * first_sample) + intercept,
            n_seen + count,
            trailing_nulls,
        )
