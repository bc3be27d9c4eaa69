"""A trailing stop that only tightens until the price crosses it.

Multiplying prices by the trend's sign gives one rule for both directions: the signed stop is the running
maximum of ``signed close - width``, and the trend reverses when the signed close falls below the previous stop.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from barloom.kernels.recurrence import Columns, Recurrence

UP, DOWN = 1.0, -1.0
INITIAL_SCAN_ROWS = 64


@dataclass(frozen=True)
class TrailingStop(Recurrence):
    """Appends the trend (1 or -1) and a stop that trails the close by ``multiple`` times ``unit``.

    The initial trend is up. Rows with a null input are skipped. The state is the trend and the signed stop.
    """

    close: str
    unit: str
    multiple: float
    trend: str
    stop: str
    tolerance: float

    cold_state = (UP, -np.inf)

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.close, self.unit)

    @property
    def outputs(self) -> tuple[str, ...]:
        return (self.trend, self.stop)

    def _hold(
        self, close: np.ndarray, width: np.ndarray, trend: float, stop: float = -np.inf
    ) -> np.ndarray:
        """Return the signed stops of the rows before the first reversal of ``trend``."""
        scan_rows = INITIAL_SCAN_ROWS
        while True:
            signed_close = trend * close[:scan_rows]
            stops = np.maximum.accumulate(
                np.concatenate(([stop], signed_close - width[:scan_rows]))
            )
            crossed = signed_close < stops[:-1] - self.tolerance
            reversal_row = crossed.argmax()
            if crossed[reversal_row]:
                return stops[1 : reversal_row + 1]
            if scan_rows >= len(close):
                return stops[1:]
            scan_rows *= 8

    def _samples(self, columns: Columns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        close = columns[self.close]
        unit = columns[self.unit]
        rows = np.flatnonzero(~(np.ma.getmaskarray(close) | np.ma.getmaskarray(unit)))
        return rows, close.data[rows], self.multiple * unit.data[rows]

    def run(
        self, columns: Columns, offsets: np.ndarray, states: np.ndarray
    ) -> tuple[Columns, np.ndarray]:
        rows, close, width = self._samples(columns)
        sample_offsets = np.searchsorted(rows, offsets).tolist()
        trends = np.empty(len(rows))
        stops = np.empty(len(rows))
        states = states.copy()
        for segment, (start, end) in enumerate(zip(sample_offsets, sample_offsets[1:])):
            if start == end:
                continue
            trend, stop = states[segment]
            while start < end:
                trend_stops = self._hold(
                    close[start:end], width[start:end], trend, stop
                )
                (
                    trends[start : start + len(trend_stops)],
                    stops[start : start + len(trend_stops)],
                ) = (trend, trend_stops)
                start = start + len(trend_stops)
                trend = -trend
                stop = -np.inf
            states[segment] = trends[end - 1], stops[end - 1]
        outputs = np.ma.array(np.zeros((2, offsets[-1])), mask=True)
        outputs[:, rows] = trends, trends * stops
        return dict(zip(self.outputs, outputs)), states

    def summarize(self, columns: Columns) -> np.ndarray:
        """List the segment's state transitions as (initial trend, trigger, keeps initial stop, final trend, final stop).

        A reversal resets the stop, so the initial stop only determines where the first reversal occurs: at a new
        low of the signed close that falls below it (the trigger), or else where the segment would reverse anyway.
        """
        _, close, width = self._samples(columns)
        if not len(close):
            return np.empty(0)
        final_states: dict[tuple[int, float], tuple[float, float]] = {}

        def resolve_final_state(row: int, trend: float) -> tuple[float, float]:
            visited = []
            while (row, trend) not in final_states:
                trend_stops = self._hold(close[row:], width[row:], trend)
                if row + len(trend_stops) == len(close):
                    final_states[row, trend] = (trend, trend_stops[-1])
                else:
                    visited.append((row, trend))
                    row, trend = row + len(trend_stops), -trend
            final_states.update(dict.fromkeys(visited, final_states[row, trend]))
            return final_states[row, trend]

        transitions = []
        for trend in (UP, DOWN):
            trend_stops = self._hold(close, width, trend)
            lows, rows = np.unique(
                np.minimum.accumulate(trend * close[: len(trend_stops)]),
                return_index=True,
            )
            for low, row in zip(lows[::-1], rows[::-1]):
                transitions.append(
                    (trend, low, False, *resolve_final_state(row, -trend))
                )
            transitions.append(
                (
                    trend,
                    -np.inf,
                    len(trend_stops) == len(close),
                    *resolve_final_state(0, trend),
                )
            )
        return np.array(transitions).ravel()

    def carry(
        self, state: Sequence[float], summary: Sequence[float]
    ) -> Sequence[float]:
        if not len(summary):
            return state
        trend, stop = state
        transitions = np.reshape(summary, (-1, 5))
        transitions = transitions[transitions[:, 0] == trend]
        triggered = transitions[transitions[:, 1] < stop - self.tolerance]
        _, _, keeps_initial_stop, final_trend, final_stop = (
            triggered[0] if len(triggered) else transitions[-1]
        )
        return final_trend, max(stop, final_stop) if keeps_initial_stop else final_stop
