"""Deficit round-robin scheduling of token queues (Shreedhar and Varghese, 1995), computable from any round.

In each round, every queue in turn adds its quantum to its deficit counter, emits as many whole tokens as the
counter allows and carries over the remainder. After r rounds a queue has emitted floor(r * quantum) tokens,
capped at its total. Each task can therefore compute the deficits at any round independently of other tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from barloom.llm.kernels.arrays import ragged_indices

# Fixed-point scale for quanta and deficits, so that all tasks compute identical results.
UNITS_PER_TOKEN = 1 << 16


@dataclass(frozen=True)
class DocumentSpans:
    """Token spans, each with its document index, offset in the document, length and position in the mixed stream."""

    doc: np.ndarray
    start: np.ndarray
    length: np.ndarray
    position: np.ndarray

    def cut_at_multiples(self, window: int) -> DocumentSpans:
        first_window = self.position // window
        last_window = (self.position + self.length - 1) // window
        span_idx, window_offset = ragged_indices(last_window - first_window + 1)
        window_start = (first_window[span_idx] + window_offset) * window
        span_start = self.position[span_idx]
        start = np.maximum(span_start, window_start)
        end = np.minimum(span_start + self.length[span_idx], window_start + window)
        return DocumentSpans(
            self.doc[span_idx],
            self.start[span_idx] + start - span_start,
            end - start,
            start,
        )


class WeightedRoundRobin:
    """Schedules queues of ``totals`` tokens, allocating ``round_tokens`` per round in proportion to ``weights``."""

    def __init__(
        self, totals: Sequence[int], weights: Sequence[float], round_tokens: int
    ) -> None:
        proportions = np.array(weights, np.float64) / sum(weights)
        self.totals = np.array(totals, np.int64)
        self.quanta = np.maximum(
            np.rint(proportions * round_tokens * UNITS_PER_TOKEN), 1
        ).astype(np.int64)
        self.n_rounds = self._round_of(np.arange(len(totals)), self.totals - 1) + 1

    def _round_of(self, queue: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        return ((token_idx + 1) * UNITS_PER_TOKEN - 1) // self.quanta[queue]

    def _sent(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        credit = np.minimum(rounds, self.n_rounds[queue]) * self.quanta[queue]
        return np.minimum(credit // UNITS_PER_TOKEN, self.totals[queue])

    def place(
        self, queue: np.ndarray, offset: np.ndarray, n_tokens: np.ndarray
    ) -> DocumentSpans:
        """Return each document's per-round spans, given its queue, token offset in that queue and token count."""
        first_round = self._round_of(queue, offset)
        last_round = self._round_of(queue, offset + n_tokens - 1)
        # A queue with a quantum below one token skips rounds, so enumerate its spans by token instead of by round.
        is_low_rate = self.quanta[queue] < UNITS_PER_TOKEN
        doc_idx, span_idx = ragged_indices(
            np.where(is_low_rate, n_tokens, last_round - first_round + 1)
        )
        queue, offset = queue[doc_idx], offset[doc_idx]
        rounds = np.where(
            is_low_rate[doc_idx],
            self._round_of(queue, offset + span_idx),
            first_round[doc_idx] + span_idx,
        )
        start = np.maximum(self._sent(queue, rounds), offset)
        end = np.minimum(self._sent(queue, rounds + 1), offset + n_tokens[doc_idx])
        position = start - self._sent(queue, rounds)
        for other_queue in range(len(self.totals)):
            position += self._sent(other_queue, rounds + (other_queue < queue))
        return DocumentSpans(doc_idx, start - offset, end - start, position)
