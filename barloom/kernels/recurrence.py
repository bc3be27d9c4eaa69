"""Evaluate recurrences over sorted Arrow batches.

A *segment* is a run of consecutive rows of one series: an entire short series or one block of a long one.
Spark numbers the rows of each segment from 1, and a batch usually contains many segments.

The states of all recurrences in a pass are packed into one vector on the first row of each segment. Spark's
Arrow serialization has a cost per column and row, far higher for nested types, so columns are kept few and flat.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

ROW_NUMBER = "_bl_row_number"
STATE = "_bl_state"
SUMMARY = "_bl_summary"

Columns = Mapping[str, np.ma.MaskedArray]


class Recurrence(ABC):
    """A value that depends on its own previous value, which no window frame can express.

    The state is a small vector of doubles. ``summarize`` computes a segment's state transition independently of
    its initial state and ``carry`` applies it, so the blocks of one series can be processed in parallel.
    """

    cold_state: tuple[float, ...]

    @property
    @abstractmethod
    def inputs(self) -> tuple[str, ...]:
        """Names of the numeric input columns."""

    @property
    @abstractmethod
    def outputs(self) -> tuple[str, ...]:
        """Names of the appended output columns, all of type double."""

    @abstractmethod
    def run(
        self, columns: Columns, offsets: np.ndarray, states: np.ndarray
    ) -> tuple[Columns, np.ndarray]:
        """Return the outputs and each segment's final state. Segment i is rows ``offsets[i]:offsets[i + 1]``."""

    @abstractmethod
    def summarize(self, columns: Columns) -> np.ndarray:
        """Summarize one segment as a state transition that applies to any initial state."""

    @abstractmethod
    def carry(
        self, state: Sequence[float], summary: Sequence[float]
    ) -> Sequence[float]:
        """Apply a segment's summary to its initial state and return the final state."""


@dataclass(frozen=True)
class RecurrencePass:
    """Recurrences evaluated in one pass. Its UDFs take the row number, the state, and then ``inputs``."""

    steps: tuple[Recurrence, ...]

    @property
    def outputs(self) -> list[str]:
        return [name for step in self.steps for name in step.outputs]

    @property
    def inputs(self) -> list[str]:
        return sorted(
            {name for step in self.steps for name in step.inputs} - set(self.outputs)
        )

    @property
    def stages(self) -> list[list[Recurrence]]:
        """Steps grouped by dependency depth. Each stage reads only source columns and outputs of earlier stages."""
        stages: dict[int, list[Recurrence]] = {}
        depth_by_column: dict[str, int] = {}
        for step in self.steps:
            depth = max(depth_by_column.get(name, 0) for name in step.inputs)
            stages.setdefault(depth, []).append(step)
            depth_by_column.update(dict.fromkeys(step.outputs, depth + 1))
        return list(stages.values())

    def runner(self, with_state: bool):
        """Build a UDF that returns a struct of the outputs.

        If ``with_state`` is set, the struct also holds each segment's final state on its last row.
        """

        def run_recurrences(
            arguments: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            for columns, offsets, states in self._pieces(arguments):
                self._advance(self.steps, columns, offsets, states)
                results = {name: pa.array(columns[name]) for name in self.outputs}
                if with_state:
                    results[STATE] = _scatter_to_last_rows(list(states), offsets)
                yield pa.record_batch(results).to_struct_array()

        return run_recurrences

    def summarizer(self, stage: int):
        """Build a UDF that returns, on each segment's last row, its initial state and the stage's step summaries.

        The initial states must already be correct for all earlier stages.
        """
        upstream_steps = [step for steps in self.stages[:stage] for step in steps]

        def summarize_blocks(
            arguments: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            for columns, offsets, states in self._pieces(arguments):
                self._advance(upstream_steps, columns, offsets, states.copy())
                summaries = []
                for initial_state, start, end in zip(states, offsets, offsets[1:]):
                    segment = {
                        name: values[start:end] for name, values in columns.items()
                    }
                    summaries.append(
                        [
                            initial_state,
                            *(step.summarize(segment) for step in self.stages[stage]),
                        ]
                    )
                yield _scatter_to_last_rows(summaries, offsets)

        return summarize_blocks

    def chainer(self, stage: int, order_by: str):
        """Build a function that computes each block's initial state from the block summaries of one series."""

        def chain_states(blocks):
            blocks = blocks.sort_by(order_by)
            initial_states, *summaries = zip(*blocks[SUMMARY].to_numpy())
            states = np.array(initial_states)
            for step, block_summaries in zip(self.stages[stage], summaries):
                step_states = states[:, self._state_slice(step)]
                for block in range(1, len(states)):
                    step_states[block] = step.carry(
                        step_states[block - 1], block_summaries[block - 1]
                    )
            return blocks.drop_columns(SUMMARY).append_column(
                STATE, pa.array(list(states))
            )

        return chain_states

    def _state_slice(self, step: Recurrence) -> slice:
        start = sum(
            len(prev_step.cold_state)
            for prev_step in self.steps[: self.steps.index(step)]
        )
        return slice(start, start + len(step.cold_state))

    def _advance(
        self,
        steps: Sequence[Recurrence],
        columns: dict,
        offsets: np.ndarray,
        states: np.ndarray,
    ) -> None:
        for step in steps:
            state_slice = self._state_slice(step)
            outputs, states[:, state_slice] = step.run(
                columns, offsets, states[:, state_slice]
            )
            columns.update(outputs)

    def _pieces(
        self, arguments: Iterator[tuple[pa.Array, ...]]
    ) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
        """Yield (columns, segment offsets, initial states) for each batch of complete segments."""
        cold_state = [value for step in self.steps for value in step.cold_state]
        batches = (
            pa.record_batch(list(arrays), [ROW_NUMBER, STATE, *self.inputs])
            for arrays in arguments
        )
        for batch in _align_batches_to_segments(batches):
            offsets = _segment_offsets(batch[ROW_NUMBER].to_numpy())
            input_states = batch[STATE].take(offsets[:-1])
            states = np.tile(cold_state, (len(input_states), 1))
            states[input_states.value_lengths().to_numpy() > 0] = np.reshape(
                input_states.flatten(), (-1, len(cold_state))
            )
            columns = {
                name: np.ma.array(
                    np.asarray(batch[name]), mask=np.asarray(batch[name].is_null())
                )
                for name in self.inputs
            }
            yield columns, offsets, states


def _align_batches_to_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no segment is split across batches."""
    pending = []
    for batch in filter(len, batches):
        last_start = batch.num_rows - batch[ROW_NUMBER][-1].as_py()
        if last_start > 0 or (last_start == 0 and pending):
            yield pa.concat_batches([*pending, batch[:last_start]])
            pending, batch = [], batch[last_start:]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def _segment_offsets(row_numbers: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    is_first = row_numbers == 1
    if not (is_first | (np.diff(row_numbers, prepend=0) == 1)).all():
        raise ValueError("the rows of a series did not arrive whole and in order")
    return np.append(np.flatnonzero(is_first), len(row_numbers))


def _scatter_to_last_rows(segment_values: list, offsets: np.ndarray) -> pa.Array:
    """Build a column with each segment's value on its last row and null elsewhere."""
    indices = np.ma.array(np.zeros(offsets[-1], dtype=int), mask=True)
    indices[offsets[1:] - 1] = np.arange(len(segment_values))
    return pa.array(segment_values).take(pa.array(indices))
