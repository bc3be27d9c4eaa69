"""Test the recurrence kernels without Spark: results must match a reference loop however a series is split."""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.kernels.recurrence import STATE, SUMMARY, RecurrencePass
from barloom.kernels.smoothing import Ewm
from barloom.kernels.trailing_stop import TrailingStop
from tests.support import by_hand

property_test_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)

prices = st.one_of(
    st.none(), st.integers(-10_000, 10_000).map(lambda cents: cents / 100)
)
price_segments = st.lists(
    st.lists(prices, min_size=1, max_size=12), min_size=1, max_size=8
)
weights = st.sampled_from([1.0, 0.5, 2 / 21, 1 / 14, 0.001])


def build_kernel_args(kernel, segments, states=None, batch_size=5):
    """Yield the segments (lists of rows) as Spark would, in Arrow batches that ignore segment boundaries."""
    rows = [
        (
            row_number,
            state if row_number == 1 else [],
            *(row[name] for name in kernel.inputs),
        )
        for segment, state in zip(segments, states or [[]] * len(segments))
        for row_number, row in enumerate(segment, start=1)
    ]
    types = [pa.int32(), pa.list_(pa.float64()), *[pa.float64()] * len(kernel.inputs)]
    for start in range(0, len(rows), batch_size):
        yield tuple(map(pa.array, zip(*rows[start : start + batch_size]), types))


def run_separately(kernel, segments, states=None):
    results = kernel.runner(with_state=True)(
        build_kernel_args(kernel, segments, states)
    )
    return [row for batch in results for row in batch.to_pylist()]


def run_as_blocks(kernel, blocks):
    states = None
    for stage in range(len(kernel.stages)):
        summaries = pa.chunked_array(
            kernel.summarizer(stage)(build_kernel_args(kernel, blocks, states))
        ).drop_null()
        block_summaries = pa.table({"block": range(len(blocks)), SUMMARY: summaries})
        states = kernel.chainer(stage, "block")(block_summaries[::-1])[
            STATE
        ].to_pylist()
    return run_separately(kernel, blocks, states)


def as_rows(segments):
    return [[{"x": value} for value in segment] for segment in segments]


@property_test_settings
@given(price_segments, weights, st.integers(1, 6))
def test_series_in_same_batch_are_independent(segments, alpha, min_samples):
    rows = run_separately(
        RecurrencePass((Ewm("x", "y", alpha, min_samples),)), as_rows(segments)
    )
    expected = [
        mean
        for segment in segments
        for mean in by_hand.ewm(segment, alpha, min_samples)
    ]
    assert [row["y"] for row in rows] == pytest.approx(expected, abs=1e-10)


@property_test_settings
@given(price_segments, weights, st.integers(1, 6))
def test_chained_ewm_carries_state_across_blocks(blocks, alpha, min_samples):
    steps = (
        Ewm("x", "a", alpha, min_samples),
        Ewm("x", "b", 0.1),
        Ewm("a", "y", 0.2, 3, minus="b"),
    )
    values = sum(blocks, [])
    means = zip(by_hand.ewm(values, alpha, min_samples), by_hand.ewm(values, 0.1))
    expected = by_hand.ewm([None if a is None else a - b for a, b in means], 0.2, 3)
    rows = run_as_blocks(RecurrencePass(steps), as_rows(blocks))
    assert [row["y"] for row in rows] == pytest.approx(expected, abs=1e-10)


@property_test_settings
@given(price_segments, weights)
def test_series_resumes_from_saved_state(segments, alpha):
    kernel = RecurrencePass((Ewm("x", "y", alpha, 3),))
    state = []
    means = []
    for segment in as_rows(segments):
        rows = run_separately(kernel, [segment], [state])
        state = rows[-1][STATE]
        means = means + [row["y"] for row in rows]
    assert means == pytest.approx(by_hand.ewm(sum(segments, []), alpha, 3), abs=1e-10)


@property_test_settings
@given(
    st.lists(
        st.tuples(st.integers(-2, 2), st.sampled_from([None, -1, 0, 1, 3, 3, 6, 6])),
        min_size=20,
    ),
    st.integers(1, 9),
)
def test_trailing_stop_carries_state_across_blocks(steps, block_size):
    price_changes, widths = zip(*steps)
    closes = list(accumulate(price_changes))
    bars = [{"close": close, "unit": width} for close, width in zip(closes, widths)]
    blocks = [
        bars[start : start + block_size] for start in range(0, len(bars), block_size)
    ]
    rows = run_as_blocks(
        RecurrencePass((TrailingStop("close", "unit", 1.0, "trend", "stop", 0.0),)),
        blocks,
    )
    assert [(row["trend"], row["stop"]) for row in rows] == by_hand.trailing_stop(
        closes, widths
    )


def test_trailing_stop_handles_trend_longer_than_initial_lookahead():
    closes = [*range(1000), 0]
    bars = [{"close": close, "unit": 2.0} for close in closes]
    rows = run_as_blocks(
        RecurrencePass((TrailingStop("close", "unit", 1.0, "trend", "stop", 0.0),)),
        [bars],
    )
    assert [(row["trend"], row["stop"]) for row in rows] == by_hand.trailing_stop(
        closes, [2.0] * len(closes)
    )


def test_nan_propagates_only_within_its_series():
    rows = run_separately(
        RecurrencePass((Ewm("x", "y", 0.5),)),
        as_rows([[1.0, math.nan, 2.0], [3.0, 5.0]]),
    )
    np.testing.assert_array_equal(
        [row["y"] for row in rows], [1.0, math.nan, math.nan, 3.0, 4.0]
    )


def test_rejects_out_of_order_rows():
    batch = (
        pa.array([1, 3, 2]),
        pa.array([[]] * 3, pa.list_(pa.float64())),
        pa.array([1.0, 2.0, 3.0]),
    )
    with pytest.raises(ValueError, match="in order"):
        list(
            RecurrencePass((Ewm("x", "y", 0.5),)).runner(with_state=False)(
                iter([batch])
            )
        )


@pytest.mark.parametrize("alpha", [0, -0.1, 1.5])
def test_ewm_rejects_out_of_range_alpha(alpha):
    with pytest.raises(ValueError, match="alpha"):
        Ewm("x", "y", alpha)
