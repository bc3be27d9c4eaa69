"""Tests that kernel results do not depend on batch slice or text section boundaries."""

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm.kernels import arrays
from barloom.llm.kernels.anchors import anchor_runs
from barloom.llm.kernels.fingerprints import compute_simhashes
from barloom.llm.kernels.subwords import Settings, mean_weights
from barloom.llm.kernels.windows import index_windows, scan
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

TEXTS = pa.array(
    [generate_text(1, 60), *EDGE_CASE_TEXTS, "echo " * 20, generate_text(1, 40), None]
)


def anchored_windows(texts):
    runs = anchor_runs(texts, 20)
    windows_by_row = [[] for _ in texts]
    for row, start, end, anchor in zip(runs.row, runs.start, runs.end, runs.anchor):
        windows_by_row[row] += [(offset, anchor) for offset in range(start, end - 19)]
    return windows_by_row


def simhashes(texts):
    return compute_simhashes(texts, 3).tolist()


def mean_buckets(texts):
    return mean_weights(
        texts, np.arange(1 << 18, dtype=np.float32), Settings()
    ).tolist()


def benchmark_hits(texts):
    return list(
        scan(
            texts,
            index_windows(
                ["long", "short"], pa.array([generate_text(1, 30), "echo echo"]), 10
            ),
        )
    )


@pytest.mark.parametrize(
    "kernel", [anchored_windows, simhashes, mean_buckets, benchmark_hits]
)
@pytest.mark.parametrize("section_units", [1, 7, 64])
def test_results_do_not_depend_on_batching_or_section_size(
    monkeypatch, kernel, section_units
):
    expected = [kernel(TEXTS[row : row + 1])[0] for row in range(len(TEXTS))]
    monkeypatch.setattr(arrays, "SECTION_UNITS", section_units)
    assert kernel(TEXTS) == expected
