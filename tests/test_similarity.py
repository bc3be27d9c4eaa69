"""Check correlation joins, connected components and nearest-neighbor chart search against brute force."""

import random
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barloom.analytics import similarity
from barloom.kernels.correlation import match_stored_tiles
from barloom.operators.components import connected_components
from barloom.plans import research, research_sql, sql_parts
from barloom.session import session_setting
from tests.support.compare import assert_same_rows, run_sql
from tests.support.metrics import shuffled_bytes, shuffled_rows
from tests.support.rows import daily_series, frame


def closes_from_returns(returns):
    return (100 * np.cumprod([1.0, *(1 + returns)])).tolist()


def test_correlation_uses_exactly_the_overlapping_days_with_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "MAX_TILE_SYMBOLS", 2)
    rng = np.random.default_rng(1)
    base_returns = rng.normal(0, 0.01, 60)
    closes = {
        f"noisy {i}": closes_from_returns(base_returns + rng.normal(0, 0.002 * i, 60))
        for i in range(8)
    }
    closes |= {
        "scaled": [1000 * close for close in closes["noisy 0"]],
        "outlier after the partner has left": closes_from_returns(
            np.append(base_returns[:59], 9.0)
        ),
        "left early": closes["noisy 0"][:45],
        "too short": closes["noisy 0"][:20],
        "steady, then wild": closes_from_returns(
            np.append(np.full(45, 1.0), rng.normal(0, 0.2, 80))
        )[:110],
        "always steady": [2.0**day for day in range(60)],
    }
    closes_pdf = pd.DataFrame(
        {symbol: pd.Series(values) for symbol, values in closes.items()}
    )
    corr_matrix = (closes_pdf / closes_pdf.shift() - 1).corr(min_periods=30)
    expected = {
        (a, b): value
        for (a, b), value in corr_matrix.stack().items()
        if a < b and value >= 0.8
    }
    assert ("left early", "outlier after the partner has left") in expected

    daily_df = frame(
        spark,
        [
            row
            for symbol, values in closes.items()
            for row in daily_series(symbol, values)
        ],
    )
    pairs = similarity.correlated_symbols(daily_df, min_days=30).collect()
    assert len(pairs) == len(expected)
    assert {
        (pair.symbol_a, pair.symbol_b): pair.correlation for pair in pairs
    } == pytest.approx(expected)


@pytest.mark.parametrize(
    ("tiles", "links_only", "n_pairs"),
    [
        (["0", "1"], False, 1500 * 1500),
        (["0"], False, 1500 * 1499 // 2),
        (["0", "1"], True, 2999),
    ],
)
def test_tile_matching_uses_bounded_memory_when_all_symbols_match(
    tmp_path, tiles, links_only, n_pairs
):
    rng = np.random.default_rng(6)
    base_returns = rng.normal(0, 0.01, 130)
    for tile in tiles:
        (tmp_path / f"tile={tile}").mkdir()
        symbols = [f"{i}-{tile}" for i in range(1500)]
        values = base_returns + rng.normal(0, 0.001, (1500, 130))
        histories = pa.table(
            {
                "symbol": symbols,
                "days": [list(range(130))] * 1500,
                "values": list(values),
            }
        )
        pq.write_table(histories, tmp_path / f"tile={tile}/histories.parquet")
    matches = match_stored_tiles(
        tmp_path.as_uri(), 120, 0.8, links_only, [pa.record_batch({"tiles": [tiles]})]
    )
    tracemalloc.start()
    try:
        assert sum(batch.num_rows for batch in matches) == n_pairs
        assert tracemalloc.get_traced_memory()[1] < 30_000_000
    finally:
        tracemalloc.stop()


def assert_high_pair_recall(actual, expected):
    actual, expected = (
        {(a, b, n): r for a, b, n, r in zip(*table.to_pydict().values())}
        for table in (actual, expected)
    )
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(actual) >= int(0.95 * len(expected)) > 0


def test_lsh_finds_correlated_pairs_with_high_recall(spark, tables):
    actual = research.approx_correlated_pairs(spark, tables).toArrow()
    assert_high_pair_recall(actual, run_sql(research_sql.CORRELATED_PAIRS, tables))


def test_lsh_finds_near_threshold_pairs_with_partial_histories(spark, monkeypatch):
    rng, bars = np.random.default_rng(3), []
    for i in range(100):
        base_returns = rng.normal(0, 0.01, 260)
        start = rng.integers(10, 135)
        correlated_returns = base_returns[start : start + 121] + rng.normal(
            0, 0.007, 121
        )
        base_returns[start - 5] = 9.0
        bars += daily_series(f"lead {i}", closes_from_returns(base_returns))
        bars += daily_series(
            f"follower {i}", [None] * start + closes_from_returns(correlated_returns)
        )
    daily_df = frame(spark, bars)
    expected = similarity.correlated_symbols(daily_df).toArrow()
    monkeypatch.setattr(similarity, "MAX_TILE_SYMBOLS", 30)
    assert_high_pair_recall(
        similarity.approx_correlated_symbols(daily_df).toArrow(), expected
    )


def make_correlated_bars(spark, n_groups, group_size, noise_std):
    """Generate daily bars for groups of symbols, each group sharing one base return series plus noise."""
    rng, bars = np.random.default_rng(5), []
    for group, base_returns in enumerate(rng.normal(0, 0.01, (n_groups, 250))):
        for i in range(group_size):
            bars += daily_series(
                f"{group}-{i}",
                closes_from_returns(base_returns + rng.normal(0, noise_std, 250)),
            )
    return frame(spark, bars)


def test_candidate_pairs_are_shuffled_without_histories(spark):
    daily_df = make_correlated_bars(spark, 1, 200, 0.007)
    pairs = []
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.shuffle.partitions", "200"),
    ):
        n_bytes = shuffled_bytes(
            spark,
            lambda: pairs.extend(
                similarity.approx_correlated_symbols(daily_df).collect()
            ),
        )
    assert pairs == []
    assert 0 < n_bytes < 10_000_000


def test_smaller_buckets_do_not_increase_sketch_replication(spark, monkeypatch):
    daily_df = make_correlated_bars(spark, 150, 2, 0.0048)
    results = []
    n_shuffled = []
    monkeypatch.setattr(similarity, "MAX_TILE_SYMBOLS", 100)
    for bucket_size in (8, 1):
        monkeypatch.setattr(similarity, "BUCKET_SYMBOLS", bucket_size)
        pairs_df = similarity.approx_correlated_symbols(daily_df)
        n_shuffled.append(
            shuffled_rows(spark, lambda: results.append(pairs_df.toArrow()))
        )
    assert n_shuffled[1] < 1.15 * n_shuffled[0]
    assert_high_pair_recall(
        results[1], similarity.correlated_symbols(daily_df).toArrow()
    )
    monkeypatch.setattr(similarity, "MAX_TILE_SKETCHES", 8)
    assert_same_rows(similarity.approx_correlated_symbols(daily_df), results[1])


def test_insufficient_history_returns_no_correlated_pairs(spark):
    daily_df = frame(spark, daily_series("A", [1.0, 2.0]))
    assert (
        similarity.correlated_symbols(daily_df).isEmpty()
        and similarity.approx_correlated_symbols(daily_df).isEmpty()
    )


def test_insufficient_history_returns_no_similar_charts(spark):
    assert similarity.find_similar_charts(
        frame(spark, daily_series("A", [1.0, 2.0]))
    ).isEmpty()


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(2).sample(range(100, 164), 64)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (1, 2),
        (2, 1),
        (7, 7),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, ["a", "b"]), "a", "b"
    ).collect()
    expected = [
        (2, 1),
        *((node, 100) for node in range(101, 164)),
        *((node, 500) for node in range(501, 600)),
    ]
    assert sorted(roots) == [*expected, (999, 500)]


def assert_approximate_neighbors(neighbors_df, vectors, k=5):
    """Assert that distances are correct, ranked in ascending order, and at least 95% are within 10% of optimal."""
    symbols = list(vectors)
    points = np.array(list(vectors.values()))
    by_symbol = neighbors_df.toPandas().sort_values("place").groupby("symbol")
    assert by_symbol.ngroups == len(symbols)
    within_tolerance = []
    for symbol, rows in by_symbol:
        assert rows.place.tolist() == list(range(1, min(k, len(symbols) - 1) + 1))
        assert symbol not in set(rows.neighbor) and rows.neighbor.is_unique
        assert rows.distance.is_monotonic_increasing
        distances = pd.Series(
            np.linalg.norm(points - vectors[symbol], axis=1), symbols
        ).drop(symbol)
        assert rows.distance.tolist() == pytest.approx(
            distances[rows.neighbor].tolist(), abs=1e-9
        )
        within_tolerance.extend(
            rows.distance <= 1.1 * np.sort(distances)[: len(rows)] + 1e-9
        )
    assert np.mean(within_tolerance) >= 0.95


def test_similar_charts_approximate_exact_nearest_neighbors(spark, tables):
    closes = (
        run_sql(sql_parts.clean_daily(), tables)
        .to_pandas()
        .sort_values("n")
        .groupby("symbol")
        .close
    )
    recent_closes = {
        symbol: values.to_numpy()[-60:]
        for symbol, values in closes
        if len(values) >= 60
    }
    charts = {
        symbol: (values - values.mean()) / values.std()
        for symbol, values in recent_closes.items()
        if np.ptp(values)
    }
    assert_approximate_neighbors(research.approx_similar_charts(spark, tables), charts)


@pytest.mark.parametrize("n_symbols", [3, 1500])
def test_nearest_neighbors_handles_many_identical_charts(spark, monkeypatch, n_symbols):
    monkeypatch.setattr(similarity, "MAX_SHARD_ROWS", 40)
    random_walks = np.random.default_rng(4).normal(size=(n_symbols, 60)).cumsum(axis=1)
    random_walks[::3] = random_walks[0]
    charts = {
        f"{i:06d}": (walk - walk.mean()) / walk.std()
        for i, walk in enumerate(random_walks)
    }
    vectors_df = spark.createDataFrame(
        pa.table({"symbol": list(charts), "vector": list(charts.values())})
    )
    assert_approximate_neighbors(
        similarity.approx_nearest_neighbors(vectors_df, 5), charts
    )
