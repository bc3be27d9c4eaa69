"""Tests for fitted models, using brute force where the solution is unique and held-out data otherwise."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from barloom.analytics import forecasts, structure, surveillance
from barloom.plans import research, sql_parts
from barloom.sources.datasets import Datasets
from tests.support import by_hand
from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import at, column, date_range, daily_bar, frame, series


@pytest.mark.parametrize(
    "basis_cells", [structure.MAX_BASIS_CELLS, 1], ids=["one pass", "iterated"]
)
def test_factor_loadings_match_first_singular_vector(
    spark, tables, monkeypatch, basis_cells
):
    monkeypatch.setattr(structure, "MAX_BASIS_CELLS", basis_cells)
    bars = run_sql(sql_parts.clean_daily(), tables).to_pandas().sort_values("n")
    bars["change"] = bars.groupby("symbol").close.pct_change()
    returns = bars.pivot(index="trade_date", columns="symbol", values="change")
    returns = returns.loc[:, (returns.count() >= 120) & (returns.nunique() > 1)]
    _, singular_values, components = np.linalg.svd(
        ((returns - returns.mean()) / returns.std(ddof=0)).fillna(0)
    )
    expected = {
        "symbol": returns.columns,
        "n_returns": returns.count(),
        "loading": components[0] * np.sign(components[0].sum()),
        "explained_share": [singular_values[0] ** 2 / (singular_values**2).sum()]
        * returns.shape[1],
    }
    assert_same_rows(research.market_factor_loadings(spark, tables), pa.table(expected))


def test_fitted_ema_weight_minimizes_mse(spark, tables):
    bars_by_symbol = (
        run_sql(sql_parts.clean_daily("volume"), tables)
        .to_pandas()
        .sort_values("n")
        .groupby("symbol")
    )
    log_volumes = {
        symbol: np.log(volumes.to_numpy())
        for symbol, volumes in bars_by_symbol.volume
        if len(volumes) >= 30
    }
    fits = research.fit_ema_weight(spark, tables).collect()
    assert {fit.symbol: fit.n_days for fit in fits} == {
        symbol: len(x) for symbol, x in log_volumes.items()
    }
    for fit in fits:
        x = log_volumes[fit.symbol]
        ema_by_weight = {
            percent / 100: by_hand.ewm(x.tolist(), percent / 100)
            for percent in range(1, 101)
        }
        mse_by_weight = {
            weight: np.mean((x[1:] - y[:-1]) ** 2)
            for weight, y in ema_by_weight.items()
        }
        assert (
            fit.mse
            == pytest.approx(mse_by_weight[fit.weight])
            == min(mse_by_weight.values())
        )
        assert fit.next_volume == pytest.approx(np.exp(ema_by_weight[fit.weight][-1]))


def cluster_cost(points, labels):
    """Return each point's squared distance to its cluster centroid."""
    labels = np.asarray(labels)
    centroids = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    return ((points - [centroids[label] for label in labels]) ** 2).sum(axis=1)


def fit_cluster_labels(spark, points, n_clusters):
    vectors = pa.table(
        {"symbol": [f"{i:06d}" for i in range(len(points))], "vector": list(points)}
    )
    result = structure.cluster_vectors(
        spark.createDataFrame(vectors), n_clusters
    ).toArrow()
    labels = column(result, "cluster_id", ["symbol"])
    assert column(result, "distance", ["symbol"]) == pytest.approx(
        np.sqrt(cluster_cost(points, labels))
    )
    return labels


def test_clustering_finds_global_optimum_on_small_input(spark):
    points = np.random.default_rng(6).random((7, 16))
    min_cost = min(
        cluster_cost(points, labels).sum()
        for labels in itertools.product(range(3), repeat=7)
    )
    assert cluster_cost(
        points, fit_cluster_labels(spark, points, 3)
    ).sum() == pytest.approx(min_cost)


def test_clustering_recovers_true_clusters_from_small_summary(spark, monkeypatch):
    monkeypatch.setattr(structure, "SUMMARY_POINTS", 30)
    monkeypatch.setattr(structure, "MAX_MERGED_TASKS", 2)
    rng = np.random.default_rng(7)
    true_labels = rng.choice(4, 2000, p=[0.55, 0.2, 0.15, 0.1])
    labels = fit_cluster_labels(
        spark, np.eye(16)[true_labels] + rng.normal(0, 0.1, (2000, 16)), 4
    )
    assert len(set(zip(true_labels, labels))) == len(set(labels)) == 4


@pytest.mark.parametrize("placement", range(3))
def test_clustering_detects_small_outlier_cluster(spark, placement):
    rng = np.random.default_rng(placement)
    true_labels = rng.integers(4, size=60_000)
    points = (
        1 / 16 + 0.01 * np.eye(16)[true_labels] + rng.normal(0, 0.002, (60_000, 16))
    )
    outlier_indices = rng.choice(60_000, 12, replace=False)
    points[outlier_indices] = np.eye(16)[9]
    reference_labels = np.maximum(true_labels, 1)
    reference_labels[outlier_indices] = 0
    assert (
        cluster_cost(points, fit_cluster_labels(spark, points, 4)).sum()
        <= 1.05 * cluster_cost(points, reference_labels).sum()
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    assert (
        fit_cluster_labels(spark, np.array([[0.0, 1.0], [1.0, 0.0]] * 5), 4)
        == [0, 1] * 5
    )


def test_volume_cluster_distances_match_exact_profiles(spark, medium_tables):
    bars = run_sql(
        sql_parts.regular_session_bars(
            "SELECT * FROM bars_15m WHERE volume > 0", "volume"
        ),
        medium_tables,
    )
    bars = bars.to_pandas().groupby("symbol").filter(lambda group: len(group) >= 160)
    volumes = bars.pivot_table("volume", "symbol", "begins", "sum", fill_value=0)
    result = (
        research.cluster_volume_profiles(spark, medium_tables)
        .toPandas()
        .sort_values("symbol")
    )
    assert (
        dict(zip(result.symbol, result.n_bars))
        == bars.groupby("symbol").size().to_dict()
    )
    assert set(result.cluster_id) == {0, 1, 2, 3}
    costs = cluster_cost(
        volumes.div(volumes.sum(axis=1), axis=0).to_numpy(), result.cluster_id
    )
    assert result.distance.to_numpy() == pytest.approx(np.sqrt(costs))


def test_direction_model_beats_base_rate_on_holdout(spark, medium_tables):
    examples_sql = f"""
        SELECT symbol, bob, lead(close) OVER history > close AS went_up, lead(bob) OVER history AS next_bob
        FROM ({sql_parts.clean_intraday("close, high, low")}) WINDOW history AS ({sql_parts.SYMBOL_WINDOW})
        QUALIFY n >= 34 AND next_bob IS NOT NULL
    """
    cutoff = "'2025-01-10 00:00:00+08:00'"
    train = run_sql(
        f"SELECT went_up FROM ({examples_sql}) WHERE next_bob < {cutoff}", medium_tables
    )
    holdout = run_sql(
        f"SELECT symbol, bob, went_up FROM ({examples_sql}) WHERE bob >= {cutoff}",
        medium_tables,
    )
    scored = research.next_bar_direction(spark, medium_tables).toArrow()
    assert_same_rows(scored.drop_columns("p_up"), holdout)

    def log_loss(p_up):
        return -np.log(np.where(scored["went_up"], p_up, 1 - p_up)).mean()

    assert log_loss(scored["p_up"].to_numpy()) < log_loss(
        train["went_up"].to_numpy().mean()
    )


def test_true_range_forecast_beats_atr_on_holdout(spark, medium_tables):
    examples_sql = f"""
        SELECT symbol, trade_date, lead(true_range) OVER ({sql_parts.SYMBOL_WINDOW}) / close AS actual,
            atr_14 / close AS baseline
        FROM ({sql_parts.with_atr(sql_parts.clean_daily("close, high, low"))})
        QUALIFY actual + baseline IS NOT NULL AND trade_date >= '2024-10-01'
    """
    scored = research.true_range_forecast(spark, medium_tables).toArrow()
    assert_same_rows(
        scored.drop_columns("forecast"), run_sql(examples_sql, medium_tables)
    )
    predictions = scored.to_pandas()
    assert predictions.forecast.min() >= 0
    assert (predictions.forecast - predictions.actual).abs().mean() < (
        predictions.baseline - predictions.actual
    ).abs().mean()


def test_predictions_are_independent_of_future_bars(spark, odd_tables):
    datasets = Datasets(spark, odd_tables)
    for predict, bars, cutoff, join_keys in (
        (
            forecasts.predict_direction,
            datasets.intraday,
            "2025-01-02",
            ["symbol", "bob"],
        ),
        (
            forecasts.forecast_true_range,
            datasets.daily,
            "2024-10-01",
            ["symbol", "trade_date"],
        ),
    ):
        truncated_result = predict(bars.where(col("bob") < at("2025-01-03")), cutoff)
        assert not truncated_result.isEmpty()
        assert_same_rows(
            predict(bars, cutoff).join(truncated_result, join_keys, "semi"),
            truncated_result,
        )


def test_models_fall_back_to_baseline_without_training_data(spark, odd_tables):
    datasets = Datasets(spark, odd_tables)
    assert {
        row.p_up
        for row in forecasts.predict_direction(
            datasets.intraday, "1960-01-01"
        ).collect()
    } == {0.5}
    predictions = forecasts.forecast_true_range(datasets.daily, "1960-01-01").collect()
    assert predictions and all(row.forecast == row.baseline for row in predictions)


def test_regime_labels_detect_simulated_stress_without_lookahead(spark):
    rng = np.random.default_rng(9)
    dates = date_range("2024-01-01", 240)
    is_stressed = np.arange(len(dates)) % 60 >= 45
    volatility = np.where(is_stressed, 0.03, 0.006)
    market_returns = rng.normal(0, volatility)
    bars = [
        daily_bar(
            f"{i:06d}",
            date,
            close,
            high=close * (1 + half_range),
            low=close * (1 - half_range),
        )
        for i in range(8)
        for date, close, half_range in zip(
            dates,
            100 * np.exp(np.cumsum(market_returns + rng.normal(0, volatility))),
            volatility,
        )
    ]
    daily = frame(
        spark,
        [*bars, daily_bar(None, dates[100]), daily_bar("000001", dates[130], 9999.0)],
    )
    regimes = surveillance.label_regimes(daily)
    labels = column(regimes, "regime", ["trade_date"])
    n_warmup = 13 + surveillance.MIN_TRAINING_DAYS
    assert set(labels[:n_warmup]) == {None} and None not in labels[n_warmup:]
    assert np.mean(labels[60:] == np.where(is_stressed, "stressed", "calm")[60:]) > 0.9
    truncated_result = surveillance.label_regimes(
        daily.where(col("bob") < at(f"{dates[170]} 00:00"))
    )
    assert_same_rows(truncated_result, regimes.where(col("trade_date") < dates[170]))


def test_flags_only_injected_anomalies(spark, either_layout):
    rng = np.random.default_rng(10)
    calm_bars = series(
        "CALM", 100 + rng.normal(0, 0.1, 120).cumsum() + 30 * (np.arange(120) >= 100)
    )
    calm_bars[20] |= {
        name: calm_bars[20][name] * 1.05 for name in ("open", "close", "high", "low")
    }
    calm_bars[40]["high"] *= 2
    calm_bars[60]["volume"] *= 1000
    control_bars = series(
        "WILD", 100 * np.exp(rng.normal(0, 0.05, 120).cumsum())
    ) + series("FROZEN", [5.0] * 30)
    scored = surveillance.score_anomalies(
        frame(spark, [*calm_bars, *control_bars, *series(None, [1.0, None, 0.0])])
    )
    flagged = [
        row
        for row in scored.toArrow().sort_by("bob").to_pylist()
        if row["is_anomalous"]
    ]
    injected_anomalies = {20: "move", 40: "range", 60: "volume"}
    expected = [
        ("CALM", calm_bars[i]["bob"], cause) for i, cause in injected_anomalies.items()
    ]
    assert [(row["symbol"], row["bob"], row["cause"]) for row in flagged] == expected


def test_duplicate_outliers_do_not_mask_each_other(spark):
    bars = series("A", 100 + np.random.default_rng(11).normal(0, 0.1, 60).cumsum())
    outlier = bars[30] | {
        name: bars[30][name] * 10 for name in ("open", "close", "high", "low")
    }
    scored = surveillance.score_anomalies(
        frame(spark, [*bars, outlier, outlier, outlier])
    )
    assert (
        scored.where("is_anomalous")["close", "cause"].collect()
        == [(outlier["close"], "move")] * 3
    )
