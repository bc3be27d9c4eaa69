"""Unsupervised analysis of market structure: PCA on returns and k-means on volume profiles.

Both fits follow the same pattern. Executors aggregate over the symbols into a small array whose size does not
depend on the number of symbols. Only that array is collected to the driver to compute the next iteration.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    size,
    sqrt,
    stddev_pop,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    zip_with,
)

from barloom.functions.columns import all_positive, all_not_null
from barloom.functions.market_time import SLOT_STARTS, local_date, session_slot
from barloom.kernels.clusters import (
    batch_cluster_totals,
    build_partition_coreset,
    kmeans_plus_plus,
)
from barloom.kernels.vectors import (
    Rows,
    gram_product,
    to_matrix,
    partition_sum,
    squared_distances,
)
from barloom.operators.resample import slot_names
from barloom.operators.skew import MAX_MERGED_TASKS
from barloom.operators.versions import daily_returns
from barloom.session import materialize

SEED = 7

# Subspace iteration uses a days-by-k basis of at most this many cells. For up to 512 days the basis spans
# the whole space, so a single pass is exact.
MAX_BASIS_CELLS = 512 * 512
MIN_BASIS_VECTORS = 8
FACTOR_TOLERANCE = 1e-11
MAX_FACTOR_PASSES = 500

# k-means is restarted many times on a weighted coreset. The best few results are then refined on all profiles.
SUMMARY_POINTS = 256
SEEDING_RESTARTS = 32
REFINED_STARTS = 4
CLUSTER_TOLERANCE = 1e-4


def _sum_over_batches(
    df: DataFrame, batch_fn: Callable[[Rows], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``batch_fn(batch)`` over all Arrow batches of ``df``."""
    partial_sums = df.mapInArrow(
        partial(partition_sum, batch_fn), "cell long, value double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return totals.sort_by("cell")["value"].to_numpy().reshape(shape)


def _leading_eigenpair(
    histories: DataFrame, days: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the largest eigenvalue of Z Z' and its eigenvector by subspace iteration with Rayleigh-Ritz steps."""
    n_basis_vectors = min(
        len(days), max(MIN_BASIS_VECTORS, MAX_BASIS_CELLS // len(days))
    )
    product = np.random.default_rng(SEED).standard_normal((len(days), n_basis_vectors))
    for _ in range(MAX_FACTOR_PASSES):
        basis, _ = np.linalg.qr(product)
        product = _sum_over_batches(
            histories, partial(gram_product, days, basis), basis.shape
        )
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        eigenvalue = eigenvalues[-1]
        ritz_vector = basis @ eigenvectors[:, -1]
        if (
            np.linalg.norm(product @ eigenvectors[:, -1] - eigenvalue * ritz_vector)
            <= FACTOR_TOLERANCE * eigenvalue
        ):
            return float(eigenvalue), ritz_vector
    raise ArithmeticError(f"no dominant factor emerged in {MAX_FACTOR_PASSES} passes")


def factor_loadings(daily: DataFrame, min_returns: int = 120) -> DataFrame:
    """Compute each symbol's loading on the first principal component of standardized daily returns.

    Loadings have unit norm and a positive sum. ``explained_share`` is the explained variance ratio.
    PCA is solved over the day dimension, so the number of days bounds all collected and broadcast data.
    """
    window = Window.partitionBy("symbol")
    daily_return = col("daily_return")
    z_score = try_divide(
        daily_return - avg(daily_return).over(window),
        stddev_pop(daily_return).over(window),
    )
    histories = materialize(
        daily_returns(daily)
        .select("symbol", unix_date("trade_date").alias("day"), z_score.alias("value"))
        .where(all_not_null("value"))
        .groupBy("symbol")
        .agg(collect_list(struct("day", "value")).alias("history"))
        .where(size("history") >= min_returns)
        .select(
            "symbol",
            col("history.day").alias("days"),
            col("history.value").alias("values"),
        )
    )
    returns = histories.select(
        "symbol", inline(arrays_zip("days", "values")).alias("day", "value")
    )
    per_day = (
        returns.groupBy("day")
        .agg(F.sum("value").alias("total"), count("*").alias("n"))
        .toArrow()
    )
    days, totals, counts = (
        column.to_numpy() for column in per_day.sort_by("day").columns
    )

    weights, explained_share = np.empty(0), None
    if len(days):
        eigenvalue, eigenvector = _leading_eigenpair(histories, days)
        weights = eigenvector * np.copysign(eigenvalue**-0.5, eigenvector @ totals)
        explained_share = eigenvalue / int(counts.sum())
    day_weights = daily.sparkSession.createDataFrame(
        pa.table({"day": days, "weight": weights})
    )
    return (
        returns.join(broadcast(day_weights), "day")
        .groupBy("symbol")
        .agg(
            count("*").alias("n_returns"),
            F.sum(col("value") * col("weight")).alias("loading"),
        )
        .withColumn("explained_share", lit(explained_share).cast("double"))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def volume_profiles(intraday: DataFrame, min_bars: int) -> DataFrame:
    """Return (symbol, n_bars, vector) with the share of the symbol's volume in each of the 16 intraday slots."""
    slots = slot_names(len(SLOT_STARTS))
    volume = col("volume")
    return (
        intraday.withColumn("slot", session_slot("bob"))
        .where(all_not_null("symbol", "slot") & all_positive("volume"))
        .groupBy("symbol", local_date("bob"))
        .agg(
            *(
                F.max(when(col("slot") == i, volume)).alias(name)
                for i, name in enumerate(slots)
            )
        )
        .groupBy("symbol")
        .agg(
            sum(map(count, slots)).alias("n_bars"),
            array(*(coalesce(F.sum(name), lit(0.0)) for name in slots)).alias(
                "volumes"
            ),
        )
        .where(col("n_bars") >= min_bars)
        .withColumn("total", _array_sum(col("volumes")))
        .select(
            "symbol",
            "n_bars",
            transform("volumes", lambda x: x / col("total")).alias("vector"),
        )
    )


def _run_lloyd(
    centroid_sets: np.ndarray,
    compute_totals: Callable[[np.ndarray], np.ndarray],
    reseed_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on several centroid sets at once until all of them converge.

    Returns the centroids used for assignment and the resulting cluster means, lowest-cost set first. An empty
    cluster is reseeded with the point in ``reseed_points`` that is farthest from its nearest centroid.
    """
    best_costs = np.inf
    while True:
        totals = compute_totals(centroid_sets)
        sizes = totals[..., -2:-1]
        costs = totals[..., -1].sum(axis=1)
        means = np.divide(
            totals[..., :-2], sizes, out=centroid_sets.copy(), where=sizes > 0
        )
        cost_reductions = (sizes * (means - centroid_sets) ** 2).sum(axis=(1, 2))
        can_improve = (cost_reductions > CLUSTER_TOLERANCE * costs) | ~sizes.all(
            axis=(1, 2)
        )
        if not (can_improve & (costs < best_costs)).any():
            order = np.argsort(costs - cost_reductions, kind="stable")
            return centroid_sets[order], means[order]
        for run, cluster in np.argwhere(sizes[..., 0] == 0):
            means[run, cluster] = reseed_points[
                squared_distances(reseed_points, means[run]).min(axis=1).argmax()
            ]
        centroid_sets = means
        best_costs = np.minimum(costs, best_costs)


def _build_coreset(weighted: DataFrame) -> pa.Table:
    """Collect a bounded weighted coreset, built per partition and reduced again if there are many partitions."""
    reduce_partition = partial(build_partition_coreset, SUMMARY_POINTS)
    coreset = weighted.mapInArrow(
        reduce_partition, "vector array<double>, weight double"
    )
    if weighted.rdd.getNumPartitions() > MAX_MERGED_TASKS:
        coreset = coreset.repartition(MAX_MERGED_TASKS, "vector").mapInArrow(
            reduce_partition, coreset.schema
        )
    return coreset.toArrow()


def _select_initial_centroids(coreset: pa.Table, n_clusters: int) -> np.ndarray:
    points = to_matrix(coreset["vector"])
    weights = coreset["weight"].to_numpy()
    rng = np.random.default_rng(SEED)
    centroid_sets = np.array(
        [
            kmeans_plus_plus(points, weights, n_clusters, rng)
            for _ in range(SEEDING_RESTARTS)
        ]
    )
    best = _run_lloyd(
        centroid_sets, lambda current: batch_cluster_totals(current, coreset), points
    )[0][:REFINED_STARTS]
    return np.array([centroids[np.lexsort(centroids.T[::-1])] for centroids in best])


def _squared_distance(vector: Column, centroid: Column) -> Column:
    return _array_sum(zip_with(vector, centroid, lambda x, c: (x - c) * (x - c)))


def cluster_vectors(vectors: DataFrame, n_clusters: int) -> DataFrame:
    """Run k-means on (symbol, vector) rows, adding ``cluster_id`` and the ``distance`` to the cluster mean."""
    vectors = materialize(vectors)
    weighted = vectors.select("vector", lit(1.0).alias("weight"))
    coreset = _build_coreset(weighted)
    if not coreset.num_rows:
        return vectors.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})

    def compute_totals(centroid_sets: np.ndarray) -> np.ndarray:
        return _sum_over_batches(
            weighted,
            partial(batch_cluster_totals, centroid_sets),
            (*centroid_sets.shape[:2], -1),
        )

    refined = _run_lloyd(
        _select_initial_centroids(coreset, n_clusters),
        compute_totals,
        to_matrix(coreset["vector"]),
    )
    centroids, means = (sets[0] for sets in refined)
    vector = col("vector")
    sq_distances = col("gaps")
    return (
        vectors.withColumn(
            "gaps",
            transform(lit(centroids.tolist()), lambda c: _squared_distance(vector, c)),
        )
        .withColumn(
            "cluster_id",
            (array_position(sq_distances, array_min(sq_distances)) - 1).cast("int"),
        )
        .withColumn(
            "distance",
            sqrt(_squared_distance(vector, lit(means.tolist())[col("cluster_id")])),
        )
        .drop("gaps")
    )


def volume_profile_clusters(
    intraday: DataFrame, n_clusters: int = 4, min_bars: int = 160
) -> DataFrame:
    """Cluster symbols by their intraday volume profile."""
    return cluster_vectors(volume_profiles(intraday, min_bars), n_clusters).drop(
        "vector"
    )
