"""Per-batch fitting kernels for exponential smoothing and a two-state hidden Markov model (HMM)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.kernels.vectors import chunk_slices

EM_ITERATIONS = 25
MIN_VARIANCE = 0.05


def fit_smoothing_weights(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each (symbol, values) row, yield the weight with the lowest one-step MSE, that MSE and the final level.

    Iterates over days, vectorized across symbols and candidate weights.
    """
    for batch in batches:
        for chunk in chunk_slices(batch.num_rows, 16 * len(weights)):
            rows = batch[chunk]
            lengths = pc.list_value_length(rows["values"]).to_numpy().astype(np.int64)
            values = pc.list_flatten(rows["values"]).to_numpy()
            offsets = np.cumsum(lengths) - lengths
            level = np.repeat(values[offsets, None], len(weights), axis=1)
            squared_error = np.zeros_like(level)
            for day in range(1, lengths.max()):
                is_active = (day < lengths)[:, None]
                residual = (
                    values[offsets + np.minimum(day, lengths - 1), None] - level
                ) * is_active
                squared_error += residual * residual
                level += weights * residual
            best_idx = np.arange(len(lengths)), squared_error.argmin(axis=1)
            yield pa.record_batch(
                {
                    "symbol": rows["symbol"],
                    "n_days": lengths,
                    "weight": weights[best_idx[1]],
                    "mse": squared_error[best_idx] / (lengths - 1),
                    "level": level[best_idx],
                }
            )


def _likelihoods(
    observations: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    log_likelihoods = (
        -0.5
        * ((observations[:, None] - means) ** 2 / variances + np.log(variances))
        @ weights
    )
    return np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))


def _forward_filter(likelihoods: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each day's state probabilities, conditioned on observations up to and including that day."""
    filtered_probs = np.empty_like(likelihoods)
    prior = np.full(2, 0.5)
    for day, likelihood in enumerate(likelihoods):
        filtered_probs[day] = prior * likelihood / (prior @ likelihood)
        prior = filtered_probs[day] @ transitions
    return filtered_probs


def _fit_two_state_hmm(
    observations: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit a two-state HMM with independent Gaussian features using Baum-Welch."""
    score = observations.sum(axis=1)
    state_probs = np.where((score > np.median(score))[:, None], [0.1, 0.9], [0.9, 0.1])
    transitions = np.array([[0.9, 0.1], [0.1, 0.9]])
    for _ in range(EM_ITERATIONS):
        sample_weights = state_probs / np.maximum(state_probs.sum(axis=0), 1e-12)
        means = sample_weights.T @ observations
        variances = np.maximum(
            sample_weights.T @ observations**2 - means**2, MIN_VARIANCE
        )
        likelihoods = _likelihoods(observations, means, variances, weights)
        forward = _forward_filter(likelihoods, transitions)
        backward = _forward_filter(likelihoods[::-1], transitions.T)[::-1]
        transition_posteriors = (
            forward[:-1, :, None] * transitions * backward[1:, None, :]
        )
        transition_posteriors /= transition_posteriors.sum(axis=(1, 2), keepdims=True)
        state_probs = np.vstack([transition_posteriors.sum(axis=2), forward[-1]])
        transition_counts = transition_posteriors.sum(axis=0) + 1
        transitions = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    return means, variances, transitions


def make_regime_labeller(feature_weights: Mapping[str, float]):
    """Return a function that fits an HMM on the ``is_past`` days and computes ``p_stressed`` for the rest.

    Features must increase with stress, as the state with the higher feature means is labelled stressed.
    ``feature_weights`` maps each feature column to its weight in the log-likelihood.
    """
    weights = np.array(list(feature_weights.values()))

    def label_regimes(daily_features):
        daily_features = daily_features.sort_by("trade_date")
        is_past = daily_features["is_past"].to_numpy()
        observations = np.column_stack(
            [daily_features[name].to_numpy() for name in feature_weights]
        )
        observations = (observations - observations[is_past].mean(axis=0)) / np.maximum(
            observations[is_past].std(axis=0), 1e-9
        )
        means, variances, transitions = _fit_two_state_hmm(
            observations[is_past], weights
        )
        filtered_probs = _forward_filter(
            _likelihoods(observations, means, variances, weights), transitions
        )
        p_stressed = pa.array(filtered_probs[:, means.sum(axis=1).argmax()])
        return pa.table(
            {"trade_date": daily_features["trade_date"], "p_stressed": p_stressed}
        ).filter(~is_past)

    return label_regimes
