"""Deleted interpolation of n-gram estimates (Jelinek and Mercer, 1980).

    p_n = weight_n(bucket) * count(n-gram) / count(context) + (1 - weight_n(bucket)) * p_(n-1)

`p_0` is uniform over the vocabulary plus one unknown token. A context's bucket is the bit length of its count, and
unseen contexts have weight 0.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

BUCKETS = 65

_LEVELS_PER_DOUBLING = 16
_MAX_DOUBLINGS = 64
_EM_STEPS = 1000


class Estimates(NamedTuple):
    """Per-token maximum-likelihood probabilities and context buckets for one n-gram order."""

    probabilities: np.ndarray
    buckets: np.ndarray


def estimates_from_counts(
    ngram_counts: np.ndarray, context_counts: np.ndarray
) -> Estimates:
    """Compute maximum-likelihood estimates from n-gram and context counts."""
    return Estimates(
        ngram_counts / np.maximum(context_counts, 1), np.frexp(context_counts)[1]
    )


def interpolate(
    estimates: Sequence[Estimates], weights: Sequence[np.ndarray], vocab_size: int
) -> np.ndarray | float:
    """Return each token's probability, interpolated over the n-gram orders that have weights."""
    interpolated = 1 / (vocab_size + 1)
    for (probabilities, buckets), bucket_weights in zip(estimates, weights):
        weight = bucket_weights[buckets]
        interpolated = weight * probabilities + (1 - weight) * interpolated
    return interpolated


def build_ratio_histogram(
    estimates: Estimates, lower_order_probs: np.ndarray | float, mask: np.ndarray
) -> np.ndarray:
    """Build a sparse histogram of the tokens selected by `mask`, as three rows: buckets, levels and token counts.

    Weight fitting only needs the ratio of each token's higher-order to lower-order probability. A level is the
    quantized log of that ratio, accurate to 2%, so the histogram has at most 65 * 2,049 bins for any corpus.
    """
    max_ratio = 2.0**_MAX_DOUBLINGS
    log_ratios = (
        np.log2(
            np.clip(
                (estimates.probabilities / lower_order_probs)[mask],
                1 / max_ratio,
                max_ratio,
            )
        )
        + _MAX_DOUBLINGS
    )
    token_counts = np.bincount(
        np.rint(log_ratios * _LEVELS_PER_DOUBLING).astype(int) * BUCKETS
        + estimates.buckets[mask]
    )
    bins = np.flatnonzero(token_counts)
    return np.stack([bins % BUCKETS, bins // BUCKETS, token_counts[bins]])


def fit_weights(
    buckets: np.ndarray, levels: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit the maximum-likelihood weight of each bucket to the histogram using expectation-maximisation.

    Add-one smoothing keeps every weight below 1. An empty bucket is forward-filled with the weight of the
    previous bucket.
    """
    ratios = 2.0 ** (levels / _LEVELS_PER_DOUBLING - _MAX_DOUBLINGS)
    totals = np.bincount(buckets, token_counts, BUCKETS)
    weights = np.full(BUCKETS, 0.5)
    for _ in range(_EM_STEPS):
        weighted_ratios = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            token_counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            BUCKETS,
        )
        weights, prev_weights = (expected_counts + 1) / (totals + 2), weights
        if np.abs(weights - prev_weights).max() < 1e-7:
            break
    weights[0] = 0
    return weights[np.maximum.accumulate(np.arange(BUCKETS) * (totals > 0))]
