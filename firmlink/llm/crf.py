"""A linear-chain conditional random field (CRF) with binary tags, 0 and 1.

The score of a tag sequence is the sum of the emission scores of tokens tagged 1, plus `coupling`
for each adjacent pair tagged (1, 1). With two tags, this single parameter is enough to represent
any transition matrix.
"""

import math
from itertools import pairwise

import numpy as np

from firmlink.llm.fitting import minimize

_MAX_LOGIT = 30.0
# Process sequences in groups of roughly this many tokens to bound memory usage.
_GROUP_TOKENS = 1 << 17


def _forward_odds(
    emission_odds: np.ndarray, transition_factors: np.ndarray
) -> np.ndarray:
    """Compute the odds of tag 1 at each token, conditioned on the tokens up to that position.

    The recurrence a = e (1 + c a') / (1 + a') is a Moebius transformation, so steps compose as
    2 x 2 matrices. This allows a two-pass scan, vectorised across chunks of tokens: the first pass
    composes each chunk's transformation, and the second reruns the recurrence from the chunk's
    true initial odds. The result is exact for sequences of any length.
    """
    n_tokens = len(emission_odds)
    chunk_size = math.isqrt(n_tokens) // 4 + 1
    padding = np.ones(-n_tokens % chunk_size)
    e, c = (
        np.append(x, padding).reshape(-1, chunk_size).T.copy()
        for x in (emission_odds, transition_factors)
    )

    numerator, denominator = np.repeat(np.eye(2)[:, :, None], e.shape[1], axis=2)
    for step in range(chunk_size):
        numerator, denominator = (
            e[step] * (denominator + c[step] * numerator),
            denominator + numerator,
        )
        scale = 1 / (denominator[0] + denominator[1])
        numerator = numerator * scale
        denominator = denominator * scale
    initial_odds = [0.0]
    for p, q, r, s in zip(*numerator.tolist(), *denominator.tolist(), strict=True):
        initial_odds.append((p * initial_odds[-1] + q) / (r * initial_odds[-1] + s))

    odds = np.array(initial_odds[:-1])
    for step in range(chunk_size):
        e[step] *= (1 + c[step] * odds) / (1 + odds)
        odds = e[step]
    return e.T.ravel()[:n_tokens]


def forward_backward(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Run the forward-backward algorithm on the sequences delimited by `offsets`.

    Returns each token's marginal probability of tag 1, the expected number of adjacent (1, 1)
    pairs, and the sum of the sequences' log partition functions.
    """
    marginals = np.empty(len(emissions))
    totals = np.zeros(2)
    group_bounds = np.searchsorted(offsets, np.arange(0, len(emissions), _GROUP_TOKENS))
    for first, last in pairwise(np.unique([*group_bounds, len(offsets) - 1])):
        start, end = offsets[first], offsets[last]
        group_offsets = offsets[first : last + 1] - start
        marginals[start:end], *group_totals = _forward_backward_group(
            emissions[start:end], coupling, group_offsets
        )
        totals += group_totals
    return marginals, *totals.tolist()


def _forward_backward_group(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, float, float]:
    emission_odds = np.exp(np.clip(emissions, -_MAX_LOGIT, _MAX_LOGIT))
    has_previous = np.ones(len(emissions) + 1, bool)
    has_previous[offsets] = False
    transition_factors = np.where(
        has_previous, math.exp(np.clip(coupling, -_MAX_LOGIT, _MAX_LOGIT)), 1.0
    )

    forward = _forward_odds(emission_odds, transition_factors[:-1])
    backward = _forward_odds(emission_odds[::-1], transition_factors[:0:-1])[::-1]
    odds = forward * backward / emission_odds
    left_odds, right_odds = forward[:-1], backward[1:]
    pair_odds = left_odds * transition_factors[1:-1] * right_odds
    expected_pairs = (pair_odds / (1 + left_odds + right_odds + pair_odds))[
        has_previous[1:-1]
    ].sum()
    return odds / (1 + odds), float(expected_pairs), float(np.log1p(forward).sum())


def fit(
    features: np.ndarray,
    word_ids: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    ridge: float,
    iterations: int,
) -> tuple[np.ndarray, float, float]:
    """Fit the feature weights, bias and coupling by maximising L2-penalised conditional likelihood.

    The emission score of token t is the bias plus the sum of the weights of features[word_ids[t]].
    Feature 0 is reserved for padding, and its weight is fixed at 0.
    """
    n_features = int(features.max(initial=0)) + 1
    has_previous = np.ones(len(tags) + 1, bool)
    has_previous[offsets] = False
    observed_pairs = np.count_nonzero(tags[1:] & tags[:-1] & has_previous[1:-1])

    def sum_by_feature(token_values: np.ndarray) -> np.ndarray:
        word_totals = np.bincount(word_ids, token_values, len(features))
        totals = np.bincount(
            features.ravel(), word_totals.repeat(features.shape[1]), n_features
        )
        totals[0] = 0
        return totals

    # Feature frequencies vary widely, so precondition the parameters by their initial curvature.
    prior = (tags.sum() + 1) / (len(tags) + 2)
    curvatures = np.append(
        sum_by_feature(prior + tags / 10), [tags.sum(), observed_pairs]
    )
    scales = 1 / np.sqrt(curvatures + 1)
    initial_params = np.append(
        np.zeros(n_features), [math.log(prior / (1 - prior)), 0.0]
    )

    def objective(scaled_delta: np.ndarray) -> tuple[float, np.ndarray]:
        delta = scaled_delta * scales
        weights, (bias, coupling) = (
            delta[:n_features],
            (initial_params + delta)[n_features:],
        )
        emissions = np.clip(
            weights[features].sum(axis=1) + bias, -_MAX_LOGIT, _MAX_LOGIT
        )[word_ids]
        marginals, expected_pairs, log_partition = forward_backward(
            emissions, coupling, offsets
        )
        residuals = marginals - tags
        loss = log_partition - emissions[tags].sum() - coupling * observed_pairs
        gradient = np.append(
            sum_by_feature(residuals),
            [residuals.sum(), expected_pairs - observed_pairs],
        )
        return loss + ridge * (delta @ delta) / 2, (gradient + ridge * delta) * scales

    params = (
        initial_params
        + minimize(objective, np.zeros(n_features + 2), iterations) * scales
    )
    return params[:n_features], float(params[n_features]), float(params[n_features + 1])
