"""A linear-chain conditional random field that tags each term as clean or toxic.

With two tags, the unnormalized log probability of a tag sequence is the sum of the scores of its
toxic terms, plus one transition weight per adjacent toxic pair. A term's score is the sum of the
weights of its features: the term itself, its prefixes and its suffix.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from flagfall.llm.words import Terms

PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
_SUFFIX_LENGTH = 3
_MAX_SCORE = 30.0


@dataclass(frozen=True)
class SpanTagger:
    """A CRF tagger with `weights` for the hashed `features`, a `bias` and a `transition` weight."""

    features: pd.Index
    weights: np.ndarray
    bias: float
    transition: float

    @classmethod
    def fit(
        cls,
        terms: Terms,
        is_toxic: np.ndarray,
        l2_penalty: float = 0.3,
        num_iterations: int = 60,
    ) -> "SpanTagger":
        """Fit the tagger by maximizing the L2-regularized log-likelihood with Rprop."""
        term_ids, hashes = term_features(terms)
        feature_ids, features = pd.factorize(hashes.ravel())
        feature_table = feature_ids.reshape(hashes.shape)
        has_previous = _continuation_mask(terms)
        num_pairs = np.sum(is_toxic[:-1] & is_toxic[1:] & has_previous[1:])

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            scores = (params[feature_table].sum(axis=0) + params[-2])[term_ids]
            term_probs, pair_probs = forward_backward(scores, params[-1], has_previous)
            errors = np.bincount(
                term_ids, is_toxic - term_probs, feature_table.shape[1]
            )
            weight_grad = np.bincount(
                feature_ids, np.tile(errors, len(feature_table)), len(features)
            )
            return (
                np.r_[weight_grad, errors.sum(), num_pairs - pair_probs.sum()]
                - l2_penalty * params
            )

        params = np.zeros(len(features) + 2)
        step_sizes = np.full(len(params), 0.1)
        prev_signs = np.zeros(len(params))
        for _ in range(num_iterations):
            signs = np.sign(compute_gradient(params))
            sign_products = signs * prev_signs
            step_factors = np.select(
                [sign_products > 0, sign_products < 0], [1.2, 0.5], 1
            )
            step_sizes = np.minimum(step_sizes * step_factors, 1)
            prev_signs = np.where(sign_products < 0, 0, signs)
            params += prev_signs * step_sizes
        return cls(
            pd.Index(features), params[:-2], float(params[-2]), float(params[-1])
        )

    def marginals(self, terms: Terms) -> np.ndarray:
        """Return the marginal probability that each term is toxic, given its full text."""
        term_ids, hashes = term_features(terms)
        weights = np.append(self.weights, 0.0)[
            self.features.get_indexer(hashes.ravel())
        ]
        scores = weights.reshape(hashes.shape).sum(axis=0) + self.bias
        return forward_backward(
            scores[term_ids], self.transition, _continuation_mask(terms)
        )[0]


def term_features(terms: Terms) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's vocabulary ID and a feature hash matrix with one column per ID.

    The rows are the whole term, its prefix at each of `PREFIX_LENGTHS`, and its suffix. Each
    feature hash is the hash of the substring plus its row index.
    """
    term_ids, unique_hashes = pd.factorize(terms.hashes())
    representatives = np.empty(len(unique_hashes), np.int64)
    representatives[term_ids] = np.arange(len(terms))
    starts = terms.starts[representatives]
    ends = terms.ends[representatives]
    prefix_hashes = [
        terms.hash_stretches(starts, np.minimum(starts + n, ends))
        for n in PREFIX_LENGTHS
    ]
    suffix_hashes = terms.hash_stretches(
        np.maximum(starts, ends - _SUFFIX_LENGTH), ends
    )
    hashes = np.stack([unique_hashes, *prefix_hashes, suffix_hashes])
    return term_ids, hashes + np.arange(len(hashes))[:, None]


def forward_backward(
    scores: np.ndarray, transition: float, has_previous: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability that each term is toxic, and that both it and the next term are.

    `has_previous` is false for the first term of each sequence.
    """
    unary = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    pairwise = np.where(has_previous, np.exp(transition), 1.0)
    ones = np.ones(len(unary))
    forward = _solve_odds_recurrence(unary * pairwise, unary, ones)
    backward = _solve_odds_recurrence(
        (unary * np.roll(pairwise, -1))[::-1], unary[::-1], ones
    )[::-1]
    odds = forward * backward / unary
    joint = forward[:-1] * backward[1:] * pairwise[1:]
    return odds / (1 + odds), has_previous[1:] * joint / (
        1 + forward[:-1] + backward[1:] + joint
    )


def _solve_odds_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[i] = (a[i] * x[i - 1] + b[i]) / (c[i] * x[i - 1] + 1), starting from x[-1] = 0.

    Two consecutive steps compose into one of the same form, so the chain is halved recursively.
    This takes linear time and only a few vectorized operations, even for very long texts.
    """
    odds = b.copy()
    if len(odds) > 1:
        first, second = slice(0, -1, 2), slice(1, None, 2)
        scale = 1 / (c[second] * b[first] + 1)
        odds[second] = _solve_odds_recurrence(
            (a[second] * a[first] + b[second] * c[first]) * scale,
            (a[second] * b[first] + b[second]) * scale,
            (c[second] * a[first] + c[first]) * scale,
        )
        prev_odds = odds[1:-1:2]
        odds[2::2] = (a[2::2] * prev_odds + b[2::2]) / (c[2::2] * prev_odds + 1)
    return odds


def _continuation_mask(terms: Terms) -> np.ndarray:
    has_previous = np.ones(len(terms) + 1, bool)
    has_previous[terms.offsets] = False
    return has_previous[:-1]
