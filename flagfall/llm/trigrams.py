"""Trigram sharding, probability smoothing and lookup.

A trigram is three word ids: `first`, `middle` and `last`. Trigrams are sharded by middle word,
which co-locates them with the two bigrams that smoothing needs. A word that is too frequent for one
shard is split over a square grid of shards, where the first word selects the row and the last word
the column. Its bigram counts are then replicated along their row or column.

Each shard is a trie with the levels middle, first and last. Bigrams are stored with `WILDCARD_ID`
as the first word. Values are negative logarithms in units of `QUANTIZATION_STEP`: backoff weights
at the second level, and probabilities at the third.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from flagfall.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
    stable_argsort,
)
from flagfall.llm.ngram_trie import Level
from flagfall.llm.vocabulary import Unigrams

WILDCARD_ID = 0
QUANTIZATION_STEP = 1 / 32


class Grams(NamedTuple):
    """Trigrams and their counts. A bigram has `WILDCARD_ID` as its first or last word."""

    middle: np.ndarray
    first: np.ndarray
    last: np.ndarray
    count: np.ndarray

    def take(self, indices: np.ndarray) -> "Grams":
        return Grams(*(column[indices] for column in self))

    def then(self, other: "Grams") -> "Grams":
        return Grams(*map(np.concatenate, zip(self, other)))

    def without(self, position: str) -> "Grams":
        """Convert to bigrams by replacing the 'first' or 'last' word with the wildcard."""
        return self._replace(**{position: np.full(len(self.count), WILDCARD_ID)})

    def summed(self, *keys: np.ndarray) -> tuple["Grams", np.ndarray, np.ndarray]:
        """Sum counts by `keys` and n-gram. Return the sorted totals, sort order and run offsets."""
        order = stable_argsort(*keys, self.middle, self.first, self.last)
        grams = self.take(order)
        runs = run_offsets(
            *(key[order] for key in keys), grams.middle, grams.first, grams.last
        )
        return (
            grams.take(runs[:-1])._replace(count=row_sums(grams.count, runs)),
            order,
            runs,
        )


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002): a Dirichlet prior, then interpolation.

    A context seen c times gives its own relative frequencies the weight trust * c / (c + prior),
    and the remainder to the next lower order. The probabilities for any context sum to 1.
    """

    trust: float = 0.5
    prior: float = 10.0

    def rest(self, context_counts: np.ndarray) -> np.ndarray:
        return 1 - self.trust * context_counts / (context_counts + self.prior)

    def blend(
        self, counts: np.ndarray, context_counts: np.ndarray, backoff_probs: np.ndarray
    ) -> np.ndarray:
        return (
            self.trust * counts / (context_counts + self.prior)
            + self.rest(context_counts) * backoff_probs
        )


class ShardPlan:
    """Assigns middle words round-robin, by frequency, to shards of about `shard_tokens` tokens."""

    def __init__(self, unigrams: Unigrams, shard_tokens: int):
        self.unigrams = unigrams
        self.shards = max(1, -(-unigrams.tokens // shard_tokens))
        # There are fewer split words than shards.
        self._first_unsplit = int(
            unigrams.first_ids[np.argmax(unigrams.counts <= shard_tokens)]
        )
        counts = unigrams.count(np.arange(1, self._first_unsplit))
        self._sides = np.r_[
            1, np.ceil(np.sqrt(counts / shard_tokens)).astype(np.int64), 1
        ]
        self._origins = lengths_to_offsets(self._sides**2 - 1)

    def is_split(self, middle: np.ndarray) -> np.ndarray:
        return middle < self._first_unsplit

    def shard_of(
        self, middle: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        slots = middle + self._origins[-1]
        split_indices = np.flatnonzero(self.is_split(middle))
        split_words = middle[split_indices]
        grid_width = self._sides[split_words]
        row = first[split_indices] % grid_width
        column = last[split_indices] % grid_width
        slots[split_indices] = (
            split_words + self._origins[split_words] + row * grid_width + column
        )
        return slots % self.shards

    def copies(self, bigrams: Grams) -> tuple[Grams, np.ndarray]:
        """Replicate bigrams of split words to each distinct shard in their grid row or column."""
        grid_widths = self._sides[bigrams.middle]
        indices = np.repeat(np.arange(len(grid_widths)), grid_widths)
        replica_ids = concat_ranges(0, grid_widths)
        middle, first, last, _ = bigrams.take(indices)
        first, last = (
            np.where(word == WILDCARD_ID, replica_ids, word) for word in (first, last)
        )
        replica_keys = np.unique(
            indices * self.shards + self.shard_of(middle, first, last)
        )
        return bigrams.take(replica_keys // self.shards), replica_keys % self.shards


def build_levels(grams: Grams, plan: ShardPlan, smoothing: Smoothing) -> list[Level]:
    """Build a shard's trie from its trigrams and the bigram counts of its split words."""
    unigrams = plan.unigrams
    grams = grams.summed()[0]
    is_trigram = (grams.first != WILDCARD_ID) & (grams.last != WILDCARD_ID)
    # Replicated bigram counts already include this shard's trigrams, so avoid double counting.
    weights = np.where(is_trigram & plan.is_split(grams.middle), 0, grams.count)
    runs = run_offsets(grams.middle, grams.first)
    context_counts = np.repeat(row_sums(weights, runs), np.diff(runs))

    bigrams, order, runs = grams._replace(count=weights).without("first").summed()
    middle_counts = unigrams.count(bigrams.middle)
    bigram_probs = smoothing.blend(
        bigrams.count, middle_counts, unigrams.probability(bigrams.last)
    )
    backoff_probs = np.empty(len(order))
    backoff_probs[order] = np.repeat(bigram_probs, np.diff(runs))
    probs = np.r_[
        bigram_probs, smoothing.blend(grams.count, context_counts, backoff_probs)
    ]

    # A replicated context keeps `WILDCARD_ID` as a child, so it needs no trigram in this shard.
    nodes = bigrams.then(grams)
    context_counts = np.r_[middle_counts, context_counts]
    node_indices = np.flatnonzero(
        np.r_[bigrams.last != WILDCARD_ID, grams.first != WILDCARD_ID]
    )
    # Both parts are already sorted, so a stable sort on the middle word merges them.
    node_indices = node_indices[np.argsort(nodes.middle[node_indices], kind="stable")]
    middle = nodes.middle[node_indices]
    first = nodes.first[node_indices]
    context_offsets = run_offsets(middle, first)
    starts = context_offsets[:-1]
    middle_offsets = run_offsets(middle[starts])
    middle_ids = middle[starts[middle_offsets[:-1]]]
    return [
        Level.of(np.array([0, len(middle_ids)]), middle_ids, np.zeros_like(middle_ids)),
        Level.of(
            middle_offsets,
            first[starts],
            _quantize_costs(smoothing.rest(context_counts[node_indices[starts]])),
        ),
        Level.of(
            context_offsets,
            nodes.last[node_indices],
            _quantize_costs(probs[node_indices]),
        ),
    ]


def look_up_costs(
    levels: list[Level],
    unigrams: Unigrams,
    middle: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> np.ndarray:
    """Return the negative log10 probability of each last word, in units of `QUANTIZATION_STEP`."""
    middle_level, first_level, last_level = levels
    costs = np.zeros(len(last), np.int64)
    pending = stable_argsort(middle, first, last)
    parents = middle_level.children(np.zeros_like(pending), middle[pending])
    for context_words in (first, np.full(len(first), WILDCARD_ID)):
        contexts = first_level.children(parents, context_words[pending])
        nodes = last_level.children(contexts, last[pending])
        hits = np.flatnonzero(nodes >= 0)
        misses = np.flatnonzero(nodes < 0)
        costs[pending[hits]] += last_level.values[nodes[hits]]
        backed_off = misses[contexts[misses] >= 0]
        costs[pending[backed_off]] += first_level.values[contexts[backed_off]]
        pending = pending[misses]
        parents = parents[misses]
    costs[pending] += _quantize_costs(unigrams.probability(last[pending]))
    return costs


def _quantize_costs(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / -QUANTIZATION_STEP).astype(np.int64)
