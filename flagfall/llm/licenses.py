"""License detection by fuzzy template matching, using the Dice coefficient over word bigrams.

Text is normalized to lowercase letters and digits, so line wrapping, punctuation and comment
markers are ignored. A span of s bigrams can reach Dice d against a template of t bigrams only if
t * d / (2 - d) <= s <= t * (2 - d) / d, and their overlap must also meet the lower bound. These
bounds prune nearly all (template, position) pairs before any comparison. The scan is a single pass
over the texts with no shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from flagfall.llm.arrays import stable_argsort, window_hashes
from flagfall.llm.batches import Columns, map_slices
from flagfall.llm.license_templates import TEMPLATES
from flagfall.llm.words import Terms

# Spelling variants to normalize before matching.
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "https": "http",
    "v": "version",
}
_SCAN_SCHEMA = "doc_id long, matches array<struct<license string, dice double, start int, end int>>"


class _Template(NamedTuple):
    """A compiled license template: sorted bigram IDs and their counts."""

    license: str
    bigrams: np.ndarray
    counts: np.ndarray


class _CandidateMatch(NamedTuple):
    """A span of terms, `first` to `last` inclusive. `misfit` is unmatched minus matched bigrams."""

    misfit: int
    first: int
    last: int
    license: str
    dice: float


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_percent: int = 85,
) -> DataFrame:
    """Return each input row's `doc_id`, best `license` with its `dice` score, and all `matches`.

    `templates` holds (license ID, text) pairs, each with at least two words of text. A match is any
    span whose Dice coefficient with a template, counting repeated bigrams, is at least
    `min_percent` / 100. It has `license`, `dice`, and zero-based code point offsets `start` and
    `end`. Matches are ranked by matched minus unmatched bigrams, then by position and license ID.
    A match that overlaps one already selected is dropped.

    Texts with no match, including null or empty ones, get a null license and an empty `matches`.
    IDs pass through unchanged, including nulls and duplicates. Other columns are ignored.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100.")
    scan_batch = partial(_scan, *_compile_templates(templates), min_percent)
    best_match = get("matches", 0)
    return map_slices(docs.select("doc_id", "text"), scan_batch, _SCAN_SCHEMA).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        "matches",
    )


def _compile_templates(
    templates: Sequence[tuple[str, str]],
) -> tuple[pd.Index, list[_Template]]:
    """Build an index of all template bigram hashes and encode each template against it."""
    terms = Terms(pa.array([text for _, text in templates], pa.string()))
    if not templates or np.diff(terms.offsets).min() < 2:
        raise ValueError("Give at least one template, each of at least two words.")
    bigram_ids, hashes = pd.factorize(_bigram_hashes(terms))
    return pd.Index(hashes), [
        _Template(
            license_id, *np.unique(bigram_ids[start : end - 1], return_counts=True)
        )
        for (license_id, _), start, end in zip(
            templates, terms.offsets, terms.offsets[1:]
        )
    ]


def _bigram_hashes(terms: Terms) -> np.ndarray:
    hashes = terms.hashes()
    spelling_hashes = Terms(
        pa.array([" ".join(pair) for pair in _CANONICAL_SPELLINGS.items()])
    ).hashes()
    for variant, canonical in spelling_hashes.reshape(-1, 2):
        hashes[hashes == variant] = canonical
    return window_hashes(hashes, 2)


def _scan(
    known: pd.Index, templates: list[_Template], percent: int, docs: pa.RecordBatch
) -> Columns:
    terms = Terms(docs["text"])
    bigram_ids = known.get_indexer(_bigram_hashes(terms))
    bigram_ids[terms.offsets[terms.offsets > 0] - 1] = -1
    positions = np.flatnonzero(bigram_ids >= 0)
    bigram_ids = bigram_ids[positions]
    doc_ends = terms.offsets[np.searchsorted(terms.offsets, positions, "right")]

    candidates = []
    for template in templates:
        mask = np.isin(bigram_ids, template.bigrams, kind="table")
        candidates += _find_candidate_matches(
            template, positions[mask], bigram_ids[mask], doc_ends[mask], percent
        )

    matches: list[list[tuple]] = [[] for _ in range(len(docs))]
    is_matched = np.zeros(len(terms), bool)
    for _, first, last, license_id, dice in sorted(candidates):
        if not is_matched[first : last + 1].any():
            is_matched[first : last + 1] = True
            doc_index = np.searchsorted(terms.offsets, first, "right") - 1
            doc_offset = terms.text_offsets[doc_index]
            matches[doc_index].append(
                (
                    license_id,
                    dice,
                    terms.starts[first] - doc_offset,
                    terms.ends[last] - doc_offset,
                )
            )
    return {"doc_id": docs["doc_id"], "matches": matches}


def _find_candidate_matches(
    template: _Template,
    positions: np.ndarray,
    bigram_ids: np.ndarray,
    doc_ends: np.ndarray,
    percent: int,
) -> Iterator[_CandidateMatch]:
    """Yield the best span starting at each template bigram, if it meets the Dice threshold."""
    template_size = int(template.counts.sum())
    min_size = -(-template_size * percent // (200 - percent))
    max_size = template_size * (200 - percent) // percent
    window_ends = np.searchsorted(positions, np.minimum(positions + max_size, doc_ends))
    starts = np.flatnonzero(window_ends - np.arange(len(positions)) >= min_size)
    if not len(starts):
        return
    saturated_starts = _last_saturated_starts(
        bigram_ids, template.counts[np.searchsorted(template.bigrams, bigram_ids)]
    )
    for start in starts:
        overlaps = np.cumsum(saturated_starts[start : window_ends[start]] < start)
        total_sizes = (
            template_size + positions[start : window_ends[start]] - positions[start] + 1
        )
        best = np.argmax(overlaps / total_sizes)
        if 200 * overlaps[best] >= percent * total_sizes[best]:
            cost = total_sizes[best] - 4 * overlaps[best]
            dice = 2 * overlaps[best] / total_sizes[best]
            yield _CandidateMatch(
                cost,
                positions[start],
                positions[start + best] + 1,
                template.license,
                dice,
            )


def _last_saturated_starts(
    bigram_ids: np.ndarray, max_counts: np.ndarray
) -> np.ndarray:
    """For each bigram, return the index of the same bigram `max_counts` occurrences back, or -1.

    A span starting at or before that index has already reached the template's count for the
    bigram, so the current occurrence does not add to its overlap.
    """
    order = stable_argsort(bigram_ids)
    lagged_ranks = np.arange(len(order)) - max_counts[order]
    lagged_indices = order[np.maximum(lagged_ranks, 0)]
    saturated_starts = np.empty_like(order)
    saturated_starts[order] = np.where(
        (lagged_ranks >= 0) & (bigram_ids[lagged_indices] == bigram_ids[order]),
        lagged_indices,
        -1,
    )
    return saturated_starts
