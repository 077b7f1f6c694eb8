"""Tests for the array operations and succinct data structures used in tasks, against plain Python."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.llm.arrays import lengths_to_offsets, stable_argsort
from flagfall.llm.batches import pack_rows, unpack_rows
from flagfall.llm.bits import BitVector, EliasFano, PackedInts
from flagfall.llm.crf import forward_backward
from flagfall.llm.fm_index import FMIndex
from flagfall.llm.multi_index import MultiIndex
from flagfall.llm.ngram_trie import Level, open_trie, write_trie
from flagfall.llm.words import Terms, Words
from tests.llm.corpus import words_of

hypothesis_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
texts_strategy = st.lists(
    st.none() | st.text("ab \t\n\x0b\x00\x1cé😀", max_size=40), min_size=1, max_size=6
)
number_strategy = st.integers(0, 9) | st.integers(0, 2**50)


@hypothesis_settings
@given(texts_strategy)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = map(words_of, texts)
    actual = words.strings(np.arange(len(words))).to_pylist()
    assert [actual[start:end] for start, end in pairwise(words.offsets)] == list(
        expected
    )
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_terms_ignore_case_and_punctuation_and_preserve_offsets():
    terms = Terms(pa.array(["😀 “Été”, x2", None, "été"]))
    assert terms.offsets.tolist() == [0, 2, 2, 3]
    assert (terms.starts[:2].tolist(), terms.ends[:2].tolist()) == ([3, 9], [6, 11])
    assert terms.hashes()[0] == terms.hashes()[2] != terms.hashes()[1]


@hypothesis_settings
@given(st.lists(st.tuples(number_strategy, number_strategy, number_strategy)))
def test_argsort_is_stable_for_any_key_width(rows):
    order = stable_argsort(*np.array(rows, np.int64).reshape(-1, 3).T)
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)


@pytest.mark.parametrize("width", [1, 3, 8])
def test_packed_rows_round_trip(width):
    values = np.array([0, 255, 7, 2 ** (8 * width - 1) - 1])
    unpacked, offsets = unpack_rows(pack_rows(values, [0, 1, 1, 4], width)[1:], width)
    assert (unpacked.tolist(), offsets.tolist()) == (values[1:].tolist(), [0, 0, 3])


@pytest.mark.parametrize("density", [0.01, 0.5, 1.0])
def test_rank_and_select(density):
    bits = np.random.default_rng(1).random(1280) < density
    vector = BitVector.of(bits)
    assert np.array_equal(
        vector.rank(np.arange(len(bits) + 1)), lengths_to_offsets(bits)
    )
    for bit in (0, 1):
        positions = np.flatnonzero(bits == bit)
        assert np.array_equal(vector.select(np.arange(len(positions)), bit), positions)


@hypothesis_settings
@given(st.lists(number_strategy, min_size=1, max_size=200), st.lists(number_strategy))
def test_elias_fano_round_trip_and_successor_search(values, extra_targets):
    values, targets = np.sort(values), np.array([*values, *extra_targets], np.int64)
    assert np.array_equal(PackedInts.of(targets)[np.arange(len(targets))], targets)
    sequence = EliasFano.of(values)
    assert np.array_equal(sequence[np.arange(len(values))], values)
    positions, is_equal = sequence.successor(targets)
    assert np.array_equal(positions, np.searchsorted(values, targets))
    assert np.array_equal(is_equal, np.isin(targets, values))


def test_elias_fano_uses_log_mean_gap_plus_two_bits_per_value():
    sequence = EliasFano.of(
        np.sort(np.random.default_rng(2).integers(2**24, size=2**14))
    )
    assert 8 * (sequence.high.words.nbytes + sequence.low.words.nbytes) < 12.1 * 2**14


def test_persisted_trie_level_scopes_child_lookup_to_parent(tmp_path):
    level = Level.of(
        np.array([0, 2, 3, 5]), np.array([0, 4, 0, 1, 90]), np.arange(5) * 100
    )
    write_trie([level], str(tmp_path / "trie"))
    (mapped_level,) = open_trie(str(tmp_path / "trie"))
    parents, words = np.array([*product([-1, 0, 1, 2], range(200))]).T
    nodes = mapped_level.children(parents, words)
    found = nodes >= 0
    assert [*zip(parents[found], words[found])] == [
        (0, 0),
        (0, 4),
        (1, 0),
        (2, 1),
        (2, 90),
    ]
    assert mapped_level.values[nodes[found]].tolist() == [0, 100, 200, 300, 400]
    assert not mapped_level.words.low.words.flags.owndata


@hypothesis_settings
@given(
    st.lists(st.text("abc", min_size=1, max_size=20), min_size=1, max_size=8),
    st.lists(st.text("abc", max_size=20), max_size=3),
    st.integers(1, 3),
)
def test_matching_statistics_match_brute_force(indexed_texts, query_texts, min_count):
    def encode(texts):
        symbols = np.array(
            [ord(char) - ord("a") for text in texts for char in text], np.int64
        )
        return symbols, lengths_to_offsets(np.array([len(text) for text in texts]))

    def longest_match_length(query):
        return sum(
            sum(suffix.startswith(query[:length]) for suffix in suffixes) >= min_count
            for length in range(1, len(query) + 1)
        )

    indexed_texts = [*indexed_texts, "abc"]
    texts = [*indexed_texts, *query_texts]
    suffixes = [text[i:] for text in indexed_texts for i in range(len(text))]
    actual = FMIndex(*encode(indexed_texts)).matching_statistics(
        *encode(texts), np.full(len(texts), min_count)
    )
    assert actual.tolist() == [
        longest_match_length(text[i:]) for text in texts for i in range(len(text))
    ]


@pytest.mark.parametrize("transition", [-2.0, 0.0, 3.0])
def test_crf_marginals_match_brute_force(transition):
    scores = np.random.default_rng(3).normal(0, 2, 11)
    has_previous = ~np.isin(np.arange(11), [0, 6, 7])
    tags = np.array([*product([0, 1], repeat=11)])
    pairs = tags[:, 1:] * tags[:, :-1] * has_previous[1:]
    weights = np.exp(tags @ scores + transition * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals = forward_backward(
        scores, transition, has_previous
    )
    assert np.allclose(unary_marginals, weights @ tags / weights.sum())
    assert np.allclose(pairwise_marginals, weights @ pairs / weights.sum())


def test_multi_index_visits_cells_in_distance_order():
    rng = np.random.default_rng(4)
    codebooks = rng.normal(size=(2, 9, 3))
    vectors = rng.normal(size=(50, 6))
    centroids = np.array([np.r_[left, right] for left, right in product(*codebooks)])
    nearest = np.argsort(np.linalg.norm(vectors[:, None] - centroids, axis=2))
    for num_probes in (5, 81):
        visited = np.column_stack(
            [*MultiIndex(tuple(codebooks), num_probes).traverse(vectors)]
        )
        assert np.array_equal(visited, nearest[:, :num_probes])
