from collections import Counter
from itertools import combinations
from random import Random

import pytest

from flagfall.llm.jaccard import jaccard_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_documents_df,
    replace_random_words,
    tokenize_lowercase,
    generate_text,
    add_duplicate_and_null_ids,
)
from tests.support import to_multiset


def brute_force_jaccard(texts, width, percent):
    def extract_shingles(words):
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[i : i + width]) for i in starts}

    shingle_sets = [extract_shingles(tokenize_lowercase(text)) for text in texts]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]
    component_ids = find_connected_components(range(len(texts)), edges)
    degrees = Counter(i for edge in edges for i in edge)
    return [
        (i, len(shingle_sets[i]), component_ids[i], degrees[i])
        for i in range(len(texts))
    ]


def generate_texts():
    rng = Random(1)
    base_text = generate_text("base", 120)
    long_text = generate_text("long", 20_000)
    chain_words = generate_text("chain", 200).split()
    boundary_words = generate_text("edge", 23).split()
    texts = [
        generate_text("alone", 50),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "a b",
        "A\nB",
        "É b",
        "é b",
    ]
    texts += [base_text] * 20 + [
        replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(90)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 100, 7)]
    # Sharing 17 of 20 four-word shingles is exactly the 85% threshold; 16 falls below it.
    texts += [
        " ".join(words)
        for words in (boundary_words, boundary_words[:20], boundary_words[4:])
    ]
    texts += [
        f"{generate_text('common', 60)} {generate_text(n, 1 + n)}" for n in range(15)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(4, 25))) for _ in range(40)]
    texts += [long_text, replace_random_words(long_text, 0, 200)]
    return [texts[0], *rng.sample(texts[1:], len(texts) - 1)]


@pytest.mark.parametrize(
    ("width", "percent", "count_links"), [(4, 85, True), (5, 80, False)]
)
def test_matches_brute_force_with_small_chunks(spark, width, percent, count_links):
    texts = generate_texts()
    docs_df = make_documents_df(spark, add_duplicate_and_null_ids([*enumerate(texts)]))
    result_df = jaccard_components(
        docs_df, width, percent, count_links, 50_000, chunk_members=6
    )
    expected = brute_force_jaccard(texts, width, percent)
    assert to_multiset(result_df) == to_multiset(
        row[: len(result_df.columns)] for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(make_documents_df(spark, [])).collect() == []
