from collections import Counter
from random import Random

import pytest

from flagfall.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    add_duplicate_and_null_ids,
    words_of,
)
from tests.support import to_multiset


def brute_force_substring_dedup(texts, window):
    words_by_doc = [words_of(text) for text in texts]
    ngrams_by_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for doc_id, (words, ngrams) in enumerate(zip(words_by_doc, ngrams_by_doc)):
        removed_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), remaining_words, frozenset(
            removed_positions
        )


@pytest.mark.parametrize(
    ("window", "anchor_words", "shard_words"), [(35, 12, 10**6), (9, 3, 1500)]
)
def test_substring_dedup_matches_brute_force(
    spark, as_if_large, window, anchor_words, shard_words
):
    rng = Random(1)
    base_text = generate_text("base", 300)
    texts = [
        generate_text("first", 80),
        *EDGE_CASE_TEXTS,
        base_text,
        base_text.upper(),
        base_text.replace(" ", " \n\t"),
    ]
    texts += [replace_random_words(base_text, seed, 6) for seed in range(5)]
    texts += [
        f"{generate_text(n, 40)} {generate_text('common', 20)} {generate_text(-n, 40)}"
        for n in range(1, 60)
    ]
    for length in (window - 1, window):
        texts += [
            f"{generate_text((length, n), 9)} {generate_text(f'edge {length}', length)}"
            for n in range(2)
        ]
    texts += [
        "p " * window,
        "q " * (window + 1),
        "r s t " * 400,
        f"{generate_text(0, 20_000)} {base_text}",
    ]
    texts += [" ".join(rng.choices("ab", k=30)) for _ in range(20)]

    docs_df = make_documents_df(spark, add_duplicate_and_null_ids([*enumerate(texts)]))
    rows = remove_repeated_substrings(
        docs_df, window, anchor_words, shard_words
    ).collect()
    actual = [
        (
            *row[:3],
            tuple(words_of(row.text)),
            frozenset(i for span in row.removed for i in range(*span)),
        )
        for row in rows
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force_substring_dedup(texts, window)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = make_documents_df(
        spark, enumerate([" é\n\na b c  d\te ", "x a b c\n", "a b c", None])
    )
    rows = sorted(remove_repeated_substrings(docs_df, window=3).collect())
    assert [row.text for row in rows] == [" é\n\nd\te ", "x ", "", ""]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []
