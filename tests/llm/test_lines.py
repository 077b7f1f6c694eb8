import re
from random import Random

import pytest

from flagfall.llm.lines import remove_repeated_lines, find_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    add_duplicate_and_null_ids,
    words_of,
)
from tests.support import to_multiset, plan_of


def edit_distance(left, right):
    costs = [*range(len(right) + 1)]
    for i, left_token in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_token in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_token != right_token),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def brute_force_line_matches(texts, max_distance, min_words):
    first_occurrences = {}
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate((text or "").split("\n")):
            words = tuple(words_of(line))
            if words in first_occurrences:
                yield doc_id, line_no, first_occurrences[words], 0
            elif words:
                for candidate, location in first_occurrences.items():
                    pair = words, candidate
                    if max(map(len, pair)) < min_words:
                        pair = " ".join(words), " ".join(candidate)
                    min_len, max_len = sorted(map(len, pair))
                    if (
                        min_len >= max_len - max_distance > 0
                        and edit_distance(*pair) <= max_distance
                    ):
                        yield doc_id, line_no, location, edit_distance(*pair)
                        break
                first_occurrences[words] = doc_id, line_no


def mutate_line(rng, words):
    words = list(words)
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = rng.choices(
            "abé", k=rng.randrange(2)
        )
    return rng.choice([" ", "\t", "  "]).join(words) + rng.choice(["", "\r"])


@pytest.mark.parametrize("bound", [0, 1, 2])
def test_repeated_lines_match_brute_force(spark, as_if_large, bound):
    rng = Random(bound)
    base_lines = [
        rng.choices("abcd", k=length) for length in (0, 2, 4, 5, 8, 12, 16, 24)
    ]
    lines = [mutate_line(rng, rng.choice(base_lines)) for _ in range(400)]
    texts = ["\n".join(lines[i : i + 8]) for i in range(0, 400, 8)] + [*EDGE_CASE_TEXTS]
    actual = find_repeated_lines(
        make_documents_df(spark, add_duplicate_and_null_ids([*enumerate(texts)])),
        bound,
        4,
    ).collect()
    assert to_multiset(map(tuple, actual)) == to_multiset(
        brute_force_line_matches(texts, bound, 4)
    )


def test_detects_single_edit_at_every_position_and_line_length(spark):
    texts = []
    for length in range(9, 27):
        for position in range(length):
            words = generate_text((length, position), length).split()
            with_deletion, with_substitution = (
                [*words[:position], *replacement, *words[position + 1 :]]
                for replacement in ([], ["x"])
            )
            texts.append(
                "\n".join(map(" ".join, [words, with_deletion, with_substitution]))
            )
    actual = find_repeated_lines(make_documents_df(spark, enumerate(texts))).collect()
    expected = [
        (n, line_no, (n, 0), 1) for n in range(len(texts)) for line_no in (1, 2)
    ]
    assert to_multiset(map(tuple, actual)) == to_multiset(expected)


def test_short_lines_use_word_distance_and_very_short_lines_use_character_distance(
    spark,
):
    # All lines are synthetic test data.
    duplicate_pairs = [
        (
            "Le lechaux dans un anètion de euxque.",
            "Le lechaux dans ençen anètion de euxque.",
        ),
        (generate_text(1, 8), generate_text(1, 7)),
        (generate_text(2, 5), replace_random_words(generate_text(2, 5), 1, 1)),
        (generate_text(3, 5), generate_text(3, 4)),
        (generate_text(4, 4), generate_text(4, 5)),
        ("Share this page now", "Share this pagé now"),
        ("Sign up", "Signup"),
        ("ok 😀", "ok 🚕"),
        ("no", "no!"),
        ("ab" * 3000, "ab" * 1500 + "b" + "ab" * 1499),
    ]
    distinct_pairs = [("Terms of use", "Terms of sale"), ("Home", "News"), ("{", "}")]
    texts = map("\n".join, duplicate_pairs + distinct_pairs)
    actual = find_repeated_lines(make_documents_df(spark, enumerate(texts))).collect()
    assert to_multiset(map(tuple, actual)) == to_multiset(
        (n, 1, (n, 0), 1) for n in range(len(duplicate_pairs))
    )


def test_removes_repeated_lines_without_python_udfs(spark):
    long_line = generate_text(1, 20_000)
    repetitive_line = "la " * 5000
    texts = [
        f"{long_line}\n\nend\n{repetitive_line}",
        f"new\n\n{replace_random_words(long_line, 1, 1)}\nend",
        f"{repetitive_line}la",
        None,
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    cleaned_df = remove_repeated_lines(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert [row.text for row in sorted(cleaned_df.collect())] == [
        texts[0],
        "new\n",
        "",
        None,
    ]
    assert not re.search("Python|Pandas|Arrow", plan_of(cleaned_df))


def test_empty_input_returns_no_repeated_lines(spark):
    assert find_repeated_lines(make_documents_df(spark, [])).collect() == []
