import re
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from flagfall.llm.license_templates import TEMPLATES
from flagfall.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    add_duplicate_and_null_ids,
)
from tests.support import to_multiset

LONGEST_TEMPLATES = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))


def run_license_scan(spark, texts, **options):
    rows = scan_licenses(
        make_documents_df(spark, enumerate(texts)), **options
    ).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def test_detects_every_template_inside_a_comment(spark):
    texts = [
        f"{generate_text(1, 40)}\n" + text.upper().replace("\n", "\n * ")
        for _, text in TEMPLATES
    ]
    actual = [
        [(match.license, match.dice) for match in row.matches]
        for row in run_license_scan(spark, texts)
    ]
    assert actual == [[(name, 1.0)] for name, _ in TEMPLATES]


def test_reports_match_offsets_and_ignores_incidental_mentions(spark):
    notice = "Released under the “MIT” licence"
    edited_license = replace_random_words(
        " ".join(LONGEST_TEMPLATES["ISC"].split()), 1, 5
    )
    texts = [
        f"😀 {generate_text(2, 30_000)} {notice}. {generate_text(3, 9)} All rights reserved",
        edited_license,
        "She studied under the MIT dean. The Apache helicopter has no license, version 2.",
        "Released under",
        "the MIT License",
    ]
    long_row, edited_row, *unmatched_rows = run_license_scan(spark, texts)
    assert [texts[0][m.start : m.end] for m in long_row.matches] == [
        notice,
        "All rights reserved",
    ]
    assert (
        long_row.license == "MIT"
        and edited_row.license == "ISC"
        and 0.85 < edited_row.dice < 1
    )
    assert [row.license for row in unmatched_rows] == [None] * 3


def test_length_bounds_cause_no_false_negatives(spark):
    def dice(words):
        bigrams = Counter(pairwise(words))
        return (
            2
            * (bigrams & template_bigrams).total()
            / (bigrams.total() + template_bigrams.total())
        )

    rng, template = Random(5), "a b c a b d c a"
    template_bigrams = Counter(pairwise(template.split()))
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(30))) for _ in range(300)]
    rows = run_license_scan(
        spark, texts, templates=[("made-up", template)], min_percent=70
    )
    for text, row in zip(texts, rows):
        words = text.split()
        max_dice = max(
            (dice(words[i:j]) for j in range(len(words) + 1) for i in range(j)),
            default=0,
        )
        assert bool(row.matches) == (max_dice >= 0.7)
        for match in row.matches:
            assert match.dice == pytest.approx(
                dice(re.findall(r"\w", text[match.start : match.end]))
            )
    assert 10 < sum(bool(row.matches) for row in rows) < 290


def test_edge_case_rows_have_no_license(spark):
    rows = add_duplicate_and_null_ids([*enumerate(EDGE_CASE_TEXTS)])
    unmatched_df = (
        scan_licenses(make_documents_df(spark, rows))
        .filter("size(matches) = 0")
        .drop("matches")
    )
    assert to_multiset(unmatched_df) == to_multiset(
        (doc_id, None, None) for doc_id, _ in rows
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
