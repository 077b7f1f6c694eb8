from collections import Counter
from random import Random

import pytest

from flagfall.llm.mixing import cycle_schedules, mix_documents, plan_curriculum
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_duplicate_and_null_ids,
)
from tests.support import make_df


def test_redistributes_capped_source_budget_and_includes_edge_case_rows(
    spark, as_if_large
):
    source_sizes = {"B": 10, "a": 400, "é": 150, None: 440}
    rows = [
        ("w " * 10, source)
        for source, size in source_sizes.items()
        for _ in range(size // 10)
    ]
    rows += [(text, "z") for text in EDGE_CASE_TEXTS[:3]]
    docs_df = make_documents_df(
        spark, add_duplicate_and_null_ids([(n, *row) for n, row in enumerate(rows)])
    )
    plan = plan_curriculum(docs_df, cycle_schedules(docs_df)).collect()

    # Weights: B=3, a=1, z=2, é=3, null=1. B, z and é are capped, leaving 1,180 words for a and null.
    targets = {"B": 20, "a": 590, "z": 0, "é": 300, None: 590}
    assert sorted(row.doc_id for row in plan) == [*range(len(rows))]
    for row in plan:
        assert (row.source_size, row.target) == (
            source_sizes.get(row.source, 0),
            targets[row.source],
        )
        assert row.taken in ((10, 20) if row.size else (0,))
    assert {
        s: sum(row.taken for row in plan if row.source == s) for s in targets
    } == targets

    expected_order = sorted(
        (position, row.doc_id) for row in plan for position in row.positions
    )
    mixed_df = mix_documents(docs_df.repartition(5), cycle_schedules(docs_df))
    assert mixed_df.columns == docs_df.columns
    assert [*enumerate(row.doc_id for row in mixed_df.collect())] == expected_order


def test_cumulative_word_counts_follow_schedule_integrals(spark):
    rng = Random(2)
    schedules = {
        "rising": [0.0, 2.0],
        "late": [0.0, 0.0, 4.0],
        "flat": [1.0],
        "never": [0.0],
    }
    sources = [*schedules, "unlisted"]
    rows = [(n, "w " * rng.randint(1, 9), sources[n % 5]) for n in range(2000)]
    schedules_df = make_df(
        spark, schedules.items(), "source string, schedule array<double>"
    )
    plan = plan_curriculum(
        make_documents_df(spark, rows), schedules_df, budget=1.0, max_epochs=3
    ).collect()

    source_budget = sum(row.size for row in plan) / 3
    word_counts = Counter()
    for _, source, size in sorted(
        (p, row.source, row.size) for row in plan for p in row.positions
    ):
        word_counts[source] += size
        progress = word_counts["flat"] / source_budget
        assert word_counts["rising"] == pytest.approx(
            source_budget * progress**2, abs=20
        )
        assert word_counts["late"] == pytest.approx(
            source_budget * max(2 * progress - 1, 0) ** 2, abs=30
        )
    assert word_counts == pytest.approx(
        dict.fromkeys(["rising", "late", "flat"], source_budget), abs=4.5
    )


def test_empty_input_returns_empty_plan(spark):
    docs_df = make_documents_df(spark, [])
    assert plan_curriculum(docs_df, cycle_schedules(docs_df)).collect() == []
