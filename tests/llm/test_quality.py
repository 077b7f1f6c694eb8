from flagfall.llm.quality import (
    STATISTICS,
    QualityThresholds,
    apply_quality_rules,
    evaluate_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_duplicate_and_null_ids,
)
from tests.support import collect_rows


def test_edge_case_statistics_and_base_rule_thresholds(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a #b\n\n \na #b\na  #b\n \na #b",
        generate_text(1, 49),
        generate_text(2, 50),
    ]
    texts += [
        f"{generate_text(n, 15)} {generate_text(-n, n)} {generate_text(n, 15)}"
        for n in (30, 29)
    ]
    quality_df = evaluate_quality(
        make_documents_df(spark, add_duplicate_and_null_ids([*enumerate(texts)]))
    )
    rows = sorted(
        quality_df.select("doc_id", *STATISTICS, "base_failed", "kept").collect()
    )
    assert [row[1:6] for row in rows[:7]] == [
        *[(0, 0, 0, 0, 0)] * 3,
        (1, 3, 0, 0, 0),
        (6, 14, 0, 0, 0),
        (1, 70_000, 0, 0, 0),
        (8, 12, 4, 2, 8),
    ]
    assert [row.doc_id for row in rows if row.kept] == [8, 9]
    assert all(row.kept != row.base_failed for row in rows)


def test_detects_boilerplate_by_document_frequency_per_host(spark, as_if_large):
    thresholds = QualityThresholds(
        max_line_documents=5, max_line_percent=50, min_line_documents=3
    )
    unique_texts = [generate_text(n, 60) for n in range(30)]
    banner = generate_text("banner", 70)
    rows = [
        (f"Page {n} OF  9\n\n{unique_texts[n]}\n{banner}", "large") for n in range(5)
    ]
    rows += [(f"page 7 of 9\n{generate_text('little', 24)}\n{banner}", "large")]
    rows += [
        (f"five times\n{unique_texts[n]}\nfive times", "large") for n in range(6, 11)
    ]
    rows += [(f"page 1 of 9\n{unique_texts[n]}", "tiny") for n in range(11, 13)]
    rows += [(f"{unique_texts[n]}\nmenu", None) for n in range(13, 16)]
    docs_df = make_documents_df(
        spark, add_duplicate_and_null_ids([(n, *row) for n, row in enumerate(rows)])
    )

    quality_df = (
        evaluate_quality(docs_df, thresholds)
        .orderBy("doc_id")
        .select("boilerplate_lines", "kept")
    )
    expected_unchanged = [([], True)] * 7
    expected_small_host = [([1], True)] * 3
    assert collect_rows(quality_df) == [
        *[([0, 3], True)] * 5,
        ([0, 2], False),
        *expected_unchanged,
        *expected_small_host,
    ]

    cleaned_df = apply_quality_rules(docs_df, thresholds)
    assert cleaned_df.columns == docs_df.columns
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        **{n: f"\n{unique_texts[n]}" for n in range(5)},
        **{n: rows[n][0] for n in range(6, 13)},
        **{n: unique_texts[n] for n in range(13, 16)},
    }


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
