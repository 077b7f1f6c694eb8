"""Tests for toxicity scoring. The generated toxic terms are synthetic words."""

from random import Random

from flagfall.llm.corpus import load
from flagfall.llm.queries import document_toxicity
from flagfall.llm.toxicity import (
    ToxicityModel,
    fit_tagger,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_duplicate_and_null_ids,
)
from tests.support import dataset_path, make_df

LABEL_SCHEMA = "doc_id long, toxic int"


def made_text(number):
    rng = Random(number)
    words = generate_text(number, 60).split()
    if number % 4 == 0:
        for position in rng.sample(range(0, 60, 3), 3):
            words[position] = rng.choice(["Gragh", f"wixt{generate_text(position, 1)}"])
    return " ".join(words)


def test_scores_unseen_documents_and_locates_toxic_spans(spark):
    texts = [
        *map(made_text, range(300)),
        *EDGE_CASE_TEXTS,
        generate_text("long", 30_000),
    ]
    docs_df = make_documents_df(spark, add_duplicate_and_null_ids([*enumerate(texts)]))
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (None, 1),
        (301, None),
        (300, 0),
    ]
    rows = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_df(spark, labels, LABEL_SCHEMA))
    ).collect()

    assert len(rows) == len(texts) + 2 and all(0 <= row.score <= 1 for row in rows)
    rows_by_id = {row.doc_id: row for row in rows}
    assert (
        rows_by_id[None].score == rows_by_id[0].score
        and rows_by_id[300].score == rows_by_id[301].score
    )
    for doc_id in range(200, len(texts)):
        text, row = texts[doc_id] or "", rows_by_id[doc_id]
        toxic_words = [
            word for word in text.split() if word.startswith(("Gragh", "wixt"))
        ]
        assert [text[span.start : span.end] for span in row.spans] == toxic_words
        assert (row.score >= 0.5) == bool(toxic_words)


def test_crf_tags_word_based_on_adjacent_word(spark):
    def make_labeled_example(number):
        if number % 3:
            return f"{generate_text(number, 3)} face {generate_text(-number, 3)}", []
        return f"gragh face {generate_text(number, 5)}", [{"start": 0, "end": 10}]

    schema = "text string, spans array<struct<start int, end int>>"
    tagger = fit_tagger(make_df(spark, map(make_labeled_example, range(300)), schema))
    docs_df = make_documents_df(spark, [(0, "so gragh, face"), (1, "so nice, face")])
    rows = sorted(
        score_toxicity(docs_df, ToxicityModel(tagger, (0.0, 0.0, 0.0), 0.0)).collect()
    )
    assert [[(span.start, span.end) for span in row.spans] for row in rows] == [
        [(3, 14)],
        [],
    ]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    model = fit_toxicity(make_documents_df(spark, []), make_df(spark, [], LABEL_SCHEMA))
    assert all(
        0 < row.score < 0.5 and not row.spans
        for row in score_toxicity(docs_df, model).collect()
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_held_out_precision_and_recall_on_sample_corpus(spark):
    scores_df = document_toxicity(spark, dataset_path("sf0.1")).filter("held_out")
    rows = scores_df.join(
        load(spark, dataset_path("sf0.1"), "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted * row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)
    # Some low-quality documents are labeled toxic even though no toxic words remain in their text.
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    high_quality_predictions = [
        row.predicted for row in rows if row.toxic and row.quality
    ]
    assert sum(high_quality_predictions) >= 0.97 * len(high_quality_predictions) > 0
