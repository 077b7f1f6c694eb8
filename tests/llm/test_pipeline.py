from collections import Counter

from pyspark.sql.functions import length

import corpus_pipeline
from flagfall.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    add_duplicate_and_null_ids,
)


def test_each_stage_transforms_previous_stage_output(spark):
    clean_texts = [generate_text(n, 120, line_words=30) for n in range(12)] + [
        generate_text("long", 20_000, 40)
    ]
    texts = [f"{text}\nFollow us" for text in clean_texts]
    texts += [
        f"{generate_text('own', 60)}\n{replace_random_words(clean_texts[0].splitlines()[0], 1, 1)}",
        clean_texts[1],
        generate_text(2, 120, line_words=17),
        "again and again " * 40,
        *EDGE_CASE_TEXTS,
    ]
    rows = add_duplicate_and_null_ids(
        [(n, text, None if n % 2 else "site") for n, text in enumerate(texts)]
    )
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    input_dtypes, stage_outputs = docs_df.dtypes, {}
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        stage_outputs[stage_name] = docs_df.collect()

    def get_doc_ids(stage_name):
        return sorted(row.doc_id for row in stage_outputs[stage_name])

    assert get_doc_ids("quality_rules") == [*range(16)]
    assert get_doc_ids("line_dedup") == [*range(14), 15]
    expected_texts = [*clean_texts, generate_text("own", 60)]
    actual = sorted(
        (row.doc_id, row.text, row.n_chars) for row in stage_outputs["near_dedup"]
    )
    assert actual == [(n, text, len(text)) for n, text in enumerate(expected_texts)]
    sample_counts = Counter(get_doc_ids("source_mixing"))
    assert set(sample_counts.values()) == {1, 2}
    assert (
        Counter(row.doc_id for row in stage_outputs["packing"] if row.start == 0)
        == sample_counts
    )


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
