"""Tests that compare query results with their reference SQL."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from flagfall.llm import queries, sql
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import make_arrow_table, dataset_path, diff_against_sql, run_sql

REFERENCE_SQL = {
    queries.documents_without_repeats: sql.UNREPEATED_WORDS_SQL,
    queries.similar_documents: sql.SHINGLE_COMPONENTS_SQL,
    queries.document_quality: sql.TEXT_STATISTICS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql_on_sample_and_edge_case_documents(
    spark, tmp_path, query
):
    rows = pq.read_table(f"{dataset_path('sf0.01')}/documents.parquet").to_pylist()
    rows += [
        {"doc_id": -n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS * 2, 1)
    ]
    table = make_arrow_table(rows, StructType.fromDDL(DOCUMENT_SCHEMA))
    pq.write_table(table, tmp_path / "documents.parquet")
    statement = REFERENCE_SQL[query]
    data_dir = str(tmp_path)
    result_df = query(spark, data_dir).select(
        run_sql(f"FROM ({statement}) LIMIT 0", data_dir).column_names
    )
    assert diff_against_sql(result_df, statement, data_dir) is None


def test_similar_documents_reports_direct_link_counts(spark, tmp_path):
    chained_texts = [generate_text(1, num_words) for num_words in (200, 180, 160)]
    base_text = generate_text(2, 200)
    texts = [
        *chained_texts,
        base_text,
        base_text,
        replace_random_words(base_text, 1, 1),
        generate_text(3, 200),
        None,
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = sorted(queries.similar_documents(spark, str(tmp_path)).collect())
    assert [row.component_id for row in actual] == [0, 0, 0, 3, 3, 3, 6, 7]
    assert [row.n_links for row in actual] == [1, 2, 1, 2, 2, 2, 0, 0]
