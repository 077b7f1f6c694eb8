"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns. The first four handle ids with `flagfall.llm.corpus.deduplicate_by_id`: rows without an id
are dropped, and rows that share an id are deduplicated. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from flagfall.llm.corpus import WORD_PATTERN, load
from flagfall.llm.jaccard import drop_near_duplicates
from flagfall.llm.lines import remove_repeated_lines
from flagfall.llm.mixing import cycle_schedules, mix_documents
from flagfall.llm.packing import pack_documents
from flagfall.llm.quality import apply_quality_rules
from flagfall.llm.queries import default_tokenizer_path
from flagfall.sources.workspace import materialize, new_work_folder, work_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate; drop null, short, repetitive and boilerplate-heavy texts."""
    return _refresh_char_counts(apply_quality_rules(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents with no words left."""
    return _refresh_char_counts(
        remove_repeated_lines(docs).filter(col("text").rlike(WORD_PATTERN))
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each cluster and all blank documents.

    Documents are linked when their five-word shingles have at least 80% Jaccard similarity.
    """
    return drop_near_duplicates(docs, width=5, min_percent=80)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample, upsample and order documents to match each source's mixing schedule."""
    return mix_documents(docs, cycle_schedules(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, and pack the chunks into 2,048-token sequences."""
    return pack_documents(docs, default_tokenizer_path())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks.

    Each stage's output is materialized as Parquet under `spark.checkpoint.dir` and read by the
    next stage. Its other temporary files are deleted as soon as the output is written.
    """
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = new_work_folder(spark, name)
        with work_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), stage_dir)
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
