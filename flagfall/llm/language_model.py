"""Training and scoring for a trigram language model sharded into Elias-Fano tries.

The model is unpruned. Training counts trigrams per block of documents, shuffles the counts by
shard, and writes one trie per shard to the model folder. Scoring shuffles trigrams the same way,
and each task memory-maps only the shard file it is querying. Neither the vocabulary nor the model
is ever loaded or broadcast in full.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from flagfall.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    stable_argsort,
)
from flagfall.llm.batches import (
    Columns,
    map_cogroups,
    map_groups,
    map_slices,
    pack_rows,
    unpack_rows,
)
from flagfall.llm.ngram_trie import open_trie, write_trie
from flagfall.llm.trigrams import (
    WILDCARD_ID,
    QUANTIZATION_STEP,
    Grams,
    ShardPlan,
    Smoothing,
    build_levels,
    look_up_costs,
)
from flagfall.llm.vocabulary import HashedCorpus, Unigrams
from flagfall.sources.files import HadoopPath
from flagfall.sources.workspace import materialize, new_work_folder, work_scope

_WORD_COLUMNS = ("middle", "first", "last")
_COUNT_BYTES = 6
# This size limit caps a block at 2**16 documents, so a document index fits in two bytes.
_MAX_BLOCK_BYTES, _DOCUMENT_BYTES = 1 << 22, 2
_NGRAM_SCHEMA = "shard long, middle binary, first binary, last binary, count binary"
_QUERY_SCHEMA = (
    "block long, shard long, middle binary, first binary, last binary, documents binary"
)
_COST_SCHEMA = "block long, documents binary, costs binary"
_DOCUMENT_FIELDS = ("doc_id", "n_tokens", "n_known", "base_score")
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class ResourceLimits:
    """Limits on task memory and job disk usage. None of them affects the scores.

    Documents are scored in `waves` sequential batches, with only one batch's trigrams on disk at
    a time.
    """

    block_bytes: int = _MAX_BLOCK_BYTES
    shard_tokens: int = 400_000
    waves: int = 2

    def __post_init__(self) -> None:
        if self.block_bytes > _MAX_BLOCK_BYTES:
            raise ValueError(f"block_bytes must not exceed {_MAX_BLOCK_BYTES}.")


class LanguageModel:
    """A trained model, stored in a folder that PyArrow must be able to access on all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        shard_tokens = HadoopPath(spark, f"{folder}/layout.json").read_json()[
            "shard_tokens"
        ]
        self._plan = ShardPlan(Unigrams.of(self._vocabulary), shard_tokens)

    @classmethod
    def train_and_score(
        cls,
        docs: DataFrame,
        train_filter: Column,
        folder: str | None = None,
        smoothing: Smoothing = Smoothing(),
        limits: ResourceLimits = ResourceLimits(),
    ) -> tuple["LanguageModel", DataFrame]:
        """Train on the rows matching `train_filter`, then `score` all rows.

        The model is written to `folder`, which must be new and defaults to a work folder. Duplicate
        rows are counted each time. If the training set is empty, every text has probability 1.
        """
        spark = docs.sparkSession
        folder = folder or new_work_folder(spark, "language-model")
        blocks_folder = new_work_folder(spark, "tokens")
        with work_scope(spark):
            corpus = HashedCorpus(docs, train_filter, limits.block_bytes)
            materialize(corpus.vocabulary(), f"{folder}/vocabulary")
            HadoopPath(spark, f"{folder}/layout.json").write_json(
                {"shard_tokens": limits.shard_tokens}
            )
            model = cls(spark, folder)
            blocks = model._encode(corpus, blocks_folder)
        model._write_tries(blocks, smoothing)
        return model, model._score_blocks(blocks, limits.waves)

    def score(
        self, docs: DataFrame, limits: ResourceLimits = ResourceLimits()
    ) -> DataFrame:
        """Return one row per input row, with the log10 probability of the full text as `score`.

        `n_tokens` counts the ASCII-lowercased words plus an end-of-text token; a null or empty text
        has only that token. `n_known` counts the tokens seen in training, and `train_tokens` is the
        size of the training corpus. `base_score` is the unigram log10 probability. Words are
        identified by a 64-bit hash. IDs pass through unchanged, including nulls and duplicates.
        Other columns are ignored.
        """
        spark = docs.sparkSession
        blocks_folder = new_work_folder(spark, "tokens")
        with work_scope(spark):
            blocks = self._encode(
                HashedCorpus(docs, lit(False), limits.block_bytes), blocks_folder
            )
        return self._score_blocks(blocks, limits.waves)

    def _encode(self, corpus: HashedCorpus, folder: str) -> DataFrame:
        return materialize(corpus.encode(self._vocabulary, self._plan.unigrams), folder)

    def _write_tries(self, blocks: DataFrame, smoothing: Smoothing) -> None:
        spark, plan = blocks.sparkSession, self._plan
        tokens = blocks.select("learns", "n_tokens", "tokens")
        trigrams = map_slices(
            tokens, partial(_count_trigrams, plan), _NGRAM_SCHEMA, by="tokens"
        )
        bigrams = map_slices(
            tokens, partial(_count_split_bigrams, plan), _NGRAM_SCHEMA, by="tokens"
        )
        bigrams = map_groups(
            bigrams, ["shard"], partial(_replicate_bigrams, plan), _NGRAM_SCHEMA
        )
        # Write a file even for empty shards, so that a missing file is always an error.
        placeholders = spark.range(plan.shards).select(
            "id", *[lit(b"")] * len(Grams._fields)
        )
        HadoopPath(spark, f"{self.folder}/tries").make_folder()
        build_shard = partial(_build_shard, plan, smoothing, self.folder)
        ngrams = trigrams.union(bigrams).union(placeholders)
        shards = map_groups(ngrams, ["shard"], build_shard, "shard long, bytes long")
        materialize(shards, f"{self.folder}/shards")

    def _score_blocks(self, blocks: DataFrame, n_waves: int) -> DataFrame:
        wave_id = pmod(xxhash64("block"), lit(n_waves))
        wave_scores = [
            materialize(self._score_wave(blocks.filter(wave_id == n)))
            for n in range(n_waves)
        ]
        train_tokens = (
            lit(self._plan.unigrams.tokens).cast("long").alias("train_tokens")
        )
        scores = reduce(DataFrame.unionByName, wave_scores)
        return scores.select(
            "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
        )

    def _score_wave(self, blocks: DataFrame) -> DataFrame:
        tokens = blocks.select("block", "n_tokens", "tokens")
        queries = map_slices(
            tokens,
            partial(_build_shard_queries, self._plan),
            _QUERY_SCHEMA,
            by="tokens",
        )
        # Any task can memory-map any shard, so Spark is free to split skewed partitions.
        rebalanced = queries.hint("rebalance", "shard").sortWithinPartitions("shard")
        costs = map_slices(
            rebalanced,
            partial(_score_shard_queries, self._plan, self.folder),
            _COST_SCHEMA,
            by="last",
        )
        documents = blocks.select("block", *_DOCUMENT_FIELDS)
        return map_cogroups(
            documents, costs, "block", _sum_document_costs, _SCORE_SCHEMA
        )


def _extract_trigrams(
    plan: ShardPlan, blocks: pa.RecordBatch
) -> tuple[Grams, np.ndarray]:
    """Return one trigram per token, left-padded with end tokens, and each document's length."""
    last = unpack_rows(blocks["tokens"], plan.unigrams.id_bytes)[0]
    lengths = blocks["n_tokens"].flatten().to_numpy()
    middle, first = np.roll(last, 1), np.roll(last, 2)
    first[lengths_to_offsets(lengths)[:-1]] = plan.unigrams.end_id
    return Grams(middle, first, last, np.ones_like(last)), lengths


def _extract_training_trigrams(plan: ShardPlan, blocks: pa.RecordBatch) -> Grams:
    trigrams, lengths = _extract_trigrams(plan, blocks)
    return trigrams.take(
        np.repeat(blocks["learns"].flatten().to_numpy(zero_copy_only=False), lengths)
    )


def _count_trigrams(plan: ShardPlan, blocks: pa.RecordBatch) -> Columns:
    trigrams = _extract_training_trigrams(plan, blocks)
    return _pack_ngrams(
        plan, trigrams, plan.shard_of(trigrams.middle, trigrams.first, trigrams.last)
    )


def _count_split_bigrams(plan: ShardPlan, blocks: pa.RecordBatch) -> Columns:
    trigrams = _extract_training_trigrams(plan, blocks)
    trigrams = trigrams.take(np.flatnonzero(plan.is_split(trigrams.middle)))
    bigrams = trigrams.without("first").then(trigrams.without("last"))
    return _pack_ngrams(
        plan, bigrams, (bigrams.middle + bigrams.first + bigrams.last) % plan.shards
    )


def _replicate_bigrams(plan: ShardPlan, rows: pa.Table) -> Columns:
    return _pack_ngrams(plan, *plan.copies(_unpack_ngrams(plan, rows).summed()[0]))


def _pack_ngrams(plan: ShardPlan, ngrams: Grams, shards: np.ndarray) -> Columns:
    """Sum the counts of identical n-grams and pack them into one row per shard."""
    ngrams, order, runs = ngrams.summed(shards)
    shards = shards[order[runs[:-1]]]
    offsets = run_offsets(shards)
    id_bytes = plan.unigrams.id_bytes
    return {
        "shard": shards[offsets[:-1]],
        **{
            name: pack_rows(ids, offsets, id_bytes)
            for name, ids in zip(_WORD_COLUMNS, ngrams)
        },
        "count": pack_rows(ngrams.count, offsets, _COUNT_BYTES),
    }


def _unpack_ngrams(plan: ShardPlan, rows: pa.Table) -> Grams:
    word_ids = (
        unpack_rows(rows[name], plan.unigrams.id_bytes)[0] for name in _WORD_COLUMNS
    )
    return Grams(*word_ids, unpack_rows(rows["count"], _COUNT_BYTES)[0])


def _build_shard(
    plan: ShardPlan, smoothing: Smoothing, folder: str, rows: pa.Table
) -> Columns:
    # Add a sentinel bigram that occurs in no text, so the trie never has to handle empty levels.
    sentinel = Grams(
        *np.array([[WILDCARD_ID], [WILDCARD_ID], [plan.unigrams.unknown_id], [0]])
    )
    levels = build_levels(sentinel.then(_unpack_ngrams(plan, rows)), plan, smoothing)
    shard = rows["shard"][0].as_py()
    return {"shard": [shard], "bytes": [write_trie(levels, _trie_path(folder, shard))]}


def _build_shard_queries(plan: ShardPlan, blocks: pa.RecordBatch) -> Columns:
    """Pack trigrams and their block-local document indices into one row per block and shard."""
    (*word_ids, _), lengths = _extract_trigrams(plan, blocks)
    docs_per_block = blocks["n_tokens"].value_lengths().to_numpy()
    row_indices = np.repeat(
        offsets_to_row_indices(lengths_to_offsets(docs_per_block)), lengths
    )
    shards = plan.shard_of(*word_ids)
    # Sorting by the middle word improves shuffle compression.
    order = stable_argsort(row_indices, shards, word_ids[0])
    shards = shards[order]
    id_bytes = plan.unigrams.id_bytes
    offsets = run_offsets(row_indices, shards)
    doc_indices = np.repeat(concat_ranges(0, docs_per_block), lengths)
    return {
        "block": blocks["block"].take(row_indices[offsets[:-1]]),
        "shard": shards[offsets[:-1]],
        **{
            name: pack_rows(ids[order], offsets, id_bytes)
            for name, ids in zip(_WORD_COLUMNS, word_ids)
        },
        "documents": pack_rows(doc_indices[order], offsets, _DOCUMENT_BYTES),
    }


def _score_shard_queries(
    plan: ShardPlan, folder: str, queries: pa.RecordBatch
) -> Columns:
    """Look up trigram costs and sum them by document within each query row."""
    shards, costs = queries["shard"].to_numpy(), []
    for start, end in pairwise(run_offsets(shards)):
        word_ids = (
            unpack_rows(queries[name][start:end], plan.unigrams.id_bytes)[0]
            for name in _WORD_COLUMNS
        )
        levels = open_trie(_trie_path(folder, shards[start]))
        costs.append(look_up_costs(levels, plan.unigrams, *word_ids))
    doc_indices, offsets = unpack_rows(queries["documents"], _DOCUMENT_BYTES)
    row_indices = offsets_to_row_indices(offsets)
    order = stable_argsort(row_indices, doc_indices)
    runs = run_offsets(row_indices, doc_indices[order])
    offsets = np.searchsorted(runs, offsets)
    return {
        "block": queries["block"],
        "documents": pack_rows(doc_indices[order[runs[:-1]]], offsets, _DOCUMENT_BYTES),
        "costs": pack_rows(
            row_sums(np.concatenate(costs)[order], runs), offsets, _COUNT_BYTES
        ),
    }


def _sum_document_costs(block: pa.Table, answers: pa.Table) -> Columns:
    fields = {name: block[name].combine_chunks().flatten() for name in _DOCUMENT_FIELDS}
    doc_indices = unpack_rows(answers["documents"], _DOCUMENT_BYTES)[0]
    costs = np.bincount(doc_indices, unpack_rows(answers["costs"], _COUNT_BYTES)[0])
    return {**fields, "score": 0 - QUANTIZATION_STEP * costs}


def _trie_path(folder: str, shard: int) -> str:
    return f"{folder}/tries/{shard}.arrow"
