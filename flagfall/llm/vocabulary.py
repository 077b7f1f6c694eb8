"""Encode a corpus as word ids using a distributed vocabulary.

A block is one row holding a few megabytes of dictionary-encoded documents: its distinct words are
sorted hashes, and its tokens are indices into them. Only a block's distinct words are shuffled to
the vocabulary, as one row per hash range, so frequent words do not cause skew.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from flagfall.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from flagfall.llm.batches import (
    Columns,
    byte_width,
    map_cogroups,
    map_groups,
    map_slices,
    pack_rows,
    unpack_rows,
)
from flagfall.llm.corpus import count_chunks
from flagfall.llm.words import Words
from flagfall.operators.scans import add_row_numbers
from flagfall.sources.workspace import materialize, materialize_with_metrics

_EOS_HASH = 1
_PSEUDOCOUNT = 0.1
_WORDS_PER_BUCKET = 1_000_000
_DOCUMENT_COLUMNS = "doc_id array<long>, learns array<boolean>, n_tokens array<long>"
_HASHED_SCHEMA = f"{_DOCUMENT_COLUMNS}, words binary, counts binary, tokens binary"
_ENCODED_SCHEMA = f"block long, {_DOCUMENT_COLUMNS}, n_known array<long>, base_score array<double>, tokens binary"


@dataclass(frozen=True)
class Unigrams:
    """Unigram counts by word id.

    Ids start at 1 in descending order of count, and the id after the last represents unknown words.
    The counts therefore form a step function, which for N tokens has at most sqrt(2 * N) steps.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    end_id: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "Unigrams":
        end_id = F.max(when(col("word") == _EOS_HASH, col("id"))).alias("end_id")
        histogram_df = vocabulary.groupBy("count").agg(
            F.count("*").alias("words"), end_id
        )
        table = histogram_df.toArrow().sort_by([("count", "descending")])
        first_ids = 1 + lengths_to_offsets(table["words"].to_numpy())
        counts = np.append(table["count"].to_numpy(), 0)
        return cls(
            first_ids, counts, pc.max(table["end_id"]).as_py() or int(first_ids[-1])
        )

    @property
    def unknown_id(self) -> int:
        return int(self.first_ids[-1])

    @property
    def id_bytes(self) -> int:
        return byte_width(self.unknown_id)

    @property
    def tokens(self) -> int:
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return probabilities with add-0.1 smoothing over all words and the unknown word."""
        return (self.count(ids) + _PSEUDOCOUNT) / (
            self.tokens + _PSEUDOCOUNT * self.unknown_id
        )


class HashedCorpus:
    """Documents stored as blocks, each text tokenized into ASCII-lowercased words plus EOS."""

    def __init__(self, docs: DataFrame, learns: Column, block_bytes: int):
        texts = docs.select(
            "doc_id", "text", coalesce(learns, lit(False)).alias("learns")
        )
        blocks = map_slices(texts, _hash_block, _HASHED_SCHEMA, slice_bytes=block_bytes)
        self._blocks, metrics = materialize_with_metrics(
            blocks.withColumn("block", monotonically_increasing_id()),
            word_bytes=F.sum(length("words")),
        )
        self._entries = (metrics["word_bytes"] or 0) // 8

    def vocabulary(self) -> DataFrame:
        """Return the `word` hash, `count` and `id` of each distinct token in the training data."""
        bucketed_df = self._by_bucket(count_chunks(self._entries, _WORDS_PER_BUCKET))
        counts_df = materialize(
            map_groups(bucketed_df, ["bucket"], _count_words, "word long, count long")
        )
        ranked_df = add_row_numbers(counts_df, [col("count").desc(), "word"])
        return ranked_df.select("word", "count", col("row_no").alias("id"))

    def encode(self, vocabulary: DataFrame, unigrams: Unigrams) -> DataFrame:
        """Encode each block's `tokens` as ids, and add `n_known` and `base_score` per document."""
        buckets = count_chunks(self._entries + unigrams.unknown_id, _WORDS_PER_BUCKET)
        bucket = shiftright(shiftright("word", 33) * buckets, 31).alias("bucket")
        word_ids_df = map_cogroups(
            self._by_bucket(buckets).drop("counts"),
            vocabulary.select(bucket, "word", "id"),
            "bucket",
            partial(_look_up_word_ids, unigrams.unknown_id),
            "block long, bucket long, ids binary",
        )
        blocks = self._blocks.drop("words", "counts")
        return map_cogroups(
            blocks, word_ids_df, "block", partial(_encode, unigrams), _ENCODED_SCHEMA
        )

    def _by_bucket(self, buckets: int) -> DataFrame:
        words = self._blocks.select("block", "words", "counts")
        schema = "block long, bucket long, words binary, counts binary"
        return map_slices(words, partial(_bucket_words, buckets), schema, by="words")


def _hash_block(docs: pa.RecordBatch) -> Columns:
    words = Words(pc.ascii_lower(docs["text"]))
    tokens, hashes = pd.factorize(
        np.insert(words.hashes(), words.offsets[1:], _EOS_HASH), sort=True
    )
    is_training = np.repeat(
        docs["learns"].to_numpy(zero_copy_only=False), words.counts + 1
    )
    counts = np.bincount(tokens[is_training], minlength=len(hashes))
    return {
        "doc_id": [docs["doc_id"].to_pylist()],
        "learns": [docs["learns"].to_pylist()],
        "n_tokens": [words.counts + 1],
        "words": pack_rows(hashes, [0, len(hashes)], 8),
        "counts": pack_rows(counts, [0, len(hashes)], 4),
        "tokens": pack_rows(tokens, [0, len(tokens)], byte_width(len(hashes))),
    }


def _bucket_words(buckets: int, blocks: pa.RecordBatch) -> Columns:
    words, offsets = unpack_rows(blocks["words"], 8)
    row_indices = offsets_to_row_indices(offsets)
    bucket_ids = (words >> 33) * buckets >> 31
    runs = run_offsets(row_indices, bucket_ids)
    return {
        "block": blocks["block"].take(row_indices[runs[:-1]]),
        "bucket": bucket_ids[runs[:-1]],
        "words": pack_rows(words, runs, 8),
        "counts": pack_rows(unpack_rows(blocks["counts"], 4)[0], runs, 4),
    }


def _count_words(rows: pa.Table) -> Columns:
    codes, words = pd.factorize(unpack_rows(rows["words"], 8)[0])
    counts = np.bincount(codes, unpack_rows(rows["counts"], 4)[0]).astype(np.int64)
    return {"word": words[counts > 0], "count": counts[counts > 0]}


def _look_up_word_ids(unknown_id: int, rows: pa.Table, vocabulary: pa.Table) -> Columns:
    words, offsets = unpack_rows(rows["words"], 8)
    indices = pd.Index(vocabulary["word"].to_numpy()).get_indexer(words)
    ids = np.append(vocabulary["id"].to_numpy(), unknown_id)[indices]
    packed = pack_rows(ids, offsets, byte_width(unknown_id))
    return {"block": rows["block"], "bucket": rows["bucket"], "ids": packed}


def _encode(unigrams: Unigrams, block: pa.Table, answers: pa.Table) -> Columns:
    ids = unpack_rows(answers.sort_by("bucket")["ids"], unigrams.id_bytes)[0]
    tokens, block_offsets = unpack_rows(block["tokens"], byte_width(len(ids)))
    doc_offsets = lengths_to_offsets(pc.list_flatten(block["n_tokens"]).to_numpy())
    return {
        **{name: block[name] for name in ("block", "doc_id", "learns", "n_tokens")},
        "n_known": [row_sums((ids != unigrams.unknown_id)[tokens], doc_offsets)],
        "base_score": [
            np.add.reduceat(
                np.log10(unigrams.probability(ids))[tokens], doc_offsets[:-1]
            )
        ],
        "tokens": pack_rows(ids[tokens], block_offsets, unigrams.id_bytes),
    }
