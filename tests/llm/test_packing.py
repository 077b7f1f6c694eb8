import os
import unicodedata
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flagfall.llm import tokenizing
from flagfall.llm.corpus import load
from flagfall.llm.packing import assemble_sequences, pack_documents, shortest_pack_first
from flagfall.llm.queries import default_tokenizer_path, packed_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_duplicate_and_null_ids,
)
from tests.support import to_multiset, dataset_path


def reference_token_ids(texts, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def sequence_lengths(chunks):
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return [lengths[sequence_id] for sequence_id in range(len(lengths))]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_on_full_texts(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 500)
    rng = Random(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    alphabet = [*"aAsS'ltΣİ1.,  \n\x0b\x1c\x85 ́é😀", "<|endoftext|>"]
    encoder = tokenizing.TokenEncoder(path)
    for _ in range(4):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(150)
        ]
        ids, offsets = encoder.encode(pa.array([*texts, *EDGE_CASE_TEXTS]))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == reference_token_ids([*texts, *EDGE_CASE_TEXTS], path)


def test_token_ids_stay_aligned_with_words_when_normalization_merges_or_splits_characters():
    chars = [chr(code_point) for code_point in range(1, 0x3100)]
    predicates = [
        unicodedata.combining,
        unicodedata.decomposition,
        str.isspace,
        str.isascii,
    ]
    char_pools = [[*filter(predicate, chars)] for predicate in predicates] + [
        "\u0344\u0f73\u1100\u1161\u0130"
    ]
    rng, path = Random(2), default_tokenizer_path()
    words = [
        "".join(map(rng.choice, rng.choices(char_pools, k=rng.randint(1, 5))))
        for _ in range(30_000)
    ]
    ids, offsets = tokenizing.TokenEncoder(path).encode(pa.array(words))
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(words, path)


def test_assigns_chunk_to_pack_with_most_remaining_capacity():
    patterns = shortest_pack_first({7: 1, 6: 2, 3: 1, 1: 1}, capacity=10)
    assert [(p.parts, p.count) for p in patterns] == [
        (((6, 1), (3, 1)), 1),
        (((7, 1),), 1),
        (((6, 1), (1, 1)), 1),
    ]


@pytest.mark.parametrize("lengths", [[100], range(1, 257)])
def test_large_histogram_packs_into_few_patterns_with_little_padding(lengths):
    histogram = {length: 10**12 // length for length in lengths}
    patterns = shortest_pack_first(histogram, 512)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.fill
            == sum(length * repeats for length, repeats in pattern.parts)
            <= 512
        )
        packed_counts.update(
            {length: repeats * pattern.count for length, repeats in pattern.parts}
        )
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)
    assert sum(p.fill * p.count for p in patterns) > 0.97 * 512 * sum(
        p.count for p in patterns
    )


def test_packs_every_token_exactly_once_for_edge_case_and_duplicate_rows(
    spark, as_if_large
):
    texts = [
        *(generate_text(n, n + 1) for n in range(40)),
        *["the same"] * 30,
        *EDGE_CASE_TEXTS,
    ]
    rows = add_duplicate_and_null_ids([*enumerate(texts)])
    packed_df = pack_documents(
        make_documents_df(spark, rows), default_tokenizer_path(), capacity=48
    )
    chunks = packed_df.collect()

    expected = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids([text for _, text in rows], default_tokenizer_path())
    ):
        ids = (*ids, 1)
        expected += [
            (doc_id, i, ids[i : i + 48], len(ids)) for i in range(0, len(ids), 48)
        ]
    assert to_multiset(
        (c.doc_id, c.start, tuple(c.ids), c.doc_tokens) for c in chunks
    ) == to_multiset(expected)
    assert 0 < min(sequence_lengths(chunks)) <= max(sequence_lengths(chunks)) == 48

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df, 48).collect()
    }
    assert all(
        sequences[c.sequence_id][c.offset : c.offset + c.length] == c.ids
        for c in chunks
    )


def test_pads_sequences_unless_length_is_a_power_of_two(spark):
    chunks_df = spark.sql(
        "FROM VALUES (0, 1, 2, array(8, 9)), (0, 0, 1, array(7)), (1, 0, 2, array(5, 6)) "
        "AS pieces(sequence_id, offset, length, ids) SELECT *"
    )
    rows = sorted(map(tuple, assemble_sequences(chunks_df, 6).collect()))
    assert rows == [(0, [7, 8, 9, 0, 0, 0], 3, [0, 1]), (1, [5, 6], 2, [0])]


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_documents(make_documents_df(spark, []), default_tokenizer_path()).collect()
        == []
    )


def test_packs_sample_corpus_with_little_padding(spark):
    texts = dict(
        load(spark, dataset_path("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    ids_by_doc = dict(
        zip(texts, reference_token_ids(texts.values(), default_tokenizer_path()))
    )
    chunks = packed_documents(spark, dataset_path("sf0.001")).collect()
    for chunk in chunks:
        expected_ids = np.array([*ids_by_doc[chunk.doc_id], 1], "<u4")[
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(expected_ids)
    lengths = sequence_lengths(chunks)
    assert (
        sum(lengths)
        == sum(len(ids) + 1 for ids in ids_by_doc.values())
        > 0.97 * 2048 * len(lengths)
    )
