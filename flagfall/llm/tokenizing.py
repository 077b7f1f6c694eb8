"""Text tokenization with a word-level cache, so each distinct word is tokenized only once."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from flagfall.llm.arrays import lengths_to_offsets, concat_ranges
from flagfall.llm.words import Words

# A worker clears its cache once it exceeds this many words (about 100 MB).
_REMEMBERED_WORDS = 3_000_000
_WORDS_PER_CALL = 64
_PROBE_TEXT = "It's  one probe,\tof 12 words\n\n(or so) . "


class TokenEncoder:
    """Encode texts using a `tokenizers` file that is read once and serialized to the executors.

    If the tokenizer drops whitespace, a text is encoded by concatenating the cached token ids of
    its words. Otherwise, whole texts are passed to the tokenizer. Special tokens that appear
    literally in a text are treated as ordinary text.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        tokenizer = self._load()
        self.vocabulary_size = tokenizer.get_vocab_size()
        full_text_ids, per_word_ids = (
            _encode(tokenizer, parts)[0]
            for parts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._drops_white_space = np.array_equal(full_text_ids, per_word_ids)
        self._tokenizer: Tokenizer | None = None
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. A null text has no tokens."""
        self._tokenizer = self._tokenizer or self._load()
        if not self._drops_white_space:
            return _encode(self._tokenizer, texts.fill_null("").to_pylist())
        words = Words(texts)
        codes, hashes = pd.factorize(words.hashes(), sort=True)
        representative_indices = np.empty(len(hashes), np.int64)
        representative_indices[codes] = np.arange(len(words))
        entries = self._entries_of(hashes, words, representative_indices)
        starts = self._offsets[entries]
        lengths = (self._offsets[entries + 1] - starts)[codes]
        return (
            self._ids[concat_ranges(starts[codes], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _entries_of(
        self, hashes: np.ndarray, words: Words, representative_indices: np.ndarray
    ) -> np.ndarray:
        """Return cache entry indices for sorted word hashes, tokenizing and caching any misses."""
        if len(self._hashes) > _REMEMBERED_WORDS:
            self._forget()
        positions = np.searchsorted(self._hashes, hashes)
        entries = self._entries[positions]
        misses = np.flatnonzero((self._hashes[positions] != hashes) | (entries < 0))
        entries[misses] = len(self._offsets) - 1 + np.arange(len(misses))

        ids, offsets = _encode_words(
            self._tokenizer, words.strings(representative_indices[misses]).to_pylist()
        )
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._entries = np.insert(self._entries, positions[misses], entries[misses])
        self._offsets = np.concatenate(
            [self._offsets, offsets[1:] + len(self._ids)], dtype=np.int32
        )
        self._ids = np.concatenate([self._ids, ids])
        return entries

    def _forget(self) -> None:
        self._hashes = np.array([np.iinfo(np.int64).max])
        self._entries = np.array([-1], np.int32)
        self._offsets = np.zeros(1, np.int32)
        self._ids = np.zeros(0, np.int32)

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer


def _encode(
    tokenizer: Tokenizer, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    id_lists = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    lengths = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    return np.fromiter(chain.from_iterable(id_lists), np.int32), lengths_to_offsets(
        lengths
    )


def _encode_words(
    tokenizer: Tokenizer, words: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Like `_encode`, but twice as fast: encode words in batches, then split by token offsets."""
    ids, offsets = [], [0]
    for batch_start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[batch_start : batch_start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(" ".join(batch), add_special_tokens=False)
        token_starts = [start for start, _ in encoding.offsets]
        word_end = -1
        for word in batch:
            word_end += 1 + len(word)
            offsets.append(len(ids) + bisect_left(token_starts, word_end))
        ids += encoding.ids
    return np.array(ids, np.int32), np.array(offsets, np.int64)
