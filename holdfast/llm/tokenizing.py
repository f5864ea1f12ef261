"""Batch tokenization with the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from holdfast.llm.runtime import to_binary_array, buffers

# Larger batches have a higher share of repeated words, which are only encoded once.
TOKENIZING_BATCH_BYTES = 6 << 20

_MAX_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 256
_SEPARATOR = " ~"

# UTF-8 leading bytes that can never start a whitespace character.
_STARTS_WORD = np.zeros(256, bool)
_STARTS_WORD[np.r_[0x21:0x7F, 0xC3:0xE1, 0xE4:0xF5]] = True
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])

# Synthetic texts that detect tokenizers which look across word boundaries or special-case the start or end of a text.
_PROBE_TEXTS = [
    "It's one of the  best,\n \n in a\t while: 12 345 ",
    "naïve ΟΔΟΣ e \N{COMBINING ACUTE ACCENT} 中 文 . . don 't   <s>\n",
    " indented",
    "e.g. the U.S., etc.\nself.name,value... example.com",
]


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer definition. No special tokens are added, and any in the input are encoded as plain text.

    Most tokenizers never look across the space before a word or merge a letter with a following comma or
    period. For those, each distinct word is encoded once and the token ids are reassembled, which is several
    times faster. Probe texts determine whether this is safe; ``by_word=False`` disables it entirely.
    """

    definition: str = field(repr=False)
    by_word: bool = True

    @classmethod
    def from_file(cls, path: str, by_word: bool = True) -> Tokenizer:
        """Load a tokenizer definition. Only the driver needs the file; its contents are serialized with the tasks."""
        return cls(Path(path).read_text(encoding="utf-8"), by_word)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode n non-null texts and return the concatenated token ids and their n + 1 offsets."""
        ids, offsets = _load_tokenizer(self).encode(texts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class _CachingTokenizer:
    """A ``tokenizers.Tokenizer`` wrapper that caches token ids for the first words seen by this process."""

    def __init__(self, tokenizer: Tokenizer):
        # Each task has one core, so the library's thread pool would only contend with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_str(tokenizer.definition)
        self._library.encode_special_tokens = True
        self._library.no_truncation()
        self._library.no_padding()
        self._words = pa.array([], pa.large_binary())
        self._ids = self._separately([])
        self._separator_ids = self._separately([_SEPARATOR]).values.to_numpy()
        expected = self._separately(_PROBE_TEXTS).values
        self._by_word = tokenizer.by_word and np.array_equal(
            self._word_by_word(pa.array(_PROBE_TEXTS))[0], expected
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._by_word:
            return self._word_by_word(texts)
        token_lists = self._separately(texts.to_pylist())
        return token_lists.values.to_numpy(), token_lists.offsets.to_numpy()

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces[_STARTS_WORD[data[spaces + 1]]]] = True
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(",")) | (data[1:] == ord("."))
        )
        is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = to_binary_array(data, boundaries).dictionary_encode()
        token_lists = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            token_lists.values.to_numpy(),
            token_lists.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        # Build the hash table on the batch, which has fewer words than the cache.
        matches = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        # Encode words with no leading space (e.g. a text's first word) separately, or they would merge with the separator.
        has_space_prefix = pc.starts_with(words, " ").to_numpy(zero_copy_only=False)
        unprefixed, prefixed = (
            np.flatnonzero((cache_idx < 0) & mask)
            for mask in (~has_space_prefix, has_space_prefix)
        )
        misses = np.concatenate([unprefixed, prefixed])
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_words = (
            words.take(misses)
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        chunks = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(len(unprefixed), len(misses), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays(
            [
                self._ids,
                self._separately(new_words[: len(unprefixed)]),
                *map(self._together, chunks),
            ]
        )
        if self._words.nbytes + ids.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
            )
        return ids.take(cache_idx)

    def _together(self, words: list[str]) -> pa.LargeListArray:
        """Encode words as one joined text to amortize call overhead, or individually if the separator is ambiguous."""
        (encoding,) = self._library.encode_batch_fast(
            [_SEPARATOR.join([*words, ""])], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        ends = np.flatnonzero(np.isin(ids, self._separator_ids))
        if len(self._separator_ids) != 1 or len(ends) != len(words):
            return self._separately(words)
        return pa.LargeListArray.from_arrays(
            np.r_[0, ends - np.arange(len(ends))], np.delete(ids, ends)
        )

    def _separately(self, texts: list[str]) -> pa.LargeListArray:
        encodings = (
            self._library.encode(text, add_special_tokens=False) for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings],
            pa.large_list(pa.uint32()),
        )


@lru_cache(maxsize=2)
def _load_tokenizer(tokenizer: Tokenizer) -> _CachingTokenizer:
    return _CachingTokenizer(tokenizer)
