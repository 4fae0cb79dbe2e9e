"""Tokenize blocks of text with byte-level BPE, caching the token ids of each distinct word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from lapwing.llm.arrays import sizes_to_bounds, concat_ranges
from lapwing.llm.text import is_whitespace, to_utf8_buffer

# Lead bytes of the UTF-8 sequences that may encode non-ASCII whitespace.
_MULTIBYTE_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

_SPACE = 0x20
_MAX_CACHED_WORDS = 1_500_000
_WORDS_PER_CALL = 200


class Encoder:
    """Produces the same ids as `tokenizers` does for whole texts, without adding special tokens.

    A byte-level pre-tokenizer always splits before the last whitespace character that precedes a
    visible one. Texts are split at those positions, and the ids of each piece are cached. Any other
    kind of tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._added = self._tokenizer.get_added_tokens_decoder().values()
        self._starts_word = np.arange(256) > _SPACE
        self._starts_word[_MULTIBYTE_WHITESPACE_LEAD_BYTES] = False
        # Whitespace before a special token must not be split.
        self._starts_word[[token.content.encode()[0] for token in self._added]] = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's bounds. Null texts have no tokens."""
        if not self._cuts_at_blanks():
            token_ids = [self._ids(text) for text in texts.fill_null("").to_pylist()]
            return np.concatenate(token_ids), sizes_to_bounds(list(map(len, token_ids)))
        data, text_bounds = to_utf8_buffer(texts)
        word_bounds = self._cuts(data, text_bounds)
        words = pa.LargeStringArray.from_buffers(
            len(word_bounds) - 1, pa.py_buffer(word_bounds), pa.py_buffer(data)
        ).dictionary_encode()
        cache_indices = self._places(words.dictionary)
        starts = self._bounds[cache_indices]
        sizes = self._bounds[cache_indices + 1] - self._bounds[cache_indices]
        word_indices = words.indices.to_numpy()
        sizes = sizes[word_indices]
        token_ids = self._known_ids[concat_ranges(starts[word_indices], sizes)]
        return (
            token_ids,
            sizes_to_bounds(sizes)[np.searchsorted(word_bounds, text_bounds)],
        )

    def _cuts_at_blanks(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(token.content.isascii() for token in self._added)
            and all(token.content.split() == [token.content] for token in self._added)
            and not any(token.lstrip or token.rstrip for token in self._added)
        )

    def _cuts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return the sorted bounds of the pieces that can be tokenized independently."""
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[text_bounds] = True
        whitespace_offsets = np.flatnonzero(is_whitespace(data[:-1]))
        whitespace_offsets = whitespace_offsets[
            self._starts_word[data[whitespace_offsets + 1]]
            & ~is_boundary[whitespace_offsets + 1]
        ]
        is_boundary[whitespace_offsets] = True
        # Only a space becomes part of the next word. Any other whitespace is a separate token.
        is_boundary[whitespace_offsets[data[whitespace_offsets] != _SPACE] + 1] = True
        return np.flatnonzero(is_boundary)

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._known_ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct `words`, tokenizing and caching any misses."""
        if len(self._known) > _MAX_CACHED_WORDS:
            self._forget()
        word_indices = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        is_new = cache_indices < 0
        new_words = words.filter(is_new)
        cache_indices[is_new] = len(self._known) + np.arange(len(new_words))
        if len(new_words):
            self._learn(new_words)
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        # Tokenize in batches, joining words only where the tokenizer is guaranteed to split them.
        data, word_bounds = to_utf8_buffer(words)
        starts = word_bounds[:-1]
        second_bytes = data[np.minimum(starts + 1, word_bounds[1:] - 1)]
        continues_batch = (data[starts] == _SPACE) & self._starts_word[second_bytes]
        continues_batch[::_WORDS_PER_CALL] = False
        batches = np.split(data, starts[~continues_batch][1:])
        token_ids = np.concatenate(
            [self._ids(batch.tobytes().decode()) for batch in batches]
        )
        ends = (
            np.searchsorted(np.cumsum(self._token_bytes[token_ids]), word_bounds[1:])
            + 1
        )
        self._known = pa.concat_arrays([self._known, words])
        self._bounds = np.append(self._bounds, len(self._known_ids) + ends)
        self._known_ids = np.append(self._known_ids, token_ids)

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)
