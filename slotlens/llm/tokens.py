"""Encode texts as little-endian uint32 token ids, using a tokenizer definition from the `tokenizers` package."""

from __future__ import annotations

import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from slotlens.llm.words import TokenizedTexts

TOKEN = np.dtype("<u4")

_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_LENGTH = 32
# Latin-1 letters, which remain single letters under any normalization or lowercasing.
_LATIN1_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
# Synthetic text that detects whether a tokenizer is sensitive to whitespace, case or trailing punctuation.
_PROBE_TEXT = " The QUICK, brown fox.\n\nIt's  12.5\tkm, e.g. etc. Mr. Émile said, www. Inc. ok.\r\n\x0b\x0cend "


class TextEncoder:
    """Produces the same ids as the tokenizer's own `encode`, without adding special tokens.

    If the tokenizer ignores whitespace and case and splits punctuation from words, each distinct word is tokenized
    only once. That is about ten times faster than encoding whole texts, the fallback for all other tokenizers.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: dict[str, bytes] = {}
        self._model = self._tokenizer.model
        self._prepared_letters = {
            ord(letter): self._prepared(letter) for letter in _LATIN1_LETTERS
        }
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.works_by_word = all(
            token.split() == [token] and not token.rstrip(".,").isalpha()
            for token in added_tokens
        ) and self._encode_by_word(pa.array([_PROBE_TEXT]))[0].tobytes() == self._ask(
            _PROBE_TEXT
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. A null text yields an empty array."""
        if self.works_by_word:
            return self._encode_by_word(texts)
        return [
            np.frombuffer(self._ask(text or ""), TOKEN) for text in texts.to_pylist()
        ]

    def _ask(self, text: str) -> bytes:
        ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _ask_word(self, word: str) -> bytes:
        """Tokenize a word. Latin-1 alphabetic words skip preprocessing, which costs 3x as much as the model itself."""
        if word.lstrip(_LATIN1_LETTERS):
            return self._ask(word)
        ids = [
            token.id
            for token in self._model.tokenize(word.translate(self._prepared_letters))
        ]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _prepared(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            normalized
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
        )

    def _encode_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        words = TokenizedTexts.split(texts)
        prefix = pc.utf8_slice_codeunits(words.vocabulary, 0, -1)
        last_char = pc.utf8_slice_codeunits(words.vocabulary, -1)
        has_trailing_punct = pc.and_(
            pc.is_in(last_char, pa.array([".", ","])), _is_latin1_alpha(prefix)
        )
        stems = pc.if_else(has_trailing_punct, prefix, words.vocabulary)
        stems = pc.if_else(_is_latin1_alpha(stems), pc.utf8_lower(stems), stems)
        parts = self._look_up(stems), self._look_up(
            pc.if_else(has_trailing_punct, last_char, "")
        )
        encoded_words = pc.binary_join_element_wise(
            *parts, pa.scalar(b"", pa.large_binary())
        ).take(words.codes)
        _, byte_offsets, data = encoded_words.buffers()
        token_offsets = (
            np.frombuffer(byte_offsets, np.int64, len(encoded_words) + 1)[words.offsets]
            // TOKEN.itemsize
        )
        ids = np.frombuffer(data, TOKEN, token_offsets[-1])
        return [ids[start:end] for start, end in pairwise(token_offsets.tolist())]

    def _look_up(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        token_ids = list(map(self._remembered.get, unique_words))
        for i in [i for i, ids in enumerate(token_ids) if ids is None]:
            token_ids[i] = self._ask_word(word := unique_words[i])
            if (
                len(word) <= _MAX_CACHED_WORD_LENGTH
                and len(self._remembered) < _MAX_CACHED_WORDS
            ):
                self._remembered[word] = token_ids[i]
        return pa.array(token_ids, pa.large_binary()).take(dict_encoded.indices)


def _is_latin1_alpha(words: pa.Array) -> pa.Array:
    return pc.equal(pc.utf8_ltrim(words, _LATIN1_LETTERS), "")
