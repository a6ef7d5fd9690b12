"""Encode batches of texts to token ids with a tokenizer from the `tokenizers` library.

Ids are returned as packed little-endian uint32 bytes, the format that training jobs read.
"""

import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from coldhaul.llm.words import split_words

ID_BYTES = 4

# A task clears its word cache once it exceeds this many entries.
MAX_CACHED_WORDS = 300_000

# Lower-case Latin-1 letters, which normalisation leaves unchanged.
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_WORD = re.compile(rf"([{_LETTERS}]+)([!-/:-@\[-`{{-~]*)")
_PROBE_TEXT = f"  It's 12,5 °C\tin Bogotá.\n\nÉté: SOUP!!  soup, 'soup' a_b\r\n日本語 {_LETTERS}; end) "


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    Words containing only plain letters are passed directly to the tokenizer's model. This requires
    a tokenizer that drops whitespace, lower-cases and splits punctuation from letters, which is
    checked with a probe text. Other tokenizers, and texts containing a special token, fall back to
    full-text encoding.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._known: dict[str, bytes] = {}
        pre_tokenizer = tokenizer.pre_tokenizer
        self._spellings = {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in _LETTERS
            if pre_tokenizer
        }
        self.by_words = self._by_words(pa.array([_PROBE_TEXT])).to_pylist() == [
            self._whole(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. Null texts encode to empty bytes."""
        texts = texts.fill_null("")
        if not self.by_words:
            return [self._whole(text) for text in texts.to_pylist()]
        encoded = self._by_words(texts).to_pylist()
        for special_token in self._tokenizer.get_added_tokens_decoder().values():
            for row in np.flatnonzero(
                pc.match_substring(texts, special_token.content, ignore_case=True)
            ):
                encoded[row] = self._whole(texts[row].as_py())
        return encoded

    def _by_words(self, texts: pa.Array) -> pa.Array:
        if len(self._known) > MAX_CACHED_WORDS:
            self._known.clear()
        words = split_words(pc.ascii_lower(texts))
        get_cached = self._known.get
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        ids = [get_cached(word) or self._learn(word) for word in vocabulary]
        return words.joined(pa.array(ids, pa.large_binary()), b"")

    def _learn(self, word: str) -> bytes:
        plain_match = _PLAIN_WORD.fullmatch(word)
        if not plain_match:
            ids = self._whole(word)
        elif plain_match[2]:
            ids = b"".join(
                [
                    self._known.get(part) or self._learn(part)
                    for part in plain_match.groups()
                ]
            )
        else:
            pre_tokenized = word if word.isascii() else word.translate(self._spellings)
            ids = pack_token_ids(
                [token.id for token in self._model.tokenize(pre_tokenized)]
            )
        self._known[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        # Avoid the batch API, which would start one thread per machine core in every task.
        return pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
