"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import string
import struct
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from tallylake.llm.texts import WHITE_SPACE, arrow_column

ID_BYTES = 4
REMEMBERED_WORDS = 300_000
_DECAY_FACTOR = 0.99


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return a vocabulary's path in ``folder`` (default ``$TOKENIZER_DIR``). It must exist on every executor."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Name the folder of the vocabulary files, or set TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids into their storage format, little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def token_ids(text: Column, vocabulary_file: str) -> Column:
    """Tokenize text into packed ids without adding special tokens. The text must not be null."""
    return arrow_column(
        lambda texts: _get_encoder(vocabulary_file).encode(texts), "binary", text
    )


class Encoder:
    """Text encoder that caches token ids per word when the tokenizer allows it.

    Per-word encoding requires a tokenizer that discards whitespace, ignores case and splits letters from punctuation.
    This is checked with a probe string; other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, vocabulary_file: str) -> None:
        self._tokenizer = Tokenizer.from_file(vocabulary_file)
        self._model = self._tokenizer.model
        # The cache outlives the task, so store it in arrays, which use a fifth of the memory of a dict.
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        words = [
            "It's",
            "12",
            "Straße",
            *added_tokens,
            *(f"Untokenizable{mark}" for mark in string.punctuation),
        ]
        probe = "".join(sep + sep.join(words) + sep for sep in WHITE_SPACE)
        self.by_word = self._encode_by_word(pa.array([probe])).to_pylist() == [
            self._encode_text(probe)
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text."""
        if self.by_word:
            return self._encode_by_word(texts.cast(pa.string()))
        return pa.array(map(self._encode_text, texts.to_pylist()), pa.binary())

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        chunks = pc.ascii_split_whitespace(texts)
        encoded = pc.dictionary_encode(chunks.flatten())
        n_distinct = len(encoded.dictionary)
        part_ids = self._recall(
            pa.concat_arrays(_split_trailing_punctuation(encoded.dictionary))
        )
        ids = pc.binary_join_element_wise(
            part_ids[:n_distinct], part_ids[n_distinct:], b""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(chunks.offsets, ids.take(encoded.indices)), b""
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up each word's token ids, encoding cache misses and evicting by LFU with decay."""
        requested = pc.dictionary_encode(words)
        positions = pc.index_in(self._words, requested.dictionary)
        cache_indices = np.full(len(requested.dictionary), -1)
        cache_indices[positions.drop_null()] = np.flatnonzero(positions.is_valid())
        new_words = requested.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = pa.array(
            map(self._encode_word, new_words.to_numpy(zero_copy_only=False)),
            pa.binary(),
        )
        ids = pa.concat_arrays([self._ids, new_ids])
        result_indices = cache_indices[requested.indices]

        usage = _DECAY_FACTOR * np.pad(self._uses, (0, len(new_words))) + np.bincount(
            result_indices, minlength=len(ids)
        )
        keep_mask = usage > (
            np.partition(usage, -REMEMBERED_WORDS)[-REMEMBERED_WORDS]
            if len(usage) > REMEMBERED_WORDS
            else -1
        )
        self._words, self._ids = pa.concat_arrays([self._words, new_words]).filter(
            keep_mask
        ), ids.filter(keep_mask)
        self._uses = usage[keep_mask]
        return ids.take(result_indices)

    def _encode_word(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            return pack_ids([token.id for token in self._model.tokenize(word)])
        return self._encode_text(word)

    def _encode_text(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


def _split_trailing_punctuation(chunks: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split alphabetic words from trailing punctuation and ASCII-lowercase them. Other chunks are left unchanged."""
    stripped = pc.ascii_rtrim(chunks, string.punctuation)
    is_word = pc.and_(
        pc.utf8_is_alpha(stripped),
        pc.ascii_is_alpha(pc.utf8_slice_codeunits(stripped, -1)),
    )
    punctuated_words = pc.if_else(
        pc.and_(is_word, pc.not_equal(stripped, chunks)), chunks, None
    )
    punctuation = pc.replace_substring_regex(
        punctuated_words, ".*[A-Za-z]", "", max_replacements=1
    )
    return pc.if_else(is_word, pc.ascii_lower(stripped), chunks), punctuation.fill_null(
        ""
    )


@cache
def _get_encoder(vocabulary_file: str) -> Encoder:
    return Encoder(vocabulary_file)
