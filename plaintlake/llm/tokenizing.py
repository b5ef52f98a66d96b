"""Tokenization of Arrow batches with ``tokenizers``, encoding each distinct word once instead of every full text."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from plaintlake.llm.batches import byte_view

# Byte-level and word-level BPE pre-tokenizers always split between a letter and any of these characters.
PUNCTUATION = b"!#$%&()*,.:;?"

_REMEMBERED_WORDS = 1 << 20
_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_CALL = 128
# Per-call overhead exceeds the cost of a word, so words are joined with this special token, a Unicode noncharacter.
_WORD_SEPARATOR = "\uffff"
_EMPTY_WORD_CACHE = pa.schema(
    {"word": pa.large_string(), "ids": pa.large_binary()}
).empty_table()

_LETTER, _MARK, _SPACE, _SOLID = 1, 2, 4, 8
_BYTE_CLASSES = np.full(256, _SOLID, np.uint8)
_BYTE_CLASSES[
    [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]
] |= _LETTER
_BYTE_CLASSES[list(PUNCTUATION)] |= _MARK
_BYTE_CLASSES[[*range(ord(" ")), 0xC2, 0xE1, 0xE2, 0xE3]] = (
    0  # Other whitespace starts with one of these bytes.
)
_BYTE_CLASSES[list(b" \n")] = _SPACE


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class BatchEncoder:
    """A per-task tokenizer with a bounded cache of encoded words.

    With ``by_word``, texts are split before a word's leading space or newline, and between a letter and
    punctuation. The ids match those of the unsplit text provided the tokenizer itself always splits there.
    """

    def __init__(self, tokenizer_json: str, by_word: bool = True):
        # A task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = tokenizer_json
        self._by_word = by_word
        self._joining = self._load()
        self._joining.add_special_tokens([_WORD_SEPARATOR])
        self._ends_word = np.zeros(self._joining.get_vocab_size(), bool)
        if suffix := getattr(self._joining.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    idx
                    for token, idx in self._joining.get_vocab().items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._known = _EMPTY_WORD_CACHE

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. No special tokens are added."""
        data, offsets = byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word and len(data):
            byte_classes = _BYTE_CLASSES.take(data)
            is_boundary[:-2] = (byte_classes[:-1] == _SPACE) & (
                byte_classes[1:] >= _SOLID
            )
            is_boundary[offsets - 1] = (
                False  # The next byte belongs to a different text.
            )
            is_boundary[1:-1] |= (byte_classes[:-1] == _SOLID | _LETTER) & (
                byte_classes[1:] == _SOLID | _MARK
            )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        packed, packed_offsets = byte_view(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        return (
            packed.view(np.int32),
            packed_offsets[np.searchsorted(word_offsets, offsets)] // 4,
        )

    def _packed_ids(self, distinct_words: pa.Array) -> pa.Array:
        cache = (
            self._known if len(self._known) <= _REMEMBERED_WORDS else _EMPTY_WORD_CACHE
        )
        indices = pc.index_in(cache["word"], distinct_words)
        cache_hits = cache.filter(indices.is_valid())
        is_new = np.ones(len(distinct_words), bool)
        is_new[indices.drop_null().to_numpy()] = False
        words = sorted(
            distinct_words.filter(is_new).to_numpy(zero_copy_only=False),
            key=_is_alphabetic,
        )
        ids = [
            packed
            for batch in batched(words, _WORDS_PER_CALL)
            for packed in self._encode_apart(batch)
        ]
        new_entries = pa.table([words, ids], schema=cache.schema)
        is_cacheable = pc.less_equal(
            pc.binary_length(new_entries["word"]), _MAX_CACHED_WORD_LENGTH
        )
        self._known = pa.concat_tables([cache, new_entries.filter(is_cacheable)])
        lookup = pa.concat_tables([cache_hits, new_entries]).combine_chunks()
        return (
            lookup["ids"]
            .take(pc.index_in(distinct_words, lookup["word"]))
            .combine_chunks()
        )

    def _encode_apart(self, words: Sequence[str]) -> list[bytes]:
        joined = _WORD_SEPARATOR.join(words)
        if not self._by_word or joined.count(_WORD_SEPARATOR) >= len(words):
            return [_encode_text(self._plain, word).tobytes() for word in words]
        if self._ends_word.any() and all(map(_is_alphabetic, words)):
            # No separator is needed if each word produces exactly one end-of-word token.
            ids = _encode_text(self._joining, " ".join(words))
            ends, packed = 4 * np.flatnonzero(self._ends_word[ids]) + 4, ids.tobytes()
            if len(ends) == len(words):
                return [
                    packed[start:end] for start, end in pairwise([0, *ends.tolist()])
                ]
        ids = _encode_text(self._joining, joined)
        sep_offsets, packed = (
            4 * np.flatnonzero(ids == self._joining.token_to_id(_WORD_SEPARATOR)),
            ids.tobytes(),
        )
        return [
            packed[start + 4 : end]
            for start, end in pairwise([-4, *sep_offsets.tolist(), len(packed)])
        ]

    @cached_property
    def _plain(self) -> Tokenizer:
        return self._load()

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_alphabetic(word: str) -> bool:
    return word.lstrip(" \n").isalpha()


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32
    )
