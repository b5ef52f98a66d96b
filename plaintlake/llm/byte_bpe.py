"""Byte-level BPE column expressions: encode text to token ids with offsets, and decode ids to bytes or text.

The ``tokenizers`` library merges characters, not bytes, so each byte is mapped to one printable character. Decoding
inverts that mapping. A character may span several tokens, so bytes are concatenated before being decoded as UTF-8.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from plaintlake.llm.batches import (
    sizes_to_offsets,
    byte_view,
    slice_by_size,
    list_array,
    apply_text_udf,
)
from plaintlake.llm.tokenizing import BatchEncoder

# Printable Latin-1 bytes map to themselves; the rest map to consecutive code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_TO_CHARACTER = {byte: byte for byte in _PRINTABLE} | {
    byte: 256 + n for n, byte in enumerate(_UNPRINTABLE)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

_IDS_PER_BATCH = 1 << 18
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


class ByteLevelBpe:
    """A tokenizer built from ranked byte strings. The vocabulary is broadcast, so executors don't need its file.

    The library's byte-level pre-tokenizer splits text into contractions, words, numbers, punctuation and whitespace,
    and merges are applied within each piece. There are no special tokens. Methods return column expressions, so
    document ids, duplicate rows and other columns don't affect the result.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        vocabulary = {
            token.decode("latin-1").translate(BYTE_TO_CHARACTER): rank
            for token, rank in ranks.items()
        }
        merges = [
            (token[:split_at], token[split_at:])
            for token in sorted(vocabulary, key=vocabulary.get)
            for split_at in range(1, len(token))
            if token[:split_at] in vocabulary and token[split_at:] in vocabulary
        ]
        tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._definition = spark.sparkContext.broadcast(tokenizer.to_str())
        self._tokens = spark.sparkContext.broadcast(_token_bytes(vocabulary))

    @classmethod
    def from_rank_file(cls, spark: SparkSession, path: str | Path) -> ByteLevelBpe:
        """Load a ``.tiktoken`` file with one Base64 token and its rank per line. Lower ranks merge first."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls(spark, {base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text returns an empty array."""
        tokenizer_broadcast = self._definition

        def make_encode_fn() -> Callable[[pa.Array], pa.Array]:
            encoder = BatchEncoder(tokenizer_broadcast.value)
            return lambda texts: list_array(*reversed(encoder.encode(texts)))

        return apply_text_udf(text, "array<int>", make_encode_fn)

    def encode_with_offsets(self, text: Column | str) -> Column:
        """Encode text as token ``ids`` with their ``starts`` and exclusive ``ends``, measured in code points.

        If a character is split across several tokens, each token's span includes that character.
        """
        tokenizer_broadcast = self._definition
        tokens_broadcast = self._tokens

        def make_encode_fn() -> Callable[[pa.Array], pa.Array]:
            encoder = BatchEncoder(tokenizer_broadcast.value)
            token_sizes = pc.binary_length(tokens_broadcast.value).to_numpy()

            def encode(texts: pa.Array) -> pa.Array:
                (ids, list_offsets), (data, text_offsets) = encoder.encode(
                    texts
                ), byte_view(texts)
                char_offsets = sizes_to_offsets(data & 0xC0 != 0x80)
                token_offsets = sizes_to_offsets(token_sizes[ids])
                text_starts = np.repeat(
                    char_offsets[text_offsets[:-1]], np.diff(list_offsets)
                )
                columns = [
                    ids,
                    char_offsets[token_offsets[:-1] + 1] - 1 - text_starts,
                    char_offsets[token_offsets[1:]] - text_starts,
                ]
                arrays = [
                    list_array(list_offsets, column.astype(np.int32))
                    for column in columns
                ]
                return pa.StructArray.from_arrays(arrays, ["ids", "starts", "ends"])

            return encode

        return apply_text_udf(
            text, "ids array<int>, starts array<int>, ends array<int>", make_encode_fn
        )

    def decode_bytes(self, ids: Column | str) -> Column:
        """Decode token ids to their exact bytes. A null list returns empty bytes; a null or unknown id becomes U+FFFD."""
        tokens_broadcast = self._tokens

        @F.arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = tokens_broadcast.value
            unk_id = len(tokens) - 1
            for id_lists in batches:
                lengths = id_lists.value_lengths().fill_null(0).to_numpy()
                for row_slice in slice_by_size(lengths, _IDS_PER_BATCH):
                    flat_ids = id_lists[row_slice].flatten().fill_null(-1).to_numpy()
                    data, token_offsets = byte_view(
                        tokens.take(
                            np.where(
                                (flat_ids >= 0) & (flat_ids < unk_id), flat_ids, unk_id
                            )
                        )
                    )
                    row_offsets = token_offsets[sizes_to_offsets(lengths[row_slice])]
                    buffers = [None, pa.py_buffer(row_offsets), pa.py_buffer(data)]
                    yield pa.Array.from_buffers(
                        pa.large_binary(), len(row_offsets) - 1, buffers
                    ).cast(pa.binary())

        return decode_ids(ids)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. A partial character at the start or end is replaced with U+FFFD."""
        return F.make_valid_utf8(self.decode_bytes(ids).cast("string"))


def _token_bytes(vocabulary: dict[str, int]) -> pa.Array:
    """Build a lookup table from token id to bytes. The last entry is the fallback for unknown ids."""
    tokens = [_REPLACEMENT] * (max(vocabulary.values()) + 2)
    for token, rank in vocabulary.items():
        tokens[rank] = token.translate(CHARACTER_TO_BYTE).encode("latin-1")
    return pa.array(tokens, pa.large_binary())
