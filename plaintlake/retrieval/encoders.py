"""Embed a text column as unit vectors, in batches on the executors, with a pluggable encoder."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from itertools import batched
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.model_cache import ModelCache
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaintlake.functions.matrices import (
    SLICE_ROWS,
    from_matrix,
    slice_batches,
    unit_rows,
)
from plaintlake.session import limit_arrow_batch_size
from plaintlake.sources.filesystem import TaskStorageConfig

EncodeBatch = Callable[[list[str]], np.ndarray]
ArrowEncodeFn = Callable[[pa.Array], pa.Array]

# Attribute that ``embed`` sets on its result to hold the return value of ``defer_encoding``.
_DEFERRED_ENCODING_ATTR = "_plaintlake_deferred_encoding"

_SORT_WINDOW_BATCHES = 4
_WORD_PATTERN = re.compile(r"[^\W_]+")
_ASCII_WORD_BYTES = bytes(
    code if code < 128 and chr(code).isalnum() else 32 for code in range(256)
)


class Encoder(Protocol):
    """A picklable model specification. ``name`` is stored with the vectors to avoid mixing models."""

    name: str
    width: int

    def load(self) -> EncodeBatch:
        """Return a function that encodes texts as a matrix with one row per text. Called once per task."""


def embed(
    df: DataFrame, text_col: str, encoder: Encoder, batch_size: int = 256
) -> DataFrame:
    """Add ``embedding``: the unit vector for ``text_col``, or zeros if the encoder finds no features.

    Texts are batched by length to minimise padding. A search that receives the result unmodified encodes and scores
    in a single Python worker; see ``defer_encoding``.
    """

    def load_encoder() -> ArrowEncodeFn:
        encode_batch = encoder.load()

        def to_vectors(batch: pa.Array) -> pa.Array:
            texts = batch.fill_null("").to_pylist()
            vectors = np.empty((len(texts), encoder.width), np.float32)
            for indices in batched(
                sorted(range(len(texts)), key=lambda i: len(texts[i])), batch_size
            ):
                vectors[list(indices)] = unit_rows(
                    encode_batch([texts[i] for i in indices])
                )
            return from_matrix(vectors)

        return to_vectors

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            load_encoder(),
            slice_batches(batches, max(SLICE_ROWS, _SORT_WINDOW_BATCHES * batch_size)),
        )

    embedded = limit_arrow_batch_size(df).withColumn(
        "embedding", F.arrow_udf(encode, "array<float>")(text_col)
    )
    setattr(
        embedded,
        _DEFERRED_ENCODING_ATTR,
        (df.withColumn("embedding", F.col(text_col)), load_encoder),
    )
    return embedded


def defer_encoding(vectors: DataFrame) -> tuple[DataFrame, Callable[[], ArrowEncodeFn]]:
    """Defer the encoding in ``embed`` to the downstream Python step that consumes its vectors.

    Spark would otherwise run the two steps in separate workers and pass every vector between them through the JVM.
    Returns the rows with their text in ``embedding``, and a loader to call once per task for the function that
    encodes this column. A DataFrame that is cached, or doesn't come directly from ``embed``, keeps its vectors,
    and the loader returns the identity function.
    """
    if hasattr(vectors, _DEFERRED_ENCODING_ATTR) and not vectors.is_cached:
        return getattr(vectors, _DEFERRED_ENCODING_ATTR)
    return vectors, lambda: lambda column: column


def tokenize(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Split texts into lowercase alphanumeric tokens.

    Returns each token's text index, each token's vocabulary index, and the vocabulary.
    """
    normalized = [
        (
            text.lower().encode().translate(_ASCII_WORD_BYTES)
            if text.isascii()
            else " ".join(_WORD_PATTERN.findall(text.lower()))
        )
        for text in texts
    ]
    tokens = pc.ascii_split_whitespace(pa.array(normalized, pa.string()))
    is_word = pc.not_equal(tokens.values, "")
    words = tokens.values.filter(is_word).dictionary_encode()
    text_idx = tokens.value_parent_indices().filter(is_word)
    return text_idx.to_numpy(), words.indices.to_numpy(), words.dictionary.to_pylist()


@dataclass(frozen=True)
class HashingEncoder:
    """Signed feature hashing (Weinberger et al., 2009). It needs no weights, but measures word overlap, not meaning.

    The first 32 bits of a word's MD5 determine its bucket, and the most significant bit determines its sign.
    """

    width: int = 384
    name: str = "md5-word-hashing"

    def load(self) -> EncodeBatch:
        def encode(texts: list[str]) -> np.ndarray:
            text_idx, word_idx, vocabulary = tokenize(texts)
            digests = b"".join(
                hashlib.md5(word.encode(), usedforsecurity=False).digest()[:4]
                for word in vocabulary
            )
            hashes = np.frombuffer(digests, ">u4").astype(np.int64)
            buckets = hashes % self.width
            signs = np.where(hashes >> 31, -1.0, 1.0)
            sums = np.bincount(
                text_idx * self.width + buckets[word_idx],
                signs[word_idx],
                len(texts) * self.width,
            )
            return sums.reshape(len(texts), self.width)

        return encode


@dataclass(frozen=True)
class OnnxSentenceEncoder:
    """A pretrained sentence model from a shared ``folder`` with ``model.onnx`` and ``tokenizer.json``.

    The model's first output must hold one vector per token; these are averaged. A text of more than
    ``max_tokens`` tokens is run in several windows, so none of it is cut off.
    """

    KIND = "onnx"

    folder: str
    width: int = 384
    max_tokens: int = 256
    access: TaskStorageConfig = field(default_factory=TaskStorageConfig, compare=False)
    _cache_key: uuid.UUID = field(
        default_factory=uuid.uuid4, init=False, repr=False, compare=False
    )

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, max_tokens: int = 256
    ) -> OnnxSentenceEncoder:
        """Create an encoder, running the model once to infer the embedding width."""
        encoder = cls(folder, max_tokens=max_tokens, access=TaskStorageConfig.of(spark))
        return replace(encoder, width=encoder._start()(["width"]).shape[1])

    @property
    def name(self) -> str:
        return f"{self.KIND}:{self.max_tokens}:{self.folder}"

    def load(self) -> EncodeBatch:
        """Load the model, caching it in the Python worker for reuse across tasks."""
        if (encode := ModelCache.get(self._cache_key)) is None:
            ModelCache.add(self._cache_key, encode := self._start())
        return encode

    def _start(self) -> EncodeBatch:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self._read("tokenizer.json"))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        window_size = self.max_tokens - tokenizer.num_special_tokens_to_add(
            is_pair=False
        )
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(self._read("model.onnx"), options)

        def split_windows(text: str) -> list[list[int]]:
            tokens = tokenizer.encode(text, add_special_tokens=False)
            tokens.truncate(window_size)
            return [
                tokenizer.post_process(window).ids
                for window in (tokens, *tokens.overflowing)
            ]

        def encode(texts: list[str]) -> np.ndarray:
            text_idx, windows = zip(
                *[
                    (i, window)
                    for i, text in enumerate(texts)
                    for window in split_windows(text)
                ]
            )
            lengths = np.array([len(window) for window in windows])
            mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
            ids = np.zeros(mask.shape, np.int64)
            ids[mask] = np.concatenate(windows)
            inputs = {
                "input_ids": ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(ids),
            }
            token_embeddings = model.run(
                None, {spec.name: inputs[spec.name] for spec in model.get_inputs()}
            )[0]
            sums = np.zeros((len(texts), token_embeddings.shape[2]))
            np.add.at(
                sums, list(text_idx), np.einsum("wtd,wt->wd", token_embeddings, mask)
            )
            return sums

        return encode

    def _read(self, filename: str) -> bytes:
        fs, path = self.access.locate(f"{self.folder}/{filename}")
        with fs.open_input_stream(path) as stream:
            return stream.read()
