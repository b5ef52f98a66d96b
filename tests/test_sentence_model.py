"""Tests for the ONNX encoder, using a stub model that only performs a per-token embedding lookup."""

import pickle

import numpy as np
import pytest

from plaintlake.plans.index import ChunkIndex
from plaintlake.queries.indexing import (
    SENTENCE_MODEL_SETTING,
    embed_with_sentence_model,
)
from plaintlake.retrieval.chunking import Chunking
from plaintlake.retrieval.encoders import OnnxSentenceEncoder, embed
from plaintlake.session import session_settings
from tests.brute_force import l2_normalize
from tests.helpers import collect_rows

tokenizers = pytest.importorskip("tokenizers")
pytest.importorskip("onnxruntime")

VOCABULARY = ["[UNK]", "[CLS]", "card", "loan"]


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_length_delimited_field(field_number, value):
    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def encode_message(*fields):
    """Serialize (field number, int or bytes value) pairs as a protobuf message."""
    return b"".join(
        encode_length_delimited_field(field_number, value)
        for field_number, value in fields
    )


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory):
    def encode_value_info(name, element_type):
        return encode_message(
            (1, name), (2, encode_message((1, encode_message((1, element_type)))))
        )

    float32, int64, vocab_size = 1, 7, len(VOCABULARY)
    weights = encode_message(
        (1, vocab_size),
        (1, vocab_size),
        (2, float32),
        (8, b"weights"),
        (9, np.eye(vocab_size, dtype="<f4").tobytes()),
    )
    gather_node = encode_message(
        (1, b"weights"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather")
    )
    io_fields = (11, encode_value_info(b"input_ids", int64)), (
        12,
        encode_value_info(b"tokens", float32),
    )
    graph = encode_message((1, gather_node), (2, b"look-up"), (5, weights), *io_fields)
    model_dir = tmp_path_factory.mktemp("model")
    (model_dir / "model.onnx").write_bytes(
        encode_message((1, 8), (7, graph), (8, encode_message((2, 13))))
    )

    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(
            {token: token_id for token_id, token in enumerate(VOCABULARY)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.enable_truncation(2)
    tokenizer.save(str(model_dir / "tokenizer.json"))
    return str(model_dir)


def test_long_texts_are_not_truncated_and_padding_is_ignored(spark, model_folder):
    texts_df = spark.createDataFrame(
        [("card",), ("card " * 6 + "loan",), ("",)], "text string"
    ).coalesce(1)
    rows = collect_rows(
        embed(
            texts_df,
            "text",
            OnnxSentenceEncoder(model_folder, width=4, max_tokens=4),
            batch_size=2,
        )
    )
    assert np.allclose(
        [row["embedding"] for row in rows],
        [l2_normalize([0, 1, 1, 0]), l2_normalize([0, 3, 6, 1]), [0, 1, 0, 0]],
    )


def test_index_is_built_with_configured_model(spark, sample_dir, model_folder):
    with session_settings(spark, {SENTENCE_MODEL_SETTING: model_folder}):
        rows = collect_rows(embed_with_sentence_model(spark, sample_dir))
    assert {(row["encoder"], len(row["embedding"])) for row in rows} == {("onnx", 4)}


def test_worker_caches_model_across_tasks(spark, model_folder):
    serialized_encoder = pickle.dumps(OnnxSentenceEncoder.open(spark, model_folder))
    assert (
        pickle.loads(serialized_encoder).load()
        is pickle.loads(serialized_encoder).load()
    )


def test_texts_are_batched_by_length(spark):
    class BatchLengthEncoder:
        name, width = "longest in batch", 2

        def load(self):
            return lambda texts: np.array(
                [[len(text), max(map(len, texts))] for text in texts], float
            )

    texts_df = spark.createDataFrame(
        [("x" * length,) for length in (1, 90, 1, 90)], "text string"
    ).coalesce(1)
    rows = collect_rows(embed(texts_df, "text", BatchLengthEncoder(), batch_size=2))
    assert np.allclose([row["embedding"] for row in rows], l2_normalize([1, 1]))


def test_index_persists_model_settings(lake, model_folder):
    index = ChunkIndex(
        lake,
        OnnxSentenceEncoder(f"file:{model_folder}", width=4, max_tokens=9),
        Chunking(50, 5),
    )
    index.rebuild()
    assert ChunkIndex.as_stored(lake) == index
