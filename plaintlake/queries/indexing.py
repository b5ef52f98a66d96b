"""Queries that embed narratives and maintain the vector index."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaintlake.operators import silver
from plaintlake.operators.skew import repartition_to_cores
from plaintlake.plans.index import ChunkIndex
from plaintlake.queries.inputs import feedback, create_scratch_lake, table, tables
from plaintlake.queries.promotion import latest_load_rows
from plaintlake.retrieval import vectors
from plaintlake.retrieval.chunking import Chunking
from plaintlake.retrieval.encoders import OnnxSentenceEncoder
from plaintlake.retrieval.search import HIT_METADATA, as_documents
from plaintlake.schemas import TEXTUAL

log = logging.getLogger(__name__)

SENTENCE_MODEL_SETTING = "spark.plaintlake.sentenceModel"


def chunk_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each narrative into overlapping chunks."""
    return Chunking().split(
        as_documents(table(spark, data_dir, "feedback_textual"), ["text"]), "text"
    )


def build_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the search index with the hashing encoder and return all indexed chunks."""
    index = ChunkIndex(create_scratch_lake(spark))
    index.rebuild(table(spark, data_dir, "feedback_textual"))
    return index.read().select(
        "doc_id", "chunk_id", "vector_id", "chunk_chars", *HIT_METADATA, "embedding"
    )


def embed_with_sentence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the search index with semantic embeddings and return each vector with its ``encoder``.

    Set ``spark.plaintlake.sentenceModel`` to the directory of a pretrained ONNX model.
    If it is unset, an encoder is first trained on the narratives.
    """
    lake = create_scratch_lake(spark)
    textual = table(spark, data_dir, "feedback_textual")
    if model_dir := spark.conf.get(SENTENCE_MODEL_SETTING, None):
        index = ChunkIndex(lake, OnnxSentenceEncoder.open(spark, model_dir))
    else:
        log.warning(
            "%s is not set; training an encoder on the narratives instead",
            SENTENCE_MODEL_SETTING,
        )
        index = ChunkIndex(lake).with_learned_encoder(textual)
    index.rebuild(textual)
    return index.vectors().withColumn("encoder", F.lit(index.encoder.KIND))


def refresh_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index, append the latest load's new narratives, and return all chunks with an ``is_new`` flag."""
    index = ChunkIndex(create_scratch_lake(spark))
    index.rebuild(table(spark, data_dir, "feedback_textual"))
    inserts = silver.find_rows_to_insert(
        latest_load_rows(spark, data_dir), feedback(spark, data_dir)
    )
    first_new_vector_id = index.size()
    index.extend(inserts.filter(F.col("kind") == TEXTUAL))
    is_new = (F.col("vector_id") >= first_new_vector_id).alias("is_new")
    return index.read().select(
        "doc_id", "chunk_id", "vector_id", "chunk_chars", "embedding", is_new
    )


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize and save the raw chunk vectors, then return them with their original norms."""
    unit_vectors = create_scratch_lake(spark).artifact(
        "unit_vectors", vectors.UNIT_VECTORS
    )
    unit_vectors.replace(
        vectors.normalize(repartition_to_cores(table(spark, data_dir, "chunk_vectors")))
    )
    return unit_vectors.read()


def check_vector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document's stored vectors are in sync with silver."""
    return vectors.coverage(
        *tables(spark, data_dir, "feedback_textual", "chunk_vectors")
    )


def pool_document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool chunk vectors into one unit vector per complaint."""
    pooled = vectors.pool_documents(table(spark, data_dir, "chunk_vectors"))
    return pooled.withColumn("embedding", F.col("embedding").cast("array<float>"))
