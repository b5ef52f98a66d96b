"""Queries that train, save and apply models."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaintlake.functions.text import is_non_empty
from plaintlake.functions.times import parse_timestamp
from plaintlake.models import classifiers, themes
from plaintlake.models.kmeans import Clusters
from plaintlake.models.latent_encoder import LatentEncoder
from plaintlake.models.projection import Projection
from plaintlake.models.store import save_model
from plaintlake.operators.skew import repartition_to_cores
from plaintlake.queries.inputs import create_scratch_lake, table, tables
from plaintlake.retrieval.encoders import embed

# Both classifiers use a time-based split: train on rows before the cutoff and score later ones.
PRODUCT_TRAINING_END = datetime(2024, 8, 1, tzinfo=timezone.utc)
DISPUTE_TRAINING_END = datetime(2024, 10, 1, tzinfo=timezone.utc)


def reduce_vector_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each non-zero chunk vector onto the top 32 principal components."""
    vectors = table(spark, data_dir, "chunk_vectors")
    projection = Projection.fit(vectors, 32)
    save_model(create_scratch_lake(spark), "projection", projection)
    return projection.apply(vectors)


def cluster_chunk_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each non-zero chunk vector to one of 20 k-means clusters."""
    vectors = table(spark, data_dir, "chunk_vectors")
    clusters = Clusters.fit(vectors, 20)
    save_model(create_scratch_lake(spark), "clusters", clusters)
    return clusters.assign(vectors)


def fit_narrative_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an encoder on the narratives alone and return a 64-dimensional embedding for each."""
    texts = repartition_to_cores(
        table(spark, data_dir, "feedback_textual").select("feedback_key", "text")
    )
    encoder = LatentEncoder.fit(texts)
    save_model(create_scratch_lake(spark), "narrative_encoder", encoder)
    return embed(texts, "text", encoder).drop("text")


def describe_complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 themes, each with its distinctive terms, representative complaints and trend."""
    return themes.describe_themes(
        *tables(spark, data_dir, "feedback_textual", "chunk_vectors")
    )


def classify_product_from_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the product for each narrative that is unlabeled or dated on or after the training cutoff."""
    textual = table(spark, data_dir, "feedback_textual").select(
        "feedback_key", "created_at", "product", "text"
    )
    is_training_row = (F.col("created_at") < PRODUCT_TRAINING_END) & is_non_empty(
        F.col("product")
    )
    model = classifiers.fit_product_model(textual.filter(is_training_row))
    if model:
        save_model(create_scratch_lake(spark), "product_model", model)
    return classifiers.predict_products(model, textual.filter(~is_training_row)).drop(
        "created_at", "text"
    )


def predict_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict dispute probability for staged complaints that are unlabeled, undated or after the training period."""
    staged = table(spark, data_dir, "staged_complaints")
    is_before_cutoff = parse_timestamp(F.col("date_received")) < DISPUTE_TRAINING_END
    is_training_row = (
        F.col("consumer_disputed").isin("Yes", "No") & is_before_cutoff
    ).eqNullSafe(True)
    model = classifiers.fit_dispute_model(staged.filter(is_training_row))
    if model:
        save_model(create_scratch_lake(spark), "dispute_model", model)
    scored = classifiers.predict_disputes(model, staged.filter(~is_training_row))
    return scored.select(
        "complaint_id", "date_received", "consumer_disputed", "dispute_probability"
    )
