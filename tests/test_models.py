"""Tests that reloaded models match the originals and that training handles insufficient data.

All narratives are synthetic.
"""

import numpy as np
import pytest

from plaintlake import schemas
from plaintlake.models import classifiers
from plaintlake.models.kmeans import Clusters
from plaintlake.models.latent_encoder import LatentEncoder
from plaintlake.models.projection import Projection
from plaintlake.models.store import load_model, save_model
from plaintlake.models.themes import describe_themes
from plaintlake.queries.inputs import table
from plaintlake.retrieval.encoders import embed
from tests.helpers import assert_same_rows, at, collect_rows, create_df


def create_vectors_df(spark, vectors):
    rows = [
        (str(i), 0, [float(value) for value in vector])
        for i, vector in enumerate(vectors)
    ]
    return spark.createDataFrame(
        rows, "doc_id string, chunk_id bigint, embedding array<float>"
    )


def round_trip_model(lake, model):
    save_model(lake, type(model).__name__, model)
    return load_model(lake, type(model).__name__, type(model))


def test_reloaded_clusters_and_projection_match_originals(spark, lake, sample_dir):
    vectors_df = table(spark, sample_dir, "chunk_vectors")
    clusters = Clusters.fit(vectors_df, 5)
    projection = Projection.fit(vectors_df.repartition(40), 4)
    assert_same_rows(
        round_trip_model(lake, clusters).assign(vectors_df), clusters.assign(vectors_df)
    )
    assert_same_rows(
        round_trip_model(lake, projection).apply(vectors_df),
        projection.apply(vectors_df),
    )
    assert np.allclose(projection.mean, Projection.fit(vectors_df, 4).mean)


def test_cluster_count_is_capped_by_distinct_vector_directions(spark):
    vectors_df = create_vectors_df(
        spark, [[1, 2, 3]] * 500 + [[3, 6, 9], [0, 0, 0], [1, 2, 3.01], [-1, 0, 0]]
    )
    assert sorted(Clusters.fit(vectors_df, 20).sizes) == [1, 1, 501]


def test_latent_encoder_embeds_cooccurring_words_similarly(spark, lake):
    texts = [
        "mortgage escrow",
        "escrow lender",
        "mortgage lender",
        "card limit",
        "limit swipe",
        "card swipe",
    ]
    encoder = LatentEncoder.fit(
        spark.createDataFrame([(text,) for text in texts], "text string"), width=2
    )
    reloaded_encoder = round_trip_model(lake, encoder)
    queries_df = spark.createDataFrame(
        [("MORTGAGE",), ("escrow",), ("swipe",), ("unknown",), (None,)], "text string"
    )
    encoded_rows = collect_rows(embed(queries_df, "text", reloaded_encoder))
    mortgage, escrow, swipe, unknown, null = np.array(
        [row["embedding"] for row in encoded_rows]
    )
    assert reloaded_encoder.name == encoder.name
    assert (
        mortgage @ escrow > 0.99
        and abs(mortgage @ swipe) < 0.01
        and not unknown.any()
        and not null.any()
    )


def test_latent_encoder_covers_full_vocabulary(spark):
    texts_df = spark.range(25_000).selectExpr("concat('word', id) AS text")
    encoded_df = embed(
        texts_df,
        "text",
        LatentEncoder.fit(
            texts_df.union(texts_df.selectExpr("'form letter'")), width=8
        ),
    )
    assert encoded_df.filter("exists(embedding, value -> value != 0)").count() == 25_000


def test_product_model_feature_count_is_independent_of_class_count(spark):
    train_df = spark.range(300).selectExpr(
        "'some text' AS text", "string(id) AS product"
    )
    assert classifiers.fit_product_model(train_df).stages[2].numFeatures == 1 << 15


def test_reloaded_product_model_predicts_from_raw_text(spark, lake):
    train_df = spark.createDataFrame(
        [("late escrow", "Loan"), ("card limit", "Card"), ("", "")], ["text", "product"]
    )
    model = round_trip_model(lake, classifiers.fit_product_model(train_df))
    test_df = spark.createDataFrame([("my CARD",), ("escrow!",)], "text string")
    predictions = collect_rows(classifiers.predict_products(model, test_df))
    assert [row["predicted_product"] for row in predictions] == ["Card", "Loan"]


@pytest.mark.parametrize(
    "products, expected", [([], (None, None)), (["Card"], ("Card", 1.0))]
)
def test_product_model_handles_zero_or_one_class(spark, products, expected):
    train_df = spark.createDataFrame(
        [("?", product) for product in products], "text string, product string"
    )
    row = classifiers.predict_products(
        classifiers.fit_product_model(train_df), spark.sql("SELECT 'x' AS text")
    ).first()
    assert (row.predicted_product, row.confidence) == expected


@pytest.mark.parametrize("label, expected", [("N/A", 0.5), ("No", 0.0), ("Yes", 1.0)])
def test_dispute_model_handles_zero_or_one_class(spark, label, expected):
    model = classifiers.fit_dispute_model(
        create_df(spark, schemas.STAGING, [{"consumer_disputed": label}])
    )
    unseen_df = create_df(spark, schemas.STAGING, [{"product": "never seen"}])
    assert (
        classifiers.predict_disputes(model, unseen_df).first().dispute_probability
        == expected
    )


def test_describe_themes_reports_distinctive_keywords_and_trends(spark):
    topics = {
        "the escrow was late": ("Loan", [1, 0], [1, 1, 1, 2]),
        "the card was late": ("Card", [0, 1], [2, 3, 3]),
    }
    complaints = [
        (text, *topic, month)
        for text, (*topic, months) in topics.items()
        for month in months
    ]
    rows = [
        {
            "feedback_key": str(i),
            "text": text,
            "product": product,
            "created_at": at(f"2024-0{month}-01"),
        }
        for i, (text, product, _, month) in enumerate(complaints)
    ]
    vectors_df = create_vectors_df(spark, [vector for _, _, vector, _ in complaints])
    themes_df = describe_themes(
        create_df(spark, schemas.SILVER["textual"], rows),
        vectors_df,
        themes=2,
        word_count=1,
    )
    columns = [
        "leading_product",
        "telling_words",
        "monthly_counts",
        "peak_month",
        "share_trend",
    ]
    expected = [
        ("Loan", "escrow", "2024-01=3, 2024-02=1", at("2024-01-01"), -0.5),
        ("Card", "card", "2024-02=1, 2024-03=2", at("2024-03-01"), 0.5),
    ]
    assert_same_rows(
        themes_df.select(columns), [dict(zip(columns, row)) for row in expected]
    )
