"""Check sketches and models against their error bounds or their accuracy on held-out rows."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from plaintlake.models.themes import UNASSIGNED
from plaintlake.queries import learning, reporting
from plaintlake.queries.shared_sql import ALL_FEEDBACK, date_trunc_utc
from tests import brute_force
from tests.brute_force import select_columns, to_normalized_matrix
from tests.helpers import assert_same_rows, collect_rows, run_sql, read_parquet_rows


def sort_by_chunk_key(rows):
    return sorted(rows, key=lambda row: (row["doc_id"], row["chunk_id"]))


@pytest.fixture(scope="session")
def nonzero_vectors(data_dir):
    return sort_by_chunk_key(
        row
        for row in read_parquet_rows(data_dir, "chunk_vectors")
        if any(row["embedding"])
    )


@pytest.fixture(scope="session")
def textual(data_dir):
    return sorted(
        read_parquet_rows(data_dir, "feedback_textual"),
        key=lambda row: row["feedback_key"],
    )


def assert_consistent_outputs(inputs, outputs):
    seen = {}
    assert all(
        seen.setdefault(str(value), result) == result
        for value, result in zip(inputs, outputs, strict=True)
    )


def test_approx_distinct_complainants(spark, data_dir):
    statement = f"""
        SELECT product, month_start, count(*) AS feedback_count, count(DISTINCT user_id) AS users
        FROM (SELECT *, {date_trunc_utc("month", "created_at")} AS month_start FROM ({ALL_FEEDBACK}))
        GROUP BY product, ROLLUP (month_start)
    """
    exact = run_sql(data_dir, statement).to_pylist()
    columns = "product month_start feedback_count"
    rows = collect_rows(reporting.approx_distinct_complainants(spark, data_dir))
    assert_same_rows(select_columns(rows, columns), select_columns(exact, columns))
    users = {(row["product"], row["month_start"]): row["users"] for row in exact}
    assert all(
        row["distinct_users"]
        == pytest.approx(users[row["product"], row["month_start"]], 0.04)
        for row in rows
    )


def test_approx_narrative_length_quantiles(spark, data_dir):
    lengths_by_product = defaultdict(list)
    for row in read_parquet_rows(data_dir, "staged_complaints"):
        if (row["consumer_complaint_narrative"] or "").strip(" "):
            lengths_by_product[row["product"]].append(
                len(row["consumer_complaint_narrative"])
            )
    rows = collect_rows(reporting.approx_narrative_length_quantiles(spark, data_dir))
    assert len(rows) == len(lengths_by_product)
    for row in rows:
        lengths = np.array(lengths_by_product[row["product"]])
        assert (row["narrative_count"], row["max_chars"]) == (
            len(lengths),
            lengths.max(),
        )
        for quantile, estimate in [
            (0.5, row["p50_chars"]),
            (0.9, row["p90_chars"]),
            (0.99, row["p99_chars"]),
        ]:
            assert estimate in lengths
            assert (lengths < estimate).sum() <= (quantile + 0.001) * len(lengths) + 1
            assert (lengths <= estimate).sum() >= (quantile - 0.001) * len(lengths) - 1


def test_approx_frequent_company_issues(spark, data_dir):
    staged = read_parquet_rows(data_dir, "staged_complaints")
    exact = Counter(
        (row["company"], row["issue"])
        for row in staged
        if row["company"] and row["issue"]
    )
    rows = collect_rows(reporting.approx_frequent_company_issues(spark, data_dir))
    total = exact.total()
    estimates = {(row["company"], row["issue"]): row["estimated_count"] for row in rows}
    assert len(estimates) == len(rows) and all(
        row["total_rows"] == total for row in rows
    )
    assert {pair for pair, count in exact.items() if 200 * count >= total} <= set(
        estimates
    )
    assert all(exact[pair] >= 0.004 * total for pair in estimates)
    assert all(
        abs(count - exact[pair]) <= 0.001 * total for pair, count in estimates.items()
    )


def test_reduce_vector_width(spark, data_dir, nonzero_vectors):
    rows = sort_by_chunk_key(
        collect_rows(learning.reduce_vector_width(spark, data_dir))
    )
    assert select_columns(rows, "doc_id chunk_id") == select_columns(
        nonzero_vectors, "doc_id chunk_id"
    )
    assert_consistent_outputs(
        select_columns(nonzero_vectors, "embedding"),
        select_columns(rows, "reduced residual"),
    )
    if rows:
        centred = to_normalized_matrix(nonzero_vectors) - to_normalized_matrix(
            nonzero_vectors
        ).mean(axis=0)
        reduced = np.array([row["reduced"] for row in rows])
        residual = np.array([row["residual"] for row in rows])
        assert reduced.shape[1] == 32
        assert (reduced**2).sum() >= 0.9999 * (
            np.linalg.svd(centred, compute_uv=False)[:32] ** 2
        ).sum()
        assert np.allclose(
            (reduced**2).sum(axis=1) + residual**2, (centred**2).sum(axis=1), atol=1e-5
        )


def test_cluster_chunk_vectors(spark, data_dir, nonzero_vectors):
    rows = sort_by_chunk_key(
        collect_rows(learning.cluster_chunk_vectors(spark, data_dir))
    )
    assert select_columns(rows, "doc_id chunk_id") == select_columns(
        nonzero_vectors, "doc_id chunk_id"
    )
    assert_consistent_outputs(
        select_columns(nonzero_vectors, "embedding"), select_columns(rows, "cluster_id")
    )
    if rows:
        points = to_normalized_matrix(nonzero_vectors)
        labels = np.array([row["cluster_id"] for row in rows])
        assert set(labels) == set(range(20))
        distances = np.array(
            [
                np.linalg.norm(points - points[labels == i].mean(axis=0), axis=1)
                for i in range(20)
            ]
        )
        assigned_distances = distances[labels, np.arange(len(rows))]
        assert np.allclose(
            [row["distance"] for row in rows], assigned_distances, atol=1e-6
        )
        assert [row["cluster_size"] for row in rows] == np.bincount(labels)[
            labels
        ].tolist()
        assert (assigned_distances <= distances.min(axis=0) + 1e-9).mean() >= 0.99


def test_fit_narrative_encoder(spark, data_dir, textual):
    rows = sorted(
        collect_rows(learning.fit_narrative_encoder(spark, data_dir)),
        key=lambda row: row["feedback_key"],
    )
    assert select_columns(rows, "feedback_key") == select_columns(
        textual, "feedback_key"
    )
    embeddings = np.array([row["embedding"] for row in rows]).reshape(len(rows), 64)
    assert np.allclose(embeddings, to_normalized_matrix(rows, width=64), atol=1e-6)
    assert_consistent_outputs(
        [row["text"].lower() for row in textual], select_columns(rows, "embedding")
    )

    eval_indices = [
        i
        for i, row in enumerate(textual)
        if row["product"] and any(map(str.isalnum, row["text"]))
    ]
    texts, products = (
        np.array([hash(textual[i][name]) for i in eval_indices])
        for name in ("text", "product")
    )

    def nearest_neighbor_accuracy(matrix):
        scores = np.where(texts[:, None] == texts, -2, matrix @ matrix.T)
        return (products[scores.argmax(axis=1)] == products).mean()

    if len(eval_indices) >= 300:
        hash_embeddings = np.array(
            [brute_force.hash_encode(textual[i]["text"]) for i in eval_indices]
        )
        assert nearest_neighbor_accuracy(
            embeddings[eval_indices]
        ) >= nearest_neighbor_accuracy(hash_embeddings)


def test_classify_product_from_narrative(spark, data_dir, textual):
    train_mask = [
        bool(row["product"]) and row["created_at"] < learning.PRODUCT_TRAINING_END
        for row in textual
    ]
    class_counts = Counter(
        row["product"] for row, is_train in zip(textual, train_mask) if is_train
    )
    holdout = [row for row, is_train in zip(textual, train_mask) if not is_train]
    rows = sorted(
        collect_rows(learning.classify_product_from_narrative(spark, data_dir)),
        key=lambda row: row["feedback_key"],
    )
    assert select_columns(rows, "feedback_key product") == select_columns(
        holdout, "feedback_key product"
    )
    assert all(
        row["predicted_product"] in class_counts and 0 <= row["confidence"] <= 1
        for row in rows
    )
    assert_consistent_outputs(
        select_columns(holdout, "text"),
        select_columns(rows, "predicted_product confidence"),
    )
    labeled = [row for row in rows if row["product"]]
    if class_counts.total() >= 200 and len(labeled) >= 50:
        majority_baseline = np.mean(
            [row["product"] == class_counts.most_common(1)[0][0] for row in labeled]
        )
        assert (
            np.mean([row["product"] == row["predicted_product"] for row in labeled])
            >= majority_baseline + 0.2
        )


def test_predict_disputes(spark, data_dir):
    def is_training_row(row):
        received = brute_force.parse_timestamp(row["date_received"])
        return (
            row["consumer_disputed"] in ("Yes", "No")
            and received
            and received < learning.DISPUTE_TRAINING_END
        )

    staged = read_parquet_rows(data_dir, "staged_complaints")
    rows = collect_rows(learning.predict_disputes(spark, data_dir))
    columns = "complaint_id date_received consumer_disputed"
    assert_same_rows(
        select_columns(rows, columns),
        select_columns([row for row in staged if not is_training_row(row)], columns),
    )
    assert all(0 <= row["dispute_probability"] <= 1 for row in rows)
    pos, neg = (
        np.sort(
            [
                row["dispute_probability"]
                for row in rows
                if row["consumer_disputed"] == label
            ]
        )
        for label in ("Yes", "No")
    )
    if len(staged) - len(rows) >= 1000 and min(len(pos), len(neg)) >= 100:
        roc_auc = (
            np.searchsorted(neg, pos, "left") + np.searchsorted(neg, pos, "right")
        ).mean() / (2 * len(neg))
        assert roc_auc >= 0.65
        assert np.r_[pos, neg].mean() == pytest.approx(
            len(pos) / (len(pos) + len(neg)), abs=0.07
        )


def test_describe_complaint_themes(spark, data_dir, textual):
    doc_vectors = brute_force.compute_document_vectors(
        read_parquet_rows(data_dir, "chunk_vectors")
    )
    texts = {row["feedback_key"]: row["text"] for row in textual}
    themes = collect_rows(learning.describe_complaint_themes(spark, data_dir))
    assert sum(theme["complaint_count"] for theme in themes) == len(texts)
    unassigned = sum(
        theme["complaint_count"] for theme in themes if theme["theme_id"] == UNASSIGNED
    )
    assert unassigned == sum(not np.any(doc_vectors.get(key, 0)) for key in texts)
    assert sum(theme["share_trend"] for theme in themes) == pytest.approx(0, abs=1e-9)
    for theme in themes:
        assert theme["typical_text"] == texts[theme["typical_doc_ids"].split(", ")[0]]
        months = theme["monthly_counts"].split(", ")
        assert (
            sum(int(month.split("=")[1]) for month in months)
            == theme["complaint_count"]
        )
