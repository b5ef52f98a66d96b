"""Tests comparing embedding and vector search queries with brute-force NumPy results over the full tables."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from plaintlake.queries import indexing, promotion_sql, searching, streams
from tests import brute_force
from tests.brute_force import select_columns, l2_normalize, to_normalized_matrix
from tests.helpers import assert_same_rows, collect_rows, run_sql, read_parquet_rows


@pytest.fixture(scope="session")
def vectors(data_dir):
    return sorted(
        read_parquet_rows(data_dir, "chunk_vectors"),
        key=lambda row: (row["doc_id"], row["chunk_id"]),
    )


@pytest.fixture(scope="session")
def cosines(data_dir, vectors):
    """Return the exact cosine similarity of every chunk to each request that has an embedding."""
    keys = [(row["doc_id"], row["chunk_id"]) for row in vectors]
    matrix = to_normalized_matrix(vectors)
    requests = [
        request
        for request in read_parquet_rows(data_dir, "search_requests")
        if request["embedding"]
    ]
    return {
        row["request_id"]: dict(
            zip(keys, (matrix @ l2_normalize(row["embedding"])).round(6))
        )
        for row in requests
    }


@pytest.fixture(scope="session")
def indexed(data_dir):
    chunks = brute_force.chunk_and_encode(
        read_parquet_rows(data_dir, "feedback_textual")
    )
    return [
        {**chunk, "vector_id": vector_id, "is_new": False}
        for vector_id, chunk in enumerate(chunks)
    ]


@pytest.fixture(scope="session")
def document_cosines(vectors):
    doc_vectors = {
        doc_id: vector
        for doc_id, vector in brute_force.compute_document_vectors(vectors).items()
        if vector.any()
    }
    matrix = np.array(list(doc_vectors.values())).reshape(-1, 384)
    return list(doc_vectors), (matrix @ matrix.T).round(6)


def group_and_check_ranked_hits(rows, group_col, score_col, tiebreak_cols):
    """Group hits by ``group_col`` in rank order, asserting they are unique and ranked by descending score."""
    hits_by_group = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-row[score_col], *[row[name] for name in tiebreak_cols])
    ):
        hits_by_group[row[group_col]].append(row)
        assert row["hit_rank"] == len(hits_by_group[row[group_col]])
    assert len(
        {(row[group_col], *[row[name] for name in tiebreak_cols]) for row in rows}
    ) == len(rows)
    return hits_by_group


def test_build_vector_index(spark, data_dir, indexed):
    columns = "doc_id chunk_id vector_id chunk_chars feedback_id created_at company product issue embedding"
    assert_same_rows(
        indexing.build_vector_index(spark, data_dir), select_columns(indexed, columns)
    )


def test_stream_embed_narratives(spark, data_dir, indexed):
    columns = "doc_id chunk_id chunk_chars created_at embedding"
    assert_same_rows(
        streams.stream_embed_narratives(spark, data_dir),
        select_columns(indexed, columns),
    )


def test_refresh_vector_index(spark, data_dir, indexed):
    promoted_sql = f"FROM ({promotion_sql.SILVER_AFTER_LATEST_LOAD}) ANTI JOIN feedback_textual USING (feedback_key)"
    chunks = brute_force.chunk_and_encode(
        run_sql(data_dir, f"{promoted_sql} WHERE kind = 'textual'").to_pylist()
    )
    new_rows = [
        {**chunk, "vector_id": vector_id, "is_new": True}
        for vector_id, chunk in enumerate(chunks, len(indexed))
    ]
    columns = "doc_id chunk_id vector_id chunk_chars embedding is_new"
    assert_same_rows(
        indexing.refresh_vector_index(spark, data_dir),
        select_columns(indexed + new_rows, columns),
    )


def test_embedding_without_pretrained_model_covers_every_chunk(
    spark, data_dir, indexed
):
    rows = collect_rows(indexing.embed_with_sentence_model(spark, data_dir))
    assert_same_rows(
        select_columns(rows, "doc_id chunk_id vector_id"),
        select_columns(indexed, "doc_id chunk_id vector_id"),
    )
    assert all(
        np.allclose(row["embedding"], l2_normalize(row["embedding"]), atol=1e-6)
        for row in rows
    )
    assert all(row["encoder"] == "latent-semantic" for row in rows)


def test_normalize_vectors(spark, data_dir, vectors):
    expected = [
        dict(
            row,
            norm=np.linalg.norm(row["embedding"]),
            embedding=l2_normalize(row["embedding"]),
        )
        for row in vectors
    ]
    assert_same_rows(
        indexing.normalize_vectors(spark, data_dir),
        select_columns(expected, "doc_id chunk_id norm embedding"),
    )


def test_pool_document_vectors(spark, data_dir, vectors):
    chunk_counts = Counter(row["doc_id"] for row in vectors)
    expected = [
        {"doc_id": doc_id, "chunk_count": chunk_counts[doc_id], "embedding": vector}
        for doc_id, vector in brute_force.compute_document_vectors(vectors).items()
    ]
    assert_same_rows(indexing.pool_document_vectors(spark, data_dir), expected)


def test_search_by_text(spark, data_dir):
    expected = []
    requests = read_parquet_rows(data_dir, "search_requests")
    for kind, text_col in [("textual", "text"), ("nontextual", "synthetic_summary")]:
        chunks = brute_force.chunk_and_encode(
            read_parquet_rows(data_dir, f"feedback_{kind}"), text_col
        )
        expected += [
            {**hit, "kind": kind}
            for hit in brute_force.search_top_chunks(requests, chunks, 5)
        ]
    columns = "request_id kind hit_rank doc_id chunk_id score feedback_id"
    assert_same_rows(
        searching.search_by_text(spark, data_dir), select_columns(expected, columns)
    )


def test_search_index_with_filters(spark, data_dir, indexed):
    expected = []
    for request in read_parquet_rows(data_dir, "search_requests"):
        filtered_chunks = [
            chunk
            for chunk in indexed
            if all(
                request[name] in (None, chunk[name]) for name in ("company", "product")
            )
            if request["created_from"] is None
            or request["created_from"] <= chunk["created_at"]
            if request["created_before"] is None
            or chunk["created_at"] < request["created_before"]
        ]
        expected += brute_force.search_top_chunks([request], filtered_chunks, 10)
    columns = "request_id hit_rank doc_id chunk_id score feedback_id created_at company product issue"
    assert_same_rows(
        searching.search_index_with_filters(spark, data_dir),
        select_columns(expected, columns),
    )


def test_evaluate_search_quality(spark, data_dir, vectors, cosines, indexed):
    embedded_doc_ids = {row["doc_id"] for row in vectors}
    chunks = [chunk for chunk in indexed if chunk["doc_id"] in embedded_doc_ids]
    product_by_doc = {chunk["doc_id"]: chunk["product"] for chunk in chunks}
    discounts = 1 / np.log2(range(2, 12))
    expected = []
    for request in filter(
        lambda request: request["product"],
        read_parquet_rows(data_dir, "search_requests"),
    ):
        scores = (
            cosines[request["request_id"]] if any(request["embedding"] or []) else {}
        )
        rankings = {
            "model": [
                key[0]
                for key in sorted(scores, key=lambda key: (-scores[key], key))
                if key[0] in product_by_doc
            ],
            "stand_in": [
                hit["doc_id"]
                for hit in brute_force.search_top_chunks([request], chunks, len(chunks))
            ],
        }
        num_relevant = list(product_by_doc.values()).count(request["product"])
        for encoder, ranking in rankings.items():
            hits = list(dict.fromkeys(ranking))[:10]
            relevant_positions = [
                i
                for i, doc_id in enumerate(hits)
                if product_by_doc[doc_id] == request["product"]
            ]
            reciprocal_rank = (
                1 / (relevant_positions[0] + 1) if relevant_positions else 0.0
            )
            ndcg = (
                discounts[relevant_positions].sum() / discounts[:num_relevant].sum()
                if num_relevant
                else None
            )
            expected.append(
                [
                    request["request_id"],
                    encoder,
                    num_relevant,
                    len(hits),
                    len(relevant_positions),
                    reciprocal_rank,
                    ndcg,
                ]
            )
    columns = "request_id encoder relevant_documents hit_count relevant_hits reciprocal_rank ndcg".split()
    assert_same_rows(
        searching.evaluate_search_quality(spark, data_dir),
        [dict(zip(columns, row)) for row in expected],
    )


def test_diversified_search(spark, data_dir, vectors, cosines):
    unit_vectors = {
        (row["doc_id"], row["chunk_id"]): l2_normalize(row["embedding"])
        for row in vectors
    }
    expected = []
    for request_id, scores in cosines.items():
        candidates, selected = (
            sorted(scores, key=lambda key: (-scores[key], key))[:50],
            [],
        )
        while candidates and len(selected) < 10:
            redundancy = {
                key: max(
                    [
                        round(unit_vectors[key] @ unit_vectors[other], 6)
                        for other in selected
                    ]
                    or [0.0]
                )
                for key in candidates
            }
            best_key = min(
                candidates,
                key=lambda key: (-round(scores[key] - redundancy[key], 6), key),
            )
            candidates.remove(best_key)
            selected.append(best_key)
            expected.append(
                [
                    request_id,
                    len(selected),
                    *best_key,
                    scores[best_key],
                    redundancy[best_key],
                ]
            )
    columns = ["request_id", "hit_rank", "doc_id", "chunk_id", "score", "redundancy"]
    assert_same_rows(
        searching.diversified_search(spark, data_dir),
        [dict(zip(columns, row)) for row in expected],
    )


def test_approx_similarity_search(spark, data_dir, cosines):
    rows = collect_rows(searching.approx_similarity_search(spark, data_dir))
    hits = group_and_check_ranked_hits(
        rows, "request_id", "score", ["doc_id", "chunk_id"]
    )
    num_correct = 0
    for request_id, scores in cosines.items():
        top_scores = sorted(scores.values())[-10:]
        assert len(hits[request_id]) == len(top_scores)
        assert all(
            hit["score"] == scores[hit["doc_id"], hit["chunk_id"]]
            for hit in hits[request_id]
        )
        num_correct += sum(hit["score"] >= top_scores[0] for hit in hits[request_id])
    assert num_correct >= 0.93 * len(rows)


def test_compressed_vector_search(spark, data_dir, cosines):
    rows = collect_rows(searching.compressed_vector_search(spark, data_dir))
    hits = group_and_check_ranked_hits(
        rows, "request_id", "estimated_score", ["doc_id", "chunk_id"]
    )
    num_within_tolerance = 0
    for request_id, scores in cosines.items():
        top_scores = sorted(scores.values())[-10:]
        assert len(hits[request_id]) == len(top_scores)
        for hit in hits[request_id]:
            exact_score = scores[hit["doc_id"], hit["chunk_id"]]
            num_within_tolerance += (
                abs(hit["estimated_score"] - exact_score) <= 0.1
                and exact_score >= top_scores[0] - 0.02
            )
    assert num_within_tolerance >= 0.97 * len(rows)


def test_approx_related_complaints(spark, data_dir, document_cosines):
    doc_ids, scores = document_cosines
    position_by_doc = {doc_id: i for i, doc_id in enumerate(doc_ids)}
    rows = collect_rows(searching.approx_related_complaints(spark, data_dir))
    neighbors = group_and_check_ranked_hits(rows, "doc_id", "score", ["related_doc_id"])
    num_correct = 0
    for doc_id, doc_scores in zip(doc_ids, scores):
        top_scores = np.sort(np.delete(doc_scores, position_by_doc[doc_id]))[-5:]
        assert len(neighbors[doc_id]) == len(top_scores)
        assert all(
            row["score"] == doc_scores[position_by_doc[row["related_doc_id"]]]
            for row in neighbors[doc_id]
        )
        num_correct += sum(row["score"] >= top_scores[0] for row in neighbors[doc_id])
    assert all(row["doc_id"] != row["related_doc_id"] for row in rows)
    assert num_correct >= 0.93 * len(rows)


def test_group_similar_complaints(spark, data_dir, document_cosines):
    doc_ids, scores = document_cosines
    edges = [
        (doc_ids[a], doc_ids[b]) for a, b in np.argwhere(np.triu(scores >= 0.95, 1))
    ]
    expected_groups = brute_force.connected_components(doc_ids, edges)
    rows = collect_rows(searching.group_similar_complaints(spark, data_dir))
    actual_groups = {row["doc_id"]: row["group_key"] for row in rows}
    group_sizes = Counter(actual_groups.values())
    assert sorted(row["doc_id"] for row in rows) == doc_ids
    assert all(
        actual_groups[key] == key <= doc_id
        and expected_groups[key] == expected_groups[doc_id]
        for doc_id, key in actual_groups.items()
    )
    assert all(row["group_size"] == group_sizes[row["group_key"]] for row in rows)
    assert sum(actual_groups[a] != actual_groups[b] for a, b in edges) <= 0.01 * len(
        edges
    )
    assert all(
        actual_groups[doc_ids[a]] == actual_groups[doc_ids[b]]
        for a, b in np.argwhere(scores == 1)
    )
