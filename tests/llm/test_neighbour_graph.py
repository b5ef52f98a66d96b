"""Test graph-based approximate nearest neighbour search against brute-force search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from plaintlake.llm import neighbour_graph, queries
from plaintlake.llm.neighbour_graph import NeighbourGraph
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    many_small_tasks,
    read_parquet_rows,
)
from tests.llm import corpora


def brute_force_neighbours(rows, k=20):
    vectors = {
        vec_id: np.array(values or [], np.float32).astype(float)
        for vec_id, values in rows
        if vec_id is not None
    }
    vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if vector.any() and np.isfinite(vector).all()
    }
    for query_id, query in vectors.items():
        if query_id % 20 == 0:
            candidates = [
                (vec_id, values)
                for vec_id, values in vectors.items()
                if vec_id != query_id and len(values) == len(query)
            ]
            top_k = sorted(
                (-(query * values).sum(), vec_id) for vec_id, values in candidates
            )[:k]
            for rank, (score, vec_id) in enumerate(top_k, 1):
                yield {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": float(-score),
                }


def assert_recall(actual, rows, min_recall):
    expected = list(brute_force_neighbours(rows))
    vectors = {
        vec_id: np.array(values, np.float32).astype(float) for vec_id, values in rows
    }
    pairs = [
        {(row["query_id"], row["vec_id"]) for row in result}
        for result in (actual, expected)
    ]
    assert len(actual) == len(pairs[0]) == len(expected) and len(
        pairs[0] & pairs[1]
    ) >= min_recall * len(expected)
    assert all(
        row["score"]
        == pytest.approx(vectors[row["query_id"]] @ vectors[row["vec_id"]], 1e-12)
        for row in actual
    )
    by_rank = sorted(actual, key=lambda row: (row["query_id"], row["rank"]))
    assert by_rank == sorted(
        actual, key=lambda row: (row["query_id"], -row["score"], row["vec_id"])
    )


def test_nearest_embeddings_meets_recall_target(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_parquet_rows(sample_dir, "embeddings")
    ]
    assert_recall(
        collect_rows(queries.nearest_embeddings(spark, sample_dir)), rows, 0.98
    )


@pytest.mark.parametrize("count", [0, 1, 99], ids=["none", "alone", "awkward"])
def test_small_input_returns_all_neighbours_and_excludes_invalid_rows(
    spark, tmp_path, count
):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1, 0]),
        (20, [1, 0]),
        (20, [1, 0]),
        (3, [1, 5]),
        (2, [1, -5]),
        (-40, [-3e30, 1]),
        (5, [1e-30, 0]),
    ]
    rows += [
        (60, [0, 0]),
        (80, None),
        (100, [1, None]),
        (7, [nan, 1]),
        (8, [1, -inf]),
        (9, []),
        (None, [1, 1]),
    ]
    rows = [*rows, (120, [1, 2, 3]), (11, [3, 2, 1])][:count]
    result_df = queries.nearest_embeddings(
        spark, corpora.write(tmp_path, [], vectors=rows)
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_same_rows(result_df, list(brute_force_neighbours(rows)))


def test_recall_across_shards_with_clusters_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(1)
    clustered = rng.normal(size=(8, 16))[rng.integers(8, size=800)] + 0.05 * rng.normal(
        size=(800, 16)
    )
    unclustered = rng.normal(size=(1200, 16)) * rng.uniform(0.3, 1.5, (1200, 1))
    rows = list(
        enumerate(
            rng.permutation(
                np.vstack([clustered, unclustered, np.tile(unclustered[0], (1000, 1))])
            ).tolist()
        )
    )
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>"
    ).withColumn("vector", F.lit("mine"))
    graph = NeighbourGraph.build(vectors_df, degree=10, shard_rows=1000)
    queries_df = vectors_df.filter("vec_id % 20 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    assert (graph.shards, graph.nodes.count(), graph.rows.count()) == (2, 2000, 3000)
    assert_recall(
        collect_rows(graph.search(queries_df, k=20, beam=80, skip_own_id=True)),
        rows,
        0.95,
    )


def test_refinement_passes_converge_to_true_neighbours(spark):
    matrix = np.random.default_rng(2).normal(size=(1000, 6))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    nearest = np.argsort(2 * np.eye(1000) - matrix @ matrix.T)[:, :8]
    vectors_df = spark.createDataFrame(
        list(enumerate(matrix.tolist())), "vec_id long, embedding array<float>"
    )
    recalls = []
    for passes in (1, 5):
        with many_small_tasks(spark, batch_rows=500):
            nodes = collect_rows(
                NeighbourGraph.build(vectors_df, degree=8, passes=passes).nodes.orderBy(
                    "node"
                )
            )
        links = [
            np.array(node["links"]) & neighbour_graph._INDEX_MASK for node in nodes
        ]
        recalls.append(
            np.mean(
                [np.isin(expected, actual) for expected, actual in zip(nearest, links)]
            )
        )
    assert recalls[0] < 0.5 and recalls[1] > 0.9
