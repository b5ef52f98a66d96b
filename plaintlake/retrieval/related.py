"""All-pairs similarity over complaints: nearest neighbours and near-duplicate groups.

Both jobs are approximate and are validated against an exact search on a sample of documents. If validation fails,
the number of cells probed per document doubles; no cell is probed twice. The sample is large enough that a result
exceeding the tolerated error rate passes validation less than once in a thousand runs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaintlake.functions.matrices import round_scores, to_matrix, unit_rows
from plaintlake.operators.components import (
    connected_components,
    local_connected_components,
)
from plaintlake.operators.skew import with_group_values
from plaintlake.retrieval.cell_join import (
    CellJoin,
    content,
    limit_duplicate_vectors,
    rank_related,
    with_assigned_cell,
    with_probe_cells,
)
from plaintlake.retrieval.cell_tree import CellTree
from plaintlake.retrieval.scoring import Scorer, keep_top_k
from plaintlake.retrieval.vectors import (
    pool_documents,
    sum_over_batches,
    drop_zero_vectors,
)
from plaintlake.session import materialize

_FALSE_ACCEPT_PROBABILITY = 0.001


def find_related_complaints(
    vectors: DataFrame,
    k: int = 5,
    recall: float = 0.95,
    probes: int = 4,
    join: CellJoin = CellJoin(),
) -> DataFrame:
    """Find each document's approximate ``k`` nearest neighbours, with exact cosine similarities.

    At least ``recall`` of the sampled hits score as high as the true ``k``-th neighbour; the tolerated error rate is
    ``2 * (1 - recall)``. Once that holds, only documents with fewer than ``k`` neighbours probe further cells.
    The sweeps planned from the sample run in a single pass, so that they share one shuffle of the vectors.
    """
    pending = documents = _build_document_vectors(vectors)
    tree = join.fit(documents)
    sweeps = [probes]
    hits = None
    candidates = with_assigned_cell(limit_duplicate_vectors(documents, k + 1), tree)
    if probes < tree.size:
        sample = _sample_documents(
            documents, required_sample_size(1 - recall, 2 - 2 * recall)
        )
        ground_truth = materialize(_find_exact_neighbours(sample, documents, k))
        sweeps = _plan_sweeps_for_recall(ground_truth, documents, tree, probes, recall)
        cutoffs = materialize(
            ground_truth.groupBy("doc_id").agg(
                F.min("score").alias("bar"), F.count("*").alias("due")
            )
        )
    while True:
        queries = with_probe_cells(
            pending, tree, sweeps, len(sweeps) if hits is None else 1
        )
        pairs = join.neighbours(queries, candidates, tree, k)
        hits = materialize(
            rank_related(
                pairs if hits is None else pairs.union(hits.drop("hit_rank")), k
            )
        )
        if sweeps[-1] >= tree.size:
            return hits
        num_correct = (
            hits.join(F.broadcast(cutoffs), "doc_id").filter("score >= bar").count()
        )
        if num_correct >= recall * (cutoffs.agg(F.sum("due")).first()[0] or 0):
            pending = materialize(
                pending.join(hits.filter(F.col("hit_rank") == k), "doc_id", "left_anti")
            )
            if pending.isEmpty():
                return hits
        sweeps.append(2 * sweeps[-1])


def group_similar_documents(
    vectors: DataFrame,
    threshold: float = 0.95,
    max_cut_fraction: float = 0.005,
    probes: int = 3,
    join: CellJoin = CellJoin(),
) -> DataFrame:
    """Assign ``group_key`` and ``group_size`` by connected components over cosine similarities >= ``threshold``.

    Groups may be split but are never wrongly merged, and identical vectors always share a group. At most
    ``max_cut_fraction`` of the sampled edges cross groups; the tolerated error rate is four times that. Large clusters
    of near duplicates are first reduced to a few leaders, which keeps their cost linear in their size. The other
    members become candidates only if validation still fails after all cells have been probed.
    """

    def select_spanning_edges(
        query_idx: pa.Array, candidate_idx: pa.Array, scores: np.ndarray
    ) -> pa.Table:
        """Emit one edge from each non-root node to its component's root, which is enough to preserve connectivity."""
        nodes, (rows, columns) = pa.concat_arrays(
            [candidate_idx, query_idx]
        ), np.nonzero(scores >= threshold)
        root = local_connected_components(
            len(nodes), rows + len(candidate_idx), columns
        )
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.table({"a": nodes.take(leaves), "b": nodes.take(root[leaves])})

    documents = _build_document_vectors(vectors)
    distinct = limit_duplicate_vectors(documents, 1)
    hashes = documents.select("doc_id", content().alias("content"))
    exact_duplicates = with_group_values(
        hashes, ["content"], [F.min("doc_id").alias("first")], spread_by="doc_id"
    )
    tree, sweeps = join.fit(distinct), [probes]
    candidates, near_duplicates = join.thin_out(
        with_assigned_cell(distinct, tree), threshold
    )
    edges = (
        exact_duplicates.select("doc_id", "first").union(near_duplicates).toDF("a", "b")
    )
    deferred = near_duplicates
    while True:
        new_edges = join.meet(
            with_probe_cells(distinct, tree, sweeps),
            candidates,
            tree,
            select_spanning_edges,
            "a string, b string",
        )
        edges = connected_components(edges.union(new_edges).distinct()).toDF("a", "b")
        grouped = documents.join(edges.toDF("doc_id", "group_key"), "doc_id", "left")
        grouped = grouped.withColumn("group_key", F.coalesce("group_key", "doc_id"))
        all_probed = sweeps[-1] >= tree.size
        is_exact = all_probed and deferred.isEmpty()
        if (
            is_exact
            or _estimate_cut_fraction(
                grouped, distinct, threshold, max_cut_fraction, tree, sweeps[-1]
            )
            <= max_cut_fraction
        ):
            members = grouped.select("doc_id", "group_key")
            result = with_group_values(
                members,
                ["group_key"],
                [F.count("*").alias("group_size")],
                spread_by="doc_id",
            )
            return result.select("doc_id", "group_key", "group_size")
        if all_probed:
            candidates = with_assigned_cell(
                distinct.join(deferred, "doc_id", "left_semi"), tree
            )
            deferred = deferred.limit(0)
        sweeps = [probes] if all_probed else [*sweeps, 2 * sweeps[-1]]


def required_sample_size(accepted_rate: float, tolerated_rate: float) -> int:
    """Return the Chernoff-bound sample size at which ``tolerated_rate`` is rarely measured as <= ``accepted_rate``."""
    if not 0 < accepted_rate < tolerated_rate < 1:
        raise ValueError(
            "the accepted and the tolerated share of errors must lie between 0 and 1"
        )
    probabilities = [
        (accepted_rate, tolerated_rate),
        (1 - accepted_rate, 1 - tolerated_rate),
    ]
    return math.ceil(
        -math.log(_FALSE_ACCEPT_PROBABILITY)
        / sum(p * math.log(p / q) for p, q in probabilities)
    )


def _build_document_vectors(vectors: DataFrame) -> DataFrame:
    return materialize(
        drop_zero_vectors(pool_documents(vectors)).select("doc_id", "embedding")
    )


def _sample_documents(
    documents: DataFrame, size: int, subset: DataFrame | None = None
) -> DataFrame:
    ids = (
        (documents if subset is None else subset)
        .select("doc_id")
        .orderBy(F.hash("doc_id"), "doc_id")
        .limit(size)
    )
    return documents.join(F.broadcast(ids), "doc_id", "left_semi")


def _find_exact_neighbours(
    queries: DataFrame, documents: DataFrame, k: int
) -> DataFrame:
    chunks = documents.withColumn("chunk_id", F.lit(0))
    requests = queries.withColumnRenamed("doc_id", "request_id")
    pairs = (
        Scorer(keep_top_k(k + 1)).pairs(chunks, requests).filter("request_id != doc_id")
    )
    return rank_related(
        pairs.selectExpr("request_id AS doc_id", "doc_id AS related_doc_id", "score"), k
    )


def _plan_sweeps_for_recall(
    ground_truth: DataFrame,
    documents: DataFrame,
    tree: CellTree,
    probes: int,
    recall: float,
) -> list[int]:
    """Return the probe count for each sweep, doubling ``probes`` until the sample reaches the target ``recall``."""
    id_cols = ("doc_id", "related_doc_id")
    sweeps = [probes]
    pairs = ground_truth.toArrow()
    ids = ground_truth.select(F.explode(F.array(*id_cols)).alias("doc_id"))
    lookup = documents.join(F.broadcast(ids), "doc_id", "left_semi").toArrow()
    vectors = unit_rows(to_matrix(lookup["embedding"]))
    queries, neighbours = (
        vectors[pc.index_in(pairs[id_col], lookup["doc_id"]).to_numpy()]
        for id_col in id_cols
    )
    if len(neighbours):
        neighbour_cells = tree.home(neighbours)
        is_covered = tree.home(queries) == neighbour_cells
        while sweeps[-1] < tree.size:
            is_covered |= (
                tree.nearest(queries, sweeps[-1]) == neighbour_cells[:, None]
            ).any(axis=1)
            if is_covered.sum() >= recall * len(is_covered):
                break
            sweeps.append(2 * sweeps[-1])
    return sweeps


def _estimate_cut_fraction(
    grouped: DataFrame,
    distinct: DataFrame,
    threshold: float,
    accepted_rate: float,
    tree: CellTree,
    probes: int,
) -> float:
    """Estimate the fraction of edges that cross groups, excluding edges between exact duplicates.

    Samples two strata, the documents known to have such an edge and the rest, and weights each by its size. If edges
    are too sparse for the samples to be representative, also estimates the miss rate on synthetic pairs at the
    threshold and returns the larger value.
    """
    grouped, size = materialize(grouped), required_sample_size(
        accepted_rate, 4 * accepted_rate
    )
    linked = materialize(
        distinct.select("doc_id").join(
            grouped.filter("doc_id != group_key"), "doc_id", "left_semi"
        )
    )
    strata = [linked, grouped.select("doc_id").join(linked, "doc_id", "left_anti")]
    samples = [
        _sample_documents(grouped, size, stratum).toArrow() for stratum in strata
    ]
    weights = np.concatenate(
        [
            np.full(len(rows), stratum.count() / max(len(rows), 1))
            for rows, stratum in zip(samples, strata)
        ]
    )
    sample = pa.concat_tables(samples)
    vectors = to_matrix(sample["embedding"])
    groups = sample["group_key"].combine_chunks().dictionary_encode()

    def count_edges(batch: pa.RecordBatch) -> np.ndarray:
        totals = np.zeros(2)
        for sub_batch in pa.table(batch).to_batches(len(vectors)):
            scores = round_scores(to_matrix(sub_batch["embedding"]) @ vectors.T)
            is_edge = (scores >= threshold) & (scores < 1)
            group_idx = (
                pc.index_in(sub_batch["group_key"], groups.dictionary)
                .fill_null(-1)
                .to_numpy()
            )
            totals += (is_edge @ weights).sum(), (
                (is_edge & (group_idx[:, None] != groups.indices)) @ weights
            ).sum()
        return totals

    num_edges, num_cut = sum_over_batches(
        grouped.select("group_key", "embedding"), count_edges
    )
    is_sparse = weights.max() > 1 and num_edges < size * weights.max()
    return max(
        num_cut / max(num_edges, 1),
        (
            _estimate_miss_rate_at_threshold(vectors, threshold, tree, probes)
            if is_sparse
            else 0
        ),
    )


def _estimate_miss_rate_at_threshold(
    vectors: np.ndarray, threshold: float, tree: CellTree, probes: int
) -> float:
    """Pair each unit vector with a copy rotated to cosine ``threshold``, and return the fraction of pairs missed."""
    others = np.roll(vectors, 1, axis=0)
    orthogonal = unit_rows(
        others - vectors * np.einsum("ij,ij->i", vectors, others)[:, None]
    )
    pair = vectors, threshold * vectors + math.sqrt(1 - threshold**2) * orthogonal
    is_covered = [
        (tree.nearest(a, probes) == tree.home(b)[:, None]).any(axis=1)
        for a, b in (pair, pair[::-1])
    ]
    return 1 - np.logical_or(*is_covered).mean()
