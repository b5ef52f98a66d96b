"""Approximate maximum inner product search on a k-NN graph built with NN-descent (Dong et al., 2011).

Every node starts with random neighbours. Each pass runs a local join: it groups the forward and reverse neighbours
of each centre node and scores them pairwise, and every node keeps the best candidates seen so far. Queries then run
a greedy beam search over the graph.

The graph is split into shards of bounded size so that a task can search a whole shard in memory; each query searches
every shard. Identical vectors are deduplicated into one node, so duplicates neither skew a task nor trap a search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaintlake.functions.matrices import to_matrix
from plaintlake.llm.batches import (
    sizes_to_offsets,
    byte_view,
    list_array,
    run_start_mask,
    index_within_run,
    sorted_unique,
    rebatch_by_key,
)
from plaintlake.llm.tables import materialize_shared, workspace

# A node id packs the shard into the high bits and the index within the shard into these low bits. A link packs a
# score and the target index in the same way, so that sorting links sorts them by score.
_INDEX_BITS = 22
_INDEX_MASK = (1 << _INDEX_BITS) - 1
_UNSCORED = -(1 << 63)

_CANDIDATES_PER_LOCAL_JOIN = 6
_ROWS_PER_BATCH = 8192
_QUERIES_PER_TASK = 16_384
_EXPANSIONS_PER_STEP = 16


@dataclass(frozen=True)
class NeighbourGraph:
    """``nodes`` has a row per distinct vector, with its links. ``rows`` maps each ``vec_id`` to its vector's digest."""

    nodes: DataFrame
    rows: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        degree: int = 20,
        passes: int = 5,
        shard_rows: int = 16_384,
    ) -> NeighbourGraph:
        """Index every row of ``vectors`` (``vec_id``, ``embedding``), with ``degree`` links from each node.

        A row is skipped if its id is null, or its vector is null, empty, zero or has a null or non-finite value.
        Duplicate rows count once. Only vectors of the same dimension are compared. Other columns are ignored.
        """
        if not 1 <= shard_rows <= _INDEX_MASK // 2:
            raise ValueError(f"shard_rows must be from 1 to {_INDEX_MASK // 2}")
        rows = _filter_valid_vectors(vectors, "vec_id")
        rows = rows.withColumn(
            "digest",
            F.struct(*(F.xxhash64(F.lit(salt), "vector").alias(salt) for salt in "ab")),
        )
        with workspace(vectors.sparkSession) as materialize:
            deduped = materialize(
                rows.groupBy("digest").agg(
                    F.min("vec_id").alias("id"), F.first("vector").alias("vector")
                )
            )
            num_shards = max(1, -(-deduped.count() // shard_rows))
            deduped = deduped.withColumn(
                "shard", _shard_id(F.pmod("digest.a", F.lit(num_shards)), num_shards)
            )
            shard_window = Window.partitionBy("shard")
            node_id = (
                F.shiftleft("shard", _INDEX_BITS)
                + F.row_number().over(shard_window.orderBy("id", "digest"))
                - 1
            )
            nodes = deduped.withColumns(
                {"node": node_id, "peers": F.count("*").over(shard_window)}
            )
            nodes = materialize(
                nodes.withColumn("coarse", _quantize("vector")).repartition("node")
            )

            random_links = [
                F.pmod(F.xxhash64("node", F.lit(seed)), "peers") + _UNSCORED
                for seed in range(degree)
            ]
            graph = nodes.select(
                "node", "coarse", F.array(*random_links).alias("links")
            )
            for pass_index in range(passes):
                graph = materialize(_run_nn_descent_pass(graph, degree, pass_index))
            nodes = nodes.select("node", "shard", "digest", "vector").join(
                graph.select("node", "links"), "node"
            )
            return cls(
                materialize_shared(nodes),
                materialize_shared(rows.select("digest", "vec_id").distinct()),
                num_shards,
            )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        beam: int = 200,
        skip_own_id: bool = False,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest rows per query (``query_id``, ``embedding``), or all rows if fewer.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact double-precision inner product as
        ``score``. Ties go to the smaller id. A wider ``beam`` improves recall but costs more. Invalid queries (see
        ``build``) return no rows. An id with several vectors is listed once, with its best score.
        """
        num_candidates = k + skip_own_id
        queries = _filter_valid_vectors(queries, "query_id").distinct()
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            -(-2 * parallelism // self.shards), -(-queries.count() // _QUERIES_PER_TASK)
        )
        task_queries = queries.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(self.shards - 1)))
        )
        query_task_id = _shard_id(F.col("part"), self.shards) * num_blocks + F.pmod(
            F.xxhash64("query_id", "vector"), F.lit(num_blocks)
        )
        task_queries = task_queries.select(
            query_task_id.alias("task"), "query_id", "vector"
        )
        node_task_ids = F.explode(
            F.sequence(
                F.col("shard") * num_blocks,
                F.col("shard") * num_blocks + num_blocks - 1,
            )
        )
        task_nodes = self.nodes.select(
            node_task_ids.alias("task"), "node", "digest", "vector", "links"
        )

        def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("node")
            query_indices = []
            node_indices = []
            scores = []
            if len(query_block) and len(shard):
                vectors = to_matrix(shard["vector"])
                neighbours = _build_undirected_adjacency(
                    shard["links"].combine_chunks()
                )
                for query_index, query in enumerate(to_matrix(query_block["vector"])):
                    nearest = _beam_search(
                        vectors, neighbours, query, max(beam, num_candidates)
                    )[:num_candidates]
                    query_indices += [query_index] * len(nearest)
                    node_indices += nearest.tolist()
                    scores += (vectors[nearest] * query).sum(axis=1).tolist()
            return pa.table(
                {
                    "query_id": query_block["query_id"].take(
                        pa.array(query_indices, pa.int64())
                    ),
                    "digest": shard["digest"].take(pa.array(node_indices, pa.int64())),
                    "score": pa.array(scores, pa.float64()),
                }
            )

        # Searches are compute-heavy relative to their input size, so their partitions must not be coalesced by size.
        task_queries, task_nodes = (
            df.repartition(self.shards * num_blocks, "task").groupBy("task")
            for df in (task_queries, task_nodes)
        )
        schema = "query_id long, digest struct<a long, b long>, score double"
        hits = task_queries.cogroup(task_nodes).applyInArrow(search_shard, schema)
        hits = hits.join(
            _top_k_per_key(self.rows, "digest", [F.col("vec_id")], num_candidates).drop(
                "rank"
            ),
            "digest",
        )
        hits = hits.filter("query_id != vec_id") if skip_own_id else hits
        best_hits = hits.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        ranked = _top_k_per_key(
            best_hits, "query_id", [F.desc("score"), F.col("vec_id")], k
        )
        return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame, id_col: str) -> DataFrame:
    rows = vectors.select(
        F.col(id_col).cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    return rows.filter(
        F.isnotnull(id_col) & is_finite & F.exists("vector", lambda value: value != 0)
    )


def _shard_id(bucket: Column, num_shards: int) -> Column:
    return F.size("vector").cast("long") * num_shards + bucket


def _top_k_per_key(
    df: DataFrame, key: str, order_by: list[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key with their ``rank``. Spark applies the limit per task before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _quantize(vector_col: str) -> Column:
    """Quantize a vector to int8 codes and a scale for the build's shuffles. Products of the codes are exact."""

    @F.arrow_udf("code binary, scale double")
    def quantize(vectors: pa.Array) -> pa.Array:
        rows = [vector.values.to_numpy() for vector in vectors]
        scales = [np.abs(row).max() for row in rows]
        codes = [
            np.rint(row / scale * 127).astype(np.int8).tobytes()
            for row, scale in zip(rows, scales)
        ]
        return pa.array(
            zip(codes, scales), pa.struct({"code": pa.binary(), "scale": pa.float64()})
        )

    return quantize(vector_col)


def _run_nn_descent_pass(graph: DataFrame, degree: int, pass_index: int) -> DataFrame:
    """Run a local join on every neighbourhood, then merge each node's candidates with its existing links."""
    neighbours = F.transform(
        "links",
        lambda link: F.col("node").bitwiseAND(~_INDEX_MASK)
        + link.bitwiseAND(_INDEX_MASK),
    )
    worst_link = F.coalesce(F.get("links", degree - 1), F.lit(_UNSCORED)).alias("bar")
    reverse_edges = graph.select(
        F.explode(F.array_append(neighbours, F.col("node"))).alias("centre"),
        "node",
        "coarse.*",
        worst_link,
    )
    forward_edges = graph.select(
        F.col("node").alias("centre"), F.explode(neighbours).alias("node")
    )
    neighbourhoods = reverse_edges.unionByName(
        forward_edges.join(graph.select("node", "coarse.*", worst_link), "node")
    )

    def run_local_joins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _generate_candidates(batch, seats=3 * degree)
            for batch in rebatch_by_key(batches, "centre", _ROWS_PER_BATCH)
        )

    partitioned = neighbourhoods.repartition("centre").sortWithinPartitions(
        "centre", F.xxhash64("centre", "node", F.lit(pass_index))
    )
    candidates = partitioned.mapInArrow(run_local_joins, "node long, links array<long>")
    top_links = F.slice(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("links"))), asc=False),
        1,
        degree,
    )
    merged = graph.unionByName(candidates, allowMissingColumns=True).groupBy("node")
    return merged.agg(
        F.first("coarse", ignorenulls=True).alias("coarse"), top_links.alias("links")
    )


def _generate_candidates(neighbourhoods: pa.RecordBatch, seats: int) -> pa.RecordBatch:
    """Score each neighbourhood's nodes pairwise, and return each node's top candidates that beat its worst link.

    A hub's neighbourhood is truncated to its first ``seats`` nodes. The order changes with each pass.
    """
    neighbourhoods = neighbourhoods.filter(
        run_start_mask(neighbourhoods["centre"].to_numpy())
        | run_start_mask(neighbourhoods["node"].to_numpy())
    )
    neighbourhoods = neighbourhoods.filter(
        index_within_run(neighbourhoods["centre"].to_numpy()) < seats
    )
    centre, node, scale, worst_link = (
        neighbourhoods[name].to_numpy() for name in ("centre", "node", "scale", "bar")
    )
    group_id = np.cumsum(run_start_mask(centre)) - 1
    position = index_within_run(centre)

    data, offsets = byte_view(neighbourhoods["code"])
    codes = np.zeros((len(node), np.diff(offsets).max()))
    codes[np.arange(codes.shape[1]) < np.diff(offsets)[:, None]] = data.view(np.int8)
    group_rows = np.full((group_id[-1] + 1, position.max() + 1), -1)
    group_rows[group_id, position] = np.arange(len(node))
    group_codes = codes[group_rows]
    peer_rows = group_rows[group_id]
    scores = (group_codes @ group_codes.transpose(0, 2, 1))[group_id, position] * (
        scale[:, None] * scale[peer_rows]
    ) + 0.0

    score_bits = scores.view(np.int64)
    links = (score_bits ^ (score_bits >> 63 & ~_UNSCORED)) & ~_INDEX_MASK | node[
        peer_rows
    ] & _INDEX_MASK
    links[(peer_rows < 0) | (node[peer_rows] == node[:, None])] = _UNSCORED
    links = np.sort(links, axis=1)[:, -_CANDIDATES_PER_LOCAL_JOIN:]
    is_better = links > worst_link[:, None]
    candidates = pa.record_batch(
        {
            "node": node,
            "links": list_array(
                sizes_to_offsets(is_better.sum(axis=1)), links[is_better]
            ),
        }
    )
    return candidates.filter(is_better.any(axis=1))


def _build_undirected_adjacency(links: pa.ListArray) -> list[np.ndarray]:
    """List each node's forward and reverse neighbours by index, plus the next node so that all are reachable."""
    indices = np.arange(len(links))
    source = np.repeat(indices, links.value_lengths())
    target = links.flatten().to_numpy() & _INDEX_MASK
    endpoints = np.concatenate([source, target, indices]), np.concatenate(
        [target, source, np.roll(indices, -1)]
    )
    edges = sorted_unique(endpoints[0] << _INDEX_BITS | endpoints[1])
    return np.split(
        edges & _INDEX_MASK, np.flatnonzero(run_start_mask(edges >> _INDEX_BITS))[1:]
    )


def _beam_search(
    vectors: np.ndarray, neighbours: list[np.ndarray], query: np.ndarray, beam: int
) -> np.ndarray:
    """Expand the top candidates until every node in the beam has been expanded. Return their indices, best first."""
    visited, expanded = np.zeros((2, len(vectors)), bool)
    candidates = np.zeros(0, np.int64)
    scores = np.zeros(0)
    reached = np.arange(0, len(vectors), max(1, len(vectors) // _EXPANSIONS_PER_STEP))
    while True:
        new_nodes = sorted_unique(reached[~visited[reached]])
        visited[new_nodes] = True
        candidates = np.concatenate([candidates, new_nodes])
        scores = np.concatenate([scores, vectors.take(new_nodes, axis=0) @ query])
        top_indices = np.lexsort([candidates, -scores])[:beam]
        candidates = candidates[top_indices]
        scores = scores[top_indices]
        frontier = candidates[~expanded[candidates]][:_EXPANSIONS_PER_STEP]
        if not len(frontier):
            return candidates
        expanded[frontier] = True
        reached = np.concatenate(
            [neighbours[node_index] for node_index in frontier.tolist()]
        )
