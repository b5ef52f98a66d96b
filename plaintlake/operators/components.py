"""Distributed connected components for graphs that are too large for one machine.

Implements the alternating large-star / small-star algorithm (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014), which needs a logarithmic number of iterations regardless of graph diameter.
Each task also contracts the edges in its own partition, which eliminates most of those iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaintlake.operators.skew import with_group_values
from plaintlake.session import materialize

# Number of Arrow batches of edges that a task contracts at a time, which bounds its memory usage.
_BATCHES_AT_ONCE = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component`` (minimum reachable node), given edges in string columns ``a`` and ``b``.

    The minimum node of each component has no row of its own.
    """
    links = materialize(_contract_edges(edges.select("a", "b").filter("a != b")))
    while not _is_star_forest(links):
        links = materialize(
            _contract_edges(_small_star(materialize(_large_star(links))))
        )
    return links.toDF("node", "component")


def local_connected_components(
    size: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum reachable node for each of the nodes 0 to ``size`` - 1, given in-memory edges."""
    root = np.arange(size)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
        src, dst = root[src], root[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return root


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars, preserving connectivity. Every output edge has ``a`` > ``b``."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _BATCHES_AT_ONCE):
            table = pa.Table.from_batches(batch_group)
            nodes = pc.unique(
                pa.chunked_array([*table["a"].chunks, *table["b"].chunks])
            ).sort()
            root = local_connected_components(
                len(nodes),
                *[pc.index_in(table[column], nodes).to_numpy() for column in "ab"],
            )
            leaves = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                {"a": nodes.take(leaves), "b": nodes.take(root[leaves])}
            )

    return edges.mapInArrow(contract_partition, "a string, b string")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, including itself."""
    bidirectional = links.union(links.select("b", "a"))
    with_min = with_group_values(
        bidirectional, ["b"], [F.min("a").alias("least")], spread_by="a"
    )
    return with_min.filter("a > b").select("a", F.least("b", "least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min = with_group_values(
        links, ["a"], [F.min("b").alias("least")], spread_by="b"
    )
    src = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
    return with_min.select(src.alias("a"), F.col("least").alias("b")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child node (column ``a``) appears in exactly one edge."""
    endpoints = links.selectExpr(
        "inline(array(struct(a AS node, true AS hangs), struct(b AS node, false AS hangs)))"
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("links")
    )
    return degrees.filter("hangs AND links > 1").isEmpty()
