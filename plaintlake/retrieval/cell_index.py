"""Inverted-file (IVF) index: vectors are grouped by nearest centroid, and each request probes only a few cells."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaintlake.functions.matrices import top_k_mask, from_matrix
from plaintlake.retrieval.cell_tree import MAX_FANOUT, CellTree
from plaintlake.retrieval.scoring import Blocks, Scorer, keep_top_k, rank_hits
from plaintlake.retrieval.search import find_nearest_chunks
from plaintlake.retrieval.vectors import (
    MATRIX,
    map_vectors,
    matrix_from_rows,
    matrix_to_rows,
    sample_unit_vectors,
)
from plaintlake.schemas import Schema
from plaintlake.session import materialize
from plaintlake.sources.lake import Lake
from plaintlake.sources.table import Partitioning

CELL_VECTORS = Schema(
    {
        "doc_id": "string",
        "chunk_id": "bigint",
        "embedding": "array<float>",
        "cell": "bigint",
    }
)

_CELLS_PER_PARTITION = 16
_TRIAL_REQUESTS, _TRIAL_HITS = 256, 20


class CellIndex:
    """Approximate nearest-neighbour index with exact scores. The probe count is tuned at build time."""

    def __init__(self, lake: Lake, name: str = "cell_index") -> None:
        partitioning = Partitioning(
            "cells",
            lambda: F.expr(f"cell div {_CELLS_PER_PARTITION}"),
            sort_by=("cell",),
        )
        self.vectors = lake.artifact(name, CELL_VECTORS, partitioning)

    def build(
        self, vectors: DataFrame, target_recall: float = 0.98, fanout: int = MAX_FANOUT
    ) -> None:
        """Rebuild the index from ``vectors`` and tune the probe count on them to reach ``target_recall``."""
        tree = CellTree.fit(vectors, math.isqrt(vectors.count()) + 1, fanout)
        chunks = vectors.select("doc_id", "chunk_id", "embedding")
        draft = self.vectors.draft(
            map_vectors(
                chunks,
                lambda unit_vectors: [tree.home(unit_vectors)],
                "cell bigint",
                keep=True,
            )
        )
        codebooks = [
            self.vectors.attach(matrix_to_rows(vectors.sparkSession, codebook))
            for codebook in tree.codebooks
        ]
        num_probes = _estimate_probes_for_recall(
            self.vectors.read(draft), tree, target_recall
        )
        self.vectors.replace(draft, {"probes": num_probes, "codebooks": codebooks})

    def search(
        self, requests: DataFrame, k: int = 10, num_probes: int | None = None
    ) -> DataFrame:
        """Return the top ``k`` chunks from each request's nearest cells.

        Falls back to a full scan for requests whose probed cells contain fewer than ``k`` chunks.
        """
        snapshot = self.vectors.snapshot()
        codebooks = [
            self.vectors.attachment(name, MATRIX)
            for name in snapshot.notes["codebooks"]
        ]
        tree, num_probes = (
            CellTree(tuple(map(matrix_from_rows, codebooks))),
            num_probes or snapshot.notes["probes"],
        )

        def find_nearest_cells(unit_vectors: np.ndarray) -> list:
            return [from_matrix(tree.nearest(unit_vectors, num_probes), np.int64)]

        valid_requests = requests.select("request_id", "embedding").dropna()
        routed_requests = materialize(
            map_vectors(
                valid_requests, find_nearest_cells, "cells array<bigint>", keep=True
            )
        )
        probed_cells = (
            routed_requests.select(F.explode("cells").alias("cell"))
            .agg(F.collect_set("cell"))
            .first()[0]
        )
        candidates = self.vectors.read(
            self.vectors.folders(
                {cell // _CELLS_PER_PARTITION for cell in probed_cells}
            )
        )
        candidates = candidates.filter(
            f"cell IN ({', '.join(map(str, probed_cells)) or 'NULL'})"
        )
        hits = materialize(
            rank_hits(
                Scorer(keep_top_k(k), _iter_cell_blocks).pairs(
                    candidates, routed_requests
                ),
                k,
            ).drop("cell")
        )
        complete_request_ids = hits.filter(F.col("hit_rank") == k).select("request_id")
        fallback_requests = valid_requests.join(
            complete_request_ids, "request_id", "left_anti"
        )
        if fallback_requests.isEmpty():
            return hits
        fallback_hits = find_nearest_chunks(
            self.vectors.read(snapshot.folders).drop("cell"), fallback_requests, k
        )
        return hits.join(complete_request_ids, "request_id", "left_semi").unionByName(
            fallback_hits
        )


def _iter_cell_blocks(requests: pa.Table, chunks: pa.RecordBatch) -> Blocks:
    """Pair the chunks of each cell with the requests that probe it."""
    probed_cells = requests["cells"].combine_chunks()
    cells = probed_cells.flatten().to_numpy()
    request_indices = probed_cells.value_parent_indices().to_numpy()
    for cell in np.intersect1d(chunks["cell"].to_numpy(), cells):
        yield request_indices[cells == cell], chunks.filter(
            pc.equal(chunks["cell"], cell)
        )


def _estimate_probes_for_recall(
    indexed_vectors: DataFrame, tree: CellTree, target_recall: float
) -> int:
    """Estimate the probe count needed to reach ``target_recall``, using sampled vectors as queries.

    Self-matches and exact duplicates are excluded from the ground truth.
    """
    sample_vectors = sample_unit_vectors(indexed_vectors, _TRIAL_REQUESTS)
    num_probes = 1
    if len(sample_vectors):
        scorer = Scorer(
            lambda _requests, _chunks, scores: top_k_mask(
                np.where(scores < 1, scores, -np.inf), _TRIAL_HITS
            )
        )
        requests = matrix_to_rows(indexed_vectors.sparkSession, sample_vectors).toDF(
            "request_id", "embedding"
        )
        ground_truth = rank_hits(
            scorer.pairs(indexed_vectors, requests), _TRIAL_HITS
        ).toArrow()
        request_ids = ground_truth["request_id"].to_numpy()
        neighbour_cells = ground_truth["cell"].to_numpy()
        while (
            tree.nearest(sample_vectors, num_probes)[request_ids]
            == neighbour_cells[:, None]
        ).sum() < target_recall * len(neighbour_cells):
            num_probes = math.ceil(1.25 * num_probes)
    return num_probes
