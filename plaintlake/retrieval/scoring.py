"""Partition-local scoring of search requests against stored vectors.

The vectors are the large side, so they are never shuffled: a bounded page of requests is broadcast, each
task scores its own rows by matrix multiplication, and only the pairs that pass the score filter are emitted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plaintlake.functions.matrices import (
    top_k_mask,
    slice_batches,
    round_scores,
    to_matrix,
    unit_rows,
)
from plaintlake.operators.ordering import number_rows, top_per_group
from plaintlake.retrieval.encoders import ArrowEncodeFn, defer_encoding
from plaintlake.session import materialize, limit_arrow_batch_size

# About 30 MB of requests at 384 floats each. Larger request sets are paginated.
REQUEST_PAGE_SIZE = 20_000
_REQUEST_BATCH_SIZE = 128
_CHUNK_BATCH_SIZE = 2048

ScoreFilter = Callable[[pa.Table, pa.RecordBatch, np.ndarray], np.ndarray]
Blocks = Iterator[tuple[np.ndarray, pa.RecordBatch]]


def _iter_single_block(requests: pa.Table, chunks: pa.RecordBatch) -> Blocks:
    yield np.arange(requests.num_rows), chunks


@dataclass(frozen=True)
class Scorer:
    """Computes cosine similarity in double precision, rounded to six decimals. Zero vectors score 0.

    ``keep`` takes requests, chunks sorted by key and their scores, and returns a mask of the pairs to emit.
    ``blocks`` pairs request indices with the chunks of a batch; the default is all pairs. ``decode`` converts
    the stored ``embedding`` column to a matrix. ``already_unit`` skips normalization.
    """

    keep: ScoreFilter
    blocks: Callable[[pa.Table, pa.RecordBatch], Blocks] = _iter_single_block
    decode: Callable[[pa.Array], np.ndarray] = to_matrix
    already_unit: bool = False

    def pairs(
        self, vectors: DataFrame, requests: DataFrame, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Return the request-chunk pairs that pass the ``keep`` filter.

        The output has the given ``columns`` of ``vectors`` except ``embedding``, then ``request_id`` and ``score``.
        Requests without an embedding are skipped.
        """
        vectors, load_encoder = defer_encoding(vectors)
        vectors, requests = vectors.select(*columns), requests.filter(
            "embedding IS NOT NULL"
        )
        schema = StructType(
            [*vectors.drop("embedding").schema, requests.schema["request_id"]]
        ).add("score", "double")

        def score_page(page: pa.Table) -> DataFrame:
            broadcast_page = vectors.sparkSession.sparkContext.broadcast(
                page.combine_chunks()
            )
            return limit_arrow_batch_size(vectors).mapInArrow(
                lambda batches: self._score(
                    broadcast_page.value, batches, load_encoder()
                ),
                schema,
            )

        first_page = requests.limit(REQUEST_PAGE_SIZE + 1).toArrow()
        if first_page.num_rows <= REQUEST_PAGE_SIZE:
            return score_page(first_page)
        numbered_requests = number_rows(requests, ["request_id"], "_place")
        pages = (
            numbered_requests.filter(
                F.col("_place").between(start, start + REQUEST_PAGE_SIZE - 1)
            ).toArrow()
            for start in range(0, numbered_requests.count(), REQUEST_PAGE_SIZE)
        )
        return reduce(
            DataFrame.union, [materialize(score_page(page)) for page in pages]
        )

    def _score(
        self,
        requests: pa.Table,
        batches: Iterator[pa.RecordBatch],
        encode_fn: ArrowEncodeFn,
    ) -> Iterator[pa.RecordBatch]:
        normalize = np.asarray if self.already_unit else unit_rows
        query_matrix = normalize(to_matrix(requests["embedding"]))
        requests = requests.drop_columns("embedding")
        for batch in slice_batches(batches, _CHUNK_BATCH_SIZE):
            sorted_batch = batch.sort_by(
                [("doc_id", "ascending"), ("chunk_id", "ascending")]
            )
            for request_indices, block in self.blocks(requests, sorted_batch):
                chunk_matrix = normalize(self.decode(encode_fn(block["embedding"])))
                chunks = block.drop_columns("embedding")
                for start in range(0, len(request_indices), _REQUEST_BATCH_SIZE):
                    batch_indices = request_indices[start : start + _REQUEST_BATCH_SIZE]
                    scores = round_scores(query_matrix[batch_indices] @ chunk_matrix.T)
                    row_indices, col_indices = np.nonzero(
                        self.keep(requests.take(batch_indices), chunks, scores)
                    )
                    matches = chunks.take(col_indices)
                    matches = matches.append_column(
                        "request_id",
                        requests["request_id"]
                        .take(batch_indices[row_indices])
                        .combine_chunks(),
                    )
                    yield matches.append_column(
                        "score", scores[row_indices, col_indices]
                    )


def keep_top_k(k: int) -> ScoreFilter:
    """Keep each request's top ``k`` chunks per batch. Their union always contains the global top ``k``."""
    return lambda requests, chunks, scores: top_k_mask(scores, k)


def keep_min_score(threshold: float) -> ScoreFilter:
    """Keep every pair that scores at least ``threshold``."""
    return lambda requests, chunks, scores: scores >= threshold


def rank_hits(pairs: DataFrame, k: int) -> DataFrame:
    """Return each request's top ``k`` pairs with ``hit_rank``. Ties go to the lowest ``doc_id``, then ``chunk_id``."""
    ranked = top_per_group(
        pairs, ["request_id"], [F.desc("score"), "doc_id", "chunk_id"], k, "hit_rank"
    )
    leading_columns = ["request_id", "hit_rank", "doc_id", "chunk_id", "score"]
    return ranked.select(
        *leading_columns,
        *[column for column in ranked.columns if column not in leading_columns],
    )
