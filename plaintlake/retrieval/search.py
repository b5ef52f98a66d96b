"""Exact similarity search and post-processing of search hits.

``vectors`` has ``doc_id``, ``chunk_id`` and ``embedding``; any other column is passed through to the hits.
``requests`` has ``request_id`` and ``embedding``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaintlake.functions.matrices import (
    top_k_mask,
    find_run_starts,
    round_scores,
    to_matrix,
    unit_rows,
)
from plaintlake.functions.times import utc_month
from plaintlake.operators.skew import broadcast_if_small
from plaintlake.retrieval.chunking import Chunking
from plaintlake.retrieval.encoders import Encoder, embed
from plaintlake.retrieval.scoring import Scorer, keep_top_k, keep_min_score, rank_hits
from plaintlake.retrieval.vectors import drop_zero_vectors
from plaintlake.schemas import Schema
from plaintlake.session import materialize

HIT_METADATA = ("feedback_id", "created_at", "company", "product", "issue")

FILTERABLE_VECTORS = Schema(
    {
        "doc_id": "string",
        "chunk_id": "bigint",
        "embedding": "array<float>",
        "created_at": "timestamp",
        "company": "string",
        "product": "string",
    }
)

_VECTOR_COLUMNS = ("doc_id", "chunk_id", "embedding")


def as_documents(silver_df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Select ``columns`` from silver, with ``feedback_key`` aliased to ``doc_id``, the join key for chunks."""
    return silver_df.select(F.col("feedback_key").alias("doc_id"), *columns)


def find_nearest_chunks(
    vectors: DataFrame,
    requests: DataFrame,
    k: int = 10,
    already_unit: bool = False,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Return each request's exact ``k`` nearest chunks by cosine similarity, or inner product if ``already_unit``.

    Only the given ``columns`` of ``vectors`` are read.
    """
    scorer = Scorer(keep_top_k(k), already_unit=already_unit)
    return rank_hits(
        scorer.pairs(vectors, requests.select("request_id", "embedding"), columns), k
    )


def lookup_join(
    hits: DataFrame, lookup_df: DataFrame, on: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Left join a small set of hits to a large ``lookup_df``, prefiltered so that only matching rows are shuffled."""
    hits = materialize(hits)
    matched_df = lookup_df.join(
        broadcast_if_small(hits.select(*on)), list(on), "left_semi"
    )
    lookup_columns = [column for column in lookup_df.columns if column not in on]
    return hits.join(matched_df, list(on), "left").select(
        *hits.columns, *lookup_columns
    )


def similarity_search(
    vectors: DataFrame, requests: DataFrame, textual_df: DataFrame, k: int = 10
) -> DataFrame:
    """Run ``find_nearest_chunks`` and add complaint metadata. Chunks with no match in silver are still ranked."""
    return lookup_join(
        find_nearest_chunks(vectors, requests, k),
        as_documents(textual_df, HIT_METADATA),
    )


def encode_questions(requests: DataFrame, encoder: Encoder) -> DataFrame:
    """Embed each request's ``query_text``, dropping requests that encode to a zero vector."""
    encoded = embed(
        requests.select("request_id", "query_text").dropna(), "query_text", encoder
    )
    return drop_zero_vectors(materialize(encoded.drop("query_text")))


def search_texts(
    documents: DataFrame,
    requests: DataFrame,
    encoder: Encoder,
    k: int,
    chunking: Chunking = Chunking(),
) -> DataFrame:
    """Chunk and embed each document's ``body`` and run ``find_nearest_chunks``, for ad hoc search without an index."""
    chunks = embed(chunking.split(documents), "chunk_text", encoder)
    columns = chunks.drop("chunk_text", "chunk_chars", "start_offset").columns
    return find_nearest_chunks(chunks, requests, k, already_unit=True, columns=columns)


def filterable_vectors(vectors: DataFrame, textual_df: DataFrame) -> DataFrame:
    """Inner join chunks to silver to add the filter columns. Store the result to avoid repeating the join."""
    return vectors.join(
        broadcast_if_small(
            as_documents(textual_df, ["created_at", "company", "product"])
        ),
        "doc_id",
    )


def filtered_search(
    vectors: DataFrame, requests: DataFrame, k: int = 10, already_unit: bool = False
) -> DataFrame:
    """Return each request's ``k`` nearest chunks, applying its metadata filters before ranking.

    ``vectors`` also has ``company``, ``product`` and ``created_at``. A request may set ``company``,
    ``product``, ``created_from`` and ``created_before``; a null value fails a filter that is set.
    """

    def mask_filtered_top_k(
        request_batch: pa.Table, chunks: pa.RecordBatch, scores: np.ndarray
    ) -> np.ndarray:
        return top_k_mask(
            np.where(_build_filter_mask(request_batch, chunks), scores, -np.inf), k
        )

    requests = requests.select(
        "request_id",
        "embedding",
        "company",
        "product",
        "created_from",
        "created_before",
    )
    return rank_hits(
        Scorer(mask_filtered_top_k, already_unit=already_unit).pairs(vectors, requests),
        k,
    )


def _build_filter_mask(requests: pa.Table, chunks: pa.RecordBatch) -> np.ndarray:
    def get_bound(column: str, default: int) -> np.ndarray:
        return requests[column].cast(pa.int64()).fill_null(default).to_numpy()[:, None]

    created_at = chunks["created_at"].cast(pa.int64()).to_numpy()
    int64_limits = np.iinfo(np.int64)
    mask = (created_at >= get_bound("created_from", int64_limits.min)) & (
        created_at < get_bound("created_before", int64_limits.max)
    )
    for column in ("company", "product"):
        filter_values = pc.unique(requests[column].drop_null())
        filter_codes = (
            pc.index_in(requests[column], filter_values)
            .fill_null(-1)
            .to_numpy()[:, None]
        )
        mask &= (filter_codes < 0) | (
            filter_codes
            == pc.index_in(chunks[column], filter_values).fill_null(-1).to_numpy()
        )
    return mask


def find_top_documents(
    vectors: DataFrame, requests: DataFrame, k: int = 10, already_unit: bool = False
) -> DataFrame:
    """Return each request's top ``k`` documents by best chunk score, so that no document dominates the results.

    A document in the global top ``k`` is also in the top ``k`` of the batch that contains its best chunk, so
    pruning per batch is exact.
    """

    def mask_top_documents(
        request_batch: pa.Table, chunks: pa.RecordBatch, scores: np.ndarray
    ) -> np.ndarray:
        doc_starts = find_run_starts(chunks["doc_id"])
        chunk_indices = np.arange(chunks.num_rows)
        doc_scores = np.maximum.reduceat(scores, doc_starts, axis=1)
        is_best = scores == np.repeat(
            doc_scores, np.diff(doc_starts, append=len(chunk_indices)), axis=1
        )
        best_chunk_indices = np.minimum.reduceat(
            np.where(is_best, chunk_indices, len(chunk_indices)), doc_starts, axis=1
        )
        mask = np.zeros(scores.shape, bool)
        np.put_along_axis(mask, best_chunk_indices, top_k_mask(doc_scores, k), axis=1)
        return mask

    scorer = Scorer(mask_top_documents, already_unit=already_unit)
    pairs = scorer.pairs(
        vectors, requests.select("request_id", "embedding"), _VECTOR_COLUMNS
    )
    best_chunks = pairs.groupBy("request_id", "doc_id").agg(
        F.max("score").alias("score"), best_chunk_id_agg("score", "chunk_id")
    )
    return rank_hits(best_chunks, k)


def best_chunk_id_agg(score_column: str, chunk_id_column: str) -> Column:
    """Build an aggregate that returns the id of the highest-scoring chunk, breaking ties by lowest id."""
    return F.min_by(
        chunk_id_column, F.struct(-F.col(score_column), chunk_id_column)
    ).alias(chunk_id_column)


def find_matching_documents(
    vectors: DataFrame, requests: DataFrame, threshold: float
) -> DataFrame:
    """Count the chunks scoring at least ``threshold`` per request and document, and report the best one."""
    pairs = Scorer(keep_min_score(threshold)).pairs(
        _select_vector_columns(vectors), requests.select("request_id", "embedding")
    )
    return pairs.groupBy("request_id", "doc_id").agg(
        F.count("*").alias("matching_chunks"),
        F.max("score").alias("best_score"),
        best_chunk_id_agg("score", "chunk_id").alias("best_chunk_id"),
    )


def count_matches_by_month_and_product(
    vectors: DataFrame,
    requests: DataFrame,
    textual_df: DataFrame,
    threshold: float = 0.7,
) -> DataFrame:
    """Count all complaints similar to each request, by month and product."""
    documents = as_documents(
        textual_df, [utc_month("created_at").alias("month_start"), "product"]
    )
    return (
        find_matching_documents(vectors, requests, threshold)
        .join(documents, "doc_id")
        .groupBy("request_id", "month_start", "product")
        .agg(F.count("*").alias("match_count"), F.max("best_score").alias("best_score"))
    )


def build_context_passages(
    hits: DataFrame, textual_df: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Reconstruct the text of each hit, merging consecutive chunks into one ``passage``.

    Hits whose document or chunk is missing from silver are dropped.
    """
    hits = hits.select("request_id", "doc_id", "chunk_id", "score")
    hits_with_text = lookup_join(
        hits, as_documents(textual_df, ["feedback_id", "text"])
    )
    text, chunk_id = F.col("text"), F.col("chunk_id")
    valid_hits = hits_with_text.filter(
        (chunk_id >= 0) & (chunk_id < chunking.count(text))
    )
    run_id = chunk_id - F.row_number().over(
        Window.partitionBy("request_id", "doc_id").orderBy(chunk_id)
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct(chunk_id, text)))["text"]
    non_overlap_start = chunking.overlap + 1
    trimmed_texts = F.transform(
        sorted_texts,
        lambda chunk_text, index: F.substr(
            chunk_text, F.when(index == 0, 1).otherwise(non_overlap_start)
        ),
    )
    return (
        valid_hits.withColumn("text", chunking.span(text, chunk_id, chunk_id))
        .withColumn("run", run_id)
        .groupBy("request_id", "doc_id", "run")
        .agg(
            F.min(chunk_id).alias("first_chunk_id"),
            F.max(chunk_id).alias("last_chunk_id"),
            F.max("score").alias("best_score"),
            F.max("feedback_id").alias("feedback_id"),
            F.array_join(trimmed_texts, "").alias("passage"),
        )
        .drop("run")
    )


def diversified_search(
    vectors: DataFrame, requests: DataFrame, k: int = 10, num_candidates: int = 50
) -> DataFrame:
    """Rerank each request's ``num_candidates`` nearest chunks for relevance and diversity, and return the top ``k``.

    Uses maximal marginal relevance (Carbonell and Goldstein, 1998): each step selects the chunk with the highest
    score minus ``redundancy``, its maximum similarity to an already selected chunk.
    """

    def rerank_mmr(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("chunk_id", "ascending")])
        unit_vectors = unit_rows(to_matrix(group["embedding"]))
        scores = group["score"].to_numpy()
        similarity = round_scores(unit_vectors @ unit_vectors.T)
        selected_indices, redundancies = [], []
        for _ in range(min(k, len(scores))):
            redundancy = (
                similarity[selected_indices].max(axis=0)
                if selected_indices
                else np.zeros(len(scores))
            )
            mmr_scores = round_scores(scores - redundancy)
            mmr_scores[selected_indices] = -np.inf
            selected_indices.append(int(mmr_scores.argmax()))
            redundancies.append(redundancy[selected_indices[-1]])
        selected_hits = group.select(
            ["request_id", "doc_id", "chunk_id", "score"]
        ).take(selected_indices)
        ranked = selected_hits.add_column(
            1, "hit_rank", [np.arange(1, len(selected_indices) + 1)]
        )
        return ranked.append_column("redundancy", [redundancies])

    vectors = _select_vector_columns(vectors)
    candidates = lookup_join(
        find_nearest_chunks(vectors, requests, num_candidates),
        vectors,
        on=("doc_id", "chunk_id"),
    )
    schema = candidates.drop("embedding").schema.add("redundancy", "double")
    return candidates.groupBy("request_id").applyInArrow(rerank_mmr, schema)


def _select_vector_columns(vectors: DataFrame) -> DataFrame:
    return vectors.select(*_VECTOR_COLUMNS)
