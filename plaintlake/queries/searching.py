"""Queries for vector search and complaint similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaintlake.contract import ColumnContract
from plaintlake.operators.skew import broadcast_if_small, repartition_to_cores
from plaintlake.plans import chains
from plaintlake.plans.index import ChunkIndex
from plaintlake.queries.inputs import inbox, create_scratch_lake, table, tables
from plaintlake.retrieval import related, search
from plaintlake.retrieval.cell_index import CellIndex
from plaintlake.retrieval.chunking import Chunking
from plaintlake.retrieval.encoders import HashingEncoder, embed
from plaintlake.retrieval.evaluation import judge_by_product
from plaintlake.retrieval.quantized import QuantizedIndex
from plaintlake.retrieval.vectors import drop_zero_vectors
from plaintlake.schemas import NONTEXTUAL, TEXTUAL
from plaintlake.session import materialize


def similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 10 nearest chunks per request, with complaint metadata."""
    return search.similarity_search(
        *tables(spark, data_dir, "chunk_vectors", "search_requests", "feedback_textual")
    )


def run_files_to_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index from the source files and return the top 10 chunks per text query."""
    index = ChunkIndex(create_scratch_lake(spark))
    contract = ColumnContract.bundled("strict")
    requests, arrivals = tables(spark, data_dir, "search_requests", "complaint_files")
    hits = chains.files_to_search(
        index, inbox(spark, data_dir), contract, requests, arrivals=arrivals
    )
    return hits.drop("company", "product", "issue")


def search_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 narrative chunks and the top 5 summary chunks per text query."""
    encoder = HashingEncoder()
    encoded_requests = search.encode_questions(
        table(spark, data_dir, "search_requests"), encoder
    )

    def search_feedback(kind: str, text_col: str) -> DataFrame:
        feedback = table(spark, data_dir, f"feedback_{kind}")
        documents = search.as_documents(
            feedback, ["feedback_id", F.col(text_col).alias("body")]
        )
        return search.search_texts(
            repartition_to_cores(documents), encoded_requests, encoder, k=5
        ).withColumn("kind", F.lit(kind))

    hits = search_feedback(TEXTUAL, "text").union(
        search_feedback(NONTEXTUAL, "synthetic_summary")
    )
    return hits.select(
        "request_id", "kind", "hit_rank", "doc_id", "chunk_id", "score", "feedback_id"
    )


def filtered_similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vectors with their filter columns and return the 10 nearest chunks matching each request's filters."""
    vectors, requests, textual = tables(
        spark, data_dir, "chunk_vectors", "search_requests", "feedback_textual"
    )
    vector_table = create_scratch_lake(spark).artifact(
        "filterable_vectors", search.FILTERABLE_VECTORS
    )
    vector_table.replace(search.filterable_vectors(vectors, textual))
    return search.filtered_search(vector_table.read(), requests)


def search_index_with_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index and return the top 10 chunks per text query that match the request's filters."""
    lake = create_scratch_lake(spark)
    ChunkIndex(lake).rebuild(table(spark, data_dir, "feedback_textual"))
    return ChunkIndex.as_stored(lake).search(
        table(spark, data_dir, "search_requests"), use_filters=True
    )


def evaluate_search_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retrieval quality of model embeddings and feature hashing for each request that specifies a product.

    A complaint counts as relevant if it is about the requested product.
    """
    vectors, requests, textual = tables(
        spark, data_dir, "chunk_vectors", "search_requests", "feedback_textual"
    )
    requests, encoder = requests.filter("product != ''"), HashingEncoder()
    documents = search.as_documents(
        textual.filter("text != ''"), ["product", F.col("text").alias("body")]
    )

    def semi_join_on_doc_id(left: DataFrame, right: DataFrame) -> DataFrame:
        """Keep rows with a match in ``right``. Anti-joining the few unmatched IDs avoids shuffling text and vectors."""
        unmatched_ids = materialize(
            left.select("doc_id").subtract(right.select("doc_id"))
        )
        return left.join(broadcast_if_small(unmatched_ids), "doc_id", "left_anti")

    vectors, documents = semi_join_on_doc_id(vectors, documents), semi_join_on_doc_id(
        documents, vectors
    )
    hashed_vectors = embed(
        Chunking().split(repartition_to_cores(documents)), "chunk_text", encoder
    )
    hits_by_encoder = {
        "model": search.find_top_documents(vectors, drop_zero_vectors(requests)),
        "stand_in": search.find_top_documents(
            hashed_vectors,
            search.encode_questions(requests, encoder),
            already_unit=True,
        ),
    }

    def evaluate_encoder(encoder_name: str) -> DataFrame:
        metrics = judge_by_product(hits_by_encoder[encoder_name], requests, documents)
        return metrics.select(
            "request_id", F.lit(encoder_name).alias("encoder"), *metrics.columns[1:]
        )

    return evaluate_encoder("model").union(evaluate_encoder("stand_in"))


def search_best_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 complaints per request, ranked by their highest-scoring chunk."""
    return search.find_top_documents(
        *tables(spark, data_dir, "chunk_vectors", "search_requests")
    )


def retrieve_context_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text passages covering each request's 10 nearest chunks."""
    vectors, requests, textual = tables(
        spark, data_dir, "chunk_vectors", "search_requests", "feedback_textual"
    )
    return search.build_context_passages(
        search.find_nearest_chunks(vectors, requests), textual
    )


def search_match_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all complaints similar to each request by month and product."""
    return search.count_matches_by_month_and_product(
        *tables(spark, data_dir, "chunk_vectors", "search_requests", "feedback_textual")
    )


def diversified_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 hits per request, balancing relevance and diversity."""
    return search.diversified_search(
        *tables(spark, data_dir, "chunk_vectors", "search_requests")
    )


def approx_similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted-file (IVF) index and return the approximate 10 nearest chunks per request."""
    index = CellIndex(create_scratch_lake(spark))
    index.build(table(spark, data_dir, "chunk_vectors"))
    return index.search(table(spark, data_dir, "search_requests"))


def compressed_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quantized index (96 bytes per vector) and return the top 10 chunks per request by estimated cosine."""
    index = QuantizedIndex(create_scratch_lake(spark))
    index.build(table(spark, data_dir, "chunk_vectors"))
    return index.search(table(spark, data_dir, "search_requests"))


def approx_related_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 5 nearest neighbours of each complaint, excluding itself."""
    return related.find_related_complaints(table(spark, data_dir, "chunk_vectors"))


def group_similar_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complaint to a near-duplicate group to identify form-letter campaigns."""
    return related.group_similar_documents(table(spark, data_dir, "chunk_vectors"))
