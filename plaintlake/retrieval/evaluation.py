"""Evaluate search results, treating a hit as relevant if it matches the request's product."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaintlake.retrieval.search import lookup_join


def judge_by_product(
    hits: DataFrame, requests: DataFrame, documents: DataFrame, k: int = 10
) -> DataFrame:
    """Compute ranking metrics for each request's top ``k`` hits. Documents with its ``product`` count as relevant.

    ``reciprocal_rank`` is 1 over the first relevant hit's rank, or 0. ``ndcg`` is the normalised discounted cumulative
    gain, or null if no document is relevant. Requests without hits are still included.
    """
    request_products = requests.select("request_id", "product")
    relevant_counts = documents.groupBy("product").agg(
        F.count("*").alias("relevant_documents")
    )
    hit_products = lookup_join(
        hits.select("request_id", "hit_rank", "doc_id"),
        documents.selectExpr("doc_id", "product AS found"),
    )
    relevant_rank = F.when(F.col("found") == F.col("product"), F.col("hit_rank"))
    per_request = (
        request_products.join(hit_products, "request_id", "left")
        .groupBy("request_id", "product")
        .agg(
            F.count("hit_rank").alias("hit_count"),
            F.sort_array(F.collect_list(relevant_rank)).alias("ranks"),
        )
        .join(relevant_counts, "product", "left")
        .fillna(0, ["relevant_documents"])
    )
    dcg = F.aggregate("ranks", F.lit(0.0), lambda acc, rank: acc + 1 / F.log2(rank + 1))
    ideal_dcg = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    return per_request.select(
        "request_id",
        "relevant_documents",
        "hit_count",
        F.size("ranks").cast("bigint").alias("relevant_hits"),
        F.coalesce(1 / F.get("ranks", 0), F.lit(0.0)).alias("reciprocal_rank"),
        (
            dcg
            / F.get(ideal_dcg, F.least("relevant_documents", F.lit(k)).cast("int") - 1)
        ).alias("ndcg"),
    )
