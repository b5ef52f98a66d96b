"""Cluster complaints into themes and compute descriptive statistics for each theme."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaintlake.functions.text import is_non_empty, words
from plaintlake.functions.times import utc_date, utc_month
from plaintlake.models.kmeans import Clusters
from plaintlake.operators.ordering import top_per_group
from plaintlake.retrieval.search import as_documents, lookup_join
from plaintlake.retrieval.vectors import pool_documents
from plaintlake.session import materialize

UNASSIGNED = -1


def describe_themes(
    textual: DataFrame,
    vectors: DataFrame,
    themes: int = 20,
    word_count: int = 8,
    example_count: int = 3,
) -> DataFrame:
    """Cluster complaints by their embeddings and return one row per theme.

    Each row has the theme's size, top product, distinctive words, the complaints nearest to its
    centroid, its monthly counts, and ``share_trend``: the change per month in its share of all complaints.
    Complaints without a usable vector go to ``UNASSIGNED``, so the sizes sum to the row count of ``textual``.
    """
    pooled = materialize(
        pool_documents(vectors).selectExpr("doc_id", "CAST(embedding AS array<float>)")
    )
    assignments = (
        Clusters.fit(pooled, themes)
        .assign(pooled)
        .selectExpr("doc_id", "cluster_id AS theme_id", "distance")
    )
    members = as_documents(textual, ["created_at", "product"]).join(
        assignments, "doc_id", "left"
    )
    members = materialize(members.fillna(UNASSIGNED, ["theme_id"]))
    texts = as_documents(textual, ["text"])
    total_count = members.count()
    trends = materialize(_monthly_trends(members))
    summaries = [
        trends,
        _top_products(members),
        _distinctive_words(
            members.join(texts, "doc_id"), trends, total_count, word_count
        ),
        _representative_complaints(members, texts, example_count),
    ]
    return reduce(
        lambda left, right: left.join(right, "theme_id", "left"), summaries
    ).select(
        "theme_id",
        "complaint_count",
        (F.col("complaint_count") / max(total_count, 1)).alias("complaint_share"),
        "leading_product",
        "telling_words",
        "typical_doc_ids",
        "typical_text",
        "monthly_counts",
        "peak_month",
        "share_trend",
    )


def _concat_ordered(value: Column | str, order_by: str) -> Column:
    sorted_pairs = F.sort_array(
        F.collect_list(F.named_struct(F.lit("order"), order_by, F.lit("value"), value))
    )
    return F.array_join(sorted_pairs["value"], ", ")


def _top_products(members: DataFrame) -> DataFrame:
    counts = (
        members.filter(is_non_empty(F.col("product")))
        .groupBy("theme_id", "product")
        .count()
    )
    top_product = F.min_by("product", F.struct(-F.col("count"), "product"))
    return counts.groupBy("theme_id").agg(top_product.alias("leading_product"))


def _distinctive_words(
    members: DataFrame, theme_sizes: DataFrame, total_count: int, word_count: int
) -> DataFrame:
    """Return each theme's most distinctive words, ranked by pointwise KL divergence from the whole corpus."""
    theme_freqs = (
        members.select(
            "theme_id", F.explode(F.array_distinct(words(F.col("text")))).alias("word")
        )
        .groupBy("theme_id", "word")
        .agg(F.count("*").alias("uses"))
    )
    corpus_freqs = theme_freqs.groupBy("word").agg(F.sum("uses").alias("all_uses"))
    share = F.col("uses") / F.col("complaint_count")
    score = share * F.log(share * total_count / F.col("all_uses"))
    # ``theme_sizes`` has one row per theme, so it is safe to broadcast.
    scored = (
        theme_freqs.join(corpus_freqs, "word")
        .join(F.broadcast(theme_sizes), "theme_id")
        .withColumn("merit", score)
    )
    top_words = top_per_group(
        scored, ["theme_id"], [F.desc("merit"), "word"], word_count, "place"
    )
    return top_words.groupBy("theme_id").agg(
        _concat_ordered("word", "place").alias("telling_words")
    )


def _representative_complaints(
    members: DataFrame, texts: DataFrame, example_count: int
) -> DataFrame:
    nearest = lookup_join(
        top_per_group(
            members, ["theme_id"], ["distance", "doc_id"], example_count, "place"
        ),
        texts,
    )
    return nearest.groupBy("theme_id").agg(
        _concat_ordered("doc_id", "place").alias("typical_doc_ids"),
        F.min_by("text", "place").alias("typical_text"),
    )


def _monthly_trends(members: DataFrame) -> DataFrame:
    """Return each theme's monthly counts and the least-squares slope of its share (0 in months without the theme)."""
    date = utc_date("month_start")
    monthly = materialize(
        members.groupBy("theme_id", utc_month("created_at").alias("month_start"))
        .agg(F.count("*").alias("complaints"))
        .withColumn("month_no", F.year(date) * 12 + F.month(date))
    )
    monthly_totals = monthly.groupBy("month_no").agg(
        F.sum("complaints").alias("all_complaints")
    )
    mean_month, sum_of_squares = monthly_totals.agg(
        F.avg("month_no"), F.var_pop("month_no") * F.count("*")
    ).first()
    sum_of_products = F.sum(
        (F.col("month_no") - (mean_month or 0))
        * F.col("complaints")
        / F.col("all_complaints")
    )
    label = F.format_string("%04d-%02d=%d", F.year(date), F.month(date), "complaints")
    return (
        monthly.join(monthly_totals, "month_no")
        .groupBy("theme_id")
        .agg(
            F.sum("complaints").alias("complaint_count"),
            _concat_ordered(label, "month_no").alias("monthly_counts"),
            F.max_by("month_start", F.struct("complaints", "month_no")).alias(
                "peak_month"
            ),
            F.try_divide(sum_of_products, F.lit(sum_of_squares or 0.0)).alias(
                "share_trend"
            ),
        )
    )
