"""Reporting views over silver. Each is defined once in SQL and shared by the catalog and the DataFrame functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaintlake.functions.times import utc_day_sql

FEEDBACK_VIEW = """
    SELECT feedback_key, feedback_id, created_at, user_id, channel, rating, text, first_seen_at, last_seen_at, load_id
    FROM {textual}
"""

DAILY_COUNTS_VIEW = f"""
    SELECT {utc_day_sql("created_at")} AS day, count(*) AS feedback_count FROM {{feedback}} GROUP BY day ORDER BY day
"""

RATING_DISTRIBUTION_VIEW = "SELECT rating, count(*) AS n FROM {feedback} GROUP BY rating ORDER BY rating NULLS LAST"

DAILY_PRODUCT_COUNTS_VIEW = f"""
    SELECT {utc_day_sql("created_at")} AS day, product,
           count_if(narrated) AS textual_count, count_if(NOT narrated) AS nontextual_count, count(*) AS feedback_count
    FROM (SELECT created_at, product, true AS narrated FROM {{textual}}
          UNION ALL
          SELECT created_at, product, false FROM {{nontextual}})
    GROUP BY day, product
"""

RETRIEVAL_SOURCE_VIEW = """
    SELECT feedback_key, feedback_id, created_at, company, product, issue, text AS body FROM {textual}
"""


def silver_feedback(textual: DataFrame) -> DataFrame:
    """Return textual feedback without the category columns."""
    return textual.sparkSession.sql(FEEDBACK_VIEW, textual=textual)


def daily_counts(feedback: DataFrame) -> DataFrame:
    """Count rows per UTC day, oldest first. Days without rows are omitted."""
    return feedback.sparkSession.sql(DAILY_COUNTS_VIEW, feedback=feedback)


def rating_distribution(feedback: DataFrame) -> DataFrame:
    """Count rows per rating, in ascending rating order with nulls last."""
    return feedback.sparkSession.sql(RATING_DISTRIBUTION_VIEW, feedback=feedback)


def daily_product_counts(textual: DataFrame, nontextual: DataFrame) -> DataFrame:
    """Return textual, non-textual and total complaint counts per UTC day and product."""
    return textual.sparkSession.sql(
        DAILY_PRODUCT_COUNTS_VIEW, textual=textual, nontextual=nontextual
    )


def retrieval_source(textual: DataFrame) -> DataFrame:
    """Return the input to the search index: each narrative as ``body``, with its search result metadata."""
    return textual.sparkSession.sql(RETRIEVAL_SOURCE_VIEW, textual=textual)


def latest_counts(counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` rows (not days) of the daily product counts, numbered from 1 in ``place``."""
    latest = counts.orderBy(F.desc("day"), F.asc_nulls_last("product")).limit(limit)
    row_number = F.expr("row_number() OVER (ORDER BY day DESC, product NULLS LAST)")
    return latest.select(row_number.cast("bigint").alias("place"), *counts.columns)


def apply_count_deltas(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add each ``count`` in ``deltas`` to the daily product counts, returning the previous, added and new counts."""
    before = counts.selectExpr(
        "day", "product", "feedback_count AS before", "0 AS added"
    )
    added = deltas.select("day", "product", F.lit(0), "count")
    return (
        before.union(added)
        .groupBy("day", "product")
        .agg(F.sum("before").alias("count_before"), F.sum("added").alias("added_count"))
        .withColumn("feedback_count", F.col("count_before") + F.col("added_count"))
    )
