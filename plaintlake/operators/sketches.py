"""Single-pass approximate aggregations using fixed-size sketches that merge map-side."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaintlake.functions.text import has_narrative, is_non_empty
from plaintlake.functions.times import utc_month
from plaintlake.schemas import Schema

USER_SKETCHES = Schema(
    {
        "product": "string",
        "month_start": "timestamp",
        "feedback_count": "bigint",
        "users": "binary",
    }
)

# Per-task sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 256


def sketch_users(feedback: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of users per product and month. Relative error is about 0.8% by default."""
    # Add a prefix so empty-string IDs are counted; the sketch would otherwise skip them.
    prefixed_user_id = F.concat(F.lit("#"), "user_id")
    return feedback.groupBy(
        "product", utc_month("created_at").alias("month_start")
    ).agg(
        F.count("*").alias("feedback_count"),
        F.hll_sketch_agg(prefixed_user_id, log2_registers).alias("users"),
    )


def distinct_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per product and month, and per product overall (null ``month_start``)."""
    grouped = sketches.groupingSets(
        [["product", "month_start"], ["product"]], "product", "month_start"
    )
    return grouped.agg(
        F.sum("feedback_count").alias("feedback_count"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("distinct_users"),
    )


def narrative_length_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p90 and p99 narrative length per product, with rank error at most 1 / ``accuracy``."""
    narrative = F.col("consumer_complaint_narrative")
    length = F.length(narrative).cast("bigint")
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        length, [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        staged.filter(has_narrative(narrative))
        .groupBy("product")
        .agg(
            F.count("*").alias("narrative_count"),
            *[
                quantiles[i].alias(f"p{percentile}_chars")
                for i, percentile in enumerate(percentiles)
            ],
            F.max(length).alias("max_chars"),
        )
    )


def frequent_company_issues(
    staged: DataFrame, min_support: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find all (company, issue) pairs in at least a ``min_support`` fraction of rows, using a frequent-items sketch.

    Counts are never underestimated, and are overestimated by at most ``max_error`` times the row count.
    """
    top_k = math.ceil(1 / (min_support - max_error))
    max_tracked = math.ceil(4 / max_error)
    non_empty = staged.filter(
        is_non_empty(F.col("company")) & is_non_empty(F.col("issue"))
    )
    partial_sketches = (
        non_empty.select(
            F.to_json(F.array("company", "issue")).alias("pair"),
            F.spark_partition_id().alias("task"),
        )
        .groupBy(F.col("task") % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(pair, {max_tracked})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # approx_top_k_combine fails on empty input; grouping by a constant skips it when there are no rows.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
        ).alias("top"),
        F.sum("rows").alias("total_rows"),
    )
    pair = F.from_json("item", "array<string>")
    return (
        merged.select(F.inline("top"), "total_rows")
        .filter(
            F.col("count")
            >= F.col("total_rows") * F.lit(min_support).cast("decimal(12,10)")
        )
        .select(
            pair[0].alias("company"),
            pair[1].alias("issue"),
            F.col("count").alias("estimated_count"),
            "total_rows",
        )
    )
