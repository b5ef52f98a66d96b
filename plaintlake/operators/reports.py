"""Business reports. Each aggregates first, so windows and joins run on counts rather than individual complaints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaintlake import schemas
from plaintlake.functions.text import fingerprint, has_narrative, is_non_empty
from plaintlake.functions.times import utc_epoch_day, utc_month
from plaintlake.operators.ordering import number_rows, top_per_group


def company_scorecard(staged: DataFrame) -> DataFrame:
    """Return each company's complaint count, volume rank, narrative share, timely response rate and dispute rate.

    Identical rows are deduplicated by hash, which avoids shuffling the narrative text.
    """

    def yes_no_to_int(column: str) -> Column:
        return F.when(F.col(column) == "Yes", 1).when(F.col(column) == "No", 0)

    complaints = staged.select(
        fingerprint(*schemas.STAGING_COLUMNS),
        "company",
        has_narrative(F.col("consumer_complaint_narrative"))
        .cast("int")
        .alias("narrated"),
        yes_no_to_int("timely_response").alias("timely"),
        yes_no_to_int("consumer_disputed").alias("disputed"),
    ).distinct()
    companies = complaints.groupBy("company").agg(
        F.count("*").alias("complaint_count"),
        F.avg("narrated").alias("narrative_share"),
        F.avg("timely").alias("timely_rate"),
        F.avg("disputed").alias("dispute_rate"),
    )
    numbered = number_rows(
        companies, [F.desc("complaint_count"), "company"], "place", start=1
    )
    ranks = numbered.groupBy("complaint_count").agg(F.min("place").alias("volume_rank"))
    # Safe to broadcast: n complaints yield fewer than sqrt(2n) distinct counts, under 1.5 million for a trillion rows.
    return numbered.join(F.broadcast(ranks), "complaint_count").select(
        *companies.columns, "volume_rank"
    )


def product_issue_rollup(feedback: DataFrame) -> DataFrame:
    """Roll up counts by month, product and issue. ``depth`` is the number of grouping columns used in each row."""
    dimensions = ["month_start", "product", "issue"]
    totals = (
        feedback.withColumn("month_start", utc_month("created_at"))
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id()))
            .cast("bigint")
            .alias("depth"),
            F.count("*").alias("feedback_count"),
            F.count_if(F.col("kind") == schemas.TEXTUAL).alias("textual_count"),
            F.count_distinct("feedback_id").alias("complaint_count"),
        )
    )
    return totals.select(
        "depth", *dimensions, "feedback_count", "textual_count", "complaint_count"
    )


def top_issues(feedback: DataFrame, per_company: int = 3) -> DataFrame:
    """Return each company's most frequent issues, with their share of its complaints that have a non-empty issue."""
    with_issue = feedback.filter(
        is_non_empty(F.col("company")) & is_non_empty(F.col("issue"))
    )
    counts = with_issue.groupBy("company", "issue").agg(
        F.count("*").alias("feedback_count")
    )
    totals = counts.groupBy("company").agg(F.sum("feedback_count").alias("total"))
    top = top_per_group(
        counts,
        ["company"],
        [F.desc("feedback_count"), "issue"],
        per_company,
        "issue_rank",
    )
    return top.join(totals, "company").selectExpr(
        "company",
        "issue_rank",
        "issue",
        "feedback_count",
        "feedback_count / total AS company_share",
    )


def volume_spikes(
    counts: DataFrame, window_days: int = 28, factor: int = 3, min_count: int = 5
) -> DataFrame:
    """Flag daily product counts above ``factor`` times their mean over the preceding ``window_days`` calendar days.

    Days without complaints count as zero. Nothing is flagged until ``window_days`` days of history are available.
    """
    count = F.col("feedback_count")
    day_number = F.col("day_number")
    trailing_sum = F.col("trailing")
    counts = counts.select(
        "product", "day", count, utc_epoch_day("day").alias("day_number")
    )
    trailing_window = (
        Window.partitionBy("product").orderBy(day_number).rangeBetween(-window_days, -1)
    )
    has_full_window = day_number >= counts.agg(F.min(day_number)).scalar() + window_days
    return counts.withColumn(
        "trailing", F.coalesce(F.sum(count).over(trailing_window), F.lit(0))
    ).select(
        "product",
        "day",
        count,
        (trailing_sum / window_days).alias("trailing_mean"),
        (
            (count >= min_count)
            & (count * window_days > trailing_sum * factor)
            & has_full_window
        ).alias("is_spike"),
    )
