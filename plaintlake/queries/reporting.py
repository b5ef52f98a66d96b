"""Queries that publish the gold layer and build reports from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaintlake.contract import ColumnContract
from plaintlake.functions.times import utc_day
from plaintlake.operators import gold, reports, sketches
from plaintlake.operators.silver import latest_successful_load
from plaintlake.plans import chains, publish
from plaintlake.plans.index import ChunkIndex
from plaintlake.queries.inputs import (
    feedback,
    inbox,
    create_lake_with_tables,
    create_scratch_lake,
    read_silver_tables,
    table,
    tables,
)


def publish_gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reporting views, then query each by name and return its size."""
    lake = create_lake_with_tables(
        spark, data_dir, "feedback_textual", "feedback_nontextual"
    )
    publish.publish_views(lake)
    return publish.view_sizes(lake)


def run_files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the source files through bronze and silver and return the daily product counts."""
    contract = ColumnContract.bundled("lenient")
    arrivals = table(spark, data_dir, "complaint_files")
    return chains.files_to_gold(
        create_scratch_lake(spark), inbox(spark, data_dir), contract, arrivals
    )


def run_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update an existing lake from the inbox and return before/after complaint and chunk counts by day and product."""
    lake = create_lake_with_tables(
        spark,
        data_dir,
        "load_audit",
        "bronze_feedback",
        "feedback_textual",
        "feedback_nontextual",
    )

    def read_counts(complaint_count_col: str, chunk_count_col: str) -> DataFrame:
        counts = lake.stored_counts.read().select(
            "day", "product", F.col("feedback_count").alias(complaint_count_col)
        )
        chunks = lake.chunk_index.read().select(
            utc_day("created_at").alias("day"),
            "product",
            F.lit(1).alias(chunk_count_col),
        )
        return counts.unionByName(chunks, allowMissingColumns=True)

    publish.catch_up_counts(lake)
    ChunkIndex(lake).rebuild()
    counts_before = read_counts("count_before", "chunks_before")
    contract = ColumnContract.bundled("strict")
    arrivals = table(spark, data_dir, "complaint_files")
    chains.update_store(
        lake, inbox(spark, data_dir), contract, arrivals, skip_promoted=False
    )
    combined_counts = counts_before.unionByName(
        read_counts("feedback_count", "chunk_count"), allowMissingColumns=True
    ).fillna(0)
    columns = ["count_before", "feedback_count", "chunks_before", "chunk_count"]
    return combined_counts.groupBy("day", "product").agg(
        *[F.sum(column).alias(column) for column in columns]
    )


def silver_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return textual feedback without its category columns, as used for the daily counts and rating distribution."""
    return gold.silver_feedback(table(spark, data_dir, "feedback_textual"))


def retrieval_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source documents for the search index."""
    return gold.retrieval_source(table(spark, data_dir, "feedback_textual"))


def feedback_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints with a narrative by day."""
    return gold.daily_counts(silver_feedback(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints with a narrative by rating."""
    return gold.rating_distribution(silver_feedback(spark, data_dir))


def daily_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all complaints by day and product."""
    return gold.daily_product_counts(*read_silver_tables(spark, data_dir)).select(
        "day", "product", "feedback_count"
    )


def recent_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most recent rows of the daily product counts."""
    return gold.latest_counts(daily_product_counts(spark, data_dir))


def refresh_gold_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily product counts, apply the latest load incrementally, and return the counts before and after."""
    counts_table = create_scratch_lake(spark).stored_counts
    audit, bronze = tables(spark, data_dir, "load_audit", "bronze_feedback")
    publish.rebuild_counts(counts_table, feedback(spark, data_dir))
    publish.refresh_counts(
        counts_table, bronze, latest_successful_load(audit), feedback(spark, data_dir)
    )
    return counts_table.read()


def company_response_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare companies by complaint volume, narrative share, timely response rate and dispute rate."""
    return reports.company_scorecard(table(spark, data_dir, "staged_complaints"))


def product_issue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints by month, product and issue, with subtotals."""
    return reports.product_issue_rollup(feedback(spark, data_dir))


def top_issues_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent issues for each company."""
    return reports.top_issues(feedback(spark, data_dir))


def product_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes by comparing each product's daily count with its trailing 28-day mean."""
    return reports.volume_spikes(daily_product_counts(spark, data_dir))


def approx_distinct_complainants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write user sketches per product and month and return monthly and overall distinct-user estimates."""
    sketch_table = create_scratch_lake(spark).artifact(
        "user_sketches", sketches.USER_SKETCHES
    )
    sketch_table.replace(sketches.sketch_users(feedback(spark, data_dir)))
    return sketches.distinct_users(sketch_table.read())


def approx_narrative_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate narrative length quantiles per product."""
    return sketches.narrative_length_quantiles(
        table(spark, data_dir, "staged_complaints")
    )


def approx_frequent_company_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (company, issue) pairs that account for at least 0.5% of the staged rows."""
    return sketches.frequent_company_issues(table(spark, data_dir, "staged_complaints"))
