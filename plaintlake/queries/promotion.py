"""Queries that promote bronze to silver and track complaint history in silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaintlake.operators import history, silver
from plaintlake.plans import promote
from plaintlake.queries.inputs import (
    AS_OF,
    feedback,
    create_lake_with_tables,
    table,
    tables,
)

_PROMOTION_TABLES = (
    "load_audit",
    "bronze_feedback",
    "feedback_textual",
    "feedback_nontextual",
)


def latest_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful load's bronze rows that are eligible for promotion."""
    audit, bronze = tables(spark, data_dir, "load_audit", "bronze_feedback")
    return silver.promotable_rows(bronze, silver.latest_successful_load(audit))


def split_and_key_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each bronze row's target silver table, content key and attributes."""
    keyed = silver.classify_and_add_keys(table(spark, data_dir, "bronze_feedback"))
    return keyed.select(
        "load_id",
        "row_num",
        *silver.KEY,
        "company",
        "product",
        "issue",
        "synthetic_summary",
    )


def check_loads_before_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows in each load that would violate silver constraints."""
    return silver.check_loads(*tables(spark, data_dir, "bronze_feedback", "load_audit"))


def promote_latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest successful load into silver and return the union of both silver tables."""
    lake = create_lake_with_tables(spark, data_dir, *_PROMOTION_TABLES)
    promote.promote_load(lake, now=AS_OF)
    return promote.read_silver(lake)


def promote_load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all successful loads into silver and return the union of both silver tables."""
    lake = create_lake_with_tables(spark, data_dir, *_PROMOTION_TABLES)
    promote.promote_backlog(lake)
    return promote.read_silver(lake)


def promotion_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates that promoting the latest load would make."""
    return silver.change_feed(
        latest_load_rows(spark, data_dir), feedback(spark, data_dir)
    )


def complaint_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered history of each complaint's content versions."""
    return history.version_history(feedback(spark, data_dir))


def link_refiled_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each narrative to a case, linking edited and refiled complaints."""
    return history.link_cases(table(spark, data_dir, "feedback_textual"))
