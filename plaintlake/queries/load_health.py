"""Queries that run data quality checks on loads and recover from load failures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaintlake import schemas
from plaintlake.contract import ColumnContract
from plaintlake.operators import history, load_checks
from plaintlake.operators.constraints import count_violations
from plaintlake.plans import maintenance
from plaintlake.queries.inputs import AS_OF, create_lake_with_tables, table, tables


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table from staging through to the chunk vectors."""
    names = [
        "staged_complaints",
        "bronze_feedback",
        "bronze_rejects",
        "feedback_textual",
        "feedback_nontextual",
    ]
    return load_checks.table_counts(
        {name: table(spark, data_dir, name) for name in [*names, "chunk_vectors"]}
    )


def check_table_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each table's not-null, key and status constraints."""
    table_schemas = {
        "load_audit": schemas.AUDIT,
        "bronze_feedback": schemas.BRONZE,
        "bronze_rejects": schemas.REJECTS,
        **{f"feedback_{kind}": schema for kind, schema in schemas.SILVER.items()},
    }
    violation_counts = [
        count_violations(table(spark, data_dir, name), schema).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, schema in table_schemas.items()
    ]
    return reduce(DataFrame.unionByName, violation_counts)


def reconcile_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's audit counts with its actual row counts."""
    return load_checks.reconcile_load_counts(
        *tables(spark, data_dir, "load_audit", "bronze_feedback", "bronze_rejects")
    )


def clean_up_failed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark abandoned loads as failed, delete failed loads' rows, and return removed and retained counts per load."""
    lake = create_lake_with_tables(
        spark, data_dir, "load_audit", "bronze_feedback", "bronze_rejects"
    )
    return maintenance.clean_up_failed_loads(lake, AS_OF)


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records by load and error code."""
    return load_checks.reject_reasons(
        *tables(spark, data_dir, "bronze_rejects", "bronze_feedback")
    )


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay quarantined records under the lenient contract and return each with a ``recovered`` flag."""
    lake = create_lake_with_tables(spark, data_dir, "bronze_rejects")
    replayed = maintenance.replay_rejects(
        lake, ColumnContract.bundled("lenient"), AS_OF
    )
    value_columns = [
        "feedback_id",
        "created_at",
        "user_id",
        "channel",
        "text",
        "synthetic_summary",
    ]
    return replayed.select("load_id", *value_columns, "recovered")


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between loads: source columns that are added, dropped or empty."""
    return load_checks.field_drift(table(spark, data_dir, "bronze_feedback"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize complaint arrival lag by ingestion day."""
    return load_checks.late_arrivals(table(spark, data_dir, "bronze_feedback"))


def redelivery_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields changed on each redelivery of a complaint."""
    return history.redelivery_changes(
        *tables(spark, data_dir, "bronze_feedback", "load_audit")
    )
