"""Read query inputs from a directory containing one ``<table>.parquet`` per table."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from plaintlake import schemas
from plaintlake.operators.silver import union_feedback
from plaintlake.plans.maintenance import import_tables
from plaintlake.session import create_scratch_folder
from plaintlake.sources.archive import restore_inbox
from plaintlake.sources.lake import Lake

# The tables are a snapshot from the end of 2024, so queries use an as-of timestamp just after it.
AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)

TABLES = {
    "complaint_files": "file_name string, arrived_at timestamp, content string",
    "staged_complaints": schemas.STAGING.ddl,
    "load_audit": schemas.AUDIT.ddl,
    "bronze_feedback": schemas.BRONZE.ddl,
    "bronze_rejects": schemas.REJECTS.ddl,
    "feedback_textual": schemas.SILVER[schemas.TEXTUAL].ddl,
    "feedback_nontextual": schemas.SILVER[schemas.NONTEXTUAL].ddl,
    "chunk_vectors": "doc_id string, chunk_id bigint, embedding array<float>",
    "search_requests": (
        "request_id bigint, asked_at timestamp, query_text string, embedding array<float>, "
        "company string, product string, created_from timestamp, created_before timestamp"
    ),
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [table(spark, data_dir, name) for name in names]


def read_silver_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return tables(spark, data_dir, "feedback_textual", "feedback_nontextual")


def feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both silver tables, with ``kind`` identifying the source table."""
    return union_feedback(*read_silver_tables(spark, data_dir))


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake with isolated namespaces. Its files are kept until the application exits."""
    return Lake(
        spark,
        create_scratch_folder(spark, "lake"),
        prefix=f"scratch_{uuid.uuid4().hex[:8]}_",
    )


def create_lake_with_tables(spark: SparkSession, data_dir: str, *names: str) -> Lake:
    """Create a scratch lake seeded with copies of the named tables."""
    lake = create_scratch_lake(spark)
    import_tables(
        lake, dict(zip(names, tables(spark, data_dir, *names))), all_or_none=False
    )
    return lake


def inbox(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived source CSV files to a scratch directory and return its path."""
    inbox_dir = create_scratch_folder(spark, "inbox")
    restore_inbox(table(spark, data_dir, "complaint_files"), inbox_dir)
    return inbox_dir
