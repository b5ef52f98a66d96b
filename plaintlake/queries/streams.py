"""Queries that replay full tables through the streaming jobs in micro-batches and return the stored output."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaintlake.contract import ColumnContract
from plaintlake.plans.index import ChunkIndex
from plaintlake.plans.promote import read_silver
from plaintlake.queries.inputs import (
    inbox,
    create_lake_with_tables,
    create_scratch_lake,
    table,
    tables,
)
from plaintlake.queries.loading import read_bronze_records
from plaintlake.schemas import TEXTUAL
from plaintlake.session import create_scratch_folder
from plaintlake.streaming import loading, monitors
from plaintlake.streaming.promotion import StreamingPromotion
from plaintlake.streaming.runner import Schedule, await_all, replay

TARGET_BATCH_COUNT = 3


def _create_backfill_schedule(spark: SparkSession) -> Schedule:
    return Schedule(
        create_scratch_folder(spark, "stream"),
        state_partitions=spark.sparkContext.defaultParallelism,
    )


def _files_per_batch(spark: SparkSession, data_dir: str) -> int:
    file_count = table(spark, data_dir, "complaint_files").count()
    return min(
        max(math.ceil(file_count / TARGET_BATCH_COUNT), 1), loading.FILES_PER_BATCH
    )


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream inbox files into bronze using the strict contract and return the accepted records."""
    lake = create_scratch_lake(spark)
    inbox_dir = inbox(spark, data_dir)
    contract = ColumnContract.bundled("strict")
    loading.watch_inbox(
        lake,
        inbox_dir,
        contract,
        _create_backfill_schedule(spark),
        _files_per_batch(spark, data_dir),
    ).awaitTermination()
    return read_bronze_records(lake)


def stream_files_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream inbox files through bronze and silver into the index and return all indexed chunks."""
    index = ChunkIndex(create_scratch_lake(spark))
    inbox_dir = inbox(spark, data_dir)
    contract = ColumnContract.bundled("strict")
    query = loading.inbox_to_index(
        index,
        inbox_dir,
        contract,
        _create_backfill_schedule(spark),
        _files_per_batch(spark, data_dir),
    )
    query.awaitTermination()
    return index.read().select(
        "doc_id", "chunk_id", "chunk_chars", "feedback_id", "created_at", "embedding"
    )


def stream_promote_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into empty silver tables and return the rows of both tables."""
    lake = create_lake_with_tables(spark, data_dir, "load_audit")
    bronze = table(spark, data_dir, "bronze_feedback")
    StreamingPromotion(lake).start(
        replay(bronze, TARGET_BATCH_COUNT), _create_backfill_schedule(spark)
    ).awaitTermination()
    return read_silver(lake)


def stream_embed_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append narratives to silver in several commits, stream them into an empty index, and return all its chunks."""
    index = ChunkIndex(create_scratch_lake(spark))
    textual = table(spark, data_dir, "feedback_textual")
    for bucket in range(TARGET_BATCH_COUNT):
        index.lake.silver[TEXTUAL].append(
            textual.filter(
                F.pmod(F.hash("feedback_key"), F.lit(TARGET_BATCH_COUNT)) == bucket
            )
        )
    loading.index_silver(
        index, _create_backfill_schedule(spark), versions_per_batch=1
    ).awaitTermination()
    return index.read().select(
        "doc_id", "chunk_id", "chunk_chars", "created_at", "embedding"
    )


def stream_daily_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged rows and return row and distinct complaint counts by day and product."""
    monitor = monitors.DailyProductCounts(create_scratch_lake(spark))
    await_all(
        monitor.start(
            replay(table(spark, data_dir, "staged_complaints"), TARGET_BATCH_COUNT),
            _create_backfill_schedule(spark),
        )
    )
    return monitor.read()


def stream_complaint_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze and return the current state of each complaint."""
    monitor = monitors.ComplaintStatus(create_scratch_lake(spark))
    bronze = table(spark, data_dir, "bronze_feedback")
    monitor.start(
        replay(bronze.drop("payload"), TARGET_BATCH_COUNT),
        _create_backfill_schedule(spark),
    ).awaitTermination()
    return monitor.read()


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze and quarantined rows and return the reject rate per 24-hour sliding window."""
    monitor = monitors.RejectRates(create_scratch_lake(spark))
    bronze, rejects = tables(spark, data_dir, "bronze_feedback", "bronze_rejects")
    streams = replay(bronze.select("ingested_at"), TARGET_BATCH_COUNT), replay(
        rejects.select("rejected_at"), TARGET_BATCH_COUNT
    )
    monitor.start(*streams, _create_backfill_schedule(spark)).awaitTermination()
    return monitor.read()


def stream_saved_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streamed chunk vectors against the saved searches and return one alert per search and complaint."""
    monitor = monitors.SavedSearchAlerts(create_scratch_lake(spark))
    vectors, searches = tables(spark, data_dir, "chunk_vectors", "search_requests")
    monitor.start(
        replay(vectors, TARGET_BATCH_COUNT), searches, _create_backfill_schedule(spark)
    ).awaitTermination()
    monitor.alerts.compact()
    return monitor.read()
