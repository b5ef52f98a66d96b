"""Streaming ingestion of files into bronze and of narratives into the search index."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaintlake.contract import ColumnContract
from plaintlake.plans import ingest, promote
from plaintlake.plans.index import ChunkIndex
from plaintlake.schemas import TEXTUAL
from plaintlake.session import session_settings
from plaintlake.sources.csv_files import CsvFiles, escape_paths
from plaintlake.sources.filesystem import (
    LISTING_PARALLELISM_SETTING,
    SMALL_FILE_SETTINGS,
    STREAM_OPTIONS,
)
from plaintlake.sources.lake import Lake
from plaintlake.streaming.runner import Schedule, with_heartbeat

FILES_PER_BATCH = 10_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def watch_inbox(
    lake: Lake,
    folder: str,
    contract: ColumnContract,
    schedule: Schedule,
    files_per_batch: int = FILES_PER_BATCH,
    after_batch: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Ingest each new file in ``folder`` exactly once as its own audited load, then call ``after_batch``.

    The stream contains only file paths. Each micro-batch uses the resumable batch loader, so a batch
    replayed after a crash loads only the files that have not yet succeeded. Spark's file source skips
    zero-byte and hidden files, so each heartbeat scans for them.

    The stream lists each batch's files using the session config in effect at that time. Listing parallelism is
    therefore left set on the session at one task per core, unless it is already configured.
    """
    conf = lake.spark.conf
    cores = lake.spark.sparkContext.defaultParallelism
    conf.set(
        LISTING_PARALLELISM_SETTING, conf.get(LISTING_PARALLELISM_SETTING, str(cores))
    )
    reader = lake.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    file_stream = reader.options(
        **STREAM_OPTIONS, maxFilesPerTrigger=files_per_batch
    ).load(folder)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        uris = [row[0] for row in batch_df.coalesce(cores).collect()]
        if new_paths := escape_paths([uri for uri in uris if uri]):
            ingest.resume_ingestion(
                lake, CsvFiles(lake.spark, new_paths, hidden=[]), contract
            )
        if None in uris:
            inbox = CsvFiles(lake.spark, folder)
            with session_settings(lake.spark, SMALL_FILE_SETTINGS):
                for skipped_files in inbox.in_runs(inbox.unscanned()):
                    ingest.resume_ingestion(lake, skipped_files, contract)
        after_batch()

    return schedule.start(
        with_heartbeat(file_stream.select("_metadata.file_path")), ingest_batch
    )


def index_silver(
    index: ChunkIndex, schedule: Schedule, versions_per_batch: int = 100
) -> StreamingQuery:
    """Chunk, encode and index narratives as they are committed to the lake's silver table.

    The index commits the last processed version atomically with its rows, so replays are idempotent.
    """

    def index_batch(batch_df: DataFrame, batch_id: int) -> None:
        index.extend(until=batch_df.agg(F.max("version")).first()[0])

    return schedule.start(
        index.lake.silver[TEXTUAL].stream_versions(versions_per_batch), index_batch
    )


def inbox_to_index(
    index: ChunkIndex,
    folder: str,
    contract: ColumnContract,
    schedule: Schedule,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Ingest each micro-batch of new files into bronze, promote it to silver and index it.

    Every stage derives its pending work from the stored tables, so a batch replayed after a crash resumes that work.
    """

    def promote_and_index() -> None:
        promote.promote_backlog(index.lake, skip_promoted=True)
        index.extend()

    return watch_inbox(
        index.lake, folder, contract, schedule, files_per_batch, promote_and_index
    )
