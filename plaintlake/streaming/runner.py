"""Utilities for starting streaming queries and writing their results exactly once.

Complaints can arrive months late and must still be counted, so these streams have no watermark. Keyed state
is therefore stored in RocksDB, where it can grow beyond executor memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaintlake.session import (
    create_scratch_folder,
    session_settings,
    short_lived_intermediates,
)
from plaintlake.sources import filesystem
from plaintlake.sources.table import Table

Sink = Callable[[DataFrame, int], None]

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Schedule:
    """A streaming query's checkpoint location and trigger interval, such as ``"1 minute"``.

    Without ``every``, the query processes all available data and stops. Restarting with the same
    ``checkpoint`` resumes where it left off. ``state_partitions`` is fixed on the first run and
    defaults to the session's shuffle partitions.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None

    def start(
        self, stream: DataFrame, sink: Sink, mode: str = "append"
    ) -> StreamingQuery:
        def run(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_intermediates(stream.sparkSession):
                sink(batch_df, batch_id)

        writer = (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(run)
        )
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with session_settings(
            stream.sparkSession, {**_STATE_STORE_SETTINGS, **shuffle_conf}
        ):
            return writer.start()

    def branch(self, name: str) -> Schedule:
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def mark(self, batch_id: int) -> dict:
        """Return the metadata to commit atomically with a micro-batch's rows so that replays can be detected."""
        return {self.checkpoint: batch_id}

    def has_stored(self, table: Table, batch_id: int) -> bool:
        """Return whether the batch is a replay. Only the latest can be, so an older ID means lost checkpoint data."""
        last_batch_id = table.snapshot().notes.get(self.checkpoint, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.checkpoint} is at batch {batch_id}, but {table.path} has batch {last_batch_id}"
            )
        return batch_id == last_batch_id

    def append_once(self, table: Table, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it is a replay."""
        if self.has_stored(table, batch_id):
            # A stateful query commits its state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, self.mark(batch_id))


@dataclass(frozen=True)
class RunningTable:
    """A keyed, merge-on-read result table whose update cost scales with the changes rather than the table size.

    Each batch appends its rows with their ``batch_id``. ``merge`` aggregates them to one row per key, keeping
    the latest by default. Rows are merged on read, and compaction persists this every ``compact_every`` batches.
    A table is tied to one checkpoint, so restarting a stream from scratch also requires a new table.
    """

    table: Table
    key: Sequence[str]
    merge: Callable[[], Sequence[Column]] | None = None
    compact_every: int = 32

    def read(self) -> DataFrame:
        return self._folded(self.table.folders()).drop("batch_id")

    def add(self, schedule: Schedule, changes_df: DataFrame, batch_id: int) -> None:
        schedule.append_once(
            self.table, changes_df.withColumn("batch_id", F.lit(batch_id)), batch_id
        )
        if len(self.table.folders()) > self.compact_every:
            self.compact()

    def follow(self, agg_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Keep this table in sync with a streaming aggregation."""
        return schedule.start(
            agg_df,
            lambda changes_df, batch_id: self.add(schedule, changes_df, batch_id),
            "update",
        )

    def compact(self) -> None:
        folders = self.table.folders()
        self.table.rewrite(folders, self._folded(folders))

    def _folded(self, folders: Sequence[str]) -> DataFrame:
        value_columns = [
            column
            for column in self.table.schema.columns
            if column not in (*self.key, "batch_id")
        ]
        aggs = (
            self.merge()
            if self.merge
            else [
                F.max_by(column, "batch_id").alias(column) for column in value_columns
            ]
        )
        return (
            self.table.read(folders)
            .groupBy(*self.key)
            .agg(*aggs, F.max("batch_id").alias("batch_id"))
        )


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Add one all-null row to every trigger so that the sink runs even when there is no new data."""
    ticks = (
        stream.sparkSession.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return stream.union(
        ticks.select(*[F.lit(None).cast(field.dataType) for field in stream.schema])
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all of a job's queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def replay(df: DataFrame, batches: int = 3) -> DataFrame:
    """Replay a static DataFrame as a stream of about ``batches`` micro-batches, as in a backfill."""
    spark = df.sparkSession
    folder = f"{create_scratch_folder(spark, 'replay')}/rows"
    rows_per_file = math.ceil(df.count() / batches / max(df.rdd.getNumPartitions(), 1))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    num_files = (
        spark.read.format("binaryFile").load(filesystem.escape_glob(folder)).count()
    )
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", math.ceil(num_files / batches)
    )
    return reader.parquet(filesystem.escape_glob(folder))
