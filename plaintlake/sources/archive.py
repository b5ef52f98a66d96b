"""Restore an inbox folder from an archive table that holds one source file per row."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaintlake.session import session_settings
from plaintlake.sources import filesystem

# Names that a file system would reject, or Spark would treat as compressed, are hex-encoded with this prefix.
_ESCAPED_PREFIX = "escaped~"

# Each row holds a whole file, so the default batches of thousands of rows could exceed a task's memory.
_SMALL_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "16",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
}


def restore_inbox(archive_df: DataFrame, folder: str) -> int:
    """Write each row's ``content`` into the empty ``folder`` under its ``file_name``, and return the file count.

    Executors write each file atomically, so task retries are safe and watchers never see a partial file.
    """
    target_uri = filesystem.qualify(archive_df.sparkSession, folder)
    if filesystem.list_names(archive_df.sparkSession, target_uri, "*"):
        raise FileExistsError(f"{folder} is not empty")

    storage_config = filesystem.TaskStorageConfig.of(archive_df.sparkSession)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = storage_config.locate(target_uri)
        fs.create_dir(path)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                temp_path = f"{path}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{path}/{_escape_file_name(name)}")
            yield pa.record_batch({"files": [batch.num_rows]})

    file_counts = archive_df.select("file_name", "content").mapInArrow(
        write_files, "files bigint"
    )
    with session_settings(archive_df.sparkSession, _SMALL_BATCH_SETTINGS):
        return file_counts.agg(F.sum("files")).first()[0] or 0


def _escape_file_name(name: str) -> str:
    return (
        name
        if re.fullmatch(r"[A-Za-z0-9_.-]+\.csv", name)
        else _ESCAPED_PREFIX + name.encode().hex()
    )


def file_name(uri_column: str = "source_path") -> Column:
    """Extract the original file name from a URI, reversing hex escaping or URL encoding."""
    stored_name = F.substring_index(uri_column, "/", -1)
    unescaped_name = F.unhex(
        F.substr(stored_name, F.lit(len(_ESCAPED_PREFIX) + 1))
    ).cast("string")
    decoded_name = F.try_url_decode(F.replace(stored_name, F.lit("+"), F.lit("%2B")))
    return F.coalesce(
        F.when(stored_name.startswith(_ESCAPED_PREFIX), unescaped_name),
        decoded_name,
        stored_name,
    ).alias("file_name")
