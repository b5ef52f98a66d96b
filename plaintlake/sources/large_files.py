"""Read large multiline CSV files in parallel, without shuffling or copying their content.

Whether a line break ends a record depends on all preceding quotes. However, a block of lines can only
preserve the "inside quotes" state, toggle it, or reset it to a fixed value. Each block is therefore scanned
speculatively from both initial states, and a window over one summary row per block resolves the actual
state. The file is then read in splits aligned to record boundaries.
"""

from __future__ import annotations

import hashlib
import io
import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaintlake.functions import csv_text
from plaintlake.session import materialize
from plaintlake.sources.filesystem import TaskStorageConfig

_RECORD_RE = re.compile(csv_text.RECORD_PATTERN.encode())
_OPEN_QUOTE_RE = re.compile(csv_text.OPEN_QUOTE_PATTERN.encode())
_EMPTY_LINES_RE = re.compile(csv_text.LINE_ENDS_PATTERN.encode())

_SCAN_RESULT_TYPE = "struct<first_byte: bigint, records: bigint, ends_open: boolean>"
_BLOCKS_PER_TASK = 32


def with_checksum_and_header(files_df: DataFrame) -> DataFrame:
    """Add each file's hex SHA-256 as ``checksum`` and its first record as ``head``.

    SHA-256 can't be parallelized, so each file is streamed through a single task in constant memory. Spark
    prunes that step if the column isn't used.
    """
    access = TaskStorageConfig.of(files_df.sparkSession)

    def compute_checksums(uris: pd.Series) -> pd.Series:
        return uris.map(partial(_compute_checksum, access))

    def read_headers(uris: pd.Series) -> pd.Series:
        return uris.map(partial(_read_header, access))

    return files_df.withColumns(
        {
            name: F.pandas_udf(func, "string")("source_path")
            for name, func in [("checksum", compute_checksums), ("head", read_headers)]
        }
    )


def read_file_splits(files_df: DataFrame, block_bytes: int) -> DataFrame:
    """Read files in splits of about ``block_bytes``.

    Returns one row per split with ``source_path``, the file's ``head``, ``first_row_num`` and ``content``.
    """
    access = TaskStorageConfig.of(files_df.sparkSession)
    num_blocks = files_df.agg(F.sum(F.ceil(F.col("file_bytes") / block_bytes))).first()[
        0
    ]
    num_tasks = max(
        num_blocks // _BLOCKS_PER_TASK,
        min(num_blocks, files_df.sparkSession.sparkContext.defaultParallelism),
    )
    offsets = F.sequence(F.lit(0), F.col("file_bytes") - 1, F.lit(block_bytes))
    blocks_df = files_df.select(
        "source_path", "file_bytes", F.explode(offsets).alias("offset")
    )

    def scan_blocks(uris: pa.Array, block_offsets: pa.Array) -> pa.Array:
        block_locations = zip(uris.to_pylist(), block_offsets.to_pylist())
        return pa.array(
            [
                _scan_block(access, uri, offset, block_bytes)
                for uri, offset in block_locations
            ]
        )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with open_file(access, split["source_path"]) as file:
                file.seek(split.pop("first_byte"))
                split["content"] = file.read(split.pop("piece_bytes"))
            yield pa.RecordBatch.from_pylist([split])

    scan_results = F.arrow_udf(
        scan_blocks,
        f"struct<if_closed: {_SCAN_RESULT_TYPE}, if_open: {_SCAN_RESULT_TYPE}>",
    )("source_path", "offset")
    scanned_df = (
        blocks_df.repartition(num_tasks)
        .withColumn("outcomes", scan_results)
        .select("*", "outcomes.*")
    )
    splits_df = _resolve_split_boundaries(scanned_df).join(
        with_checksum_and_header(files_df).select("source_path", "head"), "source_path"
    )
    schema = "source_path string, first_row_num bigint, head string, content binary"
    return materialize(splits_df.repartition(num_tasks)).mapInArrow(read_splits, schema)


def _resolve_split_boundaries(blocks_df: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state and split the file at the first record that starts in the block."""
    file_window = Window.partitionBy("source_path").orderBy("offset")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    if_closed = F.col("if_closed.ends_open")
    if_open = F.col("if_open.ends_open")
    flipped = F.col("flipped")
    # Take the quote state after the last block that reset it, then apply every toggle since that block.
    base_state = F.last(
        F.when(if_closed == if_open, if_closed != flipped), ignorenulls=True
    ).over(preceding_window)
    starts_in_quotes = F.coalesce(base_state, F.lit(False)) != flipped
    is_first_block = F.col("offset") == 0
    split_end = F.coalesce(F.lead("first_byte").over(file_window), "file_bytes")
    return (
        blocks_df.withColumn(
            "flipped", F.count_if(if_closed & ~if_open).over(preceding_window) % 2 == 1
        )
        .withColumn(
            "outcome",
            F.when(starts_in_quotes, F.col("if_open")).otherwise(F.col("if_closed")),
        )
        .withColumn(
            "first_row_num",
            F.coalesce(F.sum("outcome.records").over(preceding_window), F.lit(0)),
        )
        .where(
            is_first_block
            | ((F.col("first_row_num") > 0) & (F.col("outcome.records") > 0))
        )
        .withColumn(
            "first_byte",
            F.when(is_first_block, 0).otherwise(F.col("outcome.first_byte")),
        )
        .select(
            "source_path",
            "first_row_num",
            "first_byte",
            (split_end - F.col("first_byte")).alias("piece_bytes"),
        )
    )


def open_file(access: TaskStorageConfig, uri: str) -> io.BufferedReader:
    fs, path = access.locate(unquote(uri))
    return io.BufferedReader(fs.open_input_file(path), 1 << 16)


def _skip_byte_order_mark(file: io.BufferedReader) -> None:
    if file.read(3) != csv_text.BYTE_ORDER_MARK:
        file.seek(0)


def _compute_checksum(access: TaskStorageConfig, uri: str) -> str:
    digest = hashlib.sha256()
    with open_file(access, uri) as file:
        while chunk := file.read(8 << 20):
            digest.update(chunk)
    return digest.hexdigest()


def _read_header(access: TaskStorageConfig, uri: str) -> str:
    with open_file(access, uri) as file:
        _skip_byte_order_mark(file)
        buffer = b""
        while chunk := file.read(max(len(buffer), 1 << 16)):
            buffer += chunk
            if _RECORD_RE.match(buffer).end() < len(buffer):
                break
    return _RECORD_RE.match(buffer).group().decode(errors="replace") if buffer else ""


def _scan_block(
    access: TaskStorageConfig, uri: str, offset: int, block_bytes: int
) -> dict:
    """Scan the lines that start in a block. For each initial quote state, return the offset of the first
    record, the number of records that start in those lines, and whether the last line ends inside quotes.
    """
    with open_file(access, uri) as file:
        if offset:
            file.seek(offset - 1)
            file.readline(block_bytes + 1)
        else:
            _skip_byte_order_mark(file)
        start = file.tell()
        remaining_bytes = offset + block_bytes - start
        lines = (
            file.read(max(remaining_bytes - 1, 0)) + file.readline()
            if remaining_bytes > 0 or not offset
            else b""
        )

    def scan_records(text: bytes, pos: int) -> dict:
        starts = [record.start() for record in _RECORD_RE.finditer(text, pos)]
        in_quotes = (
            _OPEN_QUOTE_RE.fullmatch(text, starts[-1] if starts else 0) is not None
        )
        return {
            "first_byte": start + pos + len(lines) - len(text),
            "records": len(starts),
            "ends_open": in_quotes,
        }

    open_quote_lines = b'"' + lines
    return {
        "if_closed": scan_records(lines, _EMPTY_LINES_RE.match(lines).end()),
        "if_open": scan_records(
            open_quote_lines, _RECORD_RE.match(open_quote_lines).end()
        ),
    }
