"""Read input CSV files as DataFrames, parsing each file with its own header.

Small files are read whole, and large files are split across tasks (see ``large_files``). In both cases, the
task that reads the bytes also parses the records, so file content is never shuffled. Files must be plain UTF-8.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaintlake.functions import csv_text
from plaintlake.session import materialize, session_settings
from plaintlake.sources import filesystem, large_files

log = logging.getLogger(__name__)

SPLIT_BYTES = 4 << 20
FILES_PER_RUN = 50_000
EMPTY_CHECKSUM = hashlib.sha256().hexdigest()


class CsvFiles:
    """Reader for the CSV files under ``source``: a file, a directory, a glob, or a list of these.

    The ``source_path`` column holds the URI of each row's file. With ``missing_ok``, a missing path is
    treated as an empty source instead of raising an error.

    Spark ignores files whose names start with ``_`` or ``.``. Those ending in ``.csv`` are treated as input
    and read like large files; the rest are assumed to be marker files or incomplete uploads and are skipped
    with a warning. If the hidden files are already known, pass them as ``hidden`` to avoid listing them again.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Sequence[str],
        piece_bytes: int = SPLIT_BYTES,
        missing_ok: bool = False,
        hidden: Sequence[filesystem.ListedFile] | None = None,
    ) -> None:
        self.spark = spark
        self.piece_bytes = piece_bytes
        self._known_hidden = hidden
        self._sources = [source] if isinstance(source, str) else list(source)
        try:
            self._files = self._list(self._sources)
        except AnalysisException as error:
            if not missing_ok or error.getCondition() != "PATH_NOT_FOUND":
                raise
            self._files = self._list([])
        self._small = self._files.filter(F.col("file_bytes") <= piece_bytes)

    def paths(self) -> DataFrame:
        """Return every file's ``source_path``, using the file listing because a scan skips zero-byte files."""
        return self.spark.createDataFrame(
            pa.table({"source_path": pa.array(self._uris, pa.string())})
        )

    def in_runs(self, paths_df: DataFrame | None = None) -> Iterator[CsvFiles]:
        """Yield batches of up to ``FILES_PER_RUN`` files, limited to ``paths_df.source_path`` if given."""
        uris = (
            self._uris
            if paths_df is None
            else (row[0] for row in paths_df.select("source_path").toLocalIterator())
        )
        for batch in batched(uris, FILES_PER_RUN):
            if len(batch) == len(self._uris):
                yield self
            else:
                visible_paths = escape_paths(
                    [uri for uri in batch if uri not in self._hidden]
                )
                hidden_files = [
                    self._hidden[uri] for uri in batch if uri in self._hidden
                ]
                yield CsvFiles(
                    self.spark, visible_paths, self.piece_bytes, hidden=hidden_files
                )

    def unscanned(self) -> DataFrame:
        """Return the ``source_path`` of empty and hidden files, which Spark's batch and streaming reads skip."""
        return self.paths().join(
            self._files.select("source_path"), "source_path", "left_anti"
        )

    def check_access(self) -> None:
        """Check file access through Arrow. On failure, raise if large or hidden files need it, otherwise warn."""
        try:
            for uri in self._uris[:1]:
                large_files.open_file(
                    filesystem.TaskStorageConfig.of(self.spark), uri
                ).close()
        except (OSError, pa.ArrowException) as error:
            message = f"files above {self.piece_bytes} bytes or with hidden names can't be opened here: {error}"
            if self._large is not None:
                raise OSError(message) from error
            log.warning(message)

    def describe(self) -> DataFrame:
        """Return one row per file, including empty files: ``source_path``, ``file_bytes``, ``modified_at``,
        ``checksum`` (hex SHA-256) and ``header`` (null if the file has no header record).

        File content is read only if ``checksum`` or ``header`` is selected.
        """
        head = csv_text.extract_first_record(csv_text.decode(F.col("content")))
        metadata_df = self._small.withColumns(
            {"checksum": F.sha2("content", 256), "head": head}
        ).drop("content")
        if self._large is not None:
            file_per_task_df = self._large.repartition(self._large.count())
            metadata_df = metadata_df.unionByName(
                large_files.with_checksum_and_header(file_per_task_df)
            )
        return (
            self.paths()
            .join(metadata_df, "source_path", "full")
            .select(
                "source_path",
                F.coalesce("file_bytes", F.lit(0)).alias("file_bytes"),
                "modified_at",
                F.coalesce("checksum", F.lit(EMPTY_CHECKSUM)).alias("checksum"),
                csv_text.parse_header(F.col("head")).alias("header"),
            )
        )

    def raw_records(self, file_exprs: Mapping[str, Column] | None = None) -> DataFrame:
        """Return ``source_path``, ``row_num`` and the raw text of every ``record``. The header is record 0.

        ``file_exprs`` adds columns derived from the ``header`` array, evaluated once per file.
        """
        file_exprs = file_exprs or {}
        splits_df = self._small.selectExpr(
            "source_path", "0L AS first_row_num", "string(NULL) AS head", "content"
        )
        if self._large is not None:
            splits_df = splits_df.unionByName(self._large_pieces)
        text = csv_text.decode(
            F.col("content"), starts_file=F.col("first_row_num") == 0
        )
        # Use an outer explode so Spark doesn't infer a filter that would parse each file two more times.
        return (
            splits_df.withColumn("records", csv_text.split_records(text))
            .withColumn(
                "header", csv_text.parse_header(F.coalesce("head", F.get("records", 0)))
            )
            .withColumns(file_exprs)
            .select(
                "source_path",
                "first_row_num",
                *file_exprs,
                F.posexplode_outer("records").alias("place", "record"),
            )
            .filter("place IS NOT NULL")
            .select(
                "source_path",
                (F.col("first_row_num") + F.col("place")).alias("row_num"),
                "record",
                *file_exprs,
            )
        )

    def named_records(
        self, file_exprs: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Return data records (``row_num`` >= 1) with distinct header ``names``, their ``cells`` and ``cell_count``.

        Empty cells are empty strings, cells missing from a short record are null, and extra cells go into the
        ``surplus`` array. If a column name is duplicated, its last occurrence is used.
        """
        file_exprs = file_exprs or {}
        header = F.col("header")
        names = F.col("names")
        values = F.col("written")
        layout = {
            "names": F.array_distinct(header),
            "_places": _last_header_indices(header),
            "_width": F.size(header),
        }
        is_aligned = (F.size(values) == F.size(names)) & (
            F.col("_width") == F.size(names)
        )
        cells = F.when(is_aligned, values).otherwise(
            F.transform("_places", lambda index: F.get(values, index))
        )
        return (
            self.raw_records({**layout, **file_exprs})
            .filter("row_num > 0")
            .withColumn(
                "written",
                F.transform(
                    csv_text.split_raw_cells(F.col("record")), csv_text.unquote
                ),
            )
            .select(
                "source_path",
                "row_num",
                names,
                cells.alias("cells"),
                F.size(values).cast("bigint").alias("cell_count"),
                F.slice(values, F.col("_width") + 1, F.size(values)).alias("surplus"),
                *file_exprs,
            )
        )

    def positional_records(self, columns: Sequence[str]) -> DataFrame:
        """Return data records with cells mapped to ``columns`` by position. Only unquoted empty cells become null.

        ``defect`` describes any error in the record that prevents reading its file by position. A header
        record is included only if it is malformed.
        """
        record = F.col("record")
        cell_count = F.size("cells")
        num_columns = len(columns)
        values = F.transform(
            csv_text.split_raw_cells(record),
            lambda raw: F.when(raw != "", csv_text.unquote(raw)),
        )
        has_wrong_cell_count = (F.col("row_num") > 0) & (cell_count != num_columns)
        defect = (
            F.when(csv_text.has_unclosed_quote(record), "a quote is left open")
            .when(csv_text.has_adjacent_empty_line(record), "an empty line adjoins it")
            .when(
                has_wrong_cell_count,
                F.format_string(f"%d cells instead of {num_columns}", cell_count),
            )
        )
        # The explode blocks predicate pushdown. If pushed down, the filter below would parse each record again.
        records_df = (
            self.raw_records()
            .withColumn("cells", values)
            .withColumn("defect", F.explode(F.array(defect)))
        )
        column_exprs = [
            f"get(cells, {index}) AS `{name}`" for index, name in enumerate(columns)
        ]
        records_df = records_df.filter("row_num > 0 OR defect IS NOT NULL")
        return records_df.selectExpr("source_path", "row_num", *column_exprs, "defect")

    def _list(self, paths: list[str]) -> DataFrame:
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with session_settings(
            self.spark, {filesystem.LISTING_PARALLELISM_SETTING: parallelism}
        ):
            files_df = self.spark.read.load(
                paths, "binaryFile", recursiveFileLookup="true"
            )
        return files_df.selectExpr(
            "_metadata.file_path AS source_path",
            "_metadata.file_size AS file_bytes",
            "modificationTime AS modified_at",
            "content",
        )

    @cached_property
    def _shown(self) -> list[str]:
        return [uri.replace(":///", ":/", 1) for uri in self._files.inputFiles()]

    @cached_property
    def _hidden(self) -> dict[str, filesystem.ListedFile]:
        files = self._known_hidden
        if files is None:
            files = [
                file
                for source in self._sources
                for file in filesystem.list_hidden_files(self.spark, source)
            ]
        csv_by_uri = {
            file.uri: file for file in files if file.uri.lower().endswith(".csv")
        }
        if skipped_uris := [file.uri for file in files if file.uri not in csv_by_uri]:
            log.warning(
                "%d hidden file(s) not named *.csv are skipped, such as %s",
                len(skipped_uris),
                skipped_uris[0],
            )
        # Exclude files that Spark lists despite the prefix, such as those with an equals sign in the name.
        return {uri: csv_by_uri[uri] for uri in csv_by_uri.keys() - self._shown}

    @cached_property
    def _uris(self) -> list[str]:
        return [*self._shown, *sorted(self._hidden)]

    @cached_property
    def _large(self) -> DataFrame | None:
        """Path, size and modification time of the large and hidden files, or None if there are none.

        Materialized because a scan launches one task per 128 MB, even when it only selects paths.
        """
        df = self._files.filter(F.col("file_bytes") > self.piece_bytes).drop("content")
        if hidden_files := [file for file in self._hidden.values() if file.file_bytes]:
            hidden_df = self.spark.createDataFrame(
                pa.Table.from_pylist([file._asdict() for file in hidden_files])
            )
            df = df.union(
                hidden_df.select(
                    "uri", "file_bytes", F.timestamp_millis("modified_millis")
                )
            )
        return (
            None
            if df.isEmpty()
            else materialize(df.coalesce(self.spark.sparkContext.defaultParallelism))
        )

    @cached_property
    def _large_pieces(self) -> DataFrame:
        return large_files.read_file_splits(self._large, self.piece_bytes)


def _last_header_indices(header: Column) -> Column:
    """Return the zero-based index of the last occurrence of each distinct header name."""
    return F.transform(
        F.array_distinct(header),
        lambda name: (F.size(header) - F.array_position(F.reverse(header), name)).cast(
            "int"
        ),
    )


def escape_paths(uris: Sequence[str]) -> list[str]:
    """URL-decode and glob-escape ``source_path`` values so that Spark reads exactly those files."""
    return [filesystem.escape_glob(unquote(uri)) for uri in uris]


def first_defect_message(defect: Column) -> Column:
    """Aggregate to a message for a file's first non-null ``defect``, e.g. ``record 7: a quote is left open``."""
    first = F.min(
        F.when(defect.isNotNull(), F.struct("row_num", defect.alias("defect")))
    )
    return F.concat(
        F.lit("record "), first["row_num"].cast("string"), F.lit(": "), first["defect"]
    )
