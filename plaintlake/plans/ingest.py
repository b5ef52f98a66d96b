"""Ingest CSV files into bronze. Each file is one audited load.

A run loads a batch of files with one set of Spark jobs. Very large sources are split into several runs,
so a crash loses only the run in progress.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaintlake.contract import ColumnContract
from plaintlake.functions.times import utc_now
from plaintlake.operators import bronze
from plaintlake.operators.load_checks import with_load_counts
from plaintlake.operators.silver import successful_loads
from plaintlake.operators.skew import join_lookup, with_group_values
from plaintlake.plans.audit import LoadRun, abandon_loads
from plaintlake.schemas import STAGING_COLUMNS
from plaintlake.session import materialize, session_settings, run_concurrently
from plaintlake.sources import filesystem
from plaintlake.sources.archive import file_name
from plaintlake.sources.csv_files import CsvFiles, first_defect_message
from plaintlake.sources.lake import Lake
from plaintlake.sources.table import Table

log = logging.getLogger(__name__)

Source = str | CsvFiles
NO_HEADER_ERROR = "the file has no header record"

_LOAD_SETTINGS = {
    **filesystem.SMALL_FILE_SETTINGS,
    # Validation generates long methods, and the JVM does not JIT-compile those above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A run writes one bronze partition and one rejects partition, so skip the sort before the partitioned write.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def open_source(lake: Lake, source: Source) -> CsvFiles:
    return source if isinstance(source, CsvFiles) else CsvFiles(lake.spark, str(source))


def load_with_contract(
    lake: Lake, source: Source, contract: ColumnContract, now: datetime | None = None
) -> DataFrame:
    """Load every file in ``source``, mapping columns by header, and return the audit rows for these loads.

    Records that satisfy the contract are appended to bronze; the rest are quarantined with their reject reasons.
    """
    return _load_runs(lake, open_source(lake, source).in_runs(), contract, now)


def _load_runs(
    lake: Lake,
    runs: Iterable[CsvFiles],
    contract: ColumnContract,
    now: datetime | None,
    describe: Callable[[CsvFiles], DataFrame] = CsvFiles.describe,
) -> DataFrame:
    loads = [_load_run(lake, files, describe(files), contract, now) for files in runs]
    return reduce(DataFrame.union, loads or [lake.audit.read([])])


def _load_run(
    lake: Lake,
    files: CsvFiles,
    metadata: DataFrame,
    contract: ColumnContract,
    now: datetime | None,
) -> DataFrame:
    files.check_access()
    sources = metadata.withColumn("error", F.when(F.isnull("header"), NO_HEADER_ERROR))
    with (
        session_settings(lake.spark, _LOAD_SETTINGS),
        LoadRun(lake, sources, now) as run,
    ):
        loads = with_load_counts(run.loads, *land_records(lake, files, contract, run))
        input_count = F.col("bronze_rows") + F.col("reject_rows")
        return run.close(
            loads.withColumns(
                {"rowcount_in": input_count, "rowcount_bronze": F.col("bronze_rows")}
            )
        )


def land_records(
    lake: Lake, files: CsvFiles, contract: ColumnContract, run: LoadRun
) -> list[DataFrame]:
    """Append valid records to bronze and invalid records to rejects, and return the rows written to each.

    Files are parsed and written once, partitioned by validation result. Each partition then moves to its table.
    """
    validated = bronze.validate_records(
        files.named_records(bronze.bind_header(contract)), contract
    )
    routed = bronze.route_records(validated, run.load_id, run.started_at)
    bucket = lake.bronze.partitioning
    routed = routed.withColumn(
        bucket.name, F.when(F.col("accepted"), bucket.value()).otherwise(0)
    )

    def commit_partition(table: Table, path: str) -> DataFrame:
        return table.read(
            table.append(
                table.take_over(path) if filesystem.exists(lake.spark, path) else []
            )
        )

    with (
        session_settings(lake.spark, _LOAD_SETTINGS),
        filesystem.folder_for_block(
            lake.spark, f"{lake.root}/bronze", "_landing"
        ) as landing_dir,
    ):
        routed.write.partitionBy("accepted", bucket.name).parquet(f"{landing_dir}/rows")
        partition_paths = [
            f"{landing_dir}/rows/accepted=true",
            f"{landing_dir}/rows/accepted=false/{bucket.name}=0",
        ]
        return run_concurrently(
            lake.spark, commit_partition, [lake.bronze, lake.rejects], partition_paths
        )


def resume_ingestion(
    lake: Lake, source: Source, contract: ColumnContract, now: datetime | None = None
) -> DataFrame:
    """Load the files in ``source`` that have no successful load yet, and return the new audit rows.

    Unfinished earlier loads of these files are first marked as failed, so their partial rows are never
    promoted. A file rejected for a missing header is retried only once it has one. Concurrent runs on the
    same source are not supported.
    """
    files = open_source(lake, source)
    prior_loads = lake.audit.read().join(files.paths(), "source_path", "left_semi")
    pending = None
    if not prior_loads.isEmpty():
        abandon_loads(lake, prior_loads, now or utc_now())
        pending = files.paths().join(
            successful_loads(prior_loads), "source_path", "left_anti"
        )
        for rejected in files.in_runs(
            pending.join(
                prior_loads.filter(F.col("error") == NO_HEADER_ERROR),
                "source_path",
                "semi",
            )
        ):
            pending = pending.join(
                rejected.describe().filter("header IS NULL"), "source_path", "left_anti"
            )
    return _load_runs(lake, files.in_runs(pending), contract, now)


def with_arrival_order(metadata: DataFrame, arrivals: DataFrame | None) -> DataFrame:
    """Add ``file_name`` and an ``arrival`` struct to file metadata, for sorting files in arrival order.

    ``arrivals`` provides ``arrived_at`` per ``file_name``. Arrival time defaults to the file's modification time.
    """
    files = metadata.withColumn("file_name", file_name())
    if arrivals is None:
        arrived_at = F.col("modified_at")
    else:
        files = files.join(
            arrivals.select("file_name", "arrived_at"), "file_name", "left"
        )
        arrived_at = F.coalesce("arrived_at", "modified_at")
    return files.withColumn(
        "arrival", F.struct(arrived_at.alias("arrived_at"), "file_name", "source_path")
    )


def load_new_files(
    lake: Lake,
    source: Source,
    contract: ColumnContract,
    arrivals: DataFrame | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Load files whose checksum has no successful load, keeping only the earliest arrival among duplicates.

    Returns each file's ``checksum``, ``arrival``, ``decision`` (new, duplicate or already_loaded) and ``bronze_rows``.
    """
    files = open_source(lake, source)
    metadata = with_arrival_order(files.describe(), arrivals)
    with session_settings(lake.spark, filesystem.SMALL_FILE_SETTINGS):
        metadata = materialize(
            metadata.select("source_path", "file_name", "checksum", "header", "arrival")
        )
    loaded_checksums = successful_loads(lake.audit.read()).select("checksum").dropna()
    decision = (
        F.when(F.col("known"), "already_loaded")
        .when(F.col("arrival") != F.col("first"), "duplicate")
        .otherwise("new")
    )
    aggregates = [
        F.max(F.isnull("source_path")).alias("known"),
        F.min("arrival").alias("first"),
    ]
    classified = materialize(
        with_group_values(
            metadata.unionByName(loaded_checksums, True),
            ["checksum"],
            aggregates,
            spread_by="source_path",
        )
        .filter("source_path IS NOT NULL")
        .select(
            "source_path",
            "file_name",
            "checksum",
            "header",
            "arrival",
            decision.alias("decision"),
        )
    )

    def get_cached_metadata(run: CsvFiles) -> DataFrame:
        return classified.join(run.paths(), "source_path", "left_semi")

    loads = _load_runs(
        lake,
        files.in_runs(classified.filter("decision = 'new'")),
        contract,
        now,
        get_cached_metadata,
    )
    bronze_counts = loads.select(
        "source_path", F.col("rowcount_bronze").alias("bronze_rows")
    )
    return (
        classified.drop("header")
        .join(bronze_counts, "source_path", "left")
        .fillna(0, ["bronze_rows"])
    )


def stage_files(lake: Lake, source: Source) -> DataFrame:
    """Overwrite the staging table with the files in ``source``, read by position as 18 string columns.

    A wrong field count, an empty line or an unclosed quote rejects the entire file. Returns the
    ``record_count`` and ``error`` (null if accepted) of each file that has records.
    """
    files = open_source(lake, source)
    files.check_access()
    with session_settings(lake.spark, _LOAD_SETTINGS):
        drafts, file_checks = zip(
            *[_write_staging_draft(lake, run) for run in _runs_or_default(files)]
        )
    lake.staging.replace(sum(drafts, []))
    return reduce(DataFrame.union, file_checks).drop("bad_date")


def load_bulk(lake: Lake, source: Source, now: datetime | None = None) -> DataFrame:
    """Load each file atomically through staging, mapping columns by position, and return the audit rows.

    Nothing is quarantined: a file that fails staging or contains an invalid date adds no rows to bronze.
    The first run overwrites staging, and later runs append to it.
    """
    runs = enumerate(_runs_or_default(open_source(lake, source)))
    return reduce(
        DataFrame.union,
        [_load_bulk_run(lake, files, run_index == 0, now) for run_index, files in runs],
    )


def _load_bulk_run(
    lake: Lake, files: CsvFiles, is_first: bool, now: datetime | None
) -> DataFrame:
    files.check_access()
    with (
        session_settings(lake.spark, _LOAD_SETTINGS),
        LoadRun(lake, files.describe(), now) as run,
    ):
        draft, file_checks = _write_staging_draft(lake, files)
        staged = lake.staging.scan(
            lake.staging.replace(draft) if is_first else lake.staging.append(draft)
        )
        file_checks = file_checks.withColumn("error", F.coalesce("error", "bad_date"))
        rows = bronze.project_staged(_exclude_rejected_files(staged, file_checks))
        written = lake.bronze.read(
            lake.bronze.append(
                bronze.add_lineage_columns(rows, run.load_id, run.started_at)
            )
        )
        loads = run.loads.drop("error").join(file_checks, "source_path", "left")
        counts = {
            "rowcount_in": F.coalesce("record_count", F.lit(0)),
            "rowcount_bronze": F.col("bronze_rows"),
        }
        return run.close(
            with_load_counts(loads, written, lake.rejects.read([])).withColumns(counts)
        )


def _runs_or_default(files: CsvFiles) -> Iterator[CsvFiles]:
    runs = files.in_runs()
    return chain([next(runs, files)], runs)


def _write_staging_draft(lake: Lake, files: CsvFiles) -> tuple[list[str], DataFrame]:
    """Parse ``files`` once. Return uncommitted staging folders for well-formed files, and per-file check results."""
    draft = lake.staging.draft(files.positional_records(STAGING_COLUMNS))
    parsed = lake.staging.scan(draft)
    file_checks = materialize(
        parsed.groupBy("source_path").agg(
            F.max("row_num").alias("record_count"),
            first_defect_message(F.col("defect")).alias("error"),
            first_defect_message(bronze.staged_date_error()).alias("bad_date"),
        )
    )
    if rejected_count := file_checks.filter("error IS NOT NULL").count():
        log.warning(
            "%d file(s) refused, since they can't be read by position", rejected_count
        )
        draft = lake.staging.draft(_exclude_rejected_files(parsed, file_checks))
    return draft, file_checks


def _exclude_rejected_files(records: DataFrame, file_checks: DataFrame) -> DataFrame:
    rejected_paths = file_checks.filter("error IS NOT NULL").select("source_path")
    return join_lookup(
        records, rejected_paths, ["source_path"], spread_by="row_num", how="left_anti"
    )
