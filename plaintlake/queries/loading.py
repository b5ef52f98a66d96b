"""Queries that ingest source files into the staging, bronze and audit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaintlake.contract import CANONICAL_TYPES, ColumnContract
from plaintlake.functions import payload
from plaintlake.functions.times import parse_timestamp
from plaintlake.operators import bronze, profiling
from plaintlake.operators.skew import join_lookup
from plaintlake.plans import ingest, maintenance
from plaintlake.queries.inputs import AS_OF, inbox, create_scratch_lake, table
from plaintlake.schemas import STAGING, STAGING_COLUMNS
from plaintlake.session import create_scratch_folder
from plaintlake.sources.archive import file_name
from plaintlake.sources.csv_files import CsvFiles
from plaintlake.sources.json_lines import export_json, read_export
from plaintlake.sources.lake import Lake
from plaintlake.sources.typed_tables import TypedTables

_COLUMNS_WITHOUT_RATING = [column for column in CANONICAL_TYPES if column != "rating"]


def read_bronze_records(
    lake: Lake, columns: list[str] = _COLUMNS_WITHOUT_RATING
) -> DataFrame:
    """Read bronze rows with their source file name and row number."""
    return lake.bronze.read().select(file_name("source_file"), "row_num", *columns)


def _replace_path_with_file_name(df: DataFrame) -> DataFrame:
    return df.select(file_name(), "*").drop("source_path")


def ingest_with_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files under the strict contract and return each record with its values or rejection reason."""
    lake = create_scratch_lake(spark)
    loads = ingest.load_with_contract(
        lake, inbox(spark, data_dir), ColumnContract.bundled("strict")
    )
    row_num = payload.parse_payload(F.col("raw_record"))[payload.ROW_NUM].cast("bigint")
    rejected = lake.rejects.read().select("load_id", row_num.alias("row_num"), "reason")
    rejected = join_lookup(
        rejected,
        loads.select("load_id", "source_path"),
        ["load_id"],
        spread_by="row_num",
    )
    return rejected.select(file_name(), "row_num", "reason").unionByName(
        read_bronze_records(lake), allowMissingColumns=True
    )


def ingest_with_custom_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load mixed-layout files under a contract with column aliases and a rating, and return the accepted records."""
    lake = create_scratch_lake(spark)
    ingest.load_with_contract(
        lake, inbox(spark, data_dir), ColumnContract.bundled("mixed_layouts"), AS_OF
    )
    return read_bronze_records(lake, list(CANONICAL_TYPES))


def ingest_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file atomically, mapping columns by position, and return the bronze rows."""
    lake = create_scratch_lake(spark)
    ingest.load_bulk(lake, inbox(spark, data_dir))
    return read_bronze_records(lake)


def stage_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite staging with the well-formed source files and return the staged rows."""
    lake = create_scratch_lake(spark)
    ingest.stage_files(lake, inbox(spark, data_dir))
    return lake.staging.scan().select(file_name(), "row_num", *STAGING_COLUMNS)


def audit_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files under the strict contract and return each file's checksum, status and row counts."""
    loads = ingest.load_with_contract(
        create_scratch_lake(spark),
        inbox(spark, data_dir),
        ColumnContract.bundled("strict"),
    )
    rejected_count = (F.col("rowcount_in") - F.col("rowcount_bronze")).alias(
        "rowcount_rejected"
    )
    count_columns = ["rowcount_in", "rowcount_bronze", rejected_count]
    return loads.select(
        file_name(),
        "load_id",
        "checksum",
        "status",
        *count_columns,
        "started_at",
        "finished_at",
    )


def audit_bulk_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files by column position and report each file's status and, on failure, the offending record."""
    loads = ingest.load_bulk(create_scratch_lake(spark), inbox(spark, data_dir))
    return loads.select(
        file_name(), "checksum", "status", "error", "rowcount_in", "rowcount_bronze"
    )


def ingest_new_files_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only files whose content has no successful load in the audit table, and return the decision per file."""
    lake = create_scratch_lake(spark)
    lake.audit.append(table(spark, data_dir, "load_audit"))
    arrivals = table(spark, data_dir, "complaint_files")
    decisions = ingest.load_new_files(
        lake, inbox(spark, data_dir), ColumnContract.bundled("strict"), arrivals
    )
    return decisions.select("file_name", "checksum", "decision", "bronze_rows")


def describe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source file's size, SHA-256 checksum and header column count without loading it."""
    files = CsvFiles(spark, inbox(spark, data_dir)).describe()
    column_count = F.array_size("header").cast("bigint").alias("column_count")
    return files.select(file_name(), "file_bytes", "checksum", column_count)


def read_csv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each source record into one row per named cell."""
    return _replace_path_with_file_name(
        profiling.explode_cells(CsvFiles(spark, inbox(spark, data_dir)).named_records())
    )


def resolve_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source file's header columns to the strict contract."""
    files = CsvFiles(spark, inbox(spark, data_dir)).describe()
    return _replace_path_with_file_name(
        profiling.header_bindings(files, ColumnContract.bundled("strict"))
    )


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source file's column types from all of its records."""
    return _replace_path_with_file_name(
        profiling.infer_column_types(
            CsvFiles(spark, inbox(spark, data_dir)).named_records()
        )
    )


def load_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each source file with its inferred schema and return every stored value with its header and type."""
    typed_tables = TypedTables(create_scratch_lake(spark))
    typed_tables.load(inbox(spark, data_dir))
    return _replace_path_with_file_name(typed_tables.values())


def preview_files_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 records of each source file as typed JSON."""
    files = CsvFiles(spark, inbox(spark, data_dir), missing_ok=True)
    return _replace_path_with_file_name(
        profiling.preview_as_json(files.named_records())
    )


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged date into a UTC timestamp, or null if it cannot be parsed."""
    created_at = parse_timestamp(F.col("date_received")).alias("created_at")
    return table(spark, data_dir, "staged_complaints").select(
        "complaint_id", "date_received", created_at
    )


def validate_staged_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's errors under the strict contract, plus a synthetic summary if it has no narrative."""
    validated = bronze.validate_staged(
        table(spark, data_dir, "staged_complaints"), ColumnContract.bundled("strict")
    )
    return validated.select("complaint_id", "has_text", "synthetic_summary", "reason")


def project_staged_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map staged rows to bronze columns as a bulk load would, flagging dates that would fail the load."""
    projected = bronze.project_staged(table(spark, data_dir, "staged_complaints"))
    return projected.select(
        *CANONICAL_TYPES,
        "payload",
        bronze.staged_date_error().isNotNull().alias("fails_load"),
    )


def export_complaints_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export staging as JSON Lines and read the export back."""
    export_dir = create_scratch_folder(spark, "export")
    export_json(table(spark, data_dir, "staged_complaints"), export_dir)
    return read_export(spark, export_dir, STAGING.ddl)


def create_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a lake from the existing tables twice to exercise idempotency, and return non-null counts per column."""
    lake = create_scratch_lake(spark)
    existing_tables = {name: table(spark, data_dir, name) for _, name in lake.tables}
    for _ in range(2):
        lake.create()
        maintenance.import_tables(lake, existing_tables)
    return maintenance.describe_columns(lake)
