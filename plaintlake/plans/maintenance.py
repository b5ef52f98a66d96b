"""Lake maintenance: import existing tables, clean up failed loads, and replay quarantined records."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaintlake.contract import ColumnContract
from plaintlake.functions.times import utc_now
from plaintlake.operators import bronze
from plaintlake.operators.constraints import enforce_constraints
from plaintlake.operators.load_checks import load_counts
from plaintlake.operators.silver import key_matches_content, successful_loads
from plaintlake.operators.skew import broadcast_if_small, join_lookup
from plaintlake.plans.audit import LoadRun, abandon_loads
from plaintlake.schemas import ERROR
from plaintlake.session import materialize, run_concurrently
from plaintlake.sources import filesystem
from plaintlake.sources.lake import FOREIGN_MONTHS, Lake, created_month
from plaintlake.sources.table import Table


def import_tables(
    lake: Lake, sources: Mapping[str, DataFrame], all_or_none: bool = True
) -> None:
    """Populate the lake's tables from ``sources``, keyed by table name.

    With ``all_or_none``, all rows are validated against their table's constraints before any table is written.
    Tables that are already populated are skipped, so the import is idempotent.
    """
    tables = {name: table for (_, name), table in lake.tables.items()}
    pending = [name for name in sources if not tables[name].folders()]
    if all_or_none:
        run_concurrently(
            lake.spark,
            lambda name: enforce_constraints(sources[name], tables[name].schema),
            pending,
        )

    def import_table(name: str) -> None:
        df = sources[name]
        kind = name.removeprefix("feedback_")
        properties = {}
        if kind in lake.silver:
            properties[FOREIGN_MONTHS] = (
                df.filter(~key_matches_content(kind))
                .agg(F.collect_set(created_month()))
                .first()[0]
            )
        tables[name].append(df, properties)

    run_concurrently(lake.spark, import_table, pending)


def describe_columns(lake: Lake) -> DataFrame:
    """Return catalog metadata and the non-null count for every column of every table."""
    profiles = []
    for (layer, name), table in lake.tables.items():
        df = lake.spark.table(table.catalog_name)
        column_exprs = ", ".join(
            f"struct('{column}' AS column_name, {position}L AS column_position, '{dtype}' AS data_type, "
            f"count({column}) AS filled_rows)"
            for position, (column, dtype) in enumerate(df.dtypes, 1)
        )
        column_stats = df.selectExpr(f"array({column_exprs}) AS columns")
        profiles.append(
            column_stats.selectExpr(
                f"'{layer}' AS layer", f"'{name}' AS table_name", "inline(columns)"
            )
        )
    return reduce(DataFrame.unionByName, profiles)


def clean_up_failed_loads(
    lake: Lake, now: datetime | None = None, timeout: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Mark loads running longer than ``timeout`` as failed, then delete the rows of all failed loads.

    Returns each load's resulting audit status and the number of bronze and reject rows removed and retained.
    """
    now = now or utc_now()
    abandon_loads(
        lake, lake.audit.read().filter(F.col("started_at") < now - timeout), now
    )
    audit = lake.audit.read()
    failed = audit.filter(F.col("status") == ERROR).select("load_id")
    counts_before = load_counts(lake.bronze.read(), lake.rejects.read())
    run_concurrently(
        lake.spark,
        partial(_drop_loads, failed),
        [lake.bronze, lake.rejects],
        ["row_num", "raw_record"],
    )
    counts_after = load_counts(lake.bronze.read(), lake.rejects.read()).toDF(
        "load_id", "bronze_kept", "rejects_kept"
    )
    return (
        audit.select("load_id", "status", "error", "finished_at")
        .join(counts_before.join(counts_after, "load_id", "left"), "load_id", "full")
        .fillna(0)
        .selectExpr(
            "load_id",
            "status",
            "error",
            "finished_at",
            "bronze_rows - bronze_kept AS bronze_removed",
            "bronze_kept",
            "reject_rows - rejects_kept AS rejects_removed",
            "rejects_kept",
        )
    )


def _drop_loads(loads: DataFrame, table: Table, spread_by: str) -> None:
    folders = table.folders_holding(loads)
    if folders:
        table.rewrite(
            folders,
            join_lookup(
                table.read(folders), loads, ["load_id"], spread_by, "left_anti"
            ),
        )


def replay_rejects(
    lake: Lake, contract: ColumnContract, now: datetime | None = None
) -> DataFrame:
    """Revalidate all quarantined records against ``contract``, and move those that now pass to bronze.

    Each quarantine folder is treated like a source file, with its own audited load. A record keeps its
    ``reject_id`` in bronze and is removed from quarantine only once a successful load contains that ID. An
    interrupted replay can therefore be followed by compaction or a contract change without losing or
    duplicating records. Returns every revalidated record with a ``recovered`` flag.
    """
    null_id_folders = (
        lake.rejects.scan()
        .filter("reject_id IS NULL")
        .agg(F.collect_set("_folder"))
        .first()[0]
    )
    if null_id_folders:
        with_ids = lake.rejects.scan(null_id_folders).withColumn(
            "reject_id", F.coalesce("reject_id", F.expr("uuid()"))
        )
        lake.rejects.rewrite(null_id_folders, with_ids)

    folders = lake.rejects.folders()
    path_prefix = f"{lake.rejects.path}/"
    replays = (
        successful_loads(lake.audit.read())
        .filter(F.col("source_path").startswith(path_prefix))
        .select("load_id")
    )
    replayed = join_lookup(
        lake.bronze.scan().dropna(subset="reject_id"),
        replays,
        ["load_id"],
        "row_num",
        "left_semi",
    )
    revalidated = materialize(
        bronze.revalidate_rejects(lake.rejects.scan(folders), contract)
        .join(
            broadcast_if_small(
                replayed.select("reject_id", F.lit(True).alias("landed"))
            ),
            "reject_id",
            "left",
        )
        .withColumns(
            {
                "source_path": F.concat(F.lit(path_prefix), "_folder"),
                "row_num": F.monotonically_increasing_id() + 1,
                "recovered": F.isnull("reason") | F.isnotnull("landed"),
            }
        )
    )
    pending = revalidated.filter("recovered AND landed IS NULL")
    if not pending.isEmpty():
        with LoadRun(lake, pending.select("source_path").distinct(), now) as run:
            rows = pending.withColumns(
                {
                    "payload": F.col("raw_record"),
                    "created_at": F.coalesce("created_at", F.lit(run.started_at)),
                }
            )
            written = lake.bronze.read(
                lake.bronze.append(
                    bronze.add_lineage_columns(rows, run.load_id, run.started_at)
                )
            )
            loads = run.loads.join(written.groupBy("load_id").count(), "load_id")
            run.close(
                loads.withColumns(
                    {"rowcount_in": F.col("count"), "rowcount_bronze": F.col("count")}
                )
            )
    lake.rejects.rewrite(folders, revalidated.filter("NOT recovered"))
    return revalidated


def compact(table: Table, threshold_bytes: int = 1 << 30) -> None:
    """Compact folders smaller than ``threshold_bytes`` within each partition. Larger folders are left unchanged."""
    by_partition: dict[str, list[str]] = {}
    for folder in table.folders():
        if (
            filesystem.get_folder_size(table.spark, f"{table.path}/{folder}")
            < threshold_bytes
        ):
            by_partition.setdefault(folder.partition("/")[2], []).append(folder)
    folders_to_compact = [
        folder
        for folders in by_partition.values()
        if len(folders) > 1
        for folder in folders
    ]
    if folders_to_compact:
        table.rewrite(folders_to_compact, table.scan(folders_to_compact))
