"""Register stored tables in the Spark catalog so that they can be queried by name in SQL.

An external table ``<name>_folders`` has the declared schema and one partition per data folder. The view
``<name>`` selects the live partitions, so readers always see a consistent snapshot. Only catalog
entries are ever dropped, never files.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession

from plaintlake.schemas import Schema


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {_quote_sql_literal(location)}"
    )


def register(
    spark: SparkSession,
    name: str,
    path: str,
    schema: Schema,
    live_folders: Sequence[str],
    removed_files: Sequence[str],
) -> None:
    """Register the table at ``path`` in the catalog as ``name``. Idempotent."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name}_folders ({schema.ddl}, folder string) USING parquet "
        f"PARTITIONED BY (folder) LOCATION {_quote_sql_literal(path)}"
    )
    switch_snapshot(spark, name, path, schema, live_folders, removed_files)


def is_registered(spark: SparkSession, name: str, path: str) -> bool:
    """Return whether ``name`` exists and refers to the table at ``path``, rather than a table in another lake."""
    return (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).description == path
    )


def switch_snapshot(
    spark: SparkSession,
    name: str,
    path: str,
    schema: Schema,
    live_folders: Sequence[str],
    removed_files: Sequence[str],
) -> None:
    """Point the view ``name`` at the ``live_folders`` under ``path``, excluding ``removed_files``."""
    partition_rows = spark.sql(f"SHOW PARTITIONS {name}_folders").collect()
    registered_folders = {
        unquote(row[0]).removeprefix("folder=") for row in partition_rows
    }
    if new_folders := [
        folder for folder in live_folders if folder not in registered_folders
    ]:
        partitions = [
            f"PARTITION (folder = '{folder}') LOCATION {_quote_sql_literal(f'{path}/{folder}')}"
            for folder in new_folders
        ]
        spark.sql(
            f"ALTER TABLE {name}_folders ADD IF NOT EXISTS {' '.join(partitions)}"
        )
    condition = (
        f"folder IN ({', '.join(map(_quote_sql_literal, live_folders)) or 'NULL'})"
    )
    if removed_files:
        condition += f" AND concat(folder, '/', _metadata.file_name) NOT IN ({', '.join(map(_quote_sql_literal, removed_files))})"
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} COMMENT {_quote_sql_literal(path)} AS SELECT {', '.join(schema.columns)} "
        f"FROM {name}_folders WHERE {condition}"
    )
    if stale_folders := registered_folders.difference(live_folders):
        partitions = [f"PARTITION (folder = '{folder}')" for folder in stale_folders]
        spark.sql(f"ALTER TABLE {name}_folders DROP IF EXISTS {', '.join(partitions)}")


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
