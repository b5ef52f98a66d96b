"""Lossless export of a table as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaintlake.sources import filesystem

_EXPORT = "export-" + "[0-9]" * 6


def export_json(df: DataFrame, base_dir: str) -> str:
    """Write one JSON object per row, keeping null fields, and return the output subdirectory.

    After the write succeeds, the previous export is archived by prefixing its name with an underscore, which
    hides it from directory reads. A failed export therefore leaves the last good one in place, readers never
    see two exports, and nothing else in ``base_dir`` is modified. Archived exports must be deleted separately.
    """
    spark = df.sparkSession
    with filesystem.folder_for_block(spark, base_dir, "_draft") as temp_dir:
        df.write.json(
            f"{temp_dir}/rows",
            ignoreNullFields=False,
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        )
        for name in filesystem.list_names(spark, base_dir, _EXPORT):
            filesystem.rename(spark, f"{base_dir}/{name}", f"{base_dir}/_{name}")
        version = (
            max(
                (
                    int(name[-6:])
                    for name in filesystem.list_names(spark, base_dir, f"_{_EXPORT}")
                ),
                default=0,
            )
            + 1
        )
        filesystem.rename(
            spark, f"{temp_dir}/rows", export_dir := f"{base_dir}/export-{version:06d}"
        )
    return export_dir


def read_export(spark: SparkSession, base_dir: str, schema: str) -> DataFrame:
    """Read the current export in ``base_dir``, failing on any line that doesn't match ``schema``."""
    return spark.read.json(
        f"{filesystem.escape_glob(base_dir)}/{_EXPORT}", schema, mode="FAILFAST"
    )
