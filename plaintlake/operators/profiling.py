"""Profile source files before loading: cell values, header bindings, type inference and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaintlake.contract import ColumnContract
from plaintlake.functions.numbers import CELL_TYPES, cell_type_rank, json_number
from plaintlake.functions.text import empty_to_null
from plaintlake.operators.bronze import matching_headers


def explode_cells(records: DataFrame) -> DataFrame:
    """Explode parsed records into one row per record and header name."""
    entries = F.inline(F.arrays_zip("names", "cells")).alias("header", "cell")
    return records.select("source_path", "row_num", entries, "cell_count")


def header_bindings(files: DataFrame, contract: ColumnContract) -> DataFrame:
    """Return the matching header per file and contract column, flagging missing required columns that block a load."""
    header = F.coalesce("header", F.array())
    matches = F.col("matches")
    candidates = [
        F.struct(
            F.lit(column).alias("canonical"),
            F.lit(column in contract.required).alias("required"),
            matching_headers(header, contract, column).alias("matches"),
        )
        for column in contract.columns
    ]
    return files.select(
        "source_path", header.alias("names"), F.inline(F.array(*candidates))
    ).select(
        "source_path",
        "canonical",
        F.get(matches, 0).alias("header"),
        F.array_position("names", F.get(matches, 0)).alias("header_position"),
        F.size(matches).cast("bigint").alias("match_count"),
        (F.col("required") & (F.size(matches) == 0)).alias("blocks_load"),
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values, per file and header name."""
    ranked = explode_cells(records).withColumn("rank", cell_type_rank(F.col("cell")))
    return ranked.groupBy("source_path", "header").agg(
        F.coalesce(
            F.get(F.lit(list(CELL_TYPES)), F.max("rank")), F.lit("string")
        ).alias("inferred_type"),
        F.count("rank").alias("value_count"),
        F.count_if(F.isnull("rank")).alias("absent_count"),
    )


def as_table(
    records: DataFrame, infer_types: bool = False, max_columns: int = 10_000
) -> DataFrame:
    """Expand parsed records into one column per header, sorted by name. Columns missing from a file are null.

    With ``infer_types``, empty cells become null and columns that are numeric in all files are cast accordingly.
    """
    type_ranks = (
        explode_cells(records)
        .groupBy("header")
        .agg(F.max(cell_type_rank(F.col("cell"))))
    )
    header_ranks = type_ranks.limit(max_columns + 1).collect()
    if len(header_ranks) > max_columns:
        raise ValueError(
            f"the files have more than {max_columns} different column names"
        )

    def build_column(name: str, rank: int | None) -> Column:
        cell = F.get("cells", (F.array_position("names", name) - 1).cast("int"))
        return (
            empty_to_null(cell).cast(CELL_TYPES[-1 if rank is None else rank])
            if infer_types
            else cell
        ).alias(name)

    return records.select(
        "source_path",
        "row_num",
        *[build_column(name, rank) for name, rank in sorted(header_ranks)],
    )


def preview_as_json(records: DataFrame, rows_per_file: int = 20) -> DataFrame:
    """Return the first records of each file as JSON objects, with types inferred from the whole file.

    Files are parsed once: a single aggregation retains the preview cells and reduces the rest to one type per column.
    """
    cell = F.col("cell")
    in_preview = F.col("row_num") <= rows_per_file
    preview_columns = [
        F.when(in_preview, F.col("row_num")).alias("row_num"),
        F.when(in_preview, empty_to_null(cell)).alias("cell"),
    ]
    is_number = cell.isNotNull() & (F.col("rank") < CELL_TYPES.index("string"))
    json_field = F.concat(
        _to_json_literal(F.col("header")),
        F.lit(":"),
        F.when(is_number, json_number(cell)).otherwise(_to_json_literal(cell)),
    )
    json_fields = F.array_join(F.sort_array(F.collect_list(json_field)), ",")
    return (
        explode_cells(records)
        .select(
            "source_path",
            "header",
            *preview_columns,
            cell_type_rank(cell).alias("rank"),
        )
        .groupBy("source_path", "header", "row_num", "cell")
        .agg(F.max("rank").alias("rank"))
        .repartition("source_path")
        .withColumn(
            "rank", F.max("rank").over(Window.partitionBy("source_path", "header"))
        )
        .filter("row_num IS NOT NULL")
        .groupBy("source_path", "row_num")
        .agg(
            F.concat(F.lit("{"), json_fields, F.lit("}")).alias("record_json"),
            F.count("*").alias("field_count"),
            F.count_if(is_number).alias("number_count"),
            F.count_if(cell.isNull()).alias("null_count"),
        )
    )


def _to_json_literal(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))
