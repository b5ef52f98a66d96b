"""Store input files with inferred column types so they can be queried without a column contract.

One table per layout would need one Spark job per layout. Instead, all files share a table of numbered, typed columns
such as ``bigint_0`` and ``string_3``, and each file's *layout* maps its headers to those columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaintlake.functions.numbers import CELL_TYPES
from plaintlake.functions.text import empty_to_null
from plaintlake.operators.profiling import infer_column_types
from plaintlake.operators.skew import join_lookup
from plaintlake.schemas import Schema
from plaintlake.sources.archive import file_name
from plaintlake.sources.csv_files import CsvFiles
from plaintlake.sources.lake import Lake
from plaintlake.sources.table import Table

# For each file and data type, the headers stored in that type's columns, in column order.
LAYOUTS = Schema(
    {
        "source_path": "string",
        **{f"{dtype}_headers": "array<string>" for dtype in CELL_TYPES},
    }
)


class TypedTables:
    """Typed storage for the records of one source. Empty or missing cells are stored as null."""

    def __init__(self, lake: Lake, name: str = "typed_records") -> None:
        self.lake, self.name = lake, name

    def load(self, source: str, max_columns: int = 10_000) -> None:
        """Overwrite the table with the records in ``source``. A missing path is treated as empty."""
        records = CsvFiles(self.lake.spark, source, missing_ok=True).named_records()
        headers = [
            F.sort_array(
                F.collect_list(F.when(F.col("inferred_type") == t, F.col("header")))
            )
            for t in CELL_TYPES
        ]
        inferred = (
            infer_column_types(records)
            .groupBy("source_path")
            .agg(*headers)
            .toDF(*LAYOUTS.columns)
        )
        layouts_ref = self._table({}).attach(inferred)
        layouts = self._table({}).attachment(layouts_ref, LAYOUTS)
        max_counts = layouts.agg(
            *[F.max(F.size(f"{dtype}_headers")) for dtype in CELL_TYPES]
        ).first()
        column_counts = {
            dtype: count or 0 for dtype, count in zip(CELL_TYPES, max_counts)
        }
        if sum(column_counts.values()) > max_columns:
            raise ValueError(f"the files need more than {max_columns} columns")

        def get_cell(header: Column) -> Column:
            return empty_to_null(
                F.element_at("cells", F.array_position("names", header).cast("int"))
            )

        arrays = {
            dtype: F.transform(f"{dtype}_headers", get_cell).cast(f"array<{dtype}>")
            for dtype in CELL_TYPES
        }
        exprs = [
            f"get(`{dtype}`, {i}) AS {dtype}_{i}"
            for dtype in CELL_TYPES
            for i in range(column_counts[dtype])
        ]
        typed_df = join_lookup(
            records, layouts, ["source_path"], spread_by="row_num"
        ).withColumns(arrays)
        metadata = {"layouts": layouts_ref, "widths": column_counts}
        self._table(column_counts).replace(
            typed_df.selectExpr("source_path", "row_num", *exprs), metadata
        )

    def read_file(self, name: str) -> DataFrame:
        """Read a file's records by name or URI: ``row_num``, then one typed column per header, sorted by name."""
        records, layouts = self._stored()
        matches = layouts.filter(
            (file_name() == name) | (F.col("source_path") == name)
        ).take(2)
        if len(matches) != 1:
            raise LookupError(
                f"{'several files' if matches else 'no file'} with records named {name}"
            )
        path, *headers = matches[0]
        mapping = {
            header: f"{t}_{i}"
            for t, names in zip(CELL_TYPES, headers)
            for i, header in enumerate(names)
        }
        columns = [
            F.col(column).alias(header) for header, column in sorted(mapping.items())
        ]
        return records.filter(F.col("source_path") == path).select("row_num", *columns)

    def values(self) -> DataFrame:
        """Unpivot all files to one row per record and header, with the value in the column for its ``column_type``."""
        records, layouts = self._stored()

        def build_structs(dtype: str) -> Column:
            cells = F.array(
                *[name for name in records.columns if name.startswith(f"{dtype}_")]
            )

            def to_struct(header: Column, index: Column) -> Column:
                values = {
                    t: F.get(cells, index) if t == dtype else F.lit(None)
                    for t in CELL_TYPES
                }
                values = [
                    value.cast(t).alias(f"{t}_value") for t, value in values.items()
                ]
                return F.struct(
                    header.alias("header"), F.lit(dtype).alias("column_type"), *values
                )

            return F.transform(f"{dtype}_headers", to_struct)

        joined_df = join_lookup(records, layouts, ["source_path"], spread_by="row_num")
        return joined_df.select(
            "source_path",
            "row_num",
            F.inline(F.concat(*map(build_structs, CELL_TYPES))),
        )

    def _stored(self) -> tuple[DataFrame, DataFrame]:
        snapshot = self._table({}).snapshot()
        if not snapshot.notes:
            raise FileNotFoundError(f"{self.lake.root} holds no {self.name}")
        table = self._table(snapshot.notes["widths"])
        return table.read(snapshot.folders), table.attachment(
            snapshot.notes["layouts"], LAYOUTS
        )

    def _table(self, column_counts: dict[str, int]) -> Table:
        typed_columns = {
            f"{dtype}_{i}": dtype
            for dtype, count in column_counts.items()
            for i in range(count)
        }
        return self.lake.artifact(
            self.name,
            Schema({"source_path": "string", "row_num": "bigint", **typed_columns}),
        )
