"""Row numbering and ranking without sorting an entire table or hot key in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaintlake.session import materialize

# ``monotonically_increasing_id`` stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits each group to ``k`` rows per task before the shuffle, so skewed groups stay cheap.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], number_col: str, start: int = 0
) -> DataFrame:
    """Assign consecutive row numbers from ``start``, sorted by ``order_by``."""
    numbered, _ = number_sorted_rows(sort_by_range(df, order_by), number_col, start)
    return numbered


def sort_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally by range partitioning on ``order_by`` and sorting within each partition."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def number_sorted_rows(
    sorted_df: DataFrame, number_col: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Return the numbered rows and their count. The input must come from ``sort_by_range`` with no shuffle in between.

    Each partition is numbered independently, then offset by the row counts of the preceding partitions. Only
    those counts are collected to the driver.
    """
    with_ids = materialize(
        sorted_df.withColumn(number_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(number_col, _ROW_INDEX_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        partition_id
    ]
    return with_ids.withColumn(
        number_col, offset + F.col(number_col).bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    ), sum(sizes.values())


def sequence_rows(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    number_col: str,
    carry: Sequence[str],
) -> DataFrame:
    """Compute ``row_number``, ``lag`` and ``lead`` per non-null ``key``, even for heavily skewed keys.

    Adds ``number_col``, starting at 1, and the structs ``previous`` and ``following`` with the ``carry`` columns of
    the adjacent rows. ``order_by`` must define a total order within a key. Range partitioning splits hot keys,
    the window runs per partition, and each partition's first and last rows correct the results across boundaries.
    """
    partition_window = Window.partitionBy("_slice", key).orderBy(*order_by)
    carry_struct = F.struct(*carry)
    partitioned = materialize(
        df.repartitionByRange(key, *order_by)
        .withColumn("_slice", F.spark_partition_id())
        .withColumns(
            {
                number_col: F.row_number().over(partition_window).cast("bigint"),
                "previous": F.lag(carry_struct).over(partition_window),
                "following": F.lead(carry_struct).over(partition_window),
            }
        )
    )
    boundary_row = F.struct(key, number_col, carry_struct.alias("values"))
    key_window = Window.partitionBy(key).orderBy("_slice")
    boundaries = (
        partitioned.groupBy("_slice")
        .agg(F.array(F.min(boundary_row), F.max(boundary_row)).alias("ends"))
        .select("_slice", F.inline("ends"))
        .groupBy("_slice", key)
        .agg(
            F.max(number_col).alias("rows"),
            F.min_by("values", number_col).alias("first"),
            F.max_by("values", number_col).alias("last"),
        )
        .select(
            "_slice",
            key,
            (F.sum("rows").over(key_window) - F.col("rows")).alias("_rows_before"),
            F.lag("last").over(key_window).alias("_before"),
            F.lead("first").over(key_window).alias("_after"),
        )
    )
    # Safe to broadcast: there are at most two boundary rows per shuffle partition, regardless of data size.
    return partitioned.join(F.broadcast(boundaries), ["_slice", key], "left").select(
        *df.columns,
        (F.col(number_col) + F.coalesce("_rows_before", F.lit(0))).alias(number_col),
        F.coalesce("previous", "_before").alias("previous"),
        F.coalesce("following", "_after").alias("following"),
    )
