"""Joins and group aggregations that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 << 20
LOOKUP_SALTS = 128
GROUP_SALTS = 1024


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Check whether a narrow DataFrame fits in ``limit`` bytes, using JSON size as a conservative memory estimate."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if ``df`` fits in ``limit`` bytes; otherwise return it unchanged."""
    return F.broadcast(df) if fits_broadcast(df, limit) else df


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    limit: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join a batch or streaming DataFrame to a much smaller lookup table with one row per join key.

    Broadcasts the lookup if it fits in ``limit`` bytes. Otherwise uses a salted join: the lookup is
    replicated once per salt, and rows with a hot key are distributed by a hash of the ``spread_by`` column.
    """
    if fits_broadcast(lookup, limit):
        return df.join(F.broadcast(lookup), list(on), how)
    salted = df.withColumn("_salt", _salt(spread_by, LOOKUP_SALTS))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SALTS - 1)))
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def with_group_values(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column], spread_by: str
) -> DataFrame:
    """Add group aggregates to every row, like a window function, without sending a whole group to one task.

    Aggregates are combined map-side, replicated once per salt in the group, and joined back to the rows.
    Keys must not be null. ``df`` is evaluated twice.
    """
    salted = df.withColumn("_salt", _salt(spread_by, GROUP_SALTS))
    groups = salted.groupBy(*keys).agg(
        *aggregates, F.collect_set("_salt").alias("_salt")
    )
    return salted.join(
        groups.withColumn("_salt", F.explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition only if there are fewer partitions than cores, to parallelize expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def _salt(column: str, num_salts: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_salts)).cast("int")
