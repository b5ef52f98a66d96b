"""Upsert a stream of bronze rows, which may arrive out of order, into silver.

Each silver row tracks its lineage in ``origins``: the bronze record that inserted it, followed by the source
record of each updated column. Merging on ``origins`` is order-independent and idempotent, so the stored
tables are the only state and batches are safe to replay.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaintlake.operators.silver import (
    INSERT_ONLY_COLUMNS,
    KEY,
    UPDATED_COLUMNS,
    classify_and_add_keys,
)
from plaintlake.operators.skew import join_lookup
from plaintlake.plans.promote import merge_into_silver
from plaintlake.schemas import BRONZE, STARTED, SUCCESS, Schema
from plaintlake.session import materialize
from plaintlake.sources.lake import Lake
from plaintlake.streaming.runner import Schedule, with_heartbeat

_DELIVERY_ORDER_COLUMNS = ("ingested_at", "load_id", "row_num")
# Each batch adds a folder of pending rows. Above this limit, all are reprocessed, which compacts them into one.
_MAX_PENDING_FOLDERS = 32


class StreamingPromotion:
    """Merges rows into silver, in ingestion order, for loads that the audit table marks as successful.

    Rows without a date are quarantined in ``undated``. Rows reach bronze before their load completes, so rows
    from in-progress or unknown loads are buffered in ``waiting``. The first trigger after the load completes
    processes them, even if no new rows have arrived.
    """

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.undated = lake.artifact("undated_bronze", Schema(BRONZE.types))
        self.waiting = lake.artifact("bronze_awaiting_audit", Schema(BRONZE.types))

    def start(self, bronze_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start promoting a stream of bronze rows, such as ``lake.bronze.stream_appends()``."""

        def promote_batch(batch_df: DataFrame, batch_id: int) -> None:
            if schedule.has_stored(self.waiting, batch_id):
                return
            batch_df = batch_df.filter("load_id IS NOT NULL")
            completed_loads = (
                self.lake.audit.read()
                .filter(F.col("status") != STARTED)
                .select("load_id", "status")
            )
            folders_to_process = self.waiting.folders()
            if len(folders_to_process) <= _MAX_PENDING_FOLDERS:
                folders_to_process = self.waiting.folders_holding(
                    completed_loads.select("load_id")
                )
            if not folders_to_process and batch_df.isEmpty():
                return
            schedule.append_once(
                self.undated, batch_df.filter("created_at IS NULL"), batch_id
            )
            df = batch_df.filter("created_at IS NOT NULL").unionByName(
                self.waiting.read(folders_to_process)
            )
            df = join_lookup(
                df, completed_loads, ["load_id"], spread_by="row_num", how="left"
            )
            updates_df = _merge_by_key(
                _as_silver_rows(df.filter(F.col("status") == SUCCESS))
            )
            merge_into_silver(self.lake, materialize(updates_df), _merge)
            self.waiting.rewrite(
                folders_to_process, df.filter("status IS NULL"), schedule.mark(batch_id)
            )

        return schedule.start(
            with_heartbeat(bronze_df.select(BRONZE.columns)), promote_batch
        )


def _build_origins(origin: Column, values: Mapping[str, Column]) -> Column:
    not_null_flags = [
        values[name].isNotNull() if name in values else F.lit(False)
        for name in UPDATED_COLUMNS
    ]
    return F.array(origin, *[F.when(has_value, origin) for has_value in not_null_flags])


def _as_silver_rows(bronze_df: DataFrame) -> DataFrame:
    keyed_df = classify_and_add_keys(bronze_df)
    seen_at = F.col("ingested_at")
    origins = _build_origins(
        F.struct(*_DELIVERY_ORDER_COLUMNS),
        {name: F.col(name) for name in UPDATED_COLUMNS},
    )
    return keyed_df.withColumns(
        {"first_seen_at": seen_at, "last_seen_at": seen_at, "origins": origins}
    )


def _merge(old: Mapping[str, Column], new: Mapping[str, Column]) -> dict[str, Column]:
    """Merge rows by origin. Rows from batch promotion have no origins and count as older than any bronze record."""
    min_origin = F.struct(
        *[
            F.lit(None).cast(BRONZE.types[name]).alias(name)
            for name in _DELIVERY_ORDER_COLUMNS
        ]
    )
    target = F.coalesce(old["origins"], _build_origins(min_origin, old))
    source = new["origins"]
    positions = dict(enumerate(UPDATED_COLUMNS, 1))
    use_new = dict.fromkeys(INSERT_ONLY_COLUMNS, source[0] < target[0])
    use_new |= {
        name: F.isnull(target[i]) | (source[i] > target[i])
        for i, name in positions.items()
        if name in old
    }
    return {
        **{
            name: F.when(condition, new[name]).otherwise(old[name])
            for name, condition in use_new.items()
        },
        "last_seen_at": F.greatest(old["last_seen_at"], new["last_seen_at"]),
        "origins": F.array(
            F.least(target[0], source[0]),
            *[F.greatest(target[i], source[i]) for i in positions],
        ),
    }


def _merge_by_key(df: DataFrame) -> DataFrame:
    insert_origin, *update_origins = [
        F.col("origins")[i] for i in range(1 + len(UPDATED_COLUMNS))
    ]
    origin_by_column = dict(zip(UPDATED_COLUMNS, update_origins))
    latest_values = [
        F.max_by(column, origin_by_column[column]).alias(column)
        for column in UPDATED_COLUMNS
    ]
    merged_df = df.groupBy(*KEY).agg(
        F.min_by(F.struct(*INSERT_ONLY_COLUMNS), insert_origin).alias("first"),
        *latest_values,
        F.max("last_seen_at").alias("last_seen_at"),
        F.array(F.min(insert_origin), *map(F.max, update_origins)).alias("origins"),
    )
    return merged_df.select("*", "first.*").drop("first")
