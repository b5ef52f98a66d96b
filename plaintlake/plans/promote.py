"""Promote loads from bronze to the two silver tables.

Merges are idempotent and each table is updated atomically, so an interrupted promotion
can be recovered by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaintlake.functions.times import utc_now
from plaintlake.operators import silver
from plaintlake.operators.constraints import enforce_constraints
from plaintlake.operators.skew import broadcast_if_small, join_lookup
from plaintlake.plans.audit import update_loads
from plaintlake.schemas import NONTEXTUAL, TEXTUAL, Schema
from plaintlake.session import materialize, run_concurrently
from plaintlake.sources.lake import (
    FOREIGN_MONTHS,
    REVISED_AT,
    Lake,
    created_month,
    load_bucket,
)

log = logging.getLogger(__name__)

# Takes the columns of an existing row and of the incoming row with the same key, and returns the values to update.
Merge = Callable[[Mapping[str, Column], Mapping[str, Column]], Mapping[str, Column]]

# Silver columns that the materialized counts and the search index depend on.
_PROPAGATED_COLUMNS = (
    "text",
    "feedback_id",
    "created_at",
    "company",
    "product",
    "issue",
)


def read_silver(lake: Lake) -> DataFrame:
    """Return the union of the textual and nontextual silver tables."""
    return silver.union_feedback(
        lake.silver[TEXTUAL].read(), lake.silver[NONTEXTUAL].read()
    )


def read_pruned_bronze(lake: Lake, loads: DataFrame) -> DataFrame:
    """Read bronze, pruned to the partitions and ``load_id`` range of ``loads``."""
    buckets, min_load_id, max_load_id = loads.agg(
        F.collect_set(load_bucket()), F.min("load_id"), F.max("load_id")
    ).first()
    return lake.bronze.read(lake.bronze.folders(buckets)).filter(
        F.col("load_id").between(min_load_id, max_load_id)
    )


def promote_load(
    lake: Lake,
    load_id: str | None = None,
    now: datetime | None = None,
    refuse_repeats: bool = False,
) -> DataFrame:
    """Merge one successful load (the latest by default) with ``now`` as ``seen_at``. Returns ``promote``'s report.

    With ``refuse_repeats``, duplicate keys in the load raise ``ConstraintViolation`` instead of being merged.
    """
    audit = lake.audit.read()
    is_target_load = F.col("load_id") == (
        load_id if load_id is not None else silver.latest_successful_load(audit)
    )
    load = silver.successful_loads(audit).filter(is_target_load)
    if load_id is not None and load.isEmpty():
        raise ValueError(f"{load_id} is not a successful load")
    load = load.select(
        "load_id", F.lit(0).alias("turn"), F.lit(now or utc_now()).alias("seen_at")
    )
    rows = read_pruned_bronze(lake, load)
    if refuse_repeats:
        enforce_constraints(
            silver.classify_and_add_keys(rows), Schema({}, key=tuple(silver.KEY))
        )
    return promote(lake, load, rows)


def promote_backlog(lake: Lake, skip_promoted: bool = False) -> DataFrame:
    """Merge all successful loads in a single pass, using ``started_at`` as both the merge order and ``seen_at``.

    ``skip_promoted`` skips loads whose audit record shows a silver count or no rows. Returns ``promote``'s report.
    """
    loads = silver.successful_loads(lake.audit.read(), skip_promoted)
    loads = loads.selectExpr("load_id", "started_at AS turn", "started_at AS seen_at")
    return promote(lake, loads, read_pruned_bronze(lake, loads))


def promote(lake: Lake, loads: DataFrame, bronze: DataFrame) -> DataFrame:
    """Merge the ``bronze`` rows of ``loads`` (``load_id``, ``turn``, ``seen_at``) as if applied in ``turn`` order.

    Silver constraints are enforced before any write: a load with a null ``created_at`` is rejected entirely,
    and rows are deduplicated by key. Records the silver row counts in the audit table and returns a report with
    ``bronze_rows``, ``silver_rows`` (distinct keys), ``undated_rows`` and ``promoted`` for each non-empty load.
    """
    rows = silver.classify_and_add_keys(
        join_lookup(bronze, loads, ["load_id"], spread_by="row_num")
    )
    report = materialize(
        rows.groupBy("load_id")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_distinct(*silver.KEY).alias("silver_rows"),
            F.count_if(F.isnull("created_at")).alias("undated_rows"),
        )
        .withColumn("promoted", F.col("undated_rows") == 0)
    )
    rejected_loads = report.filter("NOT promoted").select("load_id")
    if rejected_count := rejected_loads.count():
        log.warning(
            "%d load(s) refused, since they have rows without created_at",
            rejected_count,
        )
        rows = join_lookup(
            rows, rejected_loads, ["load_id"], spread_by="row_num", how="left_anti"
        )
    sort_key = F.struct("turn", "load_id", "row_num")
    merge_into_silver(
        lake,
        materialize(
            silver.deduplicate_by_key(rows, sort_key, F.col("seen_at")), split_by="kind"
        ),
    )
    update_loads(
        lake, report.filter("promoted"), {"rowcount_silver": F.col("silver_rows")}
    )
    return report


def merge_into_silver(
    lake: Lake, batch: DataFrame, merge: Merge = silver.seen_again
) -> None:
    """Upsert ``batch``, which must have one row per kind and key, into the silver tables.

    New keys are appended. Only files containing a matching key are rewritten, and their rows are not shuffled
    if the updates are small enough to broadcast. Key lookups scan the batch's month partitions, plus any
    partitions holding imported keys that do not determine their month.
    """
    months_by_kind = dict(
        batch.groupBy("kind").agg(F.collect_set(created_month())).collect()
    )

    def merge_kind(kind: str) -> None:
        table = lake.silver[kind]
        columns = [
            *table.schema.columns,
            *[column for column in table.hidden if column in batch.columns],
        ]
        rows = batch.filter(F.col("kind") == kind).select(columns)
        matched_files = []
        if candidate_partitions := table.folders(
            {*months_by_kind[kind], *table.snapshot().notes.get(FOREIGN_MONTHS, ())}
        ):
            keys = broadcast_if_small(rows.select("feedback_key"))
            matches = (
                table.scan(candidate_partitions)
                .select("feedback_key", "_file")
                .join(keys, "feedback_key", "semi")
            )
            matched_files = matches.agg(F.collect_set("_file")).first()[0]
        if matched_files:
            changes = materialize(
                compute_merged_values(
                    table.scan(matched_files).select(columns), rows, merge
                )
            )
            inserts = rows.join(changes, "feedback_key", "anti")
            metadata = (
                {}
                if changes.filter("revised").isEmpty()
                else {REVISED_AT: table.snapshot().version + 1}
            )
            table.upsert(
                matched_files,
                apply_changes(table.scan(matched_files), changes),
                inserts,
                metadata,
            )
        else:
            table.upsert([], table.read([]), rows)

    run_concurrently(lake.spark, merge_kind, months_by_kind)


def compute_merged_values(
    stored: DataFrame, updates: DataFrame, merge: Merge
) -> DataFrame:
    """Return each matched key's ``merged`` values and a ``revised`` flag, set if a column used downstream changed.

    Text is compared by hash. The key is derived from it, so it rarely changes; unchanged text is returned as null.
    """
    text = F.col("text") if "text" in stored.columns else F.lit(None).cast("string")
    compact_row = F.struct(
        *[
            F.sha2(name, 256).alias(name) if name == "text" else name
            for name in stored.columns
        ]
    )
    old, new = (
        {name: F.col(side)[name] for name in stored.columns} for side in ("old", "new")
    )
    values = dict(merge(old, new))
    equality_checks = [
        values[name].eqNullSafe(old[name])
        for name in _PROPAGATED_COLUMNS
        if name in values
    ]
    if "text" in values:
        values["text"] = F.when(values["text"] != old["text"], text)
    matches = stored.select("feedback_key", compact_row.alias("old")).join(
        updates.select("feedback_key", compact_row.alias("new"), text.alias("text")),
        "feedback_key",
    )
    merged = F.struct(*[value.alias(name) for name, value in values.items()]).alias(
        "merged"
    )
    return matches.select(
        "feedback_key",
        merged,
        (~reduce(and_, equality_checks, F.lit(True))).alias("revised"),
    )


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all ``stored`` rows, updating matched keys with the output of ``compute_merged_values``."""
    merged = F.col("merged")
    values = {
        name: F.when(
            F.isnull(merged[name] if name == "text" else merged), F.col(name)
        ).otherwise(merged[name])
        for name in changes.schema["merged"].dataType.names
    }
    return stored.join(broadcast_if_small(changes), "feedback_key", "left").withColumns(
        values
    )
