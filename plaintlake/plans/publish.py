"""Publish the gold layer: views over silver, and materialized counts that are refreshed incrementally."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaintlake.functions.times import utc_day
from plaintlake.operators import gold, silver
from plaintlake.schemas import NONTEXTUAL, TEXTUAL, Schema
from plaintlake.session import materialize
from plaintlake.sources.lake import REVISED_AT, Lake
from plaintlake.sources.table import Table

# View name -> (layer, SQL definition, expression for the number of complaints each row represents).
VIEWS = {
    "feedback": ("silver", gold.FEEDBACK_VIEW, "1"),
    "feedback_daily_counts": ("gold", gold.DAILY_COUNTS_VIEW, "feedback_count"),
    "rating_distribution": ("gold", gold.RATING_DISTRIBUTION_VIEW, "n"),
    "daily_product_counts": ("gold", gold.DAILY_PRODUCT_COUNTS_VIEW, "feedback_count"),
    "rag_source_textual": ("gold", gold.RETRIEVAL_SOURCE_VIEW, "1"),
}

_LOAD_CONTRIBUTIONS_SCHEMA = Schema(
    {"load_id": "string", "day": "timestamp", "product": "string", "count": "bigint"}
)


def publish_views(lake: Lake) -> None:
    """Create or replace the reporting views in the catalog, with the namespaces and tables they need."""
    for layer in ("silver", "gold"):
        lake.create_namespace(layer)
    for table in lake.silver.values():
        table.create()
    catalog_names = {
        "textual": lake.silver[TEXTUAL].catalog_name,
        "nontextual": lake.silver[NONTEXTUAL].catalog_name,
        "feedback": lake.name("silver", "feedback"),
    }
    for view, (layer, definition, _) in VIEWS.items():
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW {lake.name(layer, view)} AS {definition.format(**catalog_names)}"
        )


def read_view(lake: Lake, view: str) -> DataFrame:
    """Read a published view from the catalog."""
    return lake.spark.table(lake.name(VIEWS[view][0], view))


def view_sizes(lake: Lake) -> DataFrame:
    """Return each published view's ``row_count`` and ``feedback_total`` (the number of complaints it represents)."""
    sizes = [
        read_view(lake, view).agg(
            F.lit(view).alias("view_name"),
            F.count("*").alias("row_count"),
            F.expr(f"coalesce(sum({weight}), 0)").alias("feedback_total"),
        )
        for view, (_, _, weight) in VIEWS.items()
    ]
    return reduce(DataFrame.unionByName, sizes)


def rebuild_counts(
    counts: Table, feedback: DataFrame, silver_versions: list[int] | None = None
) -> None:
    """Fully rebuild the daily product counts from silver and record each load's contribution."""
    contributions_ref = counts.attach(_count_load_contributions(feedback))
    totals = gold.apply_count_deltas(
        counts.read([]),
        counts.attachment(contributions_ref, _LOAD_CONTRIBUTIONS_SCHEMA),
    )
    rows = totals.withColumns(
        {"count_before": F.col("feedback_count"), "added_count": F.lit(0)}
    )
    counts.replace(
        rows,
        {
            "shares": contributions_ref,
            "applied_loads": [],
            "ahead_of": None,
            "silver_versions": silver_versions,
        },
    )


def refresh_counts(
    counts: Table, bronze: DataFrame, load_id: str | None, feedback: DataFrame
) -> None:
    """Increment the counts by the rows a load inserts into ``feedback``, including late-arriving complaints.

    Safe to run before, during or after the load's promotion: rows included in the last rebuild are not counted
    again. The load ID is committed atomically with the counts, so a load is never applied twice.
    Only one load at a time can be applied ahead of its promotion, since two loads might contain the same key.
    """
    metadata = counts.snapshot().notes
    if not metadata.get("shares"):
        rebuild_counts(counts, feedback)
        metadata = counts.snapshot().notes
    if load_id is None or load_id in metadata["applied_loads"]:
        return
    if (
        metadata["ahead_of"]
        and feedback.filter(F.col("load_id") == metadata["ahead_of"]).isEmpty()
    ):
        raise ValueError(
            f"promote load {metadata['ahead_of']} or recount before adding another load"
        )
    pending = materialize(
        _count_load_contributions(
            silver.find_rows_to_insert(
                silver.promotable_rows(bronze, load_id), feedback
            )
        )
    )
    negated_baseline = counts.attachment(
        metadata["shares"], _LOAD_CONTRIBUTIONS_SCHEMA
    ).withColumn("count", -F.col("count"))
    deltas = (
        pending.union(_count_load_contributions(feedback))
        .union(negated_baseline)
        .filter(F.col("load_id") == load_id)
    )
    progress = {
        "applied_loads": [*metadata["applied_loads"], load_id],
        "ahead_of": None if pending.isEmpty() else load_id,
    }
    counts.replace(
        gold.apply_count_deltas(counts.read(), deltas),
        {**progress, "silver_versions": None},
    )


def catch_up_counts(lake: Lake) -> None:
    """Sync the counts with silver incrementally from appended rows, falling back to a full rebuild."""
    counts = lake.stored_counts
    tables = [lake.silver[kind] for kind in (TEXTUAL, NONTEXTUAL)]
    synced_versions = counts.snapshot().notes.get("silver_versions")
    versions = [table.snapshot().version for table in tables]

    def read_if_append_only(
        table: Table, from_version: int, to_version: int
    ) -> DataFrame | None:
        return (
            None
            if table.snapshot().notes.get(REVISED_AT, 0) > from_version
            else table.appended_between(from_version, to_version)
        )

    appended = (
        list(map(read_if_append_only, tables, synced_versions, versions))
        if synced_versions
        else [None]
    )
    if any(rows is None for rows in appended):
        rebuild_counts(
            counts, silver.union_feedback(*[table.read() for table in tables]), versions
        )
    elif synced_versions != versions:
        deltas = _count_load_contributions(silver.union_feedback(*appended))
        counts.replace(
            gold.apply_count_deltas(counts.read(), deltas),
            {"shares": None, "silver_versions": versions},
        )


def _count_load_contributions(feedback: DataFrame) -> DataFrame:
    return feedback.groupBy(
        "load_id", utc_day("created_at").alias("day"), "product"
    ).count()
