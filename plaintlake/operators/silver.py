"""Bronze-to-silver transformations: load selection, classification, content-based keys and merge logic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaintlake import schemas
from plaintlake.functions import payload
from plaintlake.functions.keys import nontextual_key, textual_key
from plaintlake.functions.text import has_narrative
from plaintlake.schemas import NONTEXTUAL, TEXTUAL

KEY = ["kind", "feedback_key"]

# Overwritten on a key match, unless the incoming value is null.
UPDATED_COLUMNS = ("channel", "rating", "text", "synthetic_summary")
# Set on insert and never updated, even if null.
INSERT_ONLY_COLUMNS = (
    "feedback_id",
    "created_at",
    "user_id",
    "company",
    "product",
    "issue",
    "first_seen_at",
    "load_id",
)

COLUMNS = [
    *KEY,
    "feedback_id",
    "created_at",
    "user_id",
    "channel",
    "rating",
    "text",
    "company",
    "product",
    "issue",
    "synthetic_summary",
    "first_seen_at",
    "last_seen_at",
    "load_id",
]


def successful_loads(audit: DataFrame, skip_promoted: bool = False) -> DataFrame:
    """Return successful loads. ``skip_promoted`` excludes those with a silver row count or known to be empty."""
    loads = audit.filter(F.col("status") == schemas.SUCCESS)
    return (
        loads.filter("rowcount_silver IS NULL AND NOT rowcount_bronze <=> 0")
        if skip_promoted
        else loads
    )


def latest_successful_load(audit: DataFrame) -> str | None:
    """Return the ID of the most recently started successful load, breaking ties by highest ID."""
    return (
        successful_loads(audit)
        .agg(F.max(F.struct("started_at", "load_id"))["load_id"])
        .first()[0]
    )


def promotable_rows(bronze: DataFrame, load_id: str | None) -> DataFrame:
    """Return a load's bronze rows, or no rows if any is missing ``created_at``, which silver requires."""
    load_rows = bronze.filter(F.col("load_id") == load_id)
    return load_rows.filter(F.lit(load_rows.filter("created_at IS NULL").isEmpty()))


def classify_and_add_keys(bronze: DataFrame) -> DataFrame:
    """Replace the payload with ``kind``, ``feedback_key``, ``company``, ``product``, ``issue`` and the summary.

    Text and rating are set to null for nontextual rows; the summary is null for textual rows.
    """
    fields = F.col("fields")
    is_textual = F.col("kind") == TEXTUAL
    company = payload.get_category(fields, "Company")
    product = payload.get_category(fields, "Product")
    kind = F.when(has_narrative(F.col("text")), TEXTUAL).otherwise(NONTEXTUAL)
    derived_columns = {
        "feedback_key": F.when(is_textual, textual_key(company)).otherwise(
            nontextual_key(company, product)
        ),
        "company": company,
        "product": F.coalesce(product, payload.get_category(fields, "Sub-product")),
        "issue": F.coalesce(
            payload.get_category(fields, "Issue"),
            payload.get_category(fields, "Sub-issue"),
        ),
        "synthetic_summary": F.when(~is_textual, fields[payload.SYNTHETIC_TEXT]),
        "text": F.when(is_textual, F.col("text")),
        "rating": F.when(is_textual, F.col("rating")),
    }
    parsed = bronze.withColumns(
        {"fields": payload.parse_payload(F.col("payload")), "kind": kind}
    )
    return parsed.withColumns(derived_columns).drop("fields", "payload")


def last_not_null(column: str, order_by: Column) -> Column:
    """Aggregate to the last non-null value by ``order_by``. Unlike a window, this combines map-side."""
    return F.max_by(column, F.when(F.col(column).isNotNull(), order_by)).alias(column)


def deduplicate_by_key(df: DataFrame, order_by: Column, seen_at: Column) -> DataFrame:
    """Return one silver row per key, as if upserted in ``order_by`` order, with a ``source_rows`` count.

    Uses a single aggregation, so duplicates are combined before the shuffle.
    """
    merged = (
        df.withColumns({"_order": order_by, "first_seen_at": seen_at})
        .groupBy(*KEY)
        .agg(
            F.min_by(F.struct(*INSERT_ONLY_COLUMNS), "_order").alias("first"),
            *[last_not_null(column, F.col("_order")) for column in UPDATED_COLUMNS],
            F.max_by("first_seen_at", "_order").alias("last_seen_at"),
            F.count("*").alias("source_rows"),
        )
    )
    return merged.select("*", "first.*").select(*COLUMNS, "source_rows")


def seen_again(
    old: Mapping[str, Column], new: Mapping[str, Column]
) -> dict[str, Column]:
    """Return the column updates to apply when an incoming row matches an existing key."""
    return {
        name: F.coalesce(new[name], old[name])
        for name in (*UPDATED_COLUMNS, "last_seen_at")
        if name in old
    }


def key_matches_content(kind: str) -> Column:
    """Check that a silver row's key matches the key recomputed from its values.

    A null product is also tried, since the stored product may be the sub-product fallback.
    """
    company = F.col("company")
    products = (F.col("product"), F.lit(None))
    keys = (
        [textual_key(company)]
        if kind == TEXTUAL
        else [nontextual_key(company, product) for product in products]
    )
    return F.col("feedback_key").isin(keys)


def union_feedback(textual: DataFrame, nontextual: DataFrame) -> DataFrame:
    """Union both silver tables, tagging rows with ``kind`` and filling missing columns with null."""
    tagged = textual.withColumn("kind", F.lit(TEXTUAL)), nontextual.withColumn(
        "kind", F.lit(NONTEXTUAL)
    )
    return tagged[0].unionByName(tagged[1], allowMissingColumns=True).select(COLUMNS)


def deduplicate_load(load_rows: DataFrame) -> DataFrame:
    """Convert one load's bronze rows to deduplicated silver rows."""
    return deduplicate_by_key(
        classify_and_add_keys(load_rows), F.col("row_num"), F.col("ingested_at")
    )


def find_rows_to_insert(load_rows: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return the silver rows that promoting one load would insert into ``feedback``."""
    return deduplicate_load(load_rows).join(feedback.select(KEY), KEY, "left_anti")


def change_feed(load_rows: DataFrame, feedback: DataFrame) -> DataFrame:
    """Classify each key in one load by the effect promotion would have: inserted, updated or seen (unchanged)."""
    tracked_columns = {
        "channel": "channel",
        "rating": "rating",
        "summary": "synthetic_summary",
    }
    existing = feedback.select(*KEY, F.struct(*tracked_columns.values()).alias("old"))
    diff_columns, unchanged = [], F.lit(True)
    for name, column in tracked_columns.items():
        before = F.col("old")[column]
        after = F.coalesce(column, before)
        diff_columns += [before.alias(f"old_{name}"), after.alias(f"new_{name}")]
        unchanged &= after.eqNullSafe(before)
    change_type = (
        F.when(F.isnull("old"), "inserted").when(unchanged, "seen").otherwise("updated")
    )
    joined = deduplicate_load(load_rows).join(existing, KEY, "left")
    return joined.select(
        *KEY, change_type.alias("change_type"), "source_rows", *diff_columns
    )


def check_loads(bronze: DataFrame, audit: DataFrame) -> DataFrame:
    """Report each bronze load's row counts by kind, null dates, duplicate keys and eligibility for promotion."""
    row_count = F.col("rows")
    per_key = (
        classify_and_add_keys(bronze)
        .groupBy("load_id", *KEY)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.isnull("created_at")).alias("undated"),
        )
    )
    per_load = per_key.groupBy("load_id").agg(
        *[
            F.sum(F.when(F.col("kind") == kind, row_count).otherwise(0)).alias(
                f"{kind}_rows"
            )
            for kind in schemas.KINDS
        ],
        F.sum("undated").alias("undated_rows"),
        F.count_if(row_count > 1).alias("repeated_keys"),
        F.sum(row_count - 1).alias("surplus_rows"),
    )
    is_promotable = F.col("status").eqNullSafe(schemas.SUCCESS) & (
        F.col("undated_rows") == 0
    )
    with_status = per_load.join(audit.select("load_id", "status"), "load_id", "left")
    return with_status.withColumn("promotable", is_promotable).drop("status")
