"""Track complaint history across deliveries, content versions and resubmissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaintlake.functions.text import fingerprint
from plaintlake.operators.components import connected_components
from plaintlake.operators.ordering import sequence_rows
from plaintlake.operators.silver import successful_loads
from plaintlake.operators.skew import join_lookup, with_group_values
from plaintlake.session import materialize


def redelivery_changes(bronze: DataFrame, audit: DataFrame) -> DataFrame:
    """For each redelivery of a complaint, flag the fields that changed since the previous delivery.

    Only successful loads are included. Narratives are compared by hash to avoid shuffling the full text.
    """
    tracked_columns = ["created_at", "user_id", "channel", "rating", "text"]
    order_by = ["ingested_at", "load_id", "row_num"]
    df = bronze.filter("feedback_id IS NOT NULL").select(
        "feedback_id", *order_by, *tracked_columns
    )
    df = df.withColumn("text", F.unhex(F.sha2("text", 256)))
    deliveries = join_lookup(
        df,
        successful_loads(audit).select("load_id"),
        ["load_id"],
        "row_num",
        "left_semi",
    )
    previous = F.col("previous")
    return (
        sequence_rows(
            materialize(deliveries),
            "feedback_id",
            order_by,
            "delivery_no",
            carry=["load_id", *tracked_columns],
        )
        .filter("delivery_no > 1")
        .select(
            "feedback_id",
            "delivery_no",
            "load_id",
            "row_num",
            previous["load_id"].alias("previous_load_id"),
            *[
                (~F.col(column).eqNullSafe(previous[column])).alias(f"{column}_changed")
                for column in tracked_columns
            ],
        )
    )


def version_history(feedback: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each complaint across both silver tables: version numbers and validity periods.

    A row without a ``feedback_id`` is treated as a separate complaint.
    """
    complaint_key = F.coalesce(
        F.concat(F.lit("#"), "feedback_id"), F.concat_ws(":", "kind", "feedback_key")
    )
    versions = feedback.select(
        complaint_key.alias("complaint"),
        "kind",
        "feedback_key",
        "feedback_id",
        "first_seen_at",
    )
    order_by = ["first_seen_at", "kind", "feedback_key"]
    return sequence_rows(
        versions, "complaint", order_by, "version_no", carry=["first_seen_at"]
    ).select(
        "kind",
        "feedback_key",
        "feedback_id",
        "version_no",
        F.col("first_seen_at").alias("valid_from"),
        F.col("following.first_seen_at").alias("valid_to"),
        F.isnull("following").alias("is_current"),
    )


def link_cases(textual: DataFrame) -> DataFrame:
    """Group narratives into cases: connected components of rows that share a complaint ID, or text, user and company.

    Each row is linked only to the minimum key with the same ID or content, so the number of edges grows
    linearly rather than quadratically with the number of duplicates.
    """
    content_columns = ["text", "user_id", "company"]
    is_complete = F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in content_columns)
    )
    match_keys = F.array(
        F.col("feedback_id").cast("binary"),
        F.when(is_complete, fingerprint(*content_columns)),
    )
    df = materialize(
        textual.select("feedback_key", "created_at", match_keys.alias("traits"))
    )
    exploded = df.select(
        "feedback_key", F.posexplode("traits").alias("trait", "value")
    ).filter("value IS NOT NULL")
    edges = with_group_values(
        exploded, ["trait", "value"], [F.min("feedback_key").alias("b")], "feedback_key"
    )
    cases = connected_components(edges.withColumnRenamed("feedback_key", "a")).toDF(
        "feedback_key", "case_key"
    )
    labelled = df.join(cases, "feedback_key", "left").withColumn(
        "case_key", F.coalesce("case_key", "feedback_key")
    )
    case_aggs = [
        F.count("*").alias("case_rows"),
        F.min("created_at").alias("case_opened_at"),
    ]
    return with_group_values(labelled, ["case_key"], case_aggs, "feedback_key").select(
        "feedback_key", "case_key", "case_rows", "case_opened_at"
    )
