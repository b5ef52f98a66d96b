"""Data quality reports for loads: row counts, rejects, schema drift and late-arriving data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaintlake import schemas
from plaintlake.functions import payload
from plaintlake.functions.text import is_non_empty
from plaintlake.functions.times import utc_day, utc_epoch_day
from plaintlake.operators.ordering import number_rows
from plaintlake.session import materialize


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    row_count = F.count("*").alias("row_count")
    counts = [
        df.agg(F.lit(name).alias("table_name"), row_count)
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def load_counts(bronze: DataFrame, rejects: DataFrame) -> DataFrame:
    """Count ``bronze_rows`` and ``reject_rows`` for each load that has stored rows."""
    accepted = F.col("accepted")
    df = bronze.select("load_id", F.lit(True).alias("accepted")).union(
        rejects.select("load_id", F.lit(False))
    )
    return df.groupBy("load_id").agg(
        F.count_if(accepted).alias("bronze_rows"),
        F.count_if(~accepted).alias("reject_rows"),
    )


def with_load_counts(
    loads: DataFrame, bronze: DataFrame, rejects: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``load_counts`` to ``loads`` (one row per load), using zero for loads without stored rows."""
    return loads.join(load_counts(bronze, rejects), "load_id", how).fillna(
        0, ["bronze_rows", "reject_rows"]
    )


def summarize_load_attempts(
    audit: DataFrame, bronze: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Count load attempts, successful loads and the rows stored by successful loads, per source file."""
    succeeded = F.col("status") == schemas.SUCCESS
    by_source = with_load_counts(audit, bronze, rejects).groupBy("source_path")
    return by_source.agg(
        F.count("*").alias("attempts"),
        F.count_if(succeeded).alias("success_loads"),
        *[
            F.sum(F.when(succeeded, F.col(name)).otherwise(0)).alias(name)
            for name in ("bronze_rows", "reject_rows")
        ],
    )


def reconcile_load_counts(
    audit: DataFrame, bronze: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Reconcile each load's audit counts with its stored row counts and report the result in ``verdict``."""
    stored_count = F.col("bronze_rows") + F.col("reject_rows")
    discrepancy = F.col("rowcount_in") - stored_count
    verdict = (
        F.when(F.isnull("status"), "unaudited")
        .when(F.col("status") != schemas.SUCCESS, "unfinished")
        .when(F.isnull("rowcount_in") | F.isnull("rowcount_bronze"), "uncounted")
        .when(
            (F.col("rowcount_bronze") == F.col("bronze_rows")) & (discrepancy == 0),
            "balanced",
        )
        .when(stored_count == 0, "gone")
        .otherwise("mismatch")
    )
    loads = with_load_counts(audit, bronze, rejects, "full")
    reconciled = loads.withColumns(
        {"unexplained_rows": discrepancy, "verdict": verdict}
    )
    return reconciled.select(
        "load_id", "status", "bronze_rows", "reject_rows", "unexplained_rows", "verdict"
    )


def reject_reasons(rejects: DataFrame, bronze: DataFrame) -> DataFrame:
    """Count rejected records per load and error code, with their share of all records in the load."""
    error_codes = F.array_remove(F.array_distinct(F.split("reason", ",")), "")
    error_counts = (
        rejects.select("load_id", F.explode(error_codes).alias("error_code"))
        .groupBy("load_id", "error_code")
        .agg(F.count("*").alias("rejected_rows"))
    )
    totals = load_counts(bronze, rejects).selectExpr(
        "load_id", "bronze_rows + reject_rows AS load_rows"
    )
    return error_counts.join(totals, "load_id").withColumn(
        "rejected_share", F.col("rejected_rows") / F.col("load_rows")
    )


def field_drift(bronze: DataFrame) -> DataFrame:
    """Count present and non-empty values per load and payload field, and flag schema drift from the previous load."""
    entries = F.explode_outer(payload.parse_payload(F.col("payload"))).alias(
        "field_name", "value"
    )
    profile = materialize(
        bronze.select("load_id", "ingested_at", entries)
        .groupBy("load_id", "field_name")
        .agg(
            F.count("*").alias("present_rows"),
            F.count_if(is_non_empty(F.col("value"))).alias("filled_rows"),
            F.min("ingested_at").alias("since"),
        )
    )
    loads = profile.groupBy("load_id").agg(F.min("since").alias("since"))
    load_order = number_rows(loads, ["since", "load_id"], "place").drop("since")
    fields = (
        profile.filter("field_name IS NOT NULL")
        .join(load_order, "load_id")
        .drop("load_id", "since")
    )
    previous_fields = fields.select(
        (F.col("place") + 1).alias("place"),
        "field_name",
        F.lit(True).alias("inherited"),
    )
    drift = (
        F.when(F.isnull("inherited"), "added")
        .when(F.isnull("present_rows"), "dropped")
        .otherwise("kept")
    )
    return (
        fields.join(previous_fields, ["place", "field_name"], "full")
        .join(load_order, "place")
        .select(
            "load_id", "field_name", "present_rows", "filled_rows", drift.alias("drift")
        )
        .fillna(0)
    )


def late_arrivals(bronze: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Report arrival lag and the number of affected reporting days for each ingestion day.

    The exact median is computed from a histogram of lags, which has at most one row per calendar day.
    """
    lag = F.col("lag")
    row_count = F.col("rows")
    cumulative = F.col("through")
    dated_total = F.col("dated")
    histogram = bronze.groupBy(
        utc_day("ingested_at").alias("ingest_day"),
        (utc_epoch_day("ingested_at") - utc_epoch_day("created_at"))
        .cast("bigint")
        .alias("lag"),
    ).agg(F.count("*").alias("rows"))
    day_window = Window.partitionBy("ingest_day")
    dated_count = F.sum(F.when(lag.isNotNull(), row_count))
    middle_lag_sum = F.min(F.when(2 * cumulative >= dated_total, lag)) + F.min(
        F.when(2 * cumulative > dated_total, lag)
    )
    return (
        histogram.withColumns(
            {
                "through": dated_count.over(day_window.orderBy(lag)),
                "dated": dated_count.over(day_window),
            }
        )
        .groupBy("ingest_day")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(lag.isNull(), row_count).otherwise(0)).alias("undated_rows"),
            F.sum(F.when(lag > late_after_days, row_count).otherwise(0)).alias(
                "late_rows"
            ),
            (middle_lag_sum / 2).alias("median_lag_days"),
            F.max(lag).alias("max_lag_days"),
            F.count(lag).alias("days_touched"),
        )
    )
