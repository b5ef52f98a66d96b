"""Streaming reports. Each is backed by a table, with ``start`` to keep it updated and ``read`` to query it.

Late rows are never dropped, and results do not depend on batch boundaries, arrival order or restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plaintlake.functions.text import empty_to_null, has_narrative
from plaintlake.functions.times import parse_timestamp, utc_day
from plaintlake.operators.silver import last_not_null
from plaintlake.retrieval.search import best_chunk_id_agg, find_matching_documents
from plaintlake.schemas import STAGING, Schema
from plaintlake.sources.lake import Lake
from plaintlake.streaming.runner import RunningTable, Schedule

_NUM_SALT_BUCKETS = 64


def _create_running_table(
    lake: Lake,
    name: str,
    key: dict[str, str],
    values: dict[str, str],
    merge: Callable[[], list[Column]] | None = None,
) -> RunningTable:
    return RunningTable(
        lake.artifact(name, Schema({**key, **values, "batch_id": "bigint"})),
        list(key),
        merge,
    )


class DailyProductCounts:
    """Counts staged rows and distinct complaints per UTC day and product. Rows without a valid date are quarantined.

    Each row without a complaint ID counts as a distinct complaint. To avoid skew on high-volume days, state has one
    entry per complaint rather than one set per day. Rows are deduplicated on a salted key first.
    """

    KEY = {"day": "timestamp", "product": "string"}
    VALUES = {"row_count": "bigint", "unnumbered_rows": "bigint", "numbers": "bigint"}

    def __init__(self, lake: Lake) -> None:
        self.counts = _create_running_table(
            lake, "running_daily_product_counts", self.KEY, self.VALUES, self._merge
        )
        self.undated = lake.artifact("undated_complaints", STAGING)

    def start(self, staged_df: DataFrame, schedule: Schedule) -> list[StreamingQuery]:
        parsed_df = staged_df.withColumn(
            "created_at", parse_timestamp(F.col("date_received"))
        )
        counts_schedule = schedule.branch("counts")
        quarantine_schedule = schedule.branch("quarantine")

        def write_counts(batch_df: DataFrame, batch_id: int) -> None:
            self.counts.add(
                counts_schedule,
                batch_df.groupBy("day", "product").agg(*self._merge()),
                batch_id,
            )

        def write_undated(batch_df: DataFrame, batch_id: int) -> None:
            quarantine_schedule.append_once(self.undated, batch_df, batch_id)

        return [
            counts_schedule.start(
                self._entries(parsed_df.filter("created_at IS NOT NULL")), write_counts
            ),
            quarantine_schedule.start(
                parsed_df.filter("created_at IS NULL"), write_undated
            ),
        ]

    def read(self) -> DataFrame:
        complaint_count = (F.col("numbers") + F.col("unnumbered_rows")).alias(
            "complaint_count"
        )
        return self.counts.read().select("day", "product", "row_count", complaint_count)

    @staticmethod
    def _entries(dated_df: DataFrame) -> DataFrame:
        """Emit one count increment per row, plus one the first time a complaint ID appears for a day and product."""
        key = ["day", "product", "number"]
        complaint_id = empty_to_null(F.col("complaint_id")).alias("number")
        df = dated_df.select(
            utc_day("created_at").alias("day"), "product", complaint_id
        )
        salted_df = df.dropna(subset="number").withColumn(
            "salt", F.floor(F.rand() * _NUM_SALT_BUCKETS)
        )
        deduped_df = salted_df.dropDuplicates([*key, "salt"]).dropDuplicates(key)
        counts = [
            "1L AS row_count",
            "bigint(number IS NULL) AS unnumbered_rows",
            "0L AS numbers",
        ]
        return df.selectExpr("day", "product", *counts).union(
            deduped_df.selectExpr("day", "product", "0L", "0L", "1L")
        )

    @staticmethod
    def _merge() -> list[Column]:
        return [
            F.sum(column).alias(column)
            for column in ("row_count", "unnumbered_rows", "numbers")
        ]


class ComplaintStatus:
    """Tracks the current state of each complaint, aggregated from all of its bronze records."""

    KEY = {"feedback_id": "string"}
    VALUES = {
        "deliveries": "bigint",
        "first_ingested_at": "timestamp",
        "last_ingested_at": "timestamp",
        "last_load_id": "string",
        "channel": "string",
        "rating": "double",
        "narrative_since": "timestamp",
    }

    def __init__(self, lake: Lake) -> None:
        self.status = _create_running_table(
            lake, "complaint_status", self.KEY, self.VALUES
        )

    def start(self, bronze_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        ingestion_order = F.struct("ingested_at", "load_id", "row_num")
        status_df = (
            bronze_df.filter("feedback_id IS NOT NULL")
            .withColumn(
                "narrated_at",
                F.when(has_narrative(F.col("text")), F.col("ingested_at")),
            )
            .groupBy("feedback_id")
            .agg(
                F.count("*").alias("deliveries"),
                F.min("ingested_at").alias("first_ingested_at"),
                F.max("ingested_at").alias("last_ingested_at"),
                F.max_by("load_id", ingestion_order).alias("last_load_id"),
                last_not_null("channel", ingestion_order),
                last_not_null("rating", ingestion_order),
                F.min("narrated_at").alias("narrative_since"),
            )
        )
        return self.status.follow(status_df, schedule)

    def read(self) -> DataFrame:
        return self.status.read()


class RejectRates:
    """Counts accepted and rejected records in sliding windows aligned to midnight UTC."""

    KEY = {"window_start": "timestamp"}
    VALUES = {"accepted_rows": "bigint", "rejected_rows": "bigint"}

    def __init__(
        self, lake: Lake, length: str = "24 hours", slide: str = "6 hours"
    ) -> None:
        self.windows = _create_running_table(
            lake, "reject_rates", self.KEY, self.VALUES
        )
        self.length, self.slide = length, slide

    def start(
        self, bronze_df: DataFrame, rejects_df: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        accepted_df = bronze_df.selectExpr("ingested_at AS at", "true AS accepted")
        records_df = accepted_df.union(rejects_df.selectExpr("rejected_at", "false"))
        is_accepted = F.col("accepted")
        counts_df = records_df.groupBy(F.window("at", self.length, self.slide)).agg(
            F.count_if(is_accepted).alias("accepted_rows"),
            F.count_if(~is_accepted).alias("rejected_rows"),
        )
        return self.windows.follow(
            counts_df.withColumn("window_start", F.col("window.start")), schedule
        )

    def read(self, alert_threshold: float = 0.3) -> DataFrame:
        rate = F.col("rejected_rows") / (
            F.col("accepted_rows") + F.col("rejected_rows")
        )
        return self.windows.read().withColumns(
            {"reject_rate": rate, "is_alert": rate > alert_threshold}
        )


class SavedSearchAlerts:
    """Maintains one alert per saved search and document with a chunk scoring at least ``threshold`` for that search."""

    KEY = {"request_id": "bigint", "doc_id": "string"}
    VALUES = {
        "matching_chunks": "bigint",
        "best_score": "double",
        "best_chunk_id": "bigint",
    }

    def __init__(self, lake: Lake, threshold: float = 0.8) -> None:
        self.alerts = _create_running_table(
            lake, "saved_search_alerts", self.KEY, self.VALUES, self._merge
        )
        self.threshold = threshold

    def start(
        self, vectors_df: DataFrame, searches_df: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
            self.alerts.add(
                schedule,
                find_matching_documents(batch_df, searches_df, self.threshold),
                batch_id,
            )

        return schedule.start(vectors_df, write_alerts)

    def read(self) -> DataFrame:
        return self.alerts.read()

    @staticmethod
    def _merge() -> list[Column]:
        return [
            F.sum("matching_chunks").alias("matching_chunks"),
            F.max("best_score").alias("best_score"),
            best_chunk_id_agg("best_score", "best_chunk_id"),
        ]
