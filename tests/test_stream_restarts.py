"""Tests for stream recovery: replaying a micro-batch after a post-commit crash must produce the same tables."""

import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from plaintlake import ColumnContract
from plaintlake.operators.silver import successful_loads
from plaintlake.plans.chains import files_to_silver
from plaintlake.plans.index import ChunkIndex
from plaintlake.plans.ingest import resume_ingestion
from plaintlake.plans.maintenance import compact
from plaintlake.plans.promote import read_silver
from plaintlake.queries import indexing_sql, streams_sql
from plaintlake.queries.inputs import table, tables
from plaintlake.schemas import STAGING
from plaintlake.session import get_shared_folder
from plaintlake.sources.filesystem import list_names
from plaintlake.streaming import loading, monitors
from plaintlake.streaming.promotion import StreamingPromotion
from plaintlake.streaming.runner import Schedule, await_all, replay
from tests import awkward_tables
from tests.deliveries import FILES, HEADER, write_inbox_files
from tests.helpers import (
    assert_same_rows,
    failing_commit,
    collect_rows,
    create_df,
    run_sql,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("streams"), awkward_tables.generate_tables("streams")
    )


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "progress"))


def run_with_a_crash(start_queries, commit=2):
    with failing_commit(commit, OSError, after=True), pytest.raises(
        StreamingQueryException
    ):
        await_all(start_queries())
    await_all(start_queries())


def test_append_once_raises_after_checkpoint_reset(spark, lake, schedule):
    batch_df = create_df(spark, STAGING, [{}])
    for batch_id in (0, 1, 1):
        schedule.append_once(lake.staging, batch_df, batch_id)
    assert lake.staging.read().count() == 2
    with pytest.raises(RuntimeError, match="is at batch 0"):
        schedule.append_once(lake.staging, batch_df, 0)


def test_inbox_ingestion_recovers_after_crash(lake, inbox, schedule):
    def start_queries():
        return [
            loading.watch_inbox(
                lake,
                str(inbox),
                ColumnContract.bundled("strict"),
                schedule,
                files_per_batch=1,
            )
        ]

    write_inbox_files(inbox, {**FILES, "empty.csv": ""})
    run_with_a_crash(start_queries)
    write_inbox_files(
        inbox, {"_hidden.csv": HEADER + "6,2024-05-01,Card,Acme,Web,Hidden fee\n"}
    )
    await_all(start_queries())
    assert lake.bronze.read().filter("feedback_id = '6'").count() == 1
    write_inbox_files(inbox, {"again.csv": FILES["second.csv"]})
    os.utime(inbox / "again.csv", (1e9, 1e9))
    await_all(start_queries())
    ingested_df = lake.bronze.read().join(
        successful_loads(lake.audit.read()), "load_id", "left_semi"
    )
    assert sorted(row["feedback_id"] for row in collect_rows(ingested_df)) == [
        "1",
        "1",
        "1",
        "4",
        "5",
        "5",
        "6",
    ]
    errors = sorted(
        row["error"] for row in collect_rows(lake.audit.read()) if row["error"]
    )
    assert errors == ["OSError: simulated failure", "the file has no header record"]


@pytest.mark.parametrize("commit", [6, 8])
def test_promotion_recovers_after_crash(spark, lake, folder, schedule, commit):
    promotion = StreamingPromotion(lake)
    bronze_df = table(spark, folder, "bronze_feedback")
    lake.audit.append(table(spark, folder, "load_audit"))
    stream_df = replay(bronze_df)
    run_with_a_crash(lambda: [promotion.start(stream_df, schedule)], commit)
    assert_same_rows(
        read_silver(lake), run_sql(folder, streams_sql.STREAMED_SILVER).to_pylist()
    )
    assert_same_rows(promotion.undated.read(), bronze_df.filter("created_at IS NULL"))


def test_promotion_defers_rows_until_their_load_succeeds(
    spark, lake, folder, schedule, tmp_path
):
    promotion, bronze_df, audit_df = StreamingPromotion(lake), *tables(
        spark, folder, "bronze_feedback", "load_audit"
    )
    source_path = str(tmp_path / "feed")
    pending_audit_df = audit_df.filter("load_id != 'load-1'").replace(
        "success", "started", "status"
    )
    for current_audit_df, batch_df in [
        (pending_audit_df, bronze_df.filter("row_num > 5")),
        (audit_df, bronze_df.filter("row_num <= 5")),
    ]:
        lake.audit.replace(current_audit_df)
        batch_df.write.mode("append").parquet(source_path)
        promotion.start(
            spark.readStream.schema(bronze_df.schema).parquet(source_path), schedule
        ).awaitTermination()
    assert_same_rows(
        read_silver(lake), run_sql(folder, streams_sql.STREAMED_SILVER).to_pylist()
    )
    assert {row["load_id"] for row in collect_rows(promotion.waiting.read())} == {
        "load-5",
        "load-6",
        "load-11",
    }


def test_streaming_promotion_merges_into_batch_promoted_rows(lake, inbox, schedule):
    contract = ColumnContract.bundled("strict")
    files_to_silver(
        lake, write_inbox_files(inbox, {"first.csv": FILES["first.csv"]}), contract
    )
    loads_df = resume_ingestion(lake, write_inbox_files(inbox), contract)
    incremental_df = lake.bronze.read().join(loads_df, "load_id", "left_semi")
    StreamingPromotion(lake).start(
        replay(incremental_df, batches=1), schedule
    ).awaitTermination()
    merged_df = (
        read_silver(lake).filter("feedback_id = '1'").select("product", "channel")
    )
    assert collect_rows(merged_df) == [{"product": "Card", "channel": "Phone"}]


def test_indexing_recovers_after_crash(spark, lake, folder, schedule):
    index = ChunkIndex(lake)
    for batch_df in table(spark, folder, "feedback_textual").randomSplit(
        [1.0] * 3, seed=1
    ):
        lake.silver["textual"].append(batch_df)
    run_with_a_crash(
        lambda: [loading.index_silver(index, schedule, versions_per_batch=1)]
    )
    assert len(lake.chunk_index.folders()) == 3
    expected = run_sql(
        folder, f"SELECT doc_id, chunk_id FROM ({indexing_sql.NARRATIVE_CHUNKS})"
    ).to_pylist()
    assert_same_rows(index.read().select("doc_id", "chunk_id"), expected)
    assert sorted(row["vector_id"] for row in collect_rows(index.vectors())) == list(
        range(len(expected))
    )


def test_chained_streams_index_file_despite_late_load_completion_and_failed_commit(
    lake, inbox, schedule
):
    index = ChunkIndex(lake)
    promotion = StreamingPromotion(lake)

    def run_promotion():
        promotion.start(
            lake.bronze.stream_appends(), schedule.branch("silver")
        ).awaitTermination()

    def index_and_collect_ids():
        loading.index_silver(index, schedule.branch("index")).awaitTermination()
        return sorted(row["feedback_id"] for row in collect_rows(index.read()))

    inbox_path = write_inbox_files(inbox, {"first.csv": FILES["first.csv"]})
    loading.watch_inbox(
        lake, inbox_path, ColumnContract.bundled("strict"), schedule.branch("inbox")
    ).awaitTermination()
    completed_audit_df = lake.audit.read()
    lake.audit.replace(completed_audit_df.replace("success", "started", "status"))
    run_promotion()
    assert index_and_collect_ids() == [] and promotion.waiting.read().count() == 2
    lake.audit.replace(completed_audit_df)
    with failing_commit(2, OSError), pytest.raises(StreamingQueryException):
        run_promotion()
    assert index_and_collect_ids() == [] and lake.silver["textual"].superseded()
    run_promotion()
    assert index_and_collect_ids() == ["1", "4"] and promotion.waiting.read().isEmpty()


@pytest.mark.parametrize("commit", [3, 5, 6, 7])
def test_inbox_to_index_recovers_after_crash(spark, lake, inbox, schedule, commit):
    index = ChunkIndex(lake)
    inbox_path = write_inbox_files(
        inbox, dict.fromkeys(["first.csv", "again.csv"], FILES["first.csv"])
    )
    contract = ColumnContract.bundled("strict")
    run_with_a_crash(
        lambda: [
            loading.inbox_to_index(
                index, inbox_path, contract, schedule, files_per_batch=1
            )
        ],
        commit,
    )
    assert sorted(row["feedback_id"] for row in collect_rows(index.read())) == [
        "1",
        "4",
    ]
    assert not list_names(spark, get_shared_folder(spark), "batch-*")


def test_daily_counts_recover_after_crash(spark, lake, folder, schedule):
    monitor = monitors.DailyProductCounts(lake)
    staged_df = table(spark, folder, "staged_complaints")
    stream_df = replay(staged_df)
    run_with_a_crash(lambda: monitor.start(stream_df, schedule), commit=5)
    assert_same_rows(
        monitor.read(), run_sql(folder, streams_sql.STAGED_DAILY_COUNTS).to_pylist()
    )
    assert (
        monitor.undated.read().count()
        + sum(row["row_count"] for row in collect_rows(monitor.read()))
        == staged_df.count()
    )


def test_complaint_status_with_compaction_recovers_after_crash(
    spark, lake, folder, schedule
):
    monitor = monitors.ComplaintStatus(lake)
    stream_df = replay(table(spark, folder, "bronze_feedback"), batches=5)
    monitor.status = replace(monitor.status, compact_every=2)
    run_with_a_crash(lambda: [monitor.start(stream_df, schedule)], commit=4)
    assert_same_rows(
        monitor.read(), run_sql(folder, streams_sql.COMPLAINT_STATUS).to_pylist()
    )
    assert len(monitor.status.table.folders()) <= 2


def test_stream_appends_ignores_compaction(spark, lake, folder, schedule):
    monitor = monitors.ComplaintStatus(lake)
    bronze_df = table(spark, folder, "bronze_feedback")
    for batch_df in (
        bronze_df.filter("row_num < 100"),
        bronze_df.filter("row_num >= 100"),
    ):
        lake.bronze.append(batch_df)
        compact(lake.bronze)
        monitor.start(lake.bronze.stream_appends(), schedule).awaitTermination()
    assert_same_rows(
        monitor.read(), run_sql(folder, streams_sql.COMPLAINT_STATUS).to_pylist()
    )


def test_reject_rates_recover_after_crash(spark, lake, folder, schedule):
    monitor = monitors.RejectRates(lake)
    stream_dfs = [
        replay(table(spark, folder, name))
        for name in ("bronze_feedback", "bronze_rejects")
    ]
    run_with_a_crash(lambda: [monitor.start(*stream_dfs, schedule)])
    assert_same_rows(
        monitor.read(), run_sql(folder, streams_sql.REJECT_RATES).to_pylist()
    )


def test_saved_search_alerts_recover_after_crash(spark, lake, folder, schedule):
    monitor = monitors.SavedSearchAlerts(lake)
    stream_df = replay(
        table(spark, folder, "chunk_vectors").sortWithinPartitions("chunk_id")
    )
    run_with_a_crash(
        lambda: [
            monitor.start(stream_df, table(spark, folder, "search_requests"), schedule)
        ]
    )
    assert_same_rows(
        monitor.read(), run_sql(folder, streams_sql.SAVED_SEARCH_ALERTS).to_pylist()
    )


def test_large_batch_uses_fewer_tasks_per_stage_than_files(
    spark, lake, inbox, schedule
):
    num_files = 40 + 8 * spark.sparkContext.defaultParallelism
    # The complaints are synthetic test data.
    files = {
        f"é {number}.csv": f"{HEADER}{number},2024-03-05,Card,Acme,Web,Charged twice\n"
        for number in range(num_files)
    }
    index = ChunkIndex(lake)
    query = loading.inbox_to_index(
        index,
        write_inbox_files(inbox, files),
        ColumnContract.bundled("strict"),
        schedule,
    )
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < num_files == index.size()
