"""Tests that jobs avoid expensive recomputation and still handle null, duplicate and missing values correctly.

All complaint data is synthetic.
"""

import os
import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from plaintlake import ColumnContract, schemas
from plaintlake.operators.constraints import (
    ConstraintViolation,
    count_violations,
    enforce_constraints,
)
from plaintlake.operators.ordering import number_sorted_rows, sort_by_range
from plaintlake.plans import chains, ingest, promote
from plaintlake.plans.audit import LoadRun
from plaintlake.session import short_lived_intermediates
from plaintlake.sources.csv_files import CsvFiles
from plaintlake.streaming import loading
from plaintlake.streaming.runner import Schedule
from tests.deliveries import HEADER, write_inbox_files
from tests.helpers import at, create_df, many_small_tasks

STRICT_CONTRACT = ColumnContract.bundled("strict")
NOW = at("2024-06-01")


@pytest.fixture
def many_files(spark):
    file_count = 32 * (spark.sparkContext.defaultParallelism + 4)
    return {
        f"{i}.csv": f"{HEADER}{i},2024-03-05,Card,Acme,Web,Charged twice\n"
        for i in range(file_count)
    }


@contextmanager
def own_job_group(spark):
    spark.sparkContext.setLocalProperty(
        "spark.jobGroup.id", job_group := uuid.uuid4().hex
    )
    try:
        yield job_group
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def max_tasks_per_stage(spark, job_group):
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return max(stage.numTasks for stage in stages if stage)


def get_task_count_limit(spark):
    return max(
        spark.sparkContext.defaultParallelism + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def make_audit_df(spark, *load_ids):
    common_fields = {"source_path": "a.csv", "started_at": NOW, "status": "success"}
    return create_df(
        spark,
        schemas.AUDIT,
        [{**common_fields, "load_id": load_id} for load_id in load_ids],
    )


def bronze_rows(spark, rows):
    defaults = {
        "load_id": "a",
        "source_file": "a.csv",
        "ingested_at": NOW,
        "created_at": NOW,
        "payload": "{}",
    }
    return create_df(
        spark,
        schemas.BRONZE,
        [{**defaults, "row_num": row_num, **row} for row_num, row in enumerate(rows)],
    )


def test_micro_batch_with_edge_case_rows_is_partitioned_by_kind(
    spark, lake, monkeypatch
):
    edge_case_rows = [
        {"text": "x"},
        {"text": "x"},
        {"text": None},
        {"text": ""},
        {"text": "y", "payload": "not JSON"},
    ]
    later_rows = [
        {"load_id": "b", "text": "x"},
        {"load_id": "c", "text": "z"},
        {"load_id": "c", "created_at": None},
    ]
    lake.bronze.append(bronze_rows(spark, edge_case_rows + later_rows))
    lake.audit.append(make_audit_df(spark, "a", "b", "c", "no rows"))
    partition_dirs = []
    original_merge = promote.merge_into_silver

    def capture_partitions_and_merge(lake, batch):
        partition_dirs.append({file.split("/")[-2] for file in batch.inputFiles()})
        original_merge(lake, batch)

    monkeypatch.setattr(promote, "merge_into_silver", capture_partitions_and_merge)
    with short_lived_intermediates(spark):
        first_report, second_report = (
            sorted(promote.promote_backlog(lake, skip_promoted=True).collect())
            for _ in range(2)
        )
    assert (
        first_report
        == [("a", 5, 3, 0, True), ("b", 1, 1, 0, True), ("c", 2, 2, 1, False)]
        and second_report == first_report[2:]
    )
    silver_rows = promote.read_silver(lake).select("kind", "text", "load_id").collect()
    assert sorted(silver_rows) == [
        ("nontextual", None, "a"),
        ("textual", "x", "a"),
        ("textual", "y", "a"),
    ]
    assert partition_dirs == [{"kind=textual", "kind=nontextual"}, set()]


@pytest.mark.parametrize("size", [0, 50])
def test_number_sorted_rows_returns_row_count(spark, size):
    with many_small_tasks(spark):
        df = spark.range(size).selectExpr("nullif(id % 7, 0) AS value")
        numbered_df, row_count = number_sorted_rows(
            sort_by_range(df, ["value"]), "n", start=3
        )
    assert row_count == size and sorted(
        row["n"] for row in numbered_df.collect()
    ) == list(range(3, 3 + size))


def test_inbox_stream_lists_files_within_task_limit(
    spark, lake, inbox, many_files, tmp_path
):
    input_dir = write_inbox_files(inbox, {**many_files, "empty.csv": ""})
    stream = loading.watch_inbox(
        lake, input_dir, STRICT_CONTRACT, Schedule(str(tmp_path / "progress"))
    )
    stream.awaitTermination()
    assert lake.audit.read().count() == len(many_files) + 1
    assert max_tasks_per_stage(spark, stream.runId) <= get_task_count_limit(spark)


def test_update_store_reads_file_metadata_once_and_promotes_in_arrival_order(
    lake, inbox, monkeypatch
):
    earlier_csv, later_csv = (
        f"{HEADER},2024-03-05,Card,Acme,{channel},Charged twice\n"
        for channel in ("Web", "Fax")
    )
    files = {
        "z.csv": earlier_csv,
        "b.csv": later_csv,
        "a.csv": earlier_csv,
        "empty.csv": "",
    }
    input_dir = write_inbox_files(inbox, files)
    for mtime, name in enumerate(files, 1_000_000_000):
        os.utime(inbox / name, (mtime, mtime))
    describe_calls = []
    original_describe = CsvFiles.describe
    monkeypatch.setattr(
        CsvFiles,
        "describe",
        lambda files: describe_calls.append(files) or original_describe(files),
    )
    assert chains.update_store(lake, input_dir, STRICT_CONTRACT).count() == 2
    assert promote.read_silver(lake).select("feedback_id", "channel").collect() == [
        (None, "Fax")
    ]
    assert len(describe_calls) == 1


def test_file_deduplication_stays_within_task_limit(spark, lake, inbox, many_files):
    with own_job_group(spark) as job_group:
        decisions_df = ingest.load_new_files(
            lake, write_inbox_files(inbox, many_files), STRICT_CONTRACT
        )
    assert decisions_df.filter("decision = 'new' AND bronze_rows = 1").count() == len(
        many_files
    )
    assert max_tasks_per_stage(spark, job_group) <= get_task_count_limit(spark)


def test_constraints_are_checked_in_one_pass_without_key_range_overlap(spark):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda text: read_count.add(1) or text, "string")
    incoming_df = make_audit_df(spark, "b", "c", "d").withColumn(
        "load_id", counting_udf("load_id")
    )
    enforce_constraints(
        incoming_df, schemas.AUDIT, stored=make_audit_df(spark, "a", "e")
    )
    assert read_count.value == 3


def test_constraints_count_null_duplicate_and_existing_keys(spark):
    null_key_row = {"load_id": None, "row_num": 0}
    duplicate_row = {"row_num": 7}
    incoming_df = bronze_rows(
        spark,
        [
            null_key_row,
            {**null_key_row, "payload": None},
            duplicate_row,
            {**duplicate_row, "ingested_at": None},
            {},
        ],
    )
    existing_df = bronze_rows(spark, [null_key_row, duplicate_row, {"row_num": 8}])
    with pytest.raises(ConstraintViolation) as exc_info:
        enforce_constraints(incoming_df, schemas.BRONZE, existing_df)
    null_violations = {
        "not_null:load_id": 2,
        "not_null:payload": 1,
        "not_null:ingested_at": 1,
    }
    assert exc_info.value.broken == {**null_violations, "unique:load_id,row_num": 3}
    enforce_constraints(
        bronze_rows(spark, [{"row_num": 9}]), schemas.BRONZE, existing_df
    )
    enforce_constraints(incoming_df.limit(0), schemas.BRONZE, existing_df)
    assert [
        violations
        for _, violations in count_violations(
            incoming_df.limit(0), schemas.BRONZE
        ).collect()
    ] == [0] * 6


def test_manually_opened_load_run_coalesces_small_files(spark, lake, inbox, many_files):
    files = CsvFiles(spark, write_inbox_files(inbox, many_files))
    with own_job_group(spark) as job_group:
        accepted_df, _ = ingest.land_records(
            lake, files, STRICT_CONTRACT, LoadRun(lake, files.describe()).open()
        )
    assert accepted_df.count() == len(many_files)
    assert max(
        max_tasks_per_stage(spark, job_group), len(accepted_df.inputFiles())
    ) <= get_task_count_limit(spark)
