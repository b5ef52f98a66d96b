"""Tests for table storage, catalog registration and JSON exports."""

import pytest
from pyspark.sql import functions as F

from plaintlake import Lake, schemas
from plaintlake.operators.constraints import ConstraintViolation, count_violations
from plaintlake.plans import maintenance, publish
from plaintlake.queries import load_health
from plaintlake.sources.filesystem import TaskStorageConfig
from plaintlake.sources.json_lines import export_json, read_export
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    at,
    failing_commit,
    collect_rows,
    create_df,
)


def make_narratives_df(spark, *days):
    timestamp_cols = ("created_at", "first_seen_at", "last_seen_at")
    rows = [
        {
            "feedback_key": day,
            **dict.fromkeys(timestamp_cols, at(day)),
            "text": "x",
            "load_id": "L",
        }
        for day in days
    ]
    return create_df(spark, schemas.SILVER["textual"], rows)


def test_new_tables_are_empty_and_match_declared_schema(spark, lake):
    lake.create()
    lake.create()
    for table in lake.tables.values():
        for df in (table.read(), spark.table(table.catalog_name)):
            assert df.dtypes == list(table.schema.types.items()) and df.isEmpty()


def test_views_reflect_silver_appends_when_root_path_has_special_characters(
    spark, tmp_path
):
    lake = Lake(spark, tmp_path / "it's a [lake] {1,2} 100%", prefix="follow_")
    publish.publish_views(lake)
    assert {row["row_count"] for row in collect_rows(publish.view_sizes(lake))} == {0}
    lake.silver["textual"].append(make_narratives_df(spark, "2024-01-05", "2024-02-05"))
    lake.silver["textual"].append(make_narratives_df(spark, "2024-02-06"))
    assert spark.table("follow_gold.feedback_daily_counts").count() == 3
    publish.publish_views(lake)
    assert {
        row["feedback_total"] for row in collect_rows(publish.view_sizes(lake))
    } == {3}


def test_replace_updates_catalog_and_retains_old_files(spark, lake):
    table = lake.silver["textual"]
    lake.create()
    old_folders = table.append(make_narratives_df(spark, "2024-01-05"))
    table.replace(make_narratives_df(spark, "2024-01-06"))
    assert_same_rows(
        spark.table(table.catalog_name), make_narratives_df(spark, "2024-01-06")
    )
    assert_same_rows(table.read(old_folders), make_narratives_df(spark, "2024-01-05"))


def test_write_does_not_modify_catalog_entries_of_another_lake(spark, lake, tmp_path):
    lake.create()
    Lake(spark, tmp_path / "other", lake.prefix).silver["textual"].append(
        make_narratives_df(spark, "2024-01-05")
    )
    assert spark.table(lake.silver["textual"].catalog_name).isEmpty()


def test_failed_commit_leaves_table_unchanged(spark, lake):
    table = lake.silver["textual"]
    table.append(make_narratives_df(spark, "2024-01-05"))
    with failing_commit(1), pytest.raises(SimulatedCrash):
        table.replace(make_narratives_df(spark, "2024-06-01"))
    assert_same_rows(table.read(), make_narratives_df(spark, "2024-01-05"))
    assert len(table.superseded()) == 1


def test_rewrite_rejects_superseded_folders(spark, lake):
    table = lake.silver["textual"]
    folders = table.append(make_narratives_df(spark, "2024-01-05"))
    table.replace(make_narratives_df(spark, "2024-01-06"))
    with pytest.raises(RuntimeError, match="another writer"):
        table.rewrite(folders, make_narratives_df(spark, "2024-01-07"))


def test_compaction_rewrites_only_fragmented_partitions(spark, lake):
    table = lake.silver["textual"]
    january, february = table.append(
        make_narratives_df(spark, "2024-01-05", "2024-02-05")
    )
    table.append(make_narratives_df(spark, "2024-02-06"))
    maintenance.compact(table)
    assert len(table.folders()) == 2 and january in table.folders()
    assert (
        len(table.superseded()) == 2
        and f"{table.path}/{february}" in table.superseded()
    )
    assert_same_rows(
        table.read(),
        make_narratives_df(spark, "2024-01-05", "2024-02-05", "2024-02-06"),
    )


def test_constraint_violations_are_counted_and_block_import(spark, lake):
    load = {
        "load_id": "a",
        "source_path": "x",
        "started_at": at("2024-01-01"),
        "status": "success",
    }
    audit_df = create_df(
        spark,
        schemas.AUDIT,
        [load, {**load, "status": "done"}, {**load, "status": None}],
    )
    violations = dict(
        count_violations(audit_df, schemas.AUDIT).filter("violations > 0").collect()
    )
    assert violations == {
        "not_null:status": 1,
        "allowed:status": 1,
        "unique:load_id": 2,
    }
    with pytest.raises(ConstraintViolation):
        maintenance.import_tables(
            lake,
            {
                "staged_complaints": create_df(spark, schemas.STAGING, [{}]),
                "load_audit": audit_df,
            },
        )
    assert lake.staging.read().isEmpty()


def test_all_write_operations_fail_atomically_on_constraint_violation(spark, lake):
    table = lake.silver["textual"]
    table.append(make_narratives_df(spark, "2024-01-05"))
    february = table.append(make_narratives_df(spark, "2024-02-05"))
    valid_df = make_narratives_df(spark, "2024-03-05")
    initial_snapshot = table.snapshot()
    null_key_df, duplicate_key_df = (
        valid_df.withColumn("feedback_key", F.lit(key)) for key in (None, "2024-01-05")
    )
    cases = [
        (
            lambda: table.append(valid_df.union(null_key_df)),
            {"not_null:feedback_key": 1},
        ),
        (
            lambda: table.append(duplicate_key_df.union(duplicate_key_df)),
            {"unique:feedback_key": 2},
        ),
        (lambda: table.replace(valid_df.union(valid_df)), {"unique:feedback_key": 1}),
        (lambda: table.rewrite(february, duplicate_key_df), {"unique:feedback_key": 1}),
        (
            lambda: table.upsert(
                [], valid_df, valid_df.withColumn("text", F.lit(None))
            ),
            {"not_null:text": 1},
        ),
    ]
    for write, expected_violations in cases:
        with pytest.raises(ConstraintViolation) as exc_info:
            write()
        assert (
            exc_info.value.broken == expected_violations
            and table.snapshot() == initial_snapshot
        )


def test_commits_are_visible_across_table_instances(spark, lake):
    table_a = lake.silver["textual"]
    table_b = Lake(spark, lake.root).silver["textual"]
    for day, table in enumerate([table_a, table_b, table_b, table_a], 1):
        table.append(make_narratives_df(spark, f"2024-01-0{day}"))
    assert table_a.read().count() == table_b.read().count() == 4
    assert_same_rows(
        table_b.appended_between(1, 3),
        make_narratives_df(spark, "2024-01-02", "2024-01-03"),
    )
    maintenance.compact(table_a)
    assert (
        table_b.appended_between(1, 3) is None
        and table_b.appended_between(4, 5).isEmpty()
    )


def test_task_storage_config_captures_session_s3_settings(spark):
    # The endpoint and access keys are dummy values.
    settings = {
        "endpoint": "store.invalid",
        "access.key": "general",
        "bucket.inbox.access.key": "own",
    }
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for name, value in settings.items():
        hadoop_conf.set(f"fs.s3a.{name}", value)
    storage_config = TaskStorageConfig.of(spark)
    for name in settings:
        hadoop_conf.unset(f"fs.s3a.{name}")
    assert storage_config.s3_options("inbox") == {
        "endpoint_override": "store.invalid",
        "access_key": "own",
    }
    assert storage_config.s3_options("other")[
        "access_key"
    ] == "general" and "general" not in repr(storage_config)


def test_sample_tables_satisfy_constraints(spark, data_dir):
    results = collect_rows(load_health.check_table_rules(spark, data_dir))
    assert len(results) == 29 and not any(result["violations"] for result in results)


def test_export_replaces_previous_export_only_on_success(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("not ours")
    export_json(spark.range(5), str(tmp_path))
    export_json(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        export_json(
            spark.range(9).select(F.raise_error("stopped").cast("bigint").alias("id")),
            str(tmp_path),
        )
    assert read_export(spark, str(tmp_path), "id bigint").count() == 2
    assert (
        spark.read.json(
            str(tmp_path), recursiveFileLookup=True, pathGlobFilter="*.json"
        ).count()
        == 2
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_export-000001",
        "export-000002",
        "keep.txt",
    ]


def test_export_preserves_null_fields(spark, tmp_path):
    folder = export_json(
        spark.sql("SELECT CAST(NULL AS string) AS a, '' AS b"), str(tmp_path)
    )
    assert spark.read.text(folder).first().value == '{"a":null,"b":""}'
