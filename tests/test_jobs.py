"""Tests for batch job output, idempotency and crash recovery without data loss or duplicates.

All complaint data is synthetic.
"""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plaintlake import ColumnContract, Lake, schemas
from plaintlake.operators import gold, load_checks, silver
from plaintlake.operators.bronze import STAGING_SOURCES
from plaintlake.operators.constraints import ConstraintViolation
from plaintlake.plans import chains, ingest, maintenance, promote, publish
from plaintlake.plans.index import ChunkIndex
from plaintlake.retrieval.chunking import Chunking
from plaintlake.retrieval.encoders import HashingEncoder
from plaintlake.session import session_settings
from plaintlake.sources import csv_files
from plaintlake.sources.archive import file_name
from plaintlake.sources.filesystem import TaskStorageConfig
from tests.brute_force import select_columns
from tests.deliveries import FILES, HEADER, write_inbox_files
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    at,
    failing_commit,
    collect_rows,
    create_df,
)

STRICT = ColumnContract.bundled("strict")
LENIENT = ColumnContract.bundled("lenient")
FIRST, SECOND = at("2024-06-01"), at("2024-06-02")


def numbers(df):
    return sorted(row["feedback_id"] for row in collect_rows(df))


def read_successful_bronze_rows(lake):
    return lake.bronze.read().join(
        silver.successful_loads(lake.audit.read()), "load_id", "left_semi"
    )


def add_load(lake, load_id, started_at, rows, status="success"):
    """Append a load to the bronze and audit tables from (text, channel, rating, issue) tuples."""
    common_fields = {
        "load_id": load_id,
        "ingested_at": started_at,
        "created_at": at("2024-03-05"),
    }
    common_fields |= dict.fromkeys(["source_file", "source_path"], f"{load_id}.csv")
    bronze_rows = [
        dict(
            common_fields,
            row_num=row_num,
            text=text,
            channel=channel,
            rating=rating,
            payload=json.dumps({"Issue": issue}),
        )
        for row_num, (text, channel, rating, issue) in enumerate(rows)
    ]
    lake.bronze.append(create_df(lake.spark, schemas.BRONZE, bronze_rows))
    lake.audit.append(
        create_df(
            lake.spark,
            schemas.AUDIT,
            [dict(common_fields, started_at=started_at, status=status)],
        )
    )


def test_load_preserves_raw_values_and_lineage(lake, inbox):
    edge_case_csv = "Date received,Consumer complaint narrative,_has_text,__has_text,product\n2024-03-05,\t,mine,too,Card\n"
    ingest.load_with_contract(
        lake,
        write_inbox_files(inbox, {**FILES, "tricky.csv": edge_case_csv}),
        STRICT,
        FIRST,
    )
    rows = {
        (row["source_file"].rpartition("/")[2], row["row_num"]): row
        for row in collect_rows(lake.bronze.read())
    }
    assert sorted(rows) == [
        ("first.csv", 1),
        ("first.csv", 4),
        ("second.csv", 1),
        ("second.csv", 2),
        ("tricky.csv", 1),
    ]
    assert {row["ingested_at"] for row in rows.values()} == {FIRST}
    cells = ["4", "2024-04-06", "Loan", "Bolt", "Fax", "Rate raised,\nno notice"]
    assert json.loads(rows["first.csv", 4]["payload"]) == {
        **dict(zip(HEADER.strip().split(","), cells)),
        "_has_text": True,
        "_surplus_cells": '["spare"]',
    }
    assert json.loads(rows["tricky.csv", 1]["payload"]) == {
        "Date received": "2024-03-05",
        "Consumer complaint narrative": "\t",
        "__has_text": "mine",
        "___has_text": "too",
        "product": "Card",
        "_has_text": False,
        "_synthetic_text": "Product=Card",
    }
    reconciliation_df = load_checks.reconcile_load_counts(
        lake.audit.read(), lake.bronze.read(), lake.rejects.read()
    )
    assert [row["verdict"] for row in collect_rows(reconciliation_df)] == [
        "balanced"
    ] * 3


def test_contract_file_validates_columns_outside_bronze_schema(lake, inbox, tmp_path):
    (tmp_path / "own.yml").write_text(
        "{columns: {text: Body, sent: [Sent], firm: [Firm]}, rules: {required: [firm], types: {sent: datetime}}}"
    )
    input_dir = write_inbox_files(
        inbox, {"own.csv": "Body,Sent,Firm\nfine,2024-03-05,Acme\nbad,soon,\n"}
    )
    ingest.load_with_contract(
        lake, input_dir, ColumnContract.from_file(tmp_path / "own.yml"), FIRST
    )
    assert select_columns(collect_rows(lake.bronze.read()), "text created_at") == [
        {"text": "fine", "created_at": FIRST}
    ]
    assert lake.rejects.read().first().reason == "sent_parse_fail,required_missing:firm"


def test_load_is_marked_failed_on_exception(lake, inbox):
    with failing_commit(3, OSError, after=True), pytest.raises(OSError):
        ingest.load_with_contract(lake, write_inbox_files(inbox), STRICT)
    assert (
        lake.audit.read().select("status", "error").collect()
        == [("error", "OSError: simulated failure")] * 2
    )
    assert not lake.bronze.read().isEmpty() and promote.promote_backlog(lake).isEmpty()
    assert (
        sum(
            row["bronze_removed"]
            for row in collect_rows(maintenance.clean_up_failed_loads(lake))
        )
        == 4
    )
    assert (
        sum(
            row["bronze_removed"]
            for row in collect_rows(maintenance.clean_up_failed_loads(lake))
        )
        == 0
    )


@pytest.mark.parametrize("commit", range(2, 9))
def test_search_pipeline_recovers_from_crash_at_any_step(spark, lake, inbox, commit):
    index = ChunkIndex(lake)
    input_dir = write_inbox_files(inbox)
    query_df = spark.createDataFrame(
        [(1, "rate raised")], "request_id bigint, query_text string"
    )
    with failing_commit(commit), pytest.raises(SimulatedCrash):
        chains.files_to_search(index, input_dir, LENIENT, query_df)
    hits_df = chains.files_to_search(index, input_dir, LENIENT, query_df)
    assert [
        hit["feedback_id"] for hit in collect_rows(hits_df.orderBy("hit_rank"))
    ] == ["4", "1"]
    assert numbers(read_successful_bronze_rows(lake)) == ["1", "1", "3", "4", "5"]
    assert numbers(promote.read_silver(lake)) == ["1", "3", "4", "5"]
    loads = collect_rows(lake.audit.read().filter("status != 'error'"))
    assert sorted((load["status"], load["rowcount_silver"]) for load in loads) == [
        ("success", 2),
        ("success", 3),
    ]


def test_search_pipeline_indexes_new_files_incrementally(spark, lake, inbox):
    index = ChunkIndex(lake)
    query_df = spark.sql("SELECT 1L AS request_id, 'fee' AS query_text")
    chains.files_to_search(index, write_inbox_files(inbox), STRICT, query_df)
    rows_before = collect_rows(index.read())
    write_inbox_files(
        inbox,
        {"third.csv": FILES["second.csv"] + "6,2024-05-01,Card,Acme,Web,Hidden fee\n"},
    )
    assert (
        chains.files_to_search(index, str(inbox), STRICT, query_df, k=1)
        .first()
        .feedback_id
        == "6"
    )
    assert index.size() == index.read().count() == 3
    assert_same_rows(index.read().filter("vector_id < 2"), rows_before)


def test_gold_pipeline_ingests_only_new_files(lake, inbox):
    def run_and_get_counts():
        rows = collect_rows(chains.files_to_gold(lake, str(inbox), LENIENT))
        return {row["product"]: row["feedback_count"] for row in rows}

    write_inbox_files(inbox, {"first.csv": FILES["first.csv"], "empty.csv": ""})
    assert run_and_get_counts() == {"Card": 1, "Loan": 2}
    write_inbox_files(inbox)
    assert run_and_get_counts() == run_and_get_counts() == {"Card": 1, "Loan": 3}
    assert silver.successful_loads(lake.audit.read()).count() == 2


def test_resume_retries_only_the_crashed_run(lake, inbox, monkeypatch):
    monkeypatch.setattr(csv_files, "FILES_PER_RUN", 1)
    split_files = csv_files.CsvFiles(
        lake.spark, write_inbox_files(inbox), piece_bytes=50
    )
    with failing_commit(7), pytest.raises(SimulatedCrash):
        ingest.load_with_contract(lake, split_files, STRICT)
    assert ingest.resume_ingestion(lake, split_files, STRICT).count() == 1
    assert numbers(read_successful_bronze_rows(lake)) == ["1", "1", "4", "5"]
    attempts_df = load_checks.summarize_load_attempts(
        lake.audit.read(), lake.bronze.read(), lake.rejects.read()
    )
    assert sorted(
        attempts_df.select("attempts", "success_loads", "bronze_rows").collect()
    ) == [(1, 1, 2), (2, 1, 2)]


def test_load_new_files_deduplicates_by_content(lake, inbox):
    input_dir = write_inbox_files(inbox, {**FILES, "third.csv": FILES["first.csv"]})
    for expected in ({"new": 2, "duplicate": 1}, {"already_loaded": 3}):
        assert (
            Counter(
                row["decision"]
                for row in collect_rows(ingest.load_new_files(lake, input_dir, STRICT))
            )
            == expected
        )
        assert numbers(lake.bronze.read()) == ["1", "1", "4", "5"]


def test_bulk_and_contract_loaders_produce_same_silver_rows(lake, inbox):
    header = ",".join(schemas.STAGING_COLUMNS)
    records = [
        "2024-03-05,Card,,Fee,,Charged twice,,Acme,,02139,,,Web,,,,,1",
        "3/6/2024,Loan,,,,,,Bolt,,,,,Fax,,,,,2",
    ]
    input_dir = write_inbox_files(inbox, {"bulk.csv": "\n".join([header, *records])})
    aliases = {column: (source,) for column, source in STAGING_SOURCES.items()}
    ingest.load_bulk(lake, input_dir)
    ingest.load_bulk(lake, input_dir)
    ingest.load_with_contract(lake, input_dir, ColumnContract(aliases))
    promote.promote_backlog(lake)
    assert (lake.staging.read().count(), lake.bronze.read().count()) == (2, 6)
    assert_same_rows(
        promote.read_silver(lake).select("company", "synthetic_summary"),
        [
            {"company": "Acme", "synthetic_summary": None},
            {
                "company": "Bolt",
                "synthetic_summary": "Product=Loan, Company=Bolt, Submitted via=Fax",
            },
        ],
    )


def test_upsert_updates_only_mutable_columns(lake):
    add_load(
        lake,
        "L1",
        FIRST,
        [("a", "Web", 4.0, "Fee"), ("b", "Fax", None, None), ("d", "Mail", 2.0, "Fee")],
    )
    promote.promote_load(lake, now=FIRST)
    add_load(
        lake,
        "L2",
        SECOND,
        [
            ("a", None, 5.0, "Delay"),
            ("b", "Web", None, "Fee"),
            ("c", "Web", 1.0, "Fee"),
        ],
    )
    add_load(lake, "L3", at("2024-06-03"), [("e", "Web", 1.0, "Fee")], status="started")
    columns = [
        "text",
        "channel",
        "rating",
        "issue",
        "first_seen_at",
        "last_seen_at",
        "load_id",
    ]
    for now in (SECOND, at("2024-07-01")):
        promote.promote_load(lake, now=now)
        expected = [
            ("a", "Web", 5.0, "Fee", FIRST, now, "L1"),
            ("b", "Web", None, None, FIRST, now, "L1"),
            ("c", "Web", 1.0, "Fee", SECOND, now, "L2"),
            ("d", "Mail", 2.0, "Fee", FIRST, FIRST, "L1"),
        ]
        assert_same_rows(
            promote.read_silver(lake).select(columns),
            [dict(zip(columns, row)) for row in expected],
        )
    with pytest.raises(ValueError, match="not a successful load"):
        promote.promote_load(lake, "L3")


def test_new_keys_are_appended_without_rewriting_partition(lake):
    add_load(lake, "L1", FIRST, [("a", "Web", None, None)])
    add_load(lake, "L2", SECOND, [("b", "Web", None, None)])
    promote.promote_load(lake, "L1")
    dirs_before = lake.silver["textual"].folders()
    promote.promote_backlog(lake, skip_promoted=True)
    assert set(dirs_before) < set(lake.silver["textual"].folders())


def test_load_with_null_created_at_is_rejected_and_reported(spark, lake):
    add_load(lake, "good", FIRST, [("a", "Web", None, None), ("a", "Fax", None, None)])
    add_load(lake, "bad", SECOND, [("b", "Web", None, None)])
    undated_row = {
        "load_id": "bad",
        "row_num": 9,
        "source_file": "bad.csv",
        "ingested_at": SECOND,
        "payload": "{}",
    }
    lake.bronze.append(create_df(spark, schemas.BRONZE, [undated_row]))
    report = collect_rows(promote.promote_load(lake))
    assert report == [
        {
            "load_id": "bad",
            "bronze_rows": 2,
            "silver_rows": 2,
            "undated_rows": 1,
            "promoted": False,
        }
    ]
    with pytest.raises(ConstraintViolation):
        promote.promote_load(lake, "good", refuse_repeats=True)
    assert promote.read_silver(lake).isEmpty()
    promote.promote_backlog(lake)
    first_run_rows = collect_rows(promote.read_silver(lake))
    promote.promote_backlog(lake)
    assert collect_rows(promote.read_silver(lake)) == first_run_rows and select_columns(
        first_run_rows, "text channel"
    ) == [{"text": "a", "channel": "Fax"}]
    assert {
        row["load_id"]: row["rowcount_silver"]
        for row in collect_rows(lake.audit.read())
    } == {"good": 1, "bad": None}


def assert_stored_counts_match_recount(lake):
    expected_df = gold.daily_product_counts(
        *[table.read() for table in lake.silver.values()]
    )
    columns = ["day", "product", "feedback_count"]
    assert_same_rows(
        lake.stored_counts.read().select(columns), expected_df.select(columns)
    )


@pytest.mark.parametrize(
    "order", ["store refresh promote", "store promote refresh", "promote store refresh"]
)
def test_refresh_counts_is_idempotent_and_matches_full_recompute(lake, order):
    add_load(lake, "L1", FIRST, [("a", "Web", None, None)])
    promote.promote_load(lake)
    add_load(
        lake, "L2", SECOND, [(text, "Web", None, None) for text in ("a", "b", "b", "")]
    )
    counts_table = lake.stored_counts
    steps = {
        "store": lambda: publish.rebuild_counts(
            counts_table, promote.read_silver(lake)
        ),
        "refresh": lambda: publish.refresh_counts(
            counts_table, lake.bronze.read(), "L2", promote.read_silver(lake)
        ),
        "promote": lambda: promote.promote_load(lake),
    }
    for step in [*order.split(), "refresh"]:
        steps[step]()
    assert_stored_counts_match_recount(lake)


def test_refresh_counts_allows_only_one_unpromoted_load(lake):
    for load_id in ("L1", "L2"):
        add_load(lake, load_id, FIRST, [("a", "Web", None, None)])
    publish.refresh_counts(
        lake.stored_counts, lake.bronze.read(), "L1", promote.read_silver(lake)
    )
    with pytest.raises(ValueError, match="promote load L1"):
        publish.refresh_counts(
            lake.stored_counts, lake.bronze.read(), "L2", promote.read_silver(lake)
        )


@pytest.mark.parametrize("commit, recounted", [(4, False), (6, True), (9, False)])
def test_update_store_recovers_from_crash_and_is_idempotent(
    lake, inbox, commit, recounted
):
    add_load(lake, "L1", FIRST, [("a", "Web", None, None)])
    chains.update_store(lake, str(inbox), STRICT)
    with failing_commit(commit), pytest.raises(SimulatedCrash):
        chains.update_store(lake, write_inbox_files(inbox), STRICT)
    chains.update_store(lake, str(inbox), STRICT)
    tables = [lake.bronze, lake.stored_counts, lake.chunk_index]
    versions = [table.snapshot().version for table in tables]
    assert chains.update_store(lake, str(inbox), STRICT).isEmpty()
    assert [table.snapshot().version for table in tables] == versions
    assert_stored_counts_match_recount(lake)
    assert lake.stored_counts.read().groupBy().sum("added_count").first()[0] == (
        0 if recounted else 3
    )
    assert sorted(
        row["vector_id"] for row in collect_rows(lake.chunk_index.read())
    ) == [0, 1, 2]


def test_single_key_update_rewrites_one_file_in_partition(spark, lake):
    table = lake.silver["textual"]
    lake.create()
    add_load(lake, "L1", FIRST, [(f"text {i}", "Web", None, None) for i in range(40)])
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        promote.promote_load(lake)
    add_load(lake, "L2", SECOND, [("text 7", "Fax", None, None)])
    locations_before = set(table.scan().select("feedback_key", "_file").collect())
    promote.promote_load(lake)
    assert (
        len(
            locations_before
            - set(table.scan().select("feedback_key", "_file").collect())
        )
        == 10
    )
    assert sum(path.endswith(".parquet") for path in table.superseded()) == 1
    for _ in range(2):
        for df in (table.read(), spark.table(table.catalog_name)):
            assert dict(df.groupBy("channel").count().collect()) == {
                "Web": 39,
                "Fax": 1,
            }
        maintenance.compact(table)


def test_only_partitions_with_nonstandard_keys_bypass_pruning(lake, tmp_path):
    add_load(
        lake,
        "L1",
        FIRST,
        [("a", "Web", None, None), ("b", "Web", None, None), ("", "Web", None, None)],
    )
    promote.promote_load(lake)
    shifted_created_at = F.when(
        F.col("text") == "b", F.lit(at("2020-01-01"))
    ).otherwise(F.col("created_at"))
    source_tables = {
        f"feedback_{kind}": table.read() for kind, table in lake.silver.items()
    }
    source_tables["feedback_textual"] = source_tables["feedback_textual"].withColumn(
        "created_at", shifted_created_at
    )
    target_lake = Lake(lake.spark, tmp_path / "heir")
    maintenance.import_tables(target_lake, source_tables)
    assert [
        len(table.snapshot().notes["foreign_months"])
        for table in target_lake.silver.values()
    ] == [1, 0]
    add_load(target_lake, "L2", SECOND, [("b", "Fax", None, None)])
    promote.promote_load(target_lake)
    assert sorted(
        target_lake.silver["textual"].read().select("text", "channel").collect()
    ) == [("a", "Web"), ("b", "Fax")]


@pytest.mark.parametrize("commit, compacted", [(3, False), (4, False), (4, True)])
def test_replay_recovers_rejects_exactly_once_after_crash(
    lake, inbox, commit, compacted
):
    ingest.load_with_contract(lake, write_inbox_files(inbox), STRICT)
    ingest.resume_ingestion(
        lake,
        write_inbox_files(
            inbox, {"third.csv": HEADER + "6,2024-05-01,Card,Acme,Web,\n"}
        ),
        STRICT,
    )
    with failing_commit(commit), pytest.raises(SimulatedCrash):
        maintenance.replay_rejects(lake, LENIENT)
    if compacted:
        for table in (lake.rejects, lake.bronze, lake.audit):
            maintenance.compact(table)
    for _ in range(2):
        maintenance.replay_rejects(lake, LENIENT)
        assert numbers(read_successful_bronze_rows(lake)) == [
            "1",
            "1",
            "3",
            "4",
            "5",
            "6",
        ]
        reasons = [row["reason"] for row in collect_rows(lake.rejects.read())]
        assert reasons == ["created_at_parse_fail,required_missing:created_at"]


@pytest.mark.parametrize(
    "contract, left",
    [(ColumnContract({"feedback_id": ("Complaint ID",)}), 0), (STRICT, 1)],
)
def test_crashed_replay_can_be_retried_with_different_contract(
    lake, inbox, contract, left
):
    ingest.load_with_contract(lake, write_inbox_files(inbox), STRICT)
    with failing_commit(4), pytest.raises(SimulatedCrash):
        maintenance.replay_rejects(lake, LENIENT)
    maintenance.replay_rejects(lake, contract)
    assert numbers(read_successful_bronze_rows(lake)) == [
        "1",
        "1",
        *["2"] * (1 - left),
        "3",
        "4",
        "5",
    ]
    assert lake.rejects.read().count() == left


def test_ingestion_loads_hidden_csvs_and_skips_marker_and_temp_files(lake, inbox):
    for directory in ("may", "_temporary"):
        (inbox / directory).mkdir()
    names = [
        "a.csv",
        "_b.csv",
        "may/.c.CSV",
        "_d=1.csv",
        "_SUCCESS",
        ".a.csv.part",
        "_temporary/e.csv",
    ]
    directory = write_inbox_files(
        inbox, dict.fromkeys(names, FILES["second.csv"]) | {"_empty.csv": ""}
    )
    loads_df = ingest.resume_ingestion(lake, directory, STRICT).select(
        file_name(), "rowcount_bronze"
    )
    assert dict(loads_df.collect()) == {
        "a.csv": 2,
        "_b.csv": 2,
        ".c.CSV": 2,
        "_d=1.csv": 2,
        "_empty.csv": None,
    }
    for source, expected_count in [
        (f"{directory}/*.csv", 4),
        (f"{directory}/_b.csv", 1),
    ]:
        assert csv_files.CsvFiles(lake.spark, source).paths().count() == expected_count


def test_headerless_file_is_retried_only_after_header_is_added(lake, inbox):
    for content in ("", "\n", FILES["second.csv"]):
        ingest.resume_ingestion(
            lake, write_inbox_files(inbox, {"late.csv": content}), STRICT
        )
    assert sorted(row["status"] for row in collect_rows(lake.audit.read())) == [
        "error",
        "success",
    ]


def test_executor_storage_access_is_checked_before_load_starts(
    lake, inbox, monkeypatch, caplog
):
    def raise_access_error(storage_config, path):
        raise OSError("no credentials")

    monkeypatch.setattr(TaskStorageConfig, "locate", raise_access_error)
    with pytest.raises(OSError, match="can't be opened here: no credentials"):
        ingest.load_with_contract(
            lake,
            csv_files.CsvFiles(lake.spark, write_inbox_files(inbox), piece_bytes=50),
            STRICT,
        )
    assert lake.audit.read().isEmpty()
    assert (
        ingest.load_with_contract(lake, str(inbox), STRICT).count() == 2
        and "no credentials" in caplog.text
    )


def test_bulk_load_commits_in_batches_and_stages_all_files(lake, inbox, monkeypatch):
    monkeypatch.setattr(csv_files, "FILES_PER_RUN", 1)
    input_dir = write_inbox_files(
        inbox, {f"{i}.csv": f"header\n2024-03-05{',' * 17}{i}\n" for i in range(2)}
    )
    with failing_commit(6), pytest.raises(SimulatedCrash):
        ingest.load_bulk(lake, input_dir)
    assert read_successful_bronze_rows(lake).count() == 1
    ingest.load_bulk(lake, input_dir)
    assert sorted(row["complaint_id"] for row in collect_rows(lake.staging.read())) == [
        "0",
        "1",
    ]


def test_index_appends_only_new_documents_and_rejects_mismatched_settings(spark, lake):
    index = ChunkIndex(lake, HashingEncoder(16), Chunking(5, 1))
    rows = [
        {"feedback_key": key, "created_at": FIRST, "text": "one two 3"} for key in "ab"
    ]
    index.rebuild(create_df(spark, schemas.SILVER["textual"], rows[1:]))
    for _ in range(2):
        index.extend(create_df(spark, schemas.SILVER["textual"], rows))
        assert index.size() == 4
    assert [
        row["doc_id"] for row in collect_rows(index.vectors().orderBy("vector_id"))
    ] == ["b", "b", "a", "a"]
    assert len(index.metadata().columns) == 8
    with pytest.raises(ValueError, match="built with width 16"):
        ChunkIndex(lake).extend()
    index.rebuild()
    assert index.vectors().isEmpty() and index.metadata().isEmpty()
