"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from plaintlake import ColumnContract
from plaintlake.functions import csv_text
from plaintlake.functions.times import utc_now
from plaintlake.operators import bronze, profiling, silver
from plaintlake.plans import ingest, promote
from plaintlake.queries import indexing, load_health, promotion, reporting, searching
from plaintlake.queries.inputs import tables
from plaintlake.retrieval.search import find_nearest_chunks
from plaintlake.session import materialize
from plaintlake.sources.csv_files import CsvFiles
from tests.deliveries import FILES, write_inbox_files
from tests.helpers import many_small_tasks


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_small_file_scan_parses_once_without_shuffle_or_python_udfs(
    spark, inbox, plan_of
):
    files = CsvFiles(spark, write_inbox_files(inbox))
    contract = ColumnContract.bundled("strict")
    validated_df = bronze.validate_records(
        files.named_records(bronze.bind_header(contract)), contract
    )
    routed_df = bronze.route_records(validated_df, F.lit("load"), utc_now())
    cells_df = profiling.explode_cells(files.named_records()).select("cell")
    for df, expected_regex_calls in [
        (routed_df, 3),
        (cells_df, 3),
        (files.positional_records("ab"), 2),
    ]:
        plan = plan_of(df)
        assert "Exchange" not in plan and "Python" not in plan
        assert (
            plan.count("regexp_extract_all") == expected_regex_calls
        ), "once each for records, cells and, if it is used, the header"


@pytest.mark.parametrize(
    "load",
    [partial(ingest.load_with_contract, contract=ColumnContract({})), ingest.load_bulk],
)
def test_loader_splits_each_file_into_records_once(
    spark, lake, inbox, monkeypatch, load
):
    split_count = spark.sparkContext.accumulator(0)
    split_records = csv_text.split_records
    counting_udf = F.udf(lambda text: split_count.add(1) or text, "string")
    monkeypatch.setattr(
        csv_text, "split_records", lambda text: split_records(counting_udf(text))
    )
    load(lake, write_inbox_files(inbox))
    assert split_count.value == len(FILES)


def test_merge_does_not_shuffle_target_text_column(spark, sample_dir, plan_of):
    (target_df,) = tables(spark, sample_dir, "feedback_textual")
    with many_small_tasks(spark):
        changes_df = promote.compute_merged_values(
            target_df, materialize(target_df), silver.seen_again
        )
        changes_plan = plan_of(changes_df)
        rewrite_plan = plan_of(
            promote.apply_changes(target_df, materialize(changes_df))
        )
    target_exchange, updates_exchange = re.findall(
        r"\) Exchange\nInput .*", changes_plan
    )
    assert not re.search(r"\btext#", target_exchange) and re.search(
        r"\btext#", updates_exchange
    )
    assert "BroadcastHashJoin" in rewrite_plan and not re.search(
        r"\) Exchange", rewrite_plan
    )


def test_filtered_search_does_not_shuffle_vectors_with_auto_broadcast_disabled(
    spark, sample_dir, plan_of
):
    with many_small_tasks(spark):
        plan = plan_of(searching.filtered_similarity_search(spark, sample_dir))
    (exchange,) = re.findall(r"\) Exchange\nInput .*", plan)
    assert "embedding" not in exchange and "Join" not in plan


def test_run_writes_one_bronze_directory_and_read_prunes_other_buckets(
    spark, lake, inbox
):
    loads_df = ingest.load_with_contract(
        lake, write_inbox_files(inbox), ColumnContract.bundled("strict")
    )
    assert len(lake.bronze.folders()) == 1
    other_loads_df = lake.bronze.read().drop("load_id").dropDuplicates(["row_num"])
    lake.bronze.append(
        other_loads_df.selectExpr("*", "explode(split('a b c d e f', ' ')) AS load_id")
    )
    assert (
        len(
            {
                re.search(r"load_bucket=\d+", file)[0]
                for file in promote.read_pruned_bronze(lake, loads_df).inputFiles()
            }
        )
        == 1
    )


def test_load_id_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    assert "EqualTo(load_id," in plan_of(promotion.latest_load_rows(spark, sample_dir))


def test_payload_is_parsed_once(spark, sample_dir, plan_of):
    assert (
        plan_of(promotion.split_and_key_bronze(spark, sample_dir)).count("from_json")
        == 1
    )


def test_gold_top_n_prunes_columns_and_avoids_global_sort(spark, sample_dir, plan_of):
    plan = plan_of(reporting.recent_product_counts(spark, sample_dir))
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {
        "struct<created_at:timestamp,product:string>"
    }
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan


def test_search_applies_partial_top_k_and_drops_vectors_before_single_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        find_nearest_chunks(
            *tables(spark, sample_dir, "chunk_vectors", "search_requests")
        )
    )
    (exchange,) = re.findall(r"\) Exchange\nInput .*", plan)
    assert "embedding" not in exchange and re.search(
        r"row_number\(\), 10, Partial", plan
    )


def find_python_operators(plan):
    """Return the plan's Arrow Python operators. Each holds its own Python worker for the duration of a task."""
    return re.findall(r"\) (ArrowEvalPython|MapInArrow)\n", plan)


def test_encoder_evaluation_uses_one_python_worker_per_task(
    spark, sample_dir, plan_of, monkeypatch
):
    plans = []
    original_evaluate = searching.judge_by_product

    def capture_plan_and_evaluate(hits, requests, documents):
        plans.append(plan_of(hits))
        return original_evaluate(hits, requests, documents)

    monkeypatch.setattr(searching, "judge_by_product", capture_plan_and_evaluate)
    searching.evaluate_search_quality(spark, sample_dir)
    assert [find_python_operators(plan) for plan in plans] == [
        ["MapInArrow"],
        ["MapInArrow"],
    ]


def test_search_by_text_uses_one_python_worker_per_task(spark, sample_dir, plan_of):
    plan = plan_of(searching.search_by_text(spark, sample_dir))
    assert find_python_operators(plan) == [
        "MapInArrow",
        "MapInArrow",
    ], "one for the narratives and one for the summaries"


@pytest.mark.parametrize(
    "query",
    [
        load_health.payload_field_drift,
        load_health.redelivery_field_changes,
        promotion.complaint_version_history,
        reporting.company_response_scorecard,
        reporting.top_issues_per_company,
        indexing.check_vector_coverage,
        searching.search_match_trends,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_join_or_single_partition_exchange(
    spark, sample_dir, plan_of, query
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition",
        plan_of(query(spark, sample_dir)),
    )
