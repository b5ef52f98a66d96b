"""Boundary tests for each report, with hand-computed expected results. All complaint data is synthetic."""

import json
import math
from collections import Counter
from datetime import timedelta

import pytest

from plaintlake.queries import learning, load_health, promotion, reporting, searching
from tests import awkward_tables, brute_force
from tests.helpers import assert_same_rows, at, collect_rows

START = at("2024-01-01")


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a query over the given tables; all others are empty."""
    return lambda query, **tables: query(
        spark, awkward_tables.write(tmp_path_factory.mktemp("worked"), tables)
    )


def day(offset, **kwargs):
    return START + timedelta(days=offset, **kwargs)


def silver(rows):
    defaults = {
        "created_at": START,
        "first_seen_at": START,
        "last_seen_at": START,
        "load_id": "old",
        "text": "x",
    }
    return [
        {**defaults, "feedback_key": f"key {i}", **row} for i, row in enumerate(rows)
    ]


def bronze(rows):
    defaults = {
        "load_id": "L",
        "source_file": "L.csv",
        "ingested_at": START,
        "created_at": START,
        "payload": "{}",
    }
    return [{**defaults, "row_num": i, **row} for i, row in enumerate(rows)]


def vector(*values):
    return [*values, *[0.0] * (384 - len(values))]


def assert_table(df, columns, expected):
    assert_same_rows(
        df.select(columns.split()),
        [dict(zip(columns.split(), row)) for row in expected],
    )


def test_spike_requires_five_rows_over_triple_the_mean_and_four_weeks_of_history(run):
    counts = {"level": {0: 56, 28: 6}, "above": {0: 55, 28: 6}, "aged": {0: 99, 29: 5}}
    counts |= {"few": {28: 4}, "early": {27: 9}}
    rows = [
        {"product": name, "created_at": day(i)}
        for name, daily in counts.items()
        for i in Counter(daily).elements()
    ]
    assert_table(
        run(reporting.product_volume_spikes, feedback_nontextual=silver(rows)).filter(
            "feedback_count < 10"
        ),
        "product trailing_mean is_spike",
        [("level", 2.0, False), ("above", 55 / 28, True), ("aged", 0.0, True)]
        + [("few", 0.0, False), ("early", 0.0, False)],
    )


def test_rows_are_late_after_thirty_calendar_days(run):
    timestamps = [day(10), day(10, microseconds=-1), day(41), day(35, hours=23), None]
    assert_table(
        run(
            load_health.late_arrival_report,
            bronze_feedback=bronze(
                {"ingested_at": day(40, hours=12), "created_at": ts}
                for ts in timestamps
            ),
        ),
        "ingest_day row_count undated_rows late_rows median_lag_days max_lag_days days_touched",
        [(day(40), 5, 1, 1, 17.5, 31, 4)],
    )


def test_field_drift_is_relative_to_previous_load(run):
    payloads = [
        ("b", 0, {"x": "1", "y": None}),
        ("b", 5, {"x": ""}),
        ("a", 1, {"X": "1"}),
        ("c", 1, {"x": " "}),
    ]
    rows = [
        {"load_id": load_id, "ingested_at": day(i), "payload": json.dumps(fields)}
        for load_id, i, fields in payloads
    ]
    assert_table(
        run(load_health.payload_field_drift, bronze_feedback=bronze(rows)),
        "load_id field_name present_rows filled_rows drift",
        [
            *[("b", "x", 2, 1, "added"), ("b", "y", 1, 0, "added")],
            *[
                ("a", "X", 1, 1, "added"),
                ("a", "x", 0, 0, "dropped"),
                ("a", "y", 0, 0, "dropped"),
            ],
            *[("c", "x", 1, 1, "added"), ("c", "X", 0, 0, "dropped")],
        ],
    )


def test_rollup_separates_nulls_from_subtotals_and_counts_distinct_complaints(run):
    textual = [
        {"feedback_id": "1", "product": "Card", "created_at": day(31, microseconds=-1)}
    ]
    nontextual = [
        {"feedback_id": "1", "product": "Card", "issue": "Fee"},
        {"created_at": day(31)},
    ]
    assert_table(
        run(
            reporting.product_issue_rollup,
            feedback_textual=silver(textual),
            feedback_nontextual=silver(nontextual),
        ),
        "depth month_start product issue feedback_count textual_count complaint_count",
        [
            *[
                (3, START, "Card", None, 1, 1, 1),
                (3, START, "Card", "Fee", 1, 0, 1),
                (2, START, "Card", None, 2, 1, 1),
            ],
            *[(depth, day(31), None, None, 1, 0, 0) for depth in (1, 2, 3)],
            *[(1, START, None, None, 2, 1, 1), (0, None, None, None, 3, 1, 1)],
        ],
    )


def test_change_feed_reports_updates_only_for_changed_non_null_values(run):
    def key(text):
        return brute_force.silver_key(
            {"text": text, "created_at": START, "user_id": None, "feedback_id": None},
            {},
        )[1]

    existing = [
        {"feedback_key": key(text), "text": text, "channel": "Web", "rating": math.nan}
        for text in "abc"
    ]
    incoming = [
        ("a", None),
        ("b", "Fax"),
        ("b", "Web"),
        ("c", "web"),
        ("c", None),
        ("d", None),
    ]
    assert_table(
        run(
            promotion.promotion_change_feed,
            load_audit=[
                {
                    "load_id": "L",
                    "source_path": "L.csv",
                    "started_at": START,
                    "status": "success",
                }
            ],
            bronze_feedback=bronze(
                {"text": text, "channel": channel, "rating": math.nan}
                for text, channel in incoming
            ),
            feedback_textual=silver(existing),
        ),
        "feedback_key change_type source_rows new_channel",
        [
            *[(key("a"), "seen", 1, "Web"), (key("b"), "seen", 2, "Web")],
            *[(key("c"), "updated", 2, "web"), (key("d"), "inserted", 1, None)],
        ],
    )


def test_passages_merge_consecutive_chunks_and_skip_missing_chunks(run):
    text = "".join(chr(0x1F600 + i % 79) for i in range(3 * 680 + 121))
    hits = [
        ("key 0", 0),
        ("key 0", 1),
        ("key 0", 3),
        ("key 1", 1),
        ("key 2", 0),
        ("unknown", 0),
    ]
    assert_table(
        run(
            searching.retrieve_context_passages,
            feedback_textual=silver(
                [{"text": text}, {"text": text[:800]}, {"text": ""}]
            ),
            chunk_vectors=[
                {"doc_id": key, "chunk_id": i, "embedding": vector(3, 4 * i)}
                for key, i in hits
            ],
            search_requests=[
                {"request_id": 1, "asked_at": START, "embedding": vector(0, 1)}
            ],
        ),
        "doc_id first_chunk_id last_chunk_id best_score passage",
        [("key 0", 0, 1, 0.8, text[:1480]), ("key 0", 3, 3, 0.970143, text[2040:])],
    )


def test_search_quality_matches_hand_computed_metrics(run):
    products = ["Loan", "Card", "Card"]
    base_request = {"asked_at": START, "embedding": vector(1)}
    requested = ["Card", "Tax", ""]
    assert_table(
        run(
            searching.evaluate_search_quality,
            feedback_textual=silver(
                {"product": product} for product in [*products, "Card"]
            ),
            chunk_vectors=[
                {"doc_id": f"key {i}", "chunk_id": 0, "embedding": vector(1, i)}
                for i in range(3)
            ],
            search_requests=[
                {**base_request, "request_id": i, "product": name}
                for i, name in enumerate(requested)
            ],
        ),
        "request_id encoder relevant_documents hit_count relevant_hits reciprocal_rank ndcg",
        [
            (
                0,
                "model",
                2,
                3,
                2,
                0.5,
                (1 / math.log2(3) + 0.5) / (1 + 1 / math.log2(3)),
            ),
            (0, "stand_in", 2, 0, 0, 0.0, 0.0),
            (1, "model", 0, 3, 0, 0.0, None),
            (1, "stand_in", 0, 0, 0, 0.0, None),
        ],
    )


def test_rule_violations_are_counted_by_table(run):
    violations_df = run(
        load_health.check_table_rules,
        load_audit=[
            {
                "load_id": "L",
                "source_path": "L.csv",
                "started_at": START,
                "status": "Success",
            }
        ],
        bronze_feedback=bronze([{"row_num": 1}] * 3 + [{"row_num": 1, "load_id": "M"}]),
        feedback_textual=silver([{"text": None}, {"text": ""}]),
    )
    assert_table(
        violations_df.filter("violations > 0"),
        "table_name rule violations",
        [
            ("load_audit", "allowed:status", 1),
            ("bronze_feedback", "unique:load_id,row_num", 2),
            ("feedback_textual", "not_null:text", 1),
        ],
    )


def test_product_model_has_no_label_leakage(run):
    train = [
        {"text": "late escrow", "product": "Loan"},
        {"text": "card limit", "product": "Card"},
    ]
    results = []
    for label in ("Loan", "Card"):
        holdout = [
            {
                "text": "my escrow",
                "product": label,
                "created_at": learning.PRODUCT_TRAINING_END,
            }
        ] * 9
        predictions_df = run(
            learning.classify_product_from_narrative,
            feedback_textual=silver(train + holdout),
        )
        results.append(collect_rows(predictions_df.drop("product")))
    assert len(results[0]) == 9
    assert_same_rows(*results)


def test_dispute_model_has_no_label_leakage(run):
    train = [
        {"date_received": "2024-09-30", "product": label, "consumer_disputed": label}
        for label in ("Yes", "No")
    ]
    results = []
    for label in ("Yes", "No"):
        holdout = [
            {
                "date_received": "2024-10-01",
                "product": "Yes",
                "consumer_disputed": label,
            }
        ] * 9
        results.append(
            collect_rows(
                run(learning.predict_disputes, staged_complaints=train + holdout).drop(
                    "consumer_disputed"
                )
            )
        )
    assert len(results[0]) == 9
    assert_same_rows(*results)
