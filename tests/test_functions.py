"""Tests for column expressions on hand-picked and generated values. All data is synthetic."""

import json
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plaintlake import ColumnContract, schemas
from plaintlake.functions import numbers, text, times
from plaintlake.functions.matrices import top_k_mask
from plaintlake.operators.silver import classify_and_add_keys
from tests import brute_force
from tests.helpers import at, collect_rows, create_df


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return [
        row["result"]
        for row in collect_rows(df.select(column_fn(F.col("value")).alias("result")))
    ]


def test_accepted_date_formats(spark):
    cases = {
        "2024-03-05 07:08:09": "2024-03-05 07:08:09",
        "2024-03-05T07:08:09Z": "2024-03-05 07:08:09",
        "\t2024-3-5\u00a0": "2024-03-05",
        "03/05/2024": "2024-03-05",
        "3/5/2024 7:8": "2024-03-05 07:08",
        "2024-03-05 07:08": "2024-03-05 07:08",
        "2024-3-5T7:8:9.25Z": "2024-03-05 07:08:09.25",
        "2024-03-05T07:08:09.1234567": "2024-03-05 07:08:09.123456",
        "2024-03-05T07:08:09+02:00": "2024-03-05 05:08:09",
        "2024-03-05 23:08-00:55": "2024-03-06 00:03",
        "2024-03-10 2:30:00": "2024-03-10 02:30",
        "1500-02-28": "1500-02-28",
        "9999-12-31T23:59:59.999999": "9999-12-31 23:59:59.999999",
    }
    assert evaluate(spark, times.parse_timestamp, cases) == [
        at(expected) for expected in cases.values()
    ]


def test_invalid_or_unsupported_dates_parse_to_null(spark):
    cases = [
        None,
        "",
        "2024",
        "2024-03",
        "07:08:09",
        "3/5/24",
        "2024-02-30",
        "13/1/2024",
        "20240305",
        "2024-W10-2",
    ]
    cases += [
        "2024-03-05 junk",
        "2024-3-5 7:08",
        "2024-03-05 07:08:60",
        "2024-03-05T24:00",
        "2024-03-05+02:00",
        "now",
    ]
    for parse in (times.parse_timestamp, times.parse_calendar_date):
        assert set(evaluate(spark, parse, cases)) == {None}


@settings(max_examples=8, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_parse_timestamp_matches_python_reference(spark, rng):
    parts = [
        [
            "2024-03-05",
            "2024-3-5",
            "2023-02-29",
            "1969-12-31",
            "3/5/2024",
            "12/32/2024",
            "0000-01-01",
            "20Z24-03-05",
        ],
        ["", " ", "T", "T", "  "],
        [
            "",
            "07:08",
            "7:8",
            "07:08:09",
            "7:8:9",
            "23:59:59",
            "24:00:00",
            "07:60",
            "07",
        ],
        ["", "", ".", ".5", ".123456", ".1234567"],
        [
            "",
            "",
            "Z",
            "ZZ",
            "+02:00",
            "-23:59",
            "+24:00",
            "+0200",
            "Z+02:00",
            " ",
            "\n",
        ],
    ]
    values = ["".join(map(rng.choice, parts)) for _ in range(2000)]
    assert evaluate(spark, times.parse_timestamp, values) == [
        brute_force.parse_timestamp(value) for value in values
    ]


def test_parse_calendar_date_ignores_time_and_utc_offset(spark):
    values = ["2024-03-05T23:30:00-05:00", "2024-03-05T00:30:00+05:00", "3/5/2024 7:08"]
    assert set(evaluate(spark, times.parse_calendar_date, values)) == {at("2024-03-05")}


def test_parse_float_ratings(spark):
    cases = {
        "4.5": 4.5,
        "1e2": 100,
        "1_0": 10,
        "-.5": -0.5,
        "5.": 5,
        "-Infinity": -math.inf,
        "INF": math.inf,
    }
    cases.update(
        dict.fromkeys(
            ["", "n/a", "5f", "5d", "0x1p3", "3,5", "_1", "1__0", "1_.5", ".", "e5"]
        )
    )
    assert evaluate(spark, numbers.parse_float, cases) == list(cases.values())
    assert all(map(math.isnan, evaluate(spark, numbers.parse_float, ["nan", "-NaN"])))


def test_json_number_preserves_value(spark):
    cells = [
        "+007.",
        " -.5e3 ",
        "000",
        "-00.10",
        "5.E-2",
        "123456789012345678901234567890",
        "100",
    ]
    serialized = evaluate(spark, numbers.json_number, cells)
    assert [float(json.loads(number)) for number in serialized] == [
        float(cell) for cell in cells
    ]


def test_has_text_and_has_narrative_differ_on_non_space_whitespace(spark):
    values = [None, "", "   ", "\t", "\u00a0\x1f\u3000", " a ", "\u200b"]
    assert evaluate(spark, text.has_text, values) == [
        False,
        False,
        False,
        False,
        False,
        True,
        True,
    ]
    assert evaluate(spark, text.has_narrative, values) == [
        False,
        False,
        False,
        True,
        True,
        True,
        True,
    ]


def test_content_keys_are_stable(spark):
    common_fields = {
        "user_id": "02139",
        "payload": '{"Company": "Acme, Inc.", "Product": "Card"}',
    }
    rows = [
        {
            **common_fields,
            "text": "Charged twice",
            "created_at": at("2024-03-05"),
            "feedback_id": "1",
        },
        {
            "text": "Charged twice",
            "created_at": at("2024-03-05 07:08:09.25"),
            "payload": "{}",
        },
        {**common_fields, "created_at": at("2024-03-05"), "feedback_id": "2"},
    ]
    assert [
        row["feedback_key"]
        for row in collect_rows(
            classify_and_add_keys(create_df(spark, schemas.BRONZE, rows))
        )
    ] == [
        "ba9822cd013c0f8f203b7a717aa9849b34ac8b9154a80065ccfb8fe8f3e6b4d2",
        "95b8e9ed2dd0888fffb14e716603977d4dd626fca09b1a0e045db3c5dc315163",
        "26fa67704de51a78dc4807945923cb04cbac481828dc4be4b67084b608852f37",
    ]


@settings(database=None)
@given(
    st.lists(st.sampled_from([-np.inf, 0.0, 0.5, 1.0]), max_size=12), st.integers(1, 6)
)
def test_top_k_mask_breaks_ties_by_lowest_index(scores, k):
    ranked = sorted(
        (i for i, score in enumerate(scores) if score > -np.inf),
        key=lambda i: -scores[i],
    )
    assert np.flatnonzero(top_k_mask(np.array([scores]), k)).tolist() == sorted(
        ranked[:k]
    )


@pytest.mark.parametrize(
    "document",
    [
        "just text",
        "{columns: {text: [Body]}, rules: {required: [title]}}",
        "{columns: {text: [Body]}, rules: {types: {text: float}}}",
        "{columns: {sent: [Sent]}, rules: {types: {sent: week}}}",
    ],
)
def test_rejects_invalid_contract(document):
    with pytest.raises(ValueError):
        ColumnContract.parse(document)
