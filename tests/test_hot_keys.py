"""Check that skew-aware operators, which spread a hot key across tasks, match their naive equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from plaintlake.operators import components
from plaintlake.operators.ordering import number_rows, sequence_rows
from plaintlake.operators.sketches import frequent_company_issues
from plaintlake.operators.skew import join_lookup, with_group_values
from tests import brute_force
from tests.helpers import assert_same_rows, collect_rows, many_small_tasks


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with many_small_tasks(spark):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which two thirds of the rows share the key 'hot'."""
    return spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, string(id % 200), 'hot') AS key", "hash(id) % 5 AS value"
    )


def max_task_row_fraction(df):
    counts = [
        row["count"] for row in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(counts) / sum(counts)


def test_number_rows(skewed):
    order_by = [F.desc("value"), "id"]
    expected_df = skewed.withColumn(
        "n", F.row_number().over(Window.orderBy(*order_by)) + 9
    )
    assert_same_rows(number_rows(skewed, order_by, "n", start=10), expected_df)


def test_sequence_rows_handles_key_spanning_partitions(skewed):
    window = Window.partitionBy("key").orderBy("value", "id")
    id_struct = F.struct("id")
    functions = {
        "n": F.row_number(),
        "previous": F.lag(id_struct),
        "following": F.lead(id_struct),
    }
    expected_df = skewed.withColumns(
        {name: function.over(window) for name, function in functions.items()}
    )
    sequenced_df = sequence_rows(skewed, "key", ["value", "id"], "n", carry=["id"])
    select_exprs = [
        "id",
        "key",
        "value",
        "n",
        "previous.id AS before",
        "following.id AS after",
    ]
    assert_same_rows(
        sequenced_df.selectExpr(select_exprs), expected_df.selectExpr(select_exprs)
    )
    assert max_task_row_fraction(sequenced_df) < 0.5


def test_group_values_match_window_aggregate_without_skew(skewed):
    totals_df = with_group_values(
        skewed, ["key"], [F.sum("value").alias("total")], spread_by="id"
    )
    assert_same_rows(
        totals_df,
        skewed.selectExpr(
            "key", "id", "value", "sum(value) OVER (PARTITION BY key) total"
        ),
    )
    assert max_task_row_fraction(totals_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_is_salted_when_lookup_is_too_large_to_broadcast(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("3", 2), ("unused", 3)], "key string, found int"
    )
    salted_df = join_lookup(
        skewed, lookup_df, ["key"], spread_by="id", how=how, limit=10
    )
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))
    assert max_task_row_fraction(salted_df) < 0.25


def test_connected_components_on_long_path_and_large_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "_BATCHES_AT_ONCE", 1)
    rng = random.Random(3)
    nodes = [f"n{i}" for i in rng.sample(range(5000), 900)]
    edges = list(zip(nodes[:400], nodes[1:400])) + [
        (nodes[400], leaf) for leaf in nodes[400:700]
    ]
    edges += [tuple(rng.choices(nodes[700:], k=2)) for _ in range(120)] * 2
    rng.shuffle(edges)
    actual_df = components.connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    roots = brute_force.connected_components(nodes, edges)
    assert_same_rows(
        actual_df,
        [
            {"node": node, "component": root}
            for node, root in roots.items()
            if node != root
        ],
    )


def test_finds_frequent_pairs_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    company = (
        F.when(bucket < 5, "on the line")
        .when(bucket < 8, "below")
        .when(bucket < 341, "hot")
        .otherwise(F.hex("id"))
    )
    staged_df = spark.range(200_000, numPartitions=3).select(
        company.alias("company"), F.lit("Fee").alias("issue")
    )
    estimates = {
        row["company"]: row["estimated_count"]
        for row in collect_rows(frequent_company_issues(staged_df))
    }
    assert estimates == {
        "on the line": pytest.approx(1000, abs=200),
        "hot": pytest.approx(66_600, abs=200),
    }
