"""Validate rows against a schema's not-null, unique-key and allowed-value constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaintlake.schemas import Schema


class ConstraintViolation(ValueError):
    """Raised when rows to be written violate table constraints. ``broken`` maps each violated rule to its row count."""

    def __init__(self, violations: Mapping[str, int]) -> None:
        super().__init__(f"rules broken, with their row counts: {dict(violations)}")
        self.broken = dict(violations)


def count_violations(
    df: DataFrame, schema: Schema, key_range: bool = False
) -> DataFrame:
    """Count ``violations`` per ``rule``. For uniqueness, every row after the first with the same key is a violation.

    The aggregation by key also checks the other columns. Large (``schema.bulky``) columns and tables without a key
    use a filter instead, which can usually be evaluated from Parquet statistics alone.
    With ``key_range``, the uniqueness row includes the ``least`` and ``greatest`` value of the first key column.
    """
    constrained = list(dict.fromkeys([*schema.not_null, *schema.allowed]))
    if not schema.key:
        return _count_column_violations(df, _violation_conditions(schema, constrained))
    counts = _count_violations_by_key(
        df, schema, [column for column in constrained if column not in schema.bulky]
    )
    if schema.bulky:
        counts = counts.unionByName(
            _count_column_violations(df, _violation_conditions(schema, schema.bulky)),
            allowMissingColumns=True,
        )
    return counts if key_range else counts.select("rule", "violations")


def enforce_constraints(
    df: DataFrame, schema: Schema, stored: DataFrame | None = None
) -> None:
    """Raise ``ConstraintViolation`` if ``df`` violates a constraint or has a key that already exists in ``stored``.

    ``df`` is scanned a second time only if a stored key falls within its key range.
    """
    results = {
        row["rule"]: row
        for row in count_violations(df, schema, key_range=stored is not None).collect()
    }
    violations = {rule: row["violations"] for rule, row in results.items()}
    if stored is not None:
        bounds = results[_unique_rule_name(schema)]
        candidates = stored.select(*schema.key).filter(
            F.col(schema.key[0]).between(bounds["least"], bounds["greatest"])
        )
        # There are usually no candidates, in which case ``isEmpty`` would scan the files in several jobs.
        if candidates.limit(1).count():
            violations[_unique_rule_name(schema)] += candidates.join(
                df.select(*schema.key), list(schema.key), "left_semi"
            ).count()
    if failed_rules := {rule: count for rule, count in violations.items() if count}:
        raise ConstraintViolation(failed_rules)


def _violation_conditions(schema: Schema, columns: Sequence[str]) -> dict[str, Column]:
    """Map each not-null and allowed-value rule on ``columns`` to a predicate that matches violating rows."""
    null_conditions = {
        f"not_null:{name}": F.isnull(name)
        for name in schema.not_null
        if name in columns
    }
    allowed = {
        name: values for name, values in schema.allowed.items() if name in columns
    }
    return null_conditions | {
        f"allowed:{name}": ~F.col(name).isin(*values)
        for name, values in allowed.items()
    }


def _count_column_violations(
    df: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    invalid_rows = df.filter(reduce(or_, conditions.values(), F.lit(False)))
    return _aggregate_by_rule(
        invalid_rows,
        {rule: F.count_if(condition) for rule, condition in conditions.items()},
    )


def _count_violations_by_key(
    df: DataFrame, schema: Schema, columns: Sequence[str]
) -> DataFrame:
    non_key_conditions = _violation_conditions(
        schema, [name for name in columns if name not in schema.key]
    )
    row_count = F.col("_copies")
    per_key = df.groupBy(*schema.key).agg(
        F.count("*").alias("_copies"),
        *[
            F.count_if(condition).alias(rule)
            for rule, condition in non_key_conditions.items()
        ],
    )
    counts = {
        rule: F.sum(F.when(condition, row_count))
        for rule, condition in _violation_conditions(schema, schema.key).items()
    }
    counts |= {rule: F.sum(rule) for rule in non_key_conditions} | {
        _unique_rule_name(schema): F.sum(row_count - 1)
    }
    return _aggregate_by_rule(
        per_key,
        counts,
        F.min(schema.key[0]).alias("least"),
        F.max(schema.key[0]).alias("greatest"),
    )


def _aggregate_by_rule(
    df: DataFrame, counts: Mapping[str, Column], *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``df`` into one row per rule in ``counts``, repeating ``extra_aggs`` on each row."""
    rules = F.map_from_arrays(
        F.lit(list(counts)),
        F.array(*[F.coalesce(count, F.lit(0)) for count in counts.values()]),
    )
    totals = df.agg(rules.cast("map<string,bigint>").alias("rules"), *extra_aggs)
    return totals.select(F.explode("rules").alias("rule", "violations"), "*").drop(
        "rules"
    )


def _unique_rule_name(schema: Schema) -> str:
    return f"unique:{','.join(schema.key)}"
