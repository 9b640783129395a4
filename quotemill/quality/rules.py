"""Data quality checks configured in a rules table instead of in code."""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, isnull, lit, lower, when

from quotemill.quality.checks import (
    ERROR,
    WARN,
    Check,
    InRange,
    NotNull,
    Satisfies,
    Unique,
    count_failures,
    is_comparison,
)

# Rules evaluated per scan, kept below Spark's whole-stage codegen limit of 100 fields.
RULES_PER_SCAN = 96
MAX_RULES = 10_000


def evaluate_rules(rows: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each rule's `failures` count on `rows` and its `status`: 'pass', 'warn', 'error' or 'invalid'.

    Rules are configuration: they are collected to the driver and compiled into column expressions.
    """
    rules = rules_df.limit(MAX_RULES + 1).collect()
    if len(rules) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules; evaluate them in several sets")
    column_types = dict(rows.dtypes)
    checks = {
        rule.rule_id: check
        for rule in rules
        if (check := _compile_rule(rule, column_types))
    }
    count_dfs = [
        count_failures(
            rows,
            [checks[i] for i in ids],
            [[lit(i).cast("long").alias("rule_id")] for i in ids],
        )
        for ids in batched(checks, RULES_PER_SCAN)
    ]
    empty_df = rules_df.select(
        "rule_id", lit(None).cast("long").alias("failures")
    ).limit(0)
    status = (
        when(isnull("failures"), "invalid")
        .when(col("failures") == 0, "pass")
        .when(lower("severity") == WARN, WARN)
        .otherwise(ERROR)
    )
    results_df = rules_df.join(
        reduce(DataFrame.unionByName, count_dfs, empty_df), "rule_id", "left"
    )
    return results_df.select(
        "rule_id", "column_name", "test", "failures", status.alias("status")
    )


def _compile_rule(rule: Row, column_types: dict[str, str]) -> Check | None:
    """Compile a rule into a check, or return None if it is invalid for the given schema."""
    column = rule.column_name
    if column not in column_types:
        return None
    is_double = column_types[column] == "double"
    match rule.test:
        case NotNull.name:
            return NotNull(column)
        case Unique.name:
            return Unique(column)
        case InRange.name if is_double:
            return InRange(
                column,
                rule.min_value,
                rule.max_value,
                inclusive=rule.inclusive is not False,
            )
        case Satisfies.name if is_double and is_comparison(rule.expression):
            return Satisfies(column, rule.expression)
    return None
