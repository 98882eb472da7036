"""Declarative data quality checks, run in as few passes over each table as possible.

A suite is a JSON object that maps table names to lists of checks; see the `suites` folder.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)


@dataclass(frozen=True)
class Check:
    """A single expectation on a table. Bounds are inclusive, and nulls violate only `not_null`.

    - `row_count`, `between`: the row count, or the column's values, are between `min` and `max`.
    - `column_exists`, `not_null`: the column exists, or contains no nulls.
    - `in_set`, `regex`: the values are in `values`, or fully match `pattern`.
    - `unique`: there are no duplicates. `count` sets whether violations are counted as "rows" or "values".
    - `relationships`: the values exist in the column of the same name in the `parent` table.

    Results are labeled with `name` if set, and with the expectation otherwise.
    """

    expectation: str
    column: str = "*"
    min: float | None = None
    max: float | None = None
    values: Sequence = ()
    pattern: str | None = None
    parent: str | None = None
    count: str = "rows"
    name: str | None = None

    def __post_init__(self):
        has_bound = self.min is not None or self.max is not None
        has_required_settings = {
            "row_count": has_bound,
            "between": has_bound,
            "column_exists": True,
            "not_null": True,
            "in_set": bool(self.values),
            "regex": bool(self.pattern),
            "unique": self.count in ("rows", "values"),
            "relationships": bool(self.parent),
        }
        if self.expectation not in has_required_settings:
            raise ValueError(
                f"unknown check {self.expectation!r}; the checks are {', '.join(has_required_settings)}"
            )
        if (self.column == "*") != (self.expectation == "row_count"):
            raise ValueError(f"every check but row_count names a column: {self}")
        if not has_required_settings[self.expectation]:
            raise ValueError(f"the check lacks a setting: {self}")

    def out_of_bounds(self, value: Column) -> Column:
        below_min = lit(False) if self.min is None else value < self.min
        return below_min if self.max is None else below_min | (value > self.max)

    def labels(self) -> list[Column]:
        return [
            lit(self.name or self.expectation).alias("expectation"),
            lit(self.column).alias("column_name"),
        ]


Suite = Mapping[str, Sequence[Check]]

# Predicates for the row-level checks, true when a row violates the check.
_ROW_RULES: dict[str, Callable[[Check, Column], Column]] = {
    "not_null": lambda check, value: value.isNull(),
    "between": lambda check, value: check.out_of_bounds(value),
    "in_set": lambda check, value: ~value.isin(
        [allowed for allowed in check.values if allowed is not None]
    ),
    "regex": lambda check, value: ~value.rlike(rf"\A(?:{check.pattern})\z"),
}


def load_suite(name: str) -> Suite:
    """Load a built-in suite by name, or a custom suite from the path to its `.json` file."""
    source = (
        Path(name)
        if name.endswith(".json")
        else files(__package__) / "suites" / f"{name}.json"
    )
    suite_config = json.loads(source.read_text(encoding="utf-8"))
    return {
        table: [Check(**check) for check in checks]
        for table, checks in suite_config.items()
    }


def run_suite(suite: Suite, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check with the row count (`element_count`), violation count and `success`.

    Failures are returned, not raised. A failed table-level check counts as one violation,
    and a check on a missing column fails for every row.
    """
    results = (
        outcomes.select(lit(name).alias("table_name"), inline("outcomes"))
        for name, checks in suite.items()
        for outcomes in _run_table_checks(tables[name], checks, tables)
    )
    return reduce(DataFrame.union, results).withColumn(
        "success", col("unexpected_count") == 0
    )


def get_failed_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per row-level check that it fails, with `expectation` and `column_name`."""
    failure_labels = array(
        *(
            when(_violates_check(check), struct(*check.labels()))
            for check in _filter_row_checks(checks)
        )
    )
    failures = df.withColumn("_failure", explode(failure_labels)).where(
        "_failure IS NOT NULL"
    )
    return failures.select(*df.columns, "_failure.*")


def compute_failure_rates(
    df: DataFrame, checks: Sequence[Check], per: str
) -> DataFrame:
    """Compute the row count, violation count and failure rate of each row-level check, grouped by `per`."""
    outcomes = (
        _build_result_struct(check, F.count("*"), count_if(_violates_check(check)))
        for check in _filter_row_checks(checks)
    )
    results = (
        df.groupBy(per)
        .agg(array(*outcomes).alias("outcomes"))
        .select(per, inline("outcomes"))
    )
    return results.withColumn(
        "failure_rate", col("unexpected_count") / col("element_count")
    )


def _filter_row_checks(checks: Sequence[Check]) -> list[Check]:
    return [check for check in checks if check.expectation in _ROW_RULES]


def _violates_check(check: Check) -> Column:
    return _ROW_RULES[check.expectation](check, col(check.column))


def _run_table_checks(
    df: DataFrame, checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    """Run a table's checks in one pass, plus one pass per join or additional `unique` check."""
    batched_checks: list[Check] = []
    for check in checks:
        if check.expectation == "relationships" and check.column in df.columns:
            yield _run_relationship_check(df, check, tables[check.parent])
        elif check.expectation == "unique" and any(
            other.expectation == "unique" for other in batched_checks
        ):
            yield _run_aggregate_checks(df, [check])
        else:
            batched_checks.append(check)
    if batched_checks:
        yield _run_aggregate_checks(df, batched_checks)


def _run_aggregate_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run the checks in a single aggregation. At most one of them may be `unique`.

    Violations are first counted per value of the `unique` column, if there is one, and then summed.
    """
    row_count = zeroifnull(F.sum("_rows"))
    group_cols = []
    count_exprs = [F.count("*").alias("_rows")]
    outcomes = []
    for index, check in enumerate(checks):
        if check.expectation == "row_count":
            violations = check.out_of_bounds(row_count)
        elif check.expectation == "column_exists":
            violations = lit(check.column not in df.columns)
        elif check.column not in df.columns:
            violations = greatest(row_count, lit(1))
        elif check.expectation == "unique":
            group_cols.append(check.column)
            is_duplicate = isnotnull(check.column) & (col("_rows") > 1)
            violations = F.sum(
                when(is_duplicate, col("_rows") if check.count == "rows" else lit(1))
            )
        else:
            count_exprs.append(
                count_if(_violates_check(check)).alias(f"_offenders_{index}")
            )
            violations = F.sum(f"_offenders_{index}")
        outcomes.append(_build_result_struct(check, row_count, violations))
    return (
        df.groupBy(*group_cols)
        .agg(*count_exprs)
        .agg(array(*outcomes).alias("outcomes"))
    )


def _run_relationship_check(
    df: DataFrame, check: Check, parent: DataFrame
) -> DataFrame:
    """Check referential integrity, aggregating by key before the join to avoid skew from hot keys."""
    parent_keys = parent.select(check.column, lit(True).alias("_known")).distinct()
    key_counts = (
        df.groupBy(check.column)
        .agg(F.count("*").alias("_rows"))
        .join(parent_keys, check.column, "left")
    )
    violations = F.sum(when(isnotnull(check.column) & isnull("_known"), col("_rows")))
    return key_counts.agg(
        array(_build_result_struct(check, F.sum("_rows"), violations)).alias("outcomes")
    )


def _build_result_struct(check: Check, row_count: Column, violations: Column) -> Column:
    return struct(
        *check.labels(),
        zeroifnull(row_count).alias("element_count"),
        zeroifnull(violations.cast("long")).alias("unexpected_count"),
    )
