"""Quality gate that decides whether the layers' current data can be promoted downstream."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    when,
)

from tillhouse.quality.anomalies import score_recent_days
from tillhouse.quality.checks import Suite, load_suite, run_suite
from tillhouse.quality.results import QualityStore

LAYERS = ("bronze", "silver", "gold")
STAGES = (*LAYERS, "anomaly")


def _run_volume_checks(silver: DataFrame, run_date: date) -> DataFrame:
    """Return one volume check result per scored day."""
    return score_recent_days(silver, run_date).selectExpr(
        "'anomaly' AS table_name",
        "'usual_volume' AS expectation",
        "string(sale_date) AS column_name",
        "txn_count AS element_count",
        "bigint(is_anomaly) AS unexpected_count",
        "NOT is_anomaly AS success",
    )


def verdict(results: DataFrame) -> DataFrame:
    """Return one row per stage. The first stage with failed checks is `failed`, and later ones are `blocked`."""
    failure_counts = array(
        *(count_if((col("table_name") == stage) & ~col("success")) for stage in STAGES)
    )
    stages = results.agg(failure_counts.alias("failures")).select(
        "*", posexplode("failures").alias("place", "findings")
    )
    is_blocked = expr("array_max(slice(failures, 1, place)) > 0")
    return stages.select(
        (col("place") + 1).alias("stage_no"),
        lit(list(STAGES))[col("place")].alias("stage"),
        "findings",
        when(is_blocked, "blocked")
        .when(col("findings") > 0, "failed")
        .otherwise("passed")
        .alias("status"),
        (array_max("failures") == 0).alias("gate_passed"),
    )


def run_quality_gate(
    bronze: DataFrame,
    silver: DataFrame,
    fact_sales: DataFrame,
    quality_store: QualityStore,
    run_name: str,
    run_date: date,
    overrides: Suite | None = None,
) -> DataFrame:
    """Run every check of every stage, store the results under `run_name`, and return the `verdict`.

    `overrides` replaces the default checks for the layers it specifies.
    """
    suite = {layer: load_suite(layer)[layer] for layer in LAYERS} | dict(
        overrides or {}
    )
    results = run_suite(suite, {"bronze": bronze, "silver": silver, "gold": fact_sales})
    return verdict(
        quality_store.record(
            run_name, results.unionByName(_run_volume_checks(silver, run_date))
        )
    )
