"""The periodic refresh: Silver, products, Gold, marts and tests, in that order.

Every stage is idempotent, and its outcome is recorded in a run log table. Restarting with the same
run ID resumes after the last successful stage. Scheduling is handled externally.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse.functions.money import exact_sum
from tillhouse.functions.times import utc_now
from tillhouse.layers.gold import build_gold
from tillhouse.layers.lakehouse import Lakehouse
from tillhouse.layers.products import refresh_products
from tillhouse.layers.silver import catch_up
from tillhouse.quality.results import QualityStore
from tillhouse.schemas import INT, TEXT, TIMESTAMP_NTZ, schema, text_fields
from tillhouse.sources.tables import Table, TableSet
from tillhouse.warehouse.marts import build_marts, run_model_tests
from tillhouse.warehouse.tables import Warehouse

log = logging.getLogger(__name__)

MAX_RETRIES = 2
# Stage name used to log the overall outcome of a run.
RUN_LEVEL_STAGE = "run"
RUN_EVENT_SCHEMA = schema(
    {
        **text_fields("run_id", "stage", "outcome"),
        "attempt": INT,
        "detail": TEXT,
        "recorded_at": TIMESTAMP_NTZ,
    }
)

Stages = Mapping[str, Callable[[], object]]


class DataQualityError(Exception):
    """Raised when a stage completes but its data quality checks fail. Not retried, as the result would not change."""


def build_refresh_stages(
    lake: Lakehouse,
    raw_df: DataFrame,
    warehouse: Warehouse,
    quality_store: QualityStore,
    run_date: date,
) -> Stages:
    """Return the ordered stages of a refresh from the Bronze table and the warehouse's raw rows."""

    def validate_models() -> None:
        _, passed = run_model_tests(
            raw_df, warehouse, quality_store, run_name=f"models-{run_date}"
        )
        if not passed:
            raise DataQualityError("some model tests failed")

    return {
        "silver": lambda: catch_up(lake),
        "products": lambda: refresh_products(lake, run_date),
        "gold": lambda: build_gold(lake),
        "marts": lambda: build_marts(raw_df, warehouse, run_date),
        "tests": validate_models,
    }


class RefreshRun:
    """A resumable run of refresh stages, tracked in the run log table of `table_set`."""

    def __init__(
        self, table_set: TableSet, run_id: str, retry_delay_seconds: float = 0
    ):
        self._run_log = table_set.table("run_log", RUN_EVENT_SCHEMA)
        self._run_id = run_id
        self._retry_delay_seconds = retry_delay_seconds

    def events(self) -> DataFrame:
        """Return this run's entries in the run log."""
        return self._run_log.read().where(col("run_id") == self._run_id)

    def execute(self, stages: Stages, stop_after: str | None = None) -> str:
        """Run the stages that have not succeeded yet; return "succeeded", "failed" or "stopped".

        A stage that still fails after `MAX_RETRIES` retries blocks downstream stages. Nothing is rolled back.
        """
        if stop_after and stop_after not in stages:
            raise ValueError(
                f"unknown stage {stop_after!r}; the stages are {', '.join(stages)}"
            )
        completed_stages = {
            event.stage
            for event in self.events()
            .where("outcome = 'succeeded'")
            .select("stage")
            .collect()
        }
        outcome = "succeeded"
        for name, stage in stages.items():
            if outcome == "failed":
                self._record(name, "blocked")
            elif name not in completed_stages and not self._attempt(name, stage):
                outcome = "failed"
            elif name == stop_after:
                outcome = "stopped"
                break
        self._record(RUN_LEVEL_STAGE, outcome)
        return outcome

    def _attempt(self, name: str, stage: Callable[[], object]) -> bool:
        for attempt in range(1, MAX_RETRIES + 2):
            try:
                result = stage()
            except DataQualityError as quality_error:
                self._record(name, "failed", attempt, str(quality_error))
                return False
            except Exception as error:
                log.exception(
                    "Refresh %s: attempt %d at %s failed", self._run_id, attempt, name
                )
                self._record(
                    name, "failed", attempt, f"{type(error).__name__}: {error}"
                )
                if attempt <= MAX_RETRIES:
                    time.sleep(self._retry_delay_seconds)
            else:
                self._record(
                    name, "succeeded", attempt, None if result is None else str(result)
                )
                return True
        return False

    def _record(
        self,
        stage: str,
        outcome: str,
        attempt: int | None = None,
        detail: str | None = None,
    ) -> None:
        log.info("Refresh %s: %s %s %s", self._run_id, stage, outcome, detail or "")
        self._run_log.append_row(
            run_id=self._run_id,
            stage=stage,
            outcome=outcome,
            attempt=attempt,
            detail=detail,
            recorded_at=utc_now(),
        )


def _summarize_table(name: str, table: Table, id_column: str) -> DataFrame:
    amount = (
        exact_sum(col("total_amount"))
        if "total_amount" in table.schema.names
        else lit(None)
    )
    return table.read().agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct(id_column).alias("distinct_ids"),
        amount.cast("double").alias("total_amount"),
    )


def summarize_tables(lake: Lakehouse, warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct ID count and total amount (if any) of each table that a refresh writes."""
    summaries = [
        _summarize_table("silver", lake.silver, "order_id"),
        _summarize_table("dim_product", lake.dim_product, "product_id"),
        _summarize_table("dim_store", lake.dim_store, "store_id"),
        _summarize_table("dim_date", lake.dim_date, "date_key"),
        _summarize_table("fact_sales", lake.fact_sales, "sale_key"),
        _summarize_table(
            "mart_dim_product", warehouse.marts["dim_product"], "product_id"
        ),
        _summarize_table("mart_dim_store", warehouse.marts["dim_store"], "store_id"),
        _summarize_table("mart_dim_date", warehouse.marts["dim_date"], "date_key"),
        _summarize_table("mart_fact_sales", warehouse.marts["fact_sales"], "sale_key"),
    ]
    return reduce(DataFrame.union, summaries)
