"""Storage for check results, partitioned by run name, and for quarantined orders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.times import timestamp_literal, utc_now
from tillhouse.quality.checks import get_failed_rows, load_suite
from tillhouse.schemas import (
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    TEXT,
    TIMESTAMP_NTZ,
    schema,
    text_fields,
)
from tillhouse.sources.tables import TableSet

CHECK_RESULT_SCHEMA = schema(
    {
        **text_fields("table_name", "expectation", "column_name"),
        "element_count": LONG,
        "unexpected_count": LONG,
        "success": BOOLEAN,
        "checked_at": TIMESTAMP_NTZ,
        "run_name": TEXT,
    }
)

# Each row holds the failed check, the order's source, and the checked values.
QUARANTINED_ORDER_SCHEMA = schema(
    {
        **text_fields(
            "order_id",
            "expectation",
            "column_name",
            "store_id",
            "batch_id",
            "product_id",
            "payment_method",
        ),
        "quantity": INT,
        "unit_price": DOUBLE,
    }
)


class QualityStore(TableSet):
    """Tables holding the check result history and the quarantined orders."""

    def __init__(
        self, spark: SparkSession, root: str, paths: Mapping[str, str] | None = None
    ):
        super().__init__(spark, root, paths)
        self.check_results = self.table(
            "check_results", CHECK_RESULT_SCHEMA, partition_by="run_name"
        )
        self.quarantine = self.table("quarantine", QUARANTINED_ORDER_SCHEMA)

    def record(self, run_name: str, results: DataFrame) -> DataFrame:
        """Overwrite the `run_name` partition with `results` and return the stored rows."""
        audit_columns = {
            "run_name": lit(run_name),
            "checked_at": timestamp_literal(utc_now()),
        }
        self.check_results.replace_partitions(results.withColumns(audit_columns))
        return self.check_results.read().where(col("run_name") == run_name)

    def hold_back(self, silver: DataFrame) -> DataFrame:
        """Overwrite the quarantine table with one row per order and failed Silver check, and return it."""
        self.quarantine.replace(get_failed_rows(silver, load_suite("silver")["silver"]))
        return self.quarantine.read()


def all_passed(results: DataFrame) -> bool:
    """Return True if no check in `results` failed."""
    return results.where("NOT success").isEmpty()
