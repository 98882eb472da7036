"""Command-line interface: `python -m tillhouse --root FOLDER COMMAND`.

Commands exit with status 1 when data validation fails, so a scheduler can stop downstream tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cli.context import Context
from tillhouse.cli.options import build_parser
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)

    result = options.command(Context(spark or build_session(), options))
    if isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
    elif result is not None and not isinstance(result, bool):
        print(result)
    return 1 if result is False else 0
