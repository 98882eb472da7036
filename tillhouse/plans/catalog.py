"""Plan discovery by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import (
    audits,
    estimates,
    layers,
    models,
    quality,
    reports,
    streams,
    warehouse,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (streams, layers, warehouse, reports, quality, audits, estimates, models)


def discover_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
