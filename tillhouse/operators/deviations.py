"""Deviation of integers from a baseline, with threshold checks free of floating-point error.

Counts are often exactly two or three standard deviations from their mean, where rounding could put a
double on either side of the threshold. Baselines therefore keep exact sums and compare squared values.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    element_at,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

EXACT_DECIMAL_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class Baseline:
    """Statistics derived from a struct of the count (`size`), sum (`total`) and sum of squares (`squares`) of integers."""

    sums: Column
    sample: bool = False

    @property
    def size(self) -> Column:
        return self.sums["size"]

    @property
    def _spread(self) -> Column:
        """The sum of squared deviations, multiplied by `size`."""
        return (
            self.sums["squares"] * self.size - self.sums["total"] * self.sums["total"]
        )

    @property
    def _degrees(self) -> Column:
        return self.size - 1 if self.sample else self.size

    def _offset(self, value: Column) -> Column:
        """Return the signed deviation from the mean, multiplied by `size`."""
        return value.cast(EXACT_DECIMAL_TYPE) * self.size - self.sums["total"]

    @property
    def varies(self) -> Column:
        return self._spread > 0

    @property
    def mean(self) -> Column:
        return try_divide(self.sums["total"].cast("double"), self.size)

    @property
    def std(self) -> Column:
        return sqrt(try_divide(self._spread.cast("double"), self.size * self._degrees))

    def z_score(self, value: Column) -> Column:
        """Return the z-score of `value`, or null if the baseline has zero variance."""
        return try_divide(self._offset(value).cast("double"), self.std * self.size)

    def is_beyond(self, value: Column, z_threshold: float) -> Column:
        """Check whether `value` is strictly more than `z_threshold` standard deviations from the mean."""
        z_squared = Fraction(z_threshold).limit_denominator(1000) ** 2
        offset = self._offset(value)
        return (
            offset * offset * self._degrees * z_squared.denominator
            > self._spread * self.size * z_squared.numerator
        )


def trailing_sums(value: Column, window: WindowSpec, window_size: int) -> Column:
    """Compute baseline sums over up to `window_size` preceding rows, as differences of running totals."""
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    expired_frame = window.rowsBetween(Window.unboundedPreceding, -window_size - 1)
    decimal_value = value.cast(EXACT_DECIMAL_TYPE)
    terms = {
        "size": value.isNotNull().cast("long"),
        "total": decimal_value,
        "squares": decimal_value * decimal_value,
    }
    return struct(
        *(
            (
                F.sum(term).over(preceding_frame)
                - coalesce(F.sum(term).over(expired_frame), lit(0))
            ).alias(name)
            for name, term in terms.items()
        )
    )


def array_sums(values: Column) -> Column:
    """Compute baseline sums over the elements of an array."""
    zero = lit(0).cast(EXACT_DECIMAL_TYPE)
    return struct(
        F.size(values).cast("long").alias("size"),
        aggregate(values, zero, lambda acc, value: acc + value).alias("total"),
        aggregate(
            values,
            zero,
            lambda acc, value: acc + value.cast(EXACT_DECIMAL_TYPE) * value,
        ).alias("squares"),
    )


def clip_outliers(values: Column, z_threshold: float) -> Column:
    """Sigma-clip an array: iteratively remove values beyond `z_threshold` standard deviations until convergence.

    Returns a struct of the `kept` values, their baseline `sums`, and the number of `passes` that removed values.
    Each such pass removes at least one distinct value, so the distinct count is a safe bound on iterations.
    """

    def build_state(retained: Column, passes: Column) -> Column:
        return struct(
            retained.alias("kept"),
            array_sums(retained).alias("sums"),
            passes.alias("passes"),
        )

    def clip_once(state: Column, _: Column) -> Column:
        retained = state["kept"]
        baseline = Baseline(state["sums"])
        min_value = element_at(retained, 1)
        max_value = element_at(retained, -1)
        has_outliers = baseline.is_beyond(min_value, z_threshold) | baseline.is_beyond(
            max_value, z_threshold
        )
        inliers = F.filter(
            retained, lambda value: ~baseline.is_beyond(value, z_threshold)
        )
        return when(has_outliers, build_state(inliers, state["passes"] + 1)).otherwise(
            state
        )

    if z_threshold < 1:
        raise ValueError(
            "clipping below one standard deviation could remove every value"
        )
    return aggregate(
        array_distinct(values), build_state(sort_array(values), lit(0)), clip_once
    )
