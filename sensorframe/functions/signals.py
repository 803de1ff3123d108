"""Functions of one channel of one window: an ``array<double>`` in which null means missing."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or infinite."""
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return F.when(F.abs(value) < math.inf, value)


def has_missing(values: Column) -> Column:
    """Return whether the array is null or contains a null element."""
    # With no match, array_contains returns null if any element is null. Unlike exists, it supports codegen.
    return F.array_contains(values, -math.inf).isNull()


def all_finite(values: Column) -> Column:
    """Return whether the array is non-null and has no null, NaN or infinite elements."""
    return F.array_contains(values, -math.inf).eqNullSafe(False) & (
        F.zeroifnull(F.array_max(values)) < math.inf
    )


def nullify_non_finite(values: Column) -> Column:
    """Replace NaN and infinite elements with null."""
    return F.when(all_finite(values), values).otherwise(F.transform(values, finite))


def count_missing(values: Column) -> Column:
    """Count the null elements."""
    return F.size(values) - F.size(_drop_nulls(values))


def value_range(values: Column) -> Column:
    """Return the maximum minus the minimum, ignoring nulls."""
    return F.array_max(values) - F.array_min(values)


def fill_gaps(values: Column) -> Column:
    """Impute each missing value with the mean of its two neighbours, if both are non-null.

    The first value's left neighbour wraps around to the last value. The last has no right neighbour and is unchanged.
    """

    def interpolate(value: Column, index: Column) -> Column:
        left = F.get(values, F.pmod(index - 1, F.size(values)))
        right = F.get(values, index + 1)
        return F.coalesce(value, (left + right) / 2)

    return _if_any_missing(values, F.transform(values, interpolate))


def centered(values: Column) -> Column:
    """Subtract the mean from each value. Any missing value makes the mean, and therefore every element, null."""
    return _evaluate_once(
        _mean(values), lambda mean: F.transform(values, lambda value: value - mean)
    )


def moments(values: Column) -> Column:
    """Return a struct of the ``mean`` and population ``sd`` of the non-null values; both are null if there are none."""

    def compute_moments(non_null_values: Column) -> Column:
        def with_sd(mean: Column) -> Column:
            variance = _mean(non_null_values, lambda value: F.pow(value - mean, 2))
            return F.struct(mean.alias("mean"), F.sqrt(variance).alias("sd"))

        # Shift by the first value before summing so that a constant array has an exact mean and an sd of exactly 0.
        return _evaluate_once(
            _evaluate_once(
                F.get(non_null_values, 0),
                lambda shift: shift
                + _mean(non_null_values, lambda value: value - shift),
            ),
            with_sd,
        )

    return _evaluate_once(_drop_nulls(values), compute_moments)


def z_scores(values: Column, mean: Column, sd: Column) -> Column:
    """Compute ``(value - mean) / sd`` for each element. If ``sd`` is 0, only subtract the mean."""
    safe_sd = F.when(sd > 0, sd).otherwise(1.0)
    return _evaluate_once(
        mean,
        lambda shift: _evaluate_once(
            safe_sd, lambda scale: F.transform(values, lambda x: (x - shift) / scale)
        ),
    )


def _drop_nulls(values: Column) -> Column:
    return _if_any_missing(values, F.array_compact(values))


def _if_any_missing(values: Column, replacement: Column) -> Column:
    """Return ``replacement`` if any value is missing, otherwise ``values``.

    Most windows are complete and skip ``replacement``, whose lambda Spark would interpret for each element.
    """
    return F.when(has_missing(values), replacement).otherwise(values)


def _mean(
    values: Column, map_func: Callable[[Column], Column] = lambda value: value
) -> Column:
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, value: acc + map_func(value)),
        F.size(values),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    A plain column expression would be inlined into lambdas and recomputed for each element.
    """
    return F.transform(F.array(value), func)[0]
