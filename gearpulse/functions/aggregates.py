"""Aggregate expressions shared across operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def root_mean_square(value: Column) -> Column:
    """Return the RMS (vibration level) of a group's values, without subtracting the mean."""
    return F.sqrt(F.avg(value * value))


def has_multiple_values(value: Column) -> Column:
    """Return true if a group has at least two distinct values."""
    return F.min(value) < F.max(value)


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation: null for one value, exactly 0 for constant values.

    Merging partial moments introduces a small floating-point error even when all values are equal,
    which would make a downstream division by zero return a huge number instead.
    """
    return F.stddev_samp(value) * has_multiple_values(value).cast("double")
