"""Skew-resistant window operations on groups of any size.

A window partitioned by a key sends all rows of that key to one task, and one turbine or one
channel may hold a third of the data. This module samples the sort keys to range-partition each
oversized group into slices of roughly equal size. Windows then run per slice, and one partial
aggregate row per slice carries results across the boundaries. Sampling only affects load
balancing: results are exact wherever the boundaries fall.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gearpulse.workspace import materialize, materialize_and_measure

SLICE = "_slice"
IS_SLICED = "_is_cut"

MIN_ROWS_PER_SLICE = 25_000
MAX_ROWS_PER_SLICE = 2_000_000
SLICES_PER_CORE = 4
SAMPLES_PER_SLICE = 20

# Caps the size of the sample, the boundary list and the broadcast table of per-slice aggregates.
MAX_SLICES = 50_000

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SlicedRows:
    """A DataFrame whose oversized groups are range-partitioned into slices.

    ``rows`` has two extra columns: ``SLICE`` is non-decreasing in a group's sort order, and
    ``IS_SLICED`` is false if the row's group lies entirely in one slice. ``cuts`` holds the sort
    keys at the slice boundaries.
    """

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[str]

    def has_oversized_tie(self) -> bool:
        """Return whether a single sort key fills a whole slice, which no boundary can split."""
        return len(set(self.cuts)) < len(self.cuts)

    def window(self) -> WindowSpec:
        """Return an ordered window partitioned by group and slice."""
        return Window.partitionBy(*self.group, SLICE).orderBy(*self.order)


def slice_groups(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    guide: DataFrame | None = None,
) -> SlicedRows:
    """Range-partition the oversized groups of ``rows`` into slices by ``order``.

    Rows with equal sort keys stay together, so ``order`` should end with a tie-breaker column.
    Boundaries are sampled from ``guide``, a table that is cheap to read and has roughly the same
    keys as ``rows``. If it is omitted, ``rows`` is materialized and sampled instead.
    """
    if guide is None:
        rows, n_rows = materialize_and_measure(rows, F.count("*"))
        guide = rows
    else:
        n_rows = guide.count()
    group_id = F.xxhash64(F.lit(0), *group)
    sort_key = F.struct(group_id.alias("_group"), *order)
    boundaries = _sample_slice_boundaries(guide.select(sort_key.alias("key")), n_rows)
    if not boundaries:
        unsliced = rows.withColumns({IS_SLICED: F.lit(False), SLICE: F.lit(0)})
        return SlicedRows(unsliced, group, order, cuts=[])

    flagged = rows.withColumn(
        IS_SLICED, group_id.isin(sorted({row.group for row in boundaries}))
    )
    keyed = flagged.withColumn("_key", F.when(F.col(IS_SLICED), sort_key))
    boundary_keys = [row.text for row in boundaries]
    return SlicedRows(
        _with_slice(keyed, boundary_keys).drop("_key"), group, order, boundary_keys
    )


def _sample_slice_boundaries(keys: DataFrame, n_rows: int) -> list[Row]:
    """Sample evenly spaced sort keys from the oversized groups.

    Returns rows in sort order, each with the ``group`` id and the key as JSON ``text``.
    """
    cores = keys.sparkSession.sparkContext.defaultParallelism
    target_slices = min(SLICES_PER_CORE * cores, n_rows // MIN_ROWS_PER_SLICE)
    n_slices = min(max(target_slices, n_rows // MAX_ROWS_PER_SLICE), MAX_SLICES)
    if n_slices <= 2:
        return []
    sorted_keys = F.sort_array(F.collect_list("key"))
    boundary_keys = F.filter(
        sorted_keys, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
    )
    boundaries = (
        keys.sample(min(1.0, n_slices * SAMPLES_PER_SLICE / n_rows), seed=0)
        .agg(F.explode(boundary_keys).alias("key"))
        .select(
            F.col("key._group").alias("group"),
            F.to_json("key", _LOSSLESS_JSON_OPTIONS).alias("text"),
        )
        .collect()
    )
    # A group with a single boundary is smaller than two slices and does not need splitting.
    boundaries_per_group = Counter(row.group for row in boundaries)
    return [row for row in boundaries if boundaries_per_group[row.group] > 1]


def _with_slice(rows: DataFrame, cuts: list[str]) -> DataFrame:
    """Add ``SLICE``, the number of sorted boundaries in ``cuts`` below ``_key``, by binary search.

    Each step is a projection that determines one bit of the slice index from a constant array, so
    the search stays in generated code.
    """
    cuts_type = ArrayType(rows.schema["_key"].dataType)
    rows = rows.withColumn(SLICE, F.lit(0))
    slice_index = F.col(SLICE)
    for bit in reversed(range(len(cuts).bit_length())):
        midpoints = F.lit(f"[{','.join(cuts[2**bit - 1 :: 2 ** (bit + 1)])}]")
        is_above = F.get(
            F.from_json(midpoints, cuts_type, _LOSSLESS_JSON_OPTIONS), slice_index
        ) < F.col("_key")
        rows = rows.withColumn(
            SLICE, slice_index + slice_index + F.when(is_above, 1).otherwise(0)
        )
    return rows


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame, with a function that combines two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    span: Literal["up_to_row", "from_row", "whole_group"]


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a sum over the current row and all preceding rows."""
    return RunningAggregate(value, F.sum, _null_safe_add, "up_to_row")


def reverse_running_sum(value: Column | str) -> RunningAggregate:
    """Define a sum over the current row and all following rows."""
    return RunningAggregate(value, F.sum, _null_safe_add, "from_row")


def group_sum(value: Column | str) -> RunningAggregate:
    """Define a sum over the current row's entire group."""
    return RunningAggregate(value, F.sum, _null_safe_add, "whole_group")


def running_max(value: Column | str) -> RunningAggregate:
    """Define a maximum over the current row and all preceding rows."""
    return RunningAggregate(value, F.max, F.greatest, "up_to_row")


def reverse_running_min(value: Column | str) -> RunningAggregate:
    """Define a minimum over the current row and all following rows."""
    return RunningAggregate(value, F.min, F.least, "from_row")


def with_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    columns: dict[str, RunningAggregate],
    is_stored: bool = False,
) -> DataFrame:
    """Add running aggregates per ``group``, sorted by ``order``, without window partition skew.

    An empty ``group`` orders the whole table. The input is read several times, so it is
    materialized first unless ``is_stored`` indicates that it comes directly from storage.
    """
    sliced = slice_groups(rows, group, order, guide=rows if is_stored else None)
    slice_window = Window.partitionBy(*group, SLICE)
    frames = {
        "up_to_row": _preceding_rows_frame(slice_window.orderBy(*order), last=0),
        "from_row": _preceding_rows_frame(
            slice_window.orderBy(*map(F.desc, order)), last=0
        ),
        "whole_group": _preceding_rows_frame(
            slice_window.orderBy(*order), last=Window.unboundedFollowing
        ),
    }
    result = sliced.rows.withColumns(
        {
            name: spec.aggregate(spec.value).over(frames[spec.span])
            for name, spec in columns.items()
        }
    )
    if sliced.cuts:
        other_slice_aggs = F.broadcast(
            materialize(_aggregate_other_slices(sliced, columns))
        )
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in (*group, SLICE)
        ]
        result = result.join(other_slice_aggs, join_condition, "left").withColumns(
            {
                name: spec.combine(F.col(name), F.col(f"_other_{name}"))
                for name, spec in columns.items()
            }
        )
    return result.select(*rows.columns, *columns)


def _aggregate_other_slices(
    sliced: SlicedRows, columns: dict[str, RunningAggregate]
) -> DataFrame:
    """For each slice of a split group, aggregate the contribution of the group's other slices.

    The result has fewer than two rows per boundary.
    """
    keys = [*sliced.group, SLICE]
    partial_aggs = (
        sliced.rows.filter(IS_SLICED)
        .groupBy(keys)
        .agg(
            *[spec.aggregate(spec.value).alias(name) for name, spec in columns.items()]
        )
    )
    group_window = Window.partitionBy(*sliced.group)
    preceding = _preceding_rows_frame(group_window.orderBy(SLICE), last=-1)
    following = _preceding_rows_frame(group_window.orderBy(F.desc(SLICE)), last=-1)

    def merge_partials(name: str, spec: RunningAggregate) -> Column:
        before = spec.aggregate(name).over(preceding)
        after = spec.aggregate(name).over(following)
        if spec.span == "whole_group":
            return spec.combine(before, after)
        return before if spec.span == "up_to_row" else after

    return partial_aggs.select(
        *[F.col(key).alias(f"_other_{key}") for key in keys],
        *[
            merge_partials(name, spec).alias(f"_other_{name}")
            for name, spec in columns.items()
        ],
    )


def _preceding_rows_frame(window: WindowSpec, last: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, last)
