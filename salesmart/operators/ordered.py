"""Running sums and lag/lead values within groups of any size.

A window function sorts each group in a single task, so a group with a third of all rows, or a
global ranking, runs on one core. Here the rows of large groups are range-partitioned into evenly
sized *slices*. Windows run within slices, and the state a slice needs from the others, a sum or a
boundary value, is joined in from a carry table with one row per group and slice. Small groups are
not split and use a regular window.

    ranked = OrderedGroups.of(sales, ["shop"], ["day"]).with_columns(
        to_date=running_sum("amount"), day_before=lag_value("amount")
    ).rows
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from salesmart.functions.columns import ColumnOrName, as_column, zero_if_null
from salesmart.operators.groups import split_by_group_size
from salesmart.operators.joins import null_safe_join
from salesmart.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_UNSPLIT_SLICE_ID = -1
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowScan:
    """A window function split into three steps that each process a bounded number of rows.

    ``summarize`` aggregates a group's rows in one slice, given their sort key. ``carry`` combines
    the group's slice summaries into the value each slice needs from the others. ``finish``
    computes a row's result from its own slice and that carry value, which is null for an unsplit
    group.
    """

    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def running_sum(value: ColumnOrName) -> WindowScan:
    """Build a scan for a group's running sum of a non-null value, including the current row."""
    return WindowScan(
        lambda _: F.sum(value),
        lambda sums, window: F.sum(sums).over(window.rowsBetween(_FIRST, -1)),
        lambda carry, window: zero_if_null(carry)
        + F.sum(value).over(window.rowsBetween(_FIRST, 0)),
    )


def running_max(value: ColumnOrName) -> WindowScan:
    """Build a scan for a group's running maximum, including the current row and ignoring nulls."""
    return WindowScan(
        lambda _: F.max(value),
        lambda maxima, window: F.max(maxima).over(window.rowsBetween(_FIRST, -1)),
        lambda carry, window: greatest(
            carry, F.max(value).over(window.rowsBetween(_FIRST, 0))
        ),
    )


def group_sum(value: ColumnOrName) -> WindowScan:
    """Build a scan for the sum of a value over the entire group."""
    return WindowScan(
        lambda _: F.sum(value),
        lambda sums, window: F.sum(sums).over(window.rowsBetween(_FIRST, _LAST)),
        lambda carry, window: coalesce(
            carry, F.sum(value).over(window.rowsBetween(_FIRST, _LAST))
        ),
    )


def lag_value(value: ColumnOrName) -> WindowScan:
    """Build a scan for the previous row's value (lag), which is null on a group's first row."""
    return _adjacent_row_scan(value, max_by, lag)


def following(value: ColumnOrName) -> WindowScan:
    """Build a scan for the next row's value (lead), which is null on a group's last row."""
    return _adjacent_row_scan(value, min_by, lead)


def _adjacent_row_scan(
    value: ColumnOrName, boundary_agg: Callable, shift: Callable
) -> WindowScan:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the slice.
    wrapped = struct(as_column(value).alias("value"))
    return WindowScan(
        lambda sort_key: boundary_agg(wrapped, sort_key),
        lambda boundaries, window: shift(boundaries).over(window),
        lambda carry, window: coalesce(shift(wrapped).over(window), carry)["value"],
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys``, in ascending ``order`` within each group.

    The ``order`` columns must uniquely identify a row within its group.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_split: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Materialize a DataFrame and slice the groups that are too large for one task."""
        small_groups, large_groups = split_by_group_size(materialize(df), keys)
        unsplit = small_groups.withColumn(_SLICE_COLUMN, lit(_UNSPLIT_SLICE_ID))
        if large_groups is None:
            return cls(unsplit, tuple(keys), tuple(order), is_split=False)
        split_groups = cls.all_sliced(large_groups, keys, order)
        return replace(split_groups, sliced=unsplit.unionByName(split_groups.sliced))

    @classmethod
    def all_sliced(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Slice all groups without checking their sizes, which saves a pass if there are few."""
        partitioned = df.repartitionByRange(*keys, *order)
        groups = cls.sliced_by(partitioned, keys, order, spark_partition_id())
        return replace(groups, is_split=len(groups.sliced.inputFiles()) > 1)

    @classmethod
    def sliced_by(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_id: Column
    ) -> "OrderedGroups":
        """Slice a DataFrame by a zero-based ``slice_id``, non-decreasing in each group's order.

        Slices derived from sampling or file splits could change on recomputation, so the rows are
        materialized once and every later step reads that copy.
        """
        sliced = materialize(df.withColumn(_SLICE_COLUMN, slice_id))
        return cls(sliced, tuple(keys), tuple(order), is_split=True)

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame without the slice column."""
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows. Slice assignments are preserved, so later scans need no new sort."""
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(self, **scans: WindowScan) -> "OrderedGroups":
        """Add one column per scan."""
        carry_scans = {f"_carried_{name}": scan for name, scan in scans.items()}
        if self.is_split:
            # Materializing gives this small table size statistics, so Spark broadcasts it.
            carry_df = materialize(self._carry(carry_scans))
            df = null_safe_join(
                self.sliced, carry_df, [_SLICE_COLUMN, *self.keys], "left"
            )
        else:
            df = self.sliced.withColumns(dict.fromkeys(carry_scans, lit(None)))
        window = Window.partitionBy(_SLICE_COLUMN, *self.keys).orderBy(*self.order)
        results = {
            name: scan.finish(col(f"_carried_{name}"), window)
            for name, scan in scans.items()
        }
        return replace(self, sliced=df.withColumns(results).drop(*carry_scans))

    def _carry(self, scans: dict[str, WindowScan]) -> DataFrame:
        """Compute the carry values for each slice of a split group."""
        split_rows = self.sliced.where(col(_SLICE_COLUMN) != _UNSPLIT_SLICE_ID)
        sort_key = struct(*self.order)
        summaries = split_rows.groupBy(_SLICE_COLUMN, *self.keys).agg(
            *(scan.summarize(sort_key).alias(name) for name, scan in scans.items())
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        return summaries.withColumns(
            {name: scan.carry(col(name), window) for name, scan in scans.items()}
        )
