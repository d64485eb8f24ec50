"""Skew-resistant window operators that avoid processing all rows of a key in one task.

A window partitioned by key alone sorts all rows of a hot key in one task. These operators split
each key into *slices*, contiguous ranges of its sort order. They process the slices in parallel
and then merge the results using one or two rows per slice.

A slice is defined by any non-null expression that is non-decreasing in the sort order, such as the
week of a time series, or ``SLICE_COLUMN`` from ``with_range_slices`` if there is no natural unit.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from milieu.functions.clock import period_index
from milieu.operators.joins import null_safe_join
from milieu.runtime import checkpoint

SLICE_COLUMN = "_slice"


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _cross_slice_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    """Return a window that partitions ``_edge`` rows by key, and other rows by key and slice."""
    return Window.partitionBy(
        *keys, F.when(~F.col("_edge"), F.col(SLICE_COLUMN))
    ).orderBy(order_by)


def with_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``SLICE_COLUMN`` by range-partitioning the rows into slices of roughly equal size.

    Range boundaries are sampled, so the result is checkpointed to keep them stable.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    return checkpoint(partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def with_running_total(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` per key, including the current row."""
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(F.sum(weight).alias("_total"))
        .select(
            *keys,
            SLICE_COLUMN,
            F.coalesce(F.sum("_total").over(preceding_slices), F.lit(0)).alias(
                "_offset"
            ),
        )
    )
    slice_window = _cumulative_frame(
        Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    )
    return (
        null_safe_join(sliced_df, offsets, [*keys, SLICE_COLUMN])
        .withColumn(output_col, F.col("_offset") + F.sum(weight).over(slice_window))
        .drop("_offset")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add consecutive 1-based row numbers per key, or globally if ``keys`` is empty."""
    sliced_df = with_range_slices(df, keys, order_by)
    return with_running_total(sliced_df, keys, order_by, F.lit(1), output_col).drop(
        SLICE_COLUMN
    )


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    slice_by: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the lag and lead of ``columns`` per key."""
    values = F.struct(*columns)
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(order_by)
    boundary_window = _cross_slice_window(keys, order_by)
    return (
        df.withColumn(SLICE_COLUMN, slice_by)
        .withColumns(
            {
                "previous": F.lag(values).over(slice_window),
                "next": F.lead(values).over(slice_window),
            }
        )
        .withColumn("_edge", F.expr("previous IS NULL OR next IS NULL"))
        .withColumns(
            {
                "previous": F.coalesce("previous", F.lag(values).over(boundary_window)),
                "next": F.coalesce("next", F.lead(values).over(boundary_window)),
            }
        )
        .drop(SLICE_COLUMN, "_edge")
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    slice_by: Column,
    *,
    state: Sequence[str] = (),
    max_gap: float | None = None,
    until: str | None = None,
    totals: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``state`` into one row per run.

    A new run also begins when a row starts more than ``max_gap`` after the previous row ends. Rows
    are points on ``order_by`` unless ``until`` names an end column. Returns the keys, the state,
    ``run_start``, ``run_end``, ``run_length`` and the ``totals`` columns. Aggregation has two
    stages, so each function in ``totals`` must be able to merge partial results: sum, min or max.
    """
    agg_funcs = {
        "run_start": F.min,
        "run_end": F.max,
        "run_length": F.sum,
        **(totals or {}),
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    def assign_run_ids(
        intervals: DataFrame, window: WindowSpec, can_merge: Column
    ) -> DataFrame:
        is_same_run = can_merge & F.lag("run_end").over(window).isNotNull()
        for name in state:
            is_same_run &= F.col(name).eqNullSafe(F.lag(name).over(window))
        if max_gap is not None:
            is_same_run &= (
                F.try_subtract("run_start", F.lag("run_end").over(window)) <= max_gap
            )
        flagged = intervals.withColumn("_starts", F.when(is_same_run, 0).otherwise(1))
        return flagged.withColumn(
            "_run", F.sum("_starts").over(_cumulative_frame(window))
        )

    single_row_runs = df.withColumns(
        {
            SLICE_COLUMN: slice_by,
            "run_start": F.col(order_by),
            "run_end": F.col(until or order_by),
            "run_length": F.lit(1),
        }
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy("run_start")
    is_first_in_slice = F.col("_run") == 1
    partial_runs = (
        assign_run_ids(single_row_runs, slice_window, F.lit(True))
        .groupBy(*keys, SLICE_COLUMN, "_run", *state)
        .agg(*agg_exprs)
        .withColumn(
            "_edge", is_first_in_slice | F.lead("_run").over(slice_window).isNull()
        )
        .withColumn("_group", F.when(~F.col("_edge"), F.col(SLICE_COLUMN)))
    )
    boundary_window = Window.partitionBy(*keys, "_group").orderBy("run_start")
    return (
        assign_run_ids(partial_runs, boundary_window, is_first_in_slice)
        .groupBy(*keys, "_group", "_run", *state)
        .agg(*agg_exprs)
        .drop("_group", "_run")
    )


def with_rolling_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_size: int,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add rolling sums per key over ``(t - window_size, t]``, where ``t`` is the row's time.

    Nulls count as 0. Slices are ``window_size`` long and every row is replicated into the next
    slice, so each sum is the slice's running total plus the replicas still inside the window. This
    takes one pass, whereas a sliding frame would recompute the whole window for every row.
    """
    replicated = df.withColumns(
        {name: F.coalesce(value, F.lit(0)) for name, value in values.items()}
    ).withColumn("_echo", F.explode(F.lit([0, 1])))
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy("_offset")
    cumulative_window = slice_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        name: F.sum(F.expr(f"IF(_echo = 1, {name}, 0)")).over(slice_window)
        + F.sum(F.expr(f"IF(_echo = 1, -{name}, {name})")).over(cumulative_window)
        for name in values
    }
    return (
        replicated.withColumns(
            {
                SLICE_COLUMN: period_index(time_col, window_size) + F.col("_echo"),
                "_offset": F.pmod(time_col, window_size),
            }
        )
        .withColumns(sums)
        .filter("_echo = 0")
        .drop(SLICE_COLUMN, "_offset", "_echo")
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: int,
) -> DataFrame:
    """Join each left row to its key's latest ``right`` row at or before it, within ``tolerance``.

    Times are in seconds, and ``right`` must be unique by key and time. Unmatched left rows get
    nulls. Only the distinct left times are sorted with the right rows, in slices of width
    ``tolerance``, which avoids a many-to-many row explosion on dense data. ``left`` is read twice.
    """
    right_columns = [name for name in right.columns if name not in keys]
    slice_width = max(tolerance, 1)
    right_slice = F.floor(F.col(right_time) / slice_width)
    candidates = right.select(
        *keys,
        F.explode(F.array(right_slice, right_slice + 1)).alias(SLICE_COLUMN),
        F.col(right_time).alias("_time"),
        F.struct(*right_columns).alias("_offer"),
    )
    probes = (
        left.select(*keys, left_time)
        .dropna()
        .distinct()
        .withColumns(
            {
                SLICE_COLUMN: F.floor(F.col(left_time) / slice_width),
                "_time": F.col(left_time),
            }
        )
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(
        "_time", F.col("_offer").isNull()
    )
    matches = (
        probes.unionByName(candidates, allowMissingColumns=True)
        .withColumn(
            "_match",
            F.last("_offer", ignorenulls=True).over(_cumulative_frame(slice_window)),
        )
        .filter(F.col(left_time) - F.col(f"_match.{right_time}") <= tolerance)
        .select(*keys, left_time, "_match.*")
    )
    return left.join(matches, [*keys, left_time], "left")
