"""Ranks and running aggregates over groups of any size, up to a whole table.

A window function processes each group in one task, so groups are counted first and only small ones
use a plain window. Large groups are range-partitioned into slices, the window runs within each
slice, and the results are adjusted by a carry from the group's preceding slices. Only the first and
last group of a slice can span multiple slices, so there are at most two carry rows per slice.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from slipbook.operators.joins import join_lookup
from slipbook.scratch import Materializer, materialize
from slipbook.tasks import get_shuffle_partitions

Columns = Sequence[Column | str]
Transform = Callable[[DataFrame], DataFrame]

MAX_WINDOW_ROWS = 50_000

_GROUP_SLICE_KEYS = ["_group", "_slice"]


def with_rank(
    rows: DataFrame,
    output_col: str,
    partition_by: Columns,
    order_by: Columns,
    group_sizes: DataFrame | None = None,
    store: Materializer | None = None,
) -> DataFrame:
    """Add each row's rank within its group as `output_col`, with SQL `RANK` semantics.

    `order_by` takes expressions without a sort direction and sorts them ascending, nulls first;
    negate a number to rank it descending. Tied rows are distributed across slices like any others.

    `group_sizes` optionally estimates each group's `count`. This avoids materializing the input to
    count it, and small groups are not materialized. A wrong estimate affects performance but not
    the ranks. If there are large groups, the input is recomputed for the small-group and
    large-group paths, unless `store` is given to materialize it.
    """

    def rank_small_groups(small_df: DataFrame) -> DataFrame:
        rank = F.rank().over(_group_window(partition_by, order_by))
        return small_df.select(*rows.columns, rank.cast("long").alias(output_col))

    def rank_large_groups(large_df: DataFrame) -> DataFrame:
        window = _slice_window(order_by)
        partials = _compute_in_slices(
            large_df.withColumn("_key", F.struct(*order_by)),
            range_by=[*partition_by, *order_by, F.xxhash64(*rows.columns)],
            window=window,
            columns={
                "_rank": F.rank().over(window),
                "_row": F.row_number().over(window),
            },
        )
        rank = F.when(
            F.col("_key") == F.col("_tied_key"), F.col("_tied_rank")
        ).otherwise(_add(F.col("_rank"), F.col("_ahead")))
        return _with_carry(partials, _compute_rank_carry(partials)).select(
            *rows.columns, rank.alias(output_col)
        )

    return _transform_by_group_size(
        rows, partition_by, rank_small_groups, rank_large_groups, group_sizes, store
    )


def with_running_sums(
    rows: DataFrame,
    exprs: Mapping[str, Column],
    partition_by: Columns,
    order_by: Columns,
) -> DataFrame:
    """Add a running sum per group, including the current row, for each of `exprs`.

    `order_by` must be unique within a group. Summing `lit(1)` produces row numbers.
    """
    return _with_running_aggregate(rows, exprs, partition_by, order_by, F.sum, _add)


def with_running_minima(
    rows: DataFrame,
    exprs: Mapping[str, Column],
    partition_by: Columns,
    order_by: Columns,
) -> DataFrame:
    """Add a running non-null minimum per group, including the current row, for each of `exprs`."""
    return _with_running_aggregate(rows, exprs, partition_by, order_by, F.min, F.least)


def compute_lower_medians(
    rows: DataFrame, value_col: str, group_cols: list[str]
) -> DataFrame:
    """Return each group's lower median of `value_col`: position ceil(n / 2) in ascending order."""
    histogram = rows.groupBy(*group_cols, value_col).agg(F.count("*").alias("_count"))
    cumulative = with_running_sums(
        histogram, {"_so_far": F.col("_count")}, group_cols, [value_col]
    )
    group_sizes = cumulative.groupBy(*group_cols).agg(F.sum("_count").alias("_size"))
    return (
        join_lookup(cumulative, group_sizes, group_cols)
        .where((F.col("_so_far") - F.col("_count")) * 2 < F.col("_size"))
        .where(F.col("_so_far") * 2 >= F.col("_size"))
        .select(*group_cols, value_col)
    )


def _with_running_aggregate(
    rows: DataFrame,
    exprs: Mapping[str, Column],
    partition_by: Columns,
    order_by: Columns,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    def build_running_columns(window: WindowSpec) -> dict[str, Column]:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            name: aggregate(expr).over(running_window) for name, expr in exprs.items()
        }

    def aggregate_small_groups(small_df: DataFrame) -> DataFrame:
        return small_df.withColumns(
            build_running_columns(_group_window(partition_by, order_by))
        ).select(*rows.columns, *exprs)

    def aggregate_large_groups(large_df: DataFrame) -> DataFrame:
        window = _slice_window(order_by)
        partials = _compute_in_slices(
            large_df, [*partition_by, *order_by], window, build_running_columns(window)
        )
        carry = _get_slice_boundary_rows(partials, list(exprs)).select(
            *_GROUP_SLICE_KEYS,
            *(
                aggregate(name)
                .over(_preceding_slices_window())
                .alias(f"_carried_{name}")
                for name in exprs
            ),
        )
        return _with_carry(partials, carry).select(
            *rows.columns,
            *(
                combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
                for name in exprs
            ),
        )

    return _transform_by_group_size(
        rows, partition_by, aggregate_small_groups, aggregate_large_groups
    )


def _transform_by_group_size(
    rows: DataFrame,
    partition_by: Columns,
    transform_small: Transform,
    transform_large: Transform,
    group_sizes: DataFrame | None = None,
    store: Materializer | None = None,
) -> DataFrame:
    group_key = F.struct(*partition_by) if partition_by else F.lit(0)
    if group_sizes is None:
        rows = materialize(rows)
        group_sizes = rows.withColumn("count", F.lit(1))
    rows = rows.withColumn("_group", group_key)
    if not partition_by:
        return (
            transform_large(rows)
            if rows.count() > MAX_WINDOW_ROWS
            else transform_small(rows)
        )
    skewed_hashes = _find_skewed_groups(
        group_sizes.select(F.xxhash64(group_key).alias("hash"), "count")
    )
    if not skewed_hashes:
        return transform_small(rows)
    if store:
        rows = store(rows.drop("_group")).withColumn("_group", group_key)
    is_large = F.xxhash64("_group").isin(skewed_hashes)
    return transform_small(rows.where(~is_large)).union(
        transform_large(rows.where(is_large))
    )


def _find_skewed_groups(counts: DataFrame) -> list[int]:
    """Return the hashes of groups larger than both an average partition and `MAX_WINDOW_ROWS`.

    The number of hashes collected is therefore bounded by the number of shuffle partitions.
    """
    group_sizes = counts.groupBy("hash").agg(F.sum("count").alias("count"))
    avg_partition_size = group_sizes.agg(
        F.sum("count") / get_shuffle_partitions(counts.sparkSession)
    ).scalar()
    skewed_groups = group_sizes.where(
        F.col("count") > F.greatest(avg_partition_size, F.lit(MAX_WINDOW_ROWS))
    )
    return [group.hash for group in skewed_groups.collect()]


def _compute_in_slices(
    rows: DataFrame,
    range_by: Columns,
    window: WindowSpec,
    columns: Mapping[str, Column],
) -> DataFrame:
    """Range-partition `rows` into slices, one per task, and add the window `columns`.

    Spark resamples the range boundaries on each evaluation, so the result is materialized: the
    carry and the rows it adjusts must come from the same partitioning.
    """
    sliced = (
        rows.repartitionByRange(*range_by)
        .withColumn("_slice", F.spark_partition_id())
        .repartitionById(get_shuffle_partitions(rows.sparkSession), "_slice")
    )
    is_last = F.lead("_slice").over(window).isNull()
    return materialize(sliced.withColumns({**columns, "_is_last": is_last}))


def _get_slice_boundary_rows(partials: DataFrame, columns: list[str]) -> DataFrame:
    """Return the final row of the first and last groups in each slice."""
    boundary_row = F.struct("_group", *columns)
    return (
        partials.where("_is_last")
        .groupBy("_slice")
        .agg(
            F.array_distinct(F.array(F.min(boundary_row), F.max(boundary_row))).alias(
                "_ends"
            )
        )
        .select("_slice", F.inline("_ends"))
    )


def _compute_rank_carry(partials: DataFrame) -> DataFrame:
    """Compute each slice's row offset in its group and the previous slice's last key and rank."""
    cross_slice_window = _cross_slice_window()
    tie_window = Window.partitionBy("_group", "_key")
    return (
        _get_slice_boundary_rows(partials, ["_key", "_rank", "_row"])
        .withColumn(
            "_ahead", F.zeroifnull(F.sum("_row").over(_preceding_slices_window()))
        )
        .withColumn("_rank", F.min(F.col("_ahead") + F.col("_rank")).over(tie_window))
        .select(
            *_GROUP_SLICE_KEYS,
            "_ahead",
            F.lag("_key").over(cross_slice_window).alias("_tied_key"),
            F.lag("_rank").over(cross_slice_window).alias("_tied_rank"),
        )
    )


def _with_carry(partials: DataFrame, carry: DataFrame) -> DataFrame:
    """Left-join `carry`, which is safe to broadcast with at most two rows per shuffle partition."""
    return partials.join(F.broadcast(carry), _GROUP_SLICE_KEYS, "left")


def _group_window(partition_by: Columns, order_by: Columns) -> WindowSpec:
    """Build a per-group window, sorting by hash first to avoid comparing common key prefixes."""
    return Window.partitionBy(F.xxhash64("_group"), *partition_by).orderBy(*order_by)


def _slice_window(order_by: Columns) -> WindowSpec:
    return Window.partitionBy(*_GROUP_SLICE_KEYS).orderBy(*order_by)


def _cross_slice_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")


def _preceding_slices_window() -> WindowSpec:
    return _cross_slice_window().rowsBetween(Window.unboundedPreceding, -1)


def _add(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls as `sum` does."""
    return F.coalesce(left + right, left, right)
