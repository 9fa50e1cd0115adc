"""Scalable ``row_number`` and ``lag`` for groups of any size.

A window function processes each group in a single task. These operators instead range-partition the
rows into slices of similar size, compute within each slice, and then combine the results using one
or two rows per slice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.operators.joins import Lookup
from coursepulse.sources.scratch import materialize


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the ``group_size``.

    Intended for a few large groups. ``group_col`` must not be null, and ``order_by`` must have no
    ties.
    """
    partitioned_df = (
        df.repartitionByRange(group_col, *order_by)
        .sortWithinPartitions(group_col, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    materialized_df = materialize(partitioned_df)
    return (
        compute_slice_offsets(materialized_df, group_col, "_slice", "_serial")
        .join(materialized_df)
        .withColumn("position", F.col("_serial") + F.col("_shift"))
        .drop("_slice", "_serial", "_shift", "_first")
    )


def compute_slice_offsets(
    materialized_df: DataFrame, group_col: str, slice_col: str, serial_col: str
) -> Lookup:
    """Return the ``_shift`` per group and slice that converts serial numbers to 1-based positions.

    Serial numbers are consecutive within a slice, starting at ``_first``, and slices are ordered by
    ``slice_col``. The lookup also includes the ``group_size``.
    """
    group_window = Window.partitionBy(group_col)
    preceding_row_count = F.sum("_rows").over(group_window.orderBy(slice_col)) - F.col(
        "_rows"
    )
    offsets_df = (
        materialized_df.groupBy(group_col, slice_col)
        .agg(F.count("*").alias("_rows"), F.min(serial_col).alias("_first"))
        .select(
            group_col,
            slice_col,
            "_first",
            (preceding_row_count + 1 - F.col("_first")).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return Lookup.of(offsets_df, [group_col, slice_col])


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the ``value_col`` of the group's previous row, or null for the first row.

    ``order_by`` is ascending with nulls first, and must have no ties.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    lagged_df = (
        df.repartitionByRange(*keys, *order_by)
        .withColumn("_slice", F.spark_partition_id())
        .withColumns(
            {
                output_col: F.lag(value_col).over(slice_window),
                "_opens": F.lag("_slice").over(slice_window).isNull(),
                "_closes": F.lead("_slice").over(slice_window).isNull(),
            }
        )
    )
    # The first and last rows of a group's slices share one window partition, where each slice's
    # first row follows the previous slice's last. Interior rows stay partitioned by slice and keep
    # their existing lag value.
    interior_slice_id = F.when(~F.col("_opens") & ~F.col("_closes"), F.col("_slice"))
    boundary_window = Window.partitionBy(*keys, interior_slice_id).orderBy(*order_by)
    previous_value = F.when(
        F.col("_opens"), F.lag(value_col).over(boundary_window)
    ).otherwise(F.col(output_col))
    return lagged_df.withColumn(output_col, previous_value).drop(
        "_slice", "_opens", "_closes"
    )
