"""Single-pass column profiling: compute the same metrics for many columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile_columns(
    df: DataFrame,
    columns: Sequence[str],
    metrics_fn: Callable[[str], Mapping[str, Column]],
    label_col: str = "column_name",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and column: the keys, the column name in ``label_col``, and metrics.

    ``metrics_fn`` returns the named aggregates for a column. The input is aggregated first, so only
    the result is unpivoted. Without keys, an empty input still yields one row per column.
    """

    def build_metrics_struct(column: str) -> Column:
        metrics = (metric.alias(name) for name, metric in metrics_fn(column).items())
        return F.struct(F.lit(column).alias(label_col), *metrics)

    wide = df.groupBy(*keys).agg(
        F.array(*map(build_metrics_struct, columns)).alias("_measured")
    )
    return wide.select(*keys, F.inline("_measured"))
