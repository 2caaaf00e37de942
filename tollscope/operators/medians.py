"""Exact medians of groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollscope.runtime import broadcast_if_small


def exact_median(
    df: DataFrame, by: Sequence[str], value_col: str, bucket_width: float
) -> DataFrame:
    """Compute the ``count`` and ``median`` of ``value_col`` per group, ignoring rows with a null key or value.

    The built-in ``median`` holds a whole group in one task's memory. Instead, a first pass builds a coarse
    histogram to locate the one or two buckets that contain each group's middle ranks. A second pass
    counts each distinct value in only those buckets. Both passes aggregate before they shuffle.
    """
    bucketed = df.select(
        *by, value_col, F.floor(F.col(value_col) / bucket_width).alias("bucket")
    ).dropna()
    group_window = Window.partitionBy(*by)
    lower_rank = F.expr("(total + 1) div 2")
    upper_rank = F.expr("total div 2 + 1")

    histogram = bucketed.groupBy(*by, "bucket").count()
    cumulative_histogram = histogram.withColumns(
        {
            "through": F.sum("count").over(group_window.orderBy("bucket")),
            "total": F.sum("count").over(group_window),
        }
    ).withColumn("below", F.col("through") - F.col("count"))
    median_buckets = cumulative_histogram.filter(
        (F.col("through") >= lower_rank) & (F.col("below") < upper_rank)
    ).select(*by, "bucket", "below", "total")

    candidates = bucketed.join(broadcast_if_small(median_buckets), [*by, "bucket"])
    value_counts = candidates.groupBy(*by, "below", "total", value_col).count()
    cumulative_count = F.min("below").over(group_window) + F.sum("count").over(
        group_window.orderBy(value_col)
    )
    lower, upper = (
        F.min(F.when(F.col("through") >= k, F.col(value_col)))
        for k in (lower_rank, upper_rank)
    )
    return (
        value_counts.withColumn("through", cumulative_count)
        .groupBy(*by)
        .agg(F.max("total").alias("count"), ((lower + upper) / 2).alias("median"))
    )
