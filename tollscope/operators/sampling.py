"""Deterministic stratified sampling with an exact sample size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollscope.runtime import broadcast_if_small

HASH_BUCKETS = 1 << 14


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    sample_size: int,
    seed: int = 0,
    buckets: int = HASH_BUCKETS,
) -> DataFrame:
    """Sample exactly ``sample_size`` rows per stratum (all if fewer), with a ``weight`` summing to its row count.

    Ordering a stratum by row hash gives a pseudorandom order that is independent of the input order.
    Systematic sampling (evenly spaced positions from a random start) gives every row the same inclusion
    probability, and samples heavily duplicated rows proportionally rather than all-or-nothing.

    No full sort is needed. Row counts per hash bucket identify the buckets that contain sampled positions,
    and only the rows of those buckets are shuffled. The ``strata`` columns must not be null.
    """
    value_cols = [name for name in df.columns if name not in strata]
    hashed = df.withColumn("hash", F.xxhash64(F.lit(seed), *df.columns))
    bucketed = hashed.withColumn("bucket", F.pmod("hash", F.lit(buckets)))

    stratum_window = Window.partitionBy(*strata)
    histogram = (
        bucketed.groupBy(*strata, "bucket")
        .count()
        .withColumn("total", F.sum("count").over(stratum_window))
        .withColumn(
            "position",
            F.sum("count").over(stratum_window.orderBy("bucket")) - F.col("count"),
        )
    )
    num_draws = _count_draws_in_range(strata, sample_size, seed)
    sampled_buckets = histogram.filter(num_draws > 0).drop("count")

    bucket_window = Window.partitionBy(*strata, "bucket").orderBy("hash", *value_cols)
    candidates = (
        bucketed.join(broadcast_if_small(sampled_buckets), [*strata, "bucket"])
        .groupBy(*sampled_buckets.columns, "hash", *value_cols)
        .count()
        .withColumn(
            "position",
            F.col("position") + F.sum("count").over(bucket_window) - F.col("count"),
        )
    )
    weight = F.col("total") / F.least("total", F.lit(sample_size))
    repeated_weights = F.array_repeat(weight, num_draws.cast("int"))
    return candidates.select(
        *strata, *value_cols, F.explode(repeated_weights).alias("weight")
    )


def _count_draws_in_range(strata: Sequence[str], sample_size: int, seed: int) -> Column:
    """Count a stratum's sampled positions in the range ``[position, position + count)``."""
    total = F.col("total")
    random_start = F.pmod(F.xxhash64(F.lit(seed), *strata), total)

    def count_draws_before(position: Column) -> Column:
        return F.call_function(
            "div", position * F.least(total, F.lit(sample_size)) + random_start, total
        )

    return count_draws_before(F.col("position") + F.col("count")) - count_draws_before(
        F.col("position")
    )
