"""Range partitioning into ranges of roughly equal weight. Unlike Spark's, the boundaries are deterministic.

A key is a struct of two non-null longs. The sample used to choose boundaries grows with the table, so it
stays on the executors: a much sparser sample splits it into regions, and a task splits each into ranges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollscope.llm.corpus import distribute_package
from tollscope.runtime import checkpoint

KEY_SCHEMA = "struct<major:long,minor:long>"
SAMPLES_PER_RANGE = 32
RANGES_PER_REGION = 1024
# The boundaries are broadcast to every Python worker, at 16 bytes each.
MAX_RANGES = 1 << 24


class RangePartitioner:
    """Maps keys to ranges starting at each ``key`` in ``starts_df``. The first also covers all smaller keys."""

    def __init__(self, starts_df: DataFrame):
        keys = (
            starts_df.select("key")
            .limit(MAX_RANGES + 1)
            .toArrow()["key"]
            .combine_chunks()
        )
        if len(keys) > MAX_RANGES:
            raise ValueError(
                f"Expected at most {MAX_RANGES} ranges; let each of them weigh more"
            )
        distribute_package(starts_df.sparkSession)
        self.count = max(len(keys), 1)
        self._borders = starts_df.sparkSession.sparkContext.broadcast(
            np.sort(_to_sortable_array(keys))[1:]
        )

    def number_of(self, key: Column) -> Column:
        boundaries = self._borders

        @F.arrow_udf("long")
        def find_range_index(keys: pa.Array) -> pa.Array:
            return pa.array(
                boundaries.value.searchsorted(_to_sortable_array(keys), side="right")
            )

        return find_range_index(key.cast(KEY_SCHEMA))


def build_range_partitioner(
    rows: DataFrame, key: Column, weight: Column, target_weight: int
) -> RangePartitioner:
    """Build ranges whose total ``weight`` is about ``target_weight`` each. A single key is never split."""
    key_weights_df = rows.groupBy(key.cast(KEY_SCHEMA).alias("key")).agg(
        F.sum(weight).alias("weight")
    )
    sample_df = checkpoint(
        _sample_weighted_keys(
            max(target_weight // SAMPLES_PER_RANGE, 1), key_weights_df
        )
    )
    region_partitioner = RangePartitioner(
        _sample_weighted_keys(target_weight * RANGES_PER_REGION, sample_df)
    )
    with_region_df = sample_df.withColumn(
        "region", region_partitioner.number_of(F.col("key"))
    )
    preceding_weight = F.sum("weight").over(
        Window.partitionBy("region").orderBy("key")
    ) - F.col("weight")
    with_range_df = with_region_df.withColumn(
        "number", F.floor(preceding_weight / target_weight)
    )
    return RangePartitioner(
        with_range_df.groupBy("region", "number").agg(F.min("key").alias("key"))
    )


def _sample_weighted_keys(step: int, key_weights_df: DataFrame) -> DataFrame:
    """Sample distinct keys in proportion to their weight, reweighting each to the weight it represents."""
    sample_df = key_weights_df.filter(
        F.pmod(F.xxhash64(F.lit(step), "key"), F.lit(step)) < F.col("weight")
    )
    return sample_df.withColumn("weight", F.greatest("weight", F.lit(step)))


def _to_sortable_array(keys: pa.StructArray) -> np.ndarray:
    return (
        np.column_stack([field.to_numpy() for field in keys.flatten()])
        .view("i8,i8")
        .ravel()
    )
