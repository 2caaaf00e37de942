"""Skew-aware joins of trips to zone or route dimension tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollscope.runtime import MAX_BROADCAST_ROWS, checkpoint

# A key is hot if it holds more than 1 / MAX_BUSY_KEYS of all rows, so there are fewer hot keys than this.
MAX_BUSY_KEYS = 100_000


def with_dimension(
    rows: DataFrame, dimension: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join a ``dimension`` with one row per ``key``. Null or unmatched keys get null attributes.

    The dimension is broadcast if it is small enough. Otherwise, hot keys use a broadcast join and all other
    keys a shuffle join. Null and unmatched keys can also be hot, as can duplicates of one record, which
    deterministic salting cannot separate. Streams cannot be counted, so they fall back to a plain shuffle join.
    """
    aliases = {name: f"dimension_{name}" for name in key}
    lookup = checkpoint(dimension).withColumnsRenamed(aliases)
    join_condition = [F.col(name) == F.col(alias) for name, alias in aliases.items()]
    is_small = lookup.count() <= MAX_BROADCAST_ROWS
    if is_small or rows.isStreaming:
        return rows.join(
            F.broadcast(lookup) if is_small else lookup, join_condition, "left"
        ).drop(*aliases.values())
    enriched_hot_keys = (
        _find_hot_keys(rows, key)
        .join(lookup, join_condition, "left")
        .drop(*aliases.values())
    )
    hot_lookup = F.broadcast(checkpoint(enriched_hot_keys.withColumnsRenamed(aliases)))
    null_safe_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    shuffle_joined = rows.join(hot_lookup, null_safe_condition, "left_anti").join(
        lookup, join_condition, "left"
    )
    return (
        rows.join(hot_lookup, null_safe_condition)
        .unionByName(shuffle_joined)
        .drop(*aliases.values())
    )


def _find_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    key_counts = checkpoint(rows.groupBy(*key).agg(F.count("*").alias("key_rows")))
    total_rows = key_counts.select(F.sum("key_rows")).first()[0] or 0
    return key_counts.filter(F.col("key_rows") > total_rows // MAX_BUSY_KEYS).select(
        *key
    )
