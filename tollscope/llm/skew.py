"""Salted many-to-one joins that keep partitions balanced when the join key is skewed.

Rows are salted by hashing another column. The row on the lookup side is replicated only to the salt
buckets its key actually uses, so a rare key costs no more than in a regular join. Both sides of the
final join are regular shuffles, which adaptive query execution can split further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One bucket per bit of the long bitmask that tracks which salts a key uses.
NUM_SALT_BUCKETS = 64


def with_group_aggregates(
    df: DataFrame,
    key: str,
    spread_by: str,
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add the per-``key`` aggregates to each row, keeping only the groups that satisfy ``having``."""
    salted_df = _with_salt(df, spread_by)
    agg_df = salted_df.groupBy(key).agg(_salt_bitmask(), *aggregates)
    return _join_on_salted_key(
        salted_df, agg_df if having is None else agg_df.filter(having), key
    )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Run a salted inner or left join against ``lookup_df``, which must have one row per ``key``."""
    salted_df = _with_salt(df, spread_by)
    return _join_on_salted_key(
        salted_df,
        salted_df.groupBy(key).agg(_salt_bitmask()).join(lookup_df, key, how),
        key,
    )


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALT_BUCKETS)).cast("int")
    )


def _salt_bitmask() -> Column:
    return F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")


def _join_on_salted_key(
    salted_df: DataFrame, per_key_df: DataFrame, key: str
) -> DataFrame:
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)),
        lambda salt: F.getbit("salts", salt) == 1,
    )
    replicated_df = per_key_df.withColumn("salt", F.explode_outer(used_salts)).drop(
        "salts"
    )
    return salted_df.join(replicated_df, [key, "salt"]).drop("salt")
