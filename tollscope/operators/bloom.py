"""Bloom filter pruning of a large table against a smaller one, without shuffling the large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollscope.runtime import MAX_BROADCAST_ROWS, checkpoint

# Maximum number of (word index, bitmask) rows in the filter, regardless of the number of keys.
FILTER_WORDS = 1 << 21
BITS_PER_KEY = 3


def bloom_filter_rows(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose ``key`` is in ``wanted``, plus Bloom filter false positives. Null-safe.

    The false positive rate is about 1% at ten million keys and rises gradually with more keys.
    """
    return _apply_bloom_filter(rows, wanted, key, "left_semi")


def bloom_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join with a narrow ``lookup`` that few ``rows`` match.

    ``lookup`` is broadcast if it is small enough. Otherwise, only rows that pass its Bloom filter are
    shuffled, and the rest bypass the join. The ``key`` columns must have the same types on both sides.
    """
    lookup = checkpoint(lookup)
    aliases = {name: f"matched_{name}" for name in key}
    right = lookup.withColumnsRenamed(aliases)
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(right), join_condition, how).drop(
            *aliases.values()
        )
    joined = (
        bloom_filter_rows(rows, lookup, key)
        .join(right, join_condition, how)
        .drop(*aliases.values())
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        _apply_bloom_filter(rows, lookup, key, "left_anti"), allowMissingColumns=True
    )


def _apply_bloom_filter(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = F.expr(
        f"pmod(shiftright({key_hash}, {6 * BITS_PER_KEY}), {FILTER_WORDS})"
    )
    bit_positions = (
        f"int(shiftright({key_hash}, {6 * n}) & 63)" for n in range(BITS_PER_KEY)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = wanted.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(bitmask).alias("filter_bits")
    )
    might_contain = (word_index == F.col("filter_word")) & (
        bitmask.bitwiseAND(F.col("filter_bits")) == bitmask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)
