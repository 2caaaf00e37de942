"""Partition a corpus into size-bounded blocks, for operators that look up text in a corpus-wide table.

Such an operator makes one pass over each block to emit its distinct keys, and another to apply the lookup
results. The texts are shuffled once and every pass reuses that shuffle. A block's contents and row order
depend only on the input rows, so a retried task sends and expects exactly the same records.

Callbacks return tables of records, each addressed to a ``receiver``, an index below the block count. Records
are shuffled in batches (see :mod:`parcels`) and arrive as a single table, ordered by ``sender``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollscope.llm.corpus import (
    doc_id,
    release_memory,
    distribute_package,
    text_or_empty,
)
from tollscope.llm.key_ranges import build_range_partitioner
from tollscope.llm.parcels import SHUFFLE_BATCH_SCHEMA, BatchedShuffle
from tollscope.operators.bloom import bloom_join
from tollscope.runtime import checkpoint

# A task needs about twelve times this much memory.
BLOCK_BYTES = 12 << 20
# Per-row overhead added to the text size, so that blocks of empty texts are bounded too.
ROW_OVERHEAD_BYTES = 64
# Duplicates of one row may fill this fraction of a block. Above that, they are salted across blocks.
DUPLICATE_SKEW_FRACTION = 1 / 16
# A shuffle tracks every map/reduce task pair, so the task count must not keep growing with the block count.
MAX_TASKS = 1 << 15
# Sentinel for null ids, so that they sort last.
MAX_DOC_ID = np.iinfo(np.int64).max


class Block:
    """A single block loaded in a task, with its rows sorted by ``doc_id``."""

    def __init__(self, rows: pa.Table):
        sorted_rows = rows.sort_by([("doc_id", "ascending"), ("packed", "ascending")])
        decompress = zstandard.ZstdDecompressor().decompress
        self.number: int = sorted_rows["block"][0].as_py()
        self.texts: list[bytes] = [
            decompress(compressed.as_py()) for compressed in sorted_rows["packed"]
        ]
        self.rows: pa.Table = sorted_rows.drop_columns(["block", "packed"])
        release_memory()


class ShuffledMessages(NamedTuple):
    """Message batches grouped by receiver, and the ``BatchedShuffle`` that decodes them."""

    by_receiver: GroupedData
    post: BatchedShuffle


@dataclass(frozen=True)
class BlockedCorpus:
    """Documents partitioned into at most ``count`` blocks. Each task processes one block at a time."""

    rows: DataFrame
    count: int

    @classmethod
    def by_hash(
        cls,
        documents: DataFrame,
        *passthrough_cols: Column,
        block_bytes: int = BLOCK_BYTES,
    ) -> BlockedCorpus:
        """Hash-partition evenly, regardless of sources or duplicates, keeping ``passthrough_cols`` with the texts."""
        rows = _salt_duplicate_rows(documents, passthrough_cols, block_bytes)
        count = estimate_block_count(documents, block_bytes)
        return cls._dealt(
            rows, F.pmod(F.xxhash64("doc_id", "text", "repeat"), F.lit(count)), count
        )

    @classmethod
    def by_id_range(
        cls, documents: DataFrame, block_bytes: int = BLOCK_BYTES
    ) -> BlockedCorpus:
        """Range-partition by ``doc_id``. A heavily skewed id, including null, spans several blocks."""
        rows = _salt_duplicate_rows(documents, (), block_bytes)
        sort_key = F.struct(
            F.coalesce("doc_id", F.lit(MAX_DOC_ID)), F.xxhash64("text", "repeat")
        )
        partitioner = build_range_partitioner(
            rows, sort_key, _estimate_row_bytes(), block_bytes
        )
        return cls._dealt(
            rows,
            partitioner.number_of(sort_key),
            _at_least_default_parallelism(rows, partitioner.count),
        )

    @classmethod
    def _dealt(cls, rows: DataFrame, block: Column, count: int) -> BlockedCorpus:
        distribute_package(rows.sparkSession)

        # Makes the texts a third smaller than the shuffle's own codec would.
        @F.arrow_udf("binary")
        def compress_texts(texts: pa.Array) -> pa.Array:
            compress = zstandard.ZstdCompressor(level=1).compress
            return pa.array([compress(text.as_py()) for text in texts], pa.binary())

        compressed_text = compress_texts(F.col("text").cast("binary")).alias("packed")
        blocked_df = rows.select(
            block.cast("int").alias("block"), "doc_id", compressed_text, "carried.*"
        )
        return cls(repartition_evenly(blocked_df, "block", count), count)

    def visit(
        self, func: Callable[[Block], Iterable[pa.Table]], message_schema: pa.Schema
    ) -> ShuffledMessages:
        shuffle = BatchedShuffle(message_schema, self.count)

        def process_block(rows: pa.Table) -> pa.Table:
            return _encode_messages(
                shuffle, func(Block(rows)), rows["block"][0].as_py()
            )

        return self._routed(
            self.rows.groupBy("block").applyInArrow(
                process_block, SHUFFLE_BATCH_SCHEMA
            ),
            shuffle,
        )

    def deliver(
        self,
        messages: ShuffledMessages,
        func: Callable[[pa.Table], Iterable[pa.Table]],
        message_schema: pa.Schema,
    ) -> ShuffledMessages:
        """Apply ``func`` to each receiver's records, skipping receivers that have none."""
        receive = messages.post.receive
        shuffle = BatchedShuffle(message_schema, self.count)

        def process_records(batches: pa.Table) -> pa.Table:
            return _encode_messages(
                shuffle, func(receive(batches)), batches["receiver"][0].as_py()
            )

        return self._routed(
            messages.by_receiver.applyInArrow(process_records, SHUFFLE_BATCH_SCHEMA),
            shuffle,
        )

    def revisit(
        self,
        messages: ShuffledMessages,
        func: Callable[[Block, pa.Table], Iterable[pa.Table]],
        message_schema: pa.Schema,
    ) -> ShuffledMessages:
        """Apply ``func`` to each block and the records addressed to it, which may be empty."""
        shuffle = BatchedShuffle(message_schema, self.count)

        def process_and_encode(block: Block, records: pa.Table) -> pa.Table:
            return _encode_messages(shuffle, func(block, records), block.number)

        return self._routed(
            self.finish(messages, process_and_encode, SHUFFLE_BATCH_SCHEMA), shuffle
        )

    def finish(
        self,
        messages: ShuffledMessages,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Like :meth:`revisit`, but ``func`` returns output rows instead of messages."""
        receive = messages.post.receive

        def process_cogroup(rows: pa.Table, batches: pa.Table) -> pa.Table:
            return _release_memory_after(func(Block(rows), receive(batches)))

        cogrouped = self.rows.groupBy("block").cogroup(messages.by_receiver)
        return cogrouped.applyInArrow(process_cogroup, schema)

    def _routed(
        self, batches_df: DataFrame, shuffle: BatchedShuffle
    ) -> ShuffledMessages:
        def forward_batches(batches: pa.Table) -> pa.Table:
            return shuffle.forward(batches)

        last_hop_df = (
            batches_df
            if shuffle.is_direct
            else self._by_receiver(batches_df).applyInArrow(
                forward_batches, SHUFFLE_BATCH_SCHEMA
            )
        )
        return ShuffledMessages(self._by_receiver(last_hop_df), shuffle)

    def _by_receiver(self, batches_df: DataFrame) -> GroupedData:
        return repartition_evenly(batches_df, "receiver", self.count).groupBy(
            "receiver"
        )


def estimate_block_count(documents: DataFrame, block_bytes: int) -> int:
    """Estimate how many evenly sized blocks are needed to keep each within ``block_bytes``."""
    total_bytes = documents.select(F.sum(_estimate_row_bytes())).first()[0] or 0
    return _at_least_default_parallelism(
        documents, math.ceil(total_bytes / block_bytes)
    )


def repartition_evenly(rows: DataFrame, number: str, count: int) -> DataFrame:
    """Repartition by the id column ``number`` (values below ``count``), spreading the ids evenly across tasks."""
    return rows.repartitionById(min(count, MAX_TASKS), number)


def _salt_duplicate_rows(
    documents: DataFrame, passthrough_cols: tuple[Column, ...], block_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``text``, the ``carried`` struct, and a ``repeat`` salt for heavily duplicated rows.

    Hashing alone cannot separate identical rows. Salts are checkpointed so that retried tasks see the same values.
    """
    rows = documents.select(
        doc_id(),
        text_or_empty().alias("text"),
        F.struct(*passthrough_cols).alias("carried"),
    )
    rows = rows.withColumns(
        {"key": F.xxhash64("doc_id", "text"), "repeat": F.lit(None).cast("long")}
    )
    if not rows.groupBy("doc_id").count().filter(F.col("count") > 1).count():
        return rows
    duplicate_bytes_df = rows.groupBy("key").agg(
        (F.sum(_estimate_row_bytes()) - F.max(_estimate_row_bytes())).alias("bytes")
    )
    skewed_keys_df = checkpoint(
        duplicate_bytes_df.filter(
            F.col("bytes") > DUPLICATE_SKEW_FRACTION * block_bytes
        ).select("key")
    )
    if not skewed_keys_df.count():
        return rows
    skewed_df, unskewed_df = (
        bloom_join(rows, skewed_keys_df, ["key"], how)
        for how in ("left_semi", "left_anti")
    )
    return unskewed_df.unionByName(
        checkpoint(skewed_df.withColumn("repeat", F.monotonically_increasing_id()))
    )


def _encode_messages(
    shuffle: BatchedShuffle, tables: Iterable[pa.Table], sender: int
) -> pa.Table:
    return _release_memory_after(
        pa.concat_tables(
            shuffle.send(_release_memory_after(records), sender) for records in tables
        )
    )


def _release_memory_after(result: pa.Table) -> pa.Table:
    release_memory()
    return result


def _estimate_row_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def _at_least_default_parallelism(documents: DataFrame, num_blocks: int) -> int:
    return max(num_blocks, documents.sparkSession.sparkContext.defaultParallelism)
