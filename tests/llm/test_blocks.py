"""Tests that blocks stay bounded in size and ordered, regardless of id distribution and task count."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import SYLLABLES, documents_table, edge_case_rows, random_prose
from tests.llm.test_substring_dedup import brute_force as plain_removal
from tests.support import rows as plain_rows
from tollscope.llm import blocks, key_ranges, parcels
from tollscope.llm.blocks import ROW_OVERHEAD_BYTES, BlockedCorpus
from tollscope.llm.packing import pack_documents
from tollscope.llm.parcels import SORTED_METADATA, BatchedShuffle
from tollscope.llm.substring_dedup import repeated_passages
from tollscope.llm.word_table import REQUEST_SCHEMA

ROWS = 6000
ROWS_PER_BLOCK = 200
BLOCK_BYTES = ROWS_PER_BLOCK * (64 + ROW_OVERHEAD_BYTES)


def digest_documents(spark, doc_id_expr: str, partitions: int = 3):
    """Build documents with distinct 64-byte texts and ids computed from a SQL expression."""
    return spark.range(0, ROWS, 1, partitions).selectExpr(
        f"{doc_id_expr} doc_id", "sha2(string(id), 256) text"
    )


def get_block_ranges(docs_df) -> list[tuple]:
    """Return (block number, row count, min id, max id) for each block."""
    ids = F.coalesce("doc_id", F.lit(blocks.MAX_DOC_ID))
    blocked_df = BlockedCorpus.by_id_range(docs_df, BLOCK_BYTES).rows
    return sorted(
        map(
            tuple,
            blocked_df.groupBy("block")
            .agg(F.count("*"), F.min(ids), F.max(ids))
            .collect(),
        )
    )


@pytest.mark.parametrize(
    "doc_id", ["id * id * id - 5000", "if(id % 3 = 0, 7, id)", "nullif(id % 2 * id, 0)"]
)
def test_id_ranges_are_bounded_and_ordered(spark, monkeypatch, doc_id):
    monkeypatch.setattr(key_ranges, "RANGES_PER_REGION", 6)
    ranges = get_block_ranges(digest_documents(spark, doc_id))
    sizes = [size for _, size, _, _ in ranges]
    assert (
        sum(sizes) == ROWS
        and max(sizes) < 2 * ROWS_PER_BLOCK
        and len(sizes) < 2 * ROWS / ROWS_PER_BLOCK
    )
    assert all(
        prev_max <= next_min for (*_, prev_max), (_, _, next_min, _) in pairwise(ranges)
    )


def test_id_ranges_stay_bounded_when_every_row_is_duplicated(spark):
    upsampled_df = digest_documents(spark, "id DIV 10").withColumn(
        "text", F.sha2(F.col("doc_id").cast("string"), 256)
    )
    sizes = [size for _, size, _, _ in get_block_ranges(upsampled_df)]
    assert sum(sizes) == ROWS and max(sizes) < 2 * ROWS_PER_BLOCK


@pytest.mark.parametrize("deal", [BlockedCorpus.by_hash, BlockedCorpus.by_id_range])
def test_heavily_duplicated_row_is_spread_across_blocks(spark, deal):
    docs_df = digest_documents(
        spark, "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END"
    )
    docs_df = docs_df.withColumn(
        "text", F.when(F.col("doc_id") != 7, F.col("text")).otherwise("x" * 64)
    )
    block_counts = (
        deal(docs_df, block_bytes=BLOCK_BYTES).rows.groupBy("block").count().collect()
    )
    sizes = [size for _, size in block_counts]
    assert sum(sizes) == ROWS and max(sizes) < 2 * ROWS_PER_BLOCK


def test_duplicates_across_blocks_are_trimmed_identically_and_keep_their_columns(spark):
    shared_text = random_prose("shared", 20)
    other_text = random_prose("own", 20)
    documents = [
        (1, shared_text),
        *40 * [(2, other_text + shared_text)],
        (3, other_text),
        *30 * [(None, None)],
        *edge_case_rows()[:5],
    ]
    df = spark.createDataFrame(
        [*enumerate(documents)], "place int, row struct<doc_id:long,text:string>"
    )
    result_df = repeated_passages(
        df.select("place", "row.*"), F.col("place"), block_bytes=2000
    )
    expected = [(index, *row) for index, row in enumerate(plain_removal(documents))]
    assert Counter(
        plain_rows(result_df, "place", "doc_id", "n_bytes", "removed", "kept")
    ) == Counter(expected)


def test_id_ranges_are_independent_of_input_partitioning(spark):
    assert get_block_ranges(
        digest_documents(spark, "id", partitions=1)
    ) == get_block_ranges(digest_documents(spark, "id", partitions=5))


def test_raises_when_range_count_exceeds_limit(spark, monkeypatch):
    monkeypatch.setattr(key_ranges, "MAX_RANGES", 5)
    with pytest.raises(ValueError, match="at most 5 ranges"):
        BlockedCorpus.by_id_range(digest_documents(spark, "id"), BLOCK_BYTES)


@pytest.mark.parametrize("operator", [repeated_passages, pack_documents])
def test_results_are_unchanged_with_multiple_blocks_per_task_and_relayed_shuffle(
    spark, monkeypatch, operator
):
    rows = [
        (doc_id, f"{random_prose(doc_id, 60)} {random_prose(doc_id % 7, 30)}")
        for doc_id in range(60)
    ]
    docs_df = documents_table(spark, rows + edge_case_rows()[:5])
    single_block_rows = operator(docs_df, block_bytes=4000).collect()
    monkeypatch.setattr(blocks, "MAX_TASKS", 3)
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 4)
    multi_block_rows = (
        operator(docs_df, block_bytes=4000)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert {row.task for row in multi_block_rows} == {0, 1, 2}
    assert sorted(row[:-1] for row in multi_block_rows) == sorted(
        map(tuple, single_block_rows)
    )


@pytest.mark.parametrize("max_fan_out", [11, 3])
def test_shuffle_preserves_records_and_order_with_or_without_relays(
    monkeypatch, max_fan_out
):
    def partition_by_receiver(batches):
        combined = pa.concat_tables(batches)
        return [
            combined.filter(combined["receiver"].to_numpy() == receiver)
            for receiver in range(12)
        ]

    monkeypatch.setattr(parcels, "MAX_FAN_OUT", max_fan_out)
    fields = [
        pa.field("n", pa.int64(), metadata=SORTED_METADATA),
        ("flag", pa.bool_()),
        ("text", pa.binary()),
    ]
    shuffle = BatchedShuffle(pa.schema(fields), 11)
    rng = random.Random(1)
    choices = {
        "n": [None, 5, -(2**63), 2**63 - 1],
        "flag": [None, True, False],
        "text": [None, b"", b"\0ab"],
    }
    choices["receiver"] = range(1, 11)
    sizes = [30, 9000, *[40] * 9]
    tables = [
        pa.table(
            {name: rng.choices(values, k=size) for name, values in choices.items()}
        )
        for size in sizes
    ]
    received = partition_by_receiver(
        shuffle.send(records, sender) for sender, records in enumerate(tables)
    )
    if not shuffle.is_direct:
        received = partition_by_receiver(map(shuffle.forward, filter(len, received)))
    expected = [
        record | {"sender": n}
        for n, records in enumerate(tables)
        for record in records.to_pylist()
    ]
    actual = [
        record | {"receiver": n}
        for n in range(12)
        for record in shuffle.receive(received[n]).to_pylist()
    ]
    assert actual == sorted(expected, key=lambda record: record["receiver"])


def test_request_payload_stays_small_with_millions_of_blocks():
    rng = np.random.default_rng(1)
    words = pa.array(
        {"".join(parts).encode() for parts in rng.choice(SYLLABLES, (400_000, 5))}
    )

    def measure_payload_bytes(num_blocks):
        requests = pa.table(
            {"word": words, "receiver": rng.integers(num_blocks, size=len(words))}
        )
        return BatchedShuffle(REQUEST_SCHEMA, num_blocks).send(requests, 0).nbytes

    assert measure_payload_bytes(8_000_000) < 2 * measure_payload_bytes(70)
