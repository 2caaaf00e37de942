"""Shuffle many small records between numbered tasks at a cost of a few bytes per record.

A *batch* is a single row holding all records from one sender to one receiver. Its numeric values are split
into byte planes (bytes of equal significance) and compressed, which is far cheaper than one row per record.

With very many receivers, each batch would hold a single record. Task ids are then arranged in a square grid
and records take two hops: along the sender's row to a *relay*, then along the receiver's column.
This limits the batches each task writes or reads to about the square root of the task count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tollscope.llm.arrays import (
    binary_slices,
    content_and_offsets,
    lengths_to_offsets,
    run_starts,
)

SHUFFLE_BATCH_SCHEMA = (
    "sender int, receiver int, count int, numbers binary, texts binary"
)
MAX_FAN_OUT = 4096
# Marks a field that is mostly ascending within a batch and is therefore delta-encoded.
SORTED_METADATA = {b"order": b"ascending"}
# Batches with at least this many records benefit from a separate entropy coding table per byte plane.
LARGE_BATCH_THRESHOLD = 512
RECORDS_PER_CHUNK = 1 << 18


class BatchedShuffle:
    """Shuffles records with the schema ``fields`` among ``count`` tasks. At most one field may be binary."""

    def __init__(self, fields: pa.Schema, count: int):
        self.is_direct = count <= MAX_FAN_OUT
        self._fields = fields
        self._side = math.isqrt(count - 1) + 1
        # "via" holds the receiver's grid row on the first hop and the sender's grid column on the second.
        self._relayed_fields = fields.append(pa.field("via", pa.int32()))

    def send(self, records: pa.Table, sender: int) -> pa.Table:
        """Serialize records into batches, routed by their ``receiver`` column. Missing fields are null."""
        receivers = records["receiver"].to_numpy()
        columns_by_name = dict(zip(records.column_names, records.columns))
        payload = [
            columns_by_name.get(field.name, pa.nulls(len(records), field.type))
            for field in self._fields
        ]
        if self.is_direct:
            return _serialize_batches(
                pa.table(payload, schema=self._fields), sender, receivers
            )
        grid_rows, grid_columns = np.divmod(receivers.astype(np.int32), self._side)
        relays = sender - sender % self._side + grid_columns
        return _serialize_batches(
            pa.table([*payload, grid_rows], schema=self._relayed_fields), sender, relays
        )

    def forward(self, batches: pa.Table) -> pa.Table:
        """Regroup all batches received by one relay into batches for their final receivers."""
        relay = batches["receiver"][0].as_py()
        *payload, grid_rows, senders = _deserialize_batches(
            batches, self._relayed_fields
        ).columns
        outgoing = pa.table(
            [*payload, senders.to_numpy() % self._side], schema=self._relayed_fields
        )
        return _serialize_batches(
            outgoing, relay, grid_rows.to_numpy() * self._side + relay % self._side
        )

    def receive(self, batches: pa.Table) -> pa.Table:
        """Deserialize batches into records ordered by ``sender``. Records sent together keep their order."""
        if self.is_direct:
            return _deserialize_batches(batches, self._fields)
        records = _deserialize_batches(batches, self._relayed_fields)
        senders = (
            records["sender"].to_numpy() // self._side * self._side
            + records["via"].to_numpy()
        )
        return records.select(self._fields.names).append_column(
            "sender", pa.array(senders)
        )


def _serialize_batches(
    records: pa.Table, sender: int, receivers: np.ndarray
) -> pa.Table:
    order = receivers.astype(np.min_scalar_type(receivers.max(initial=0))).argsort(
        kind="stable"
    )
    batch_starts = run_starts(receivers[order])
    spans = list(pairwise([*batch_starts, len(order)]))
    planes = []
    texts = [b""] * len(spans)
    compressor = zstandard.ZstdCompressor(level=1)
    for field, column in zip(records.schema, records.take(order).columns):
        if field.type == pa.binary():
            content, offsets = content_and_offsets(column.combine_chunks())
            texts = [
                compressor.compress(content[offsets[start] : offsets[end]])
                for start, end in spans
            ]
            column = pc.binary_length(column)
        values = column.cast(_numeric_storage_type(field)).fill_null(0).to_numpy()
        if field.metadata == SORTED_METADATA:
            values, base_values = values - np.roll(values, 1), values[batch_starts]
            values[batch_starts] = base_values
        planes += [
            column.is_null().to_numpy(),
            *values.view(np.uint8).reshape(-1, values.itemsize).T,
        ]
    stacked = np.array(planes, np.uint8)
    batches = {
        "sender": np.full(len(spans), sender, np.int32),
        "receiver": receivers[order[batch_starts]].astype(np.int32),
        "count": np.diff(batch_starts, append=len(order)).astype(np.int32),
        "numbers": pa.array(
            [
                _compress_byte_planes(compressor, stacked[:, start:end])
                for start, end in spans
            ],
            pa.binary(),
        ),
        "texts": pa.array(texts, pa.binary()),
    }
    return pa.table(batches)


def _compress_byte_planes(
    compressor: zstandard.ZstdCompressor, planes: np.ndarray
) -> bytes:
    if planes.shape[1] < LARGE_BATCH_THRESHOLD:
        return compressor.compress(planes.tobytes())
    stream = compressor.compressobj(planes.size)
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def _deserialize_batches(batches: pa.Table, fields: pa.Schema) -> pa.Table:
    sorted_batches = batches.sort_by("sender")
    schema = fields.append(pa.field("sender", pa.int32()))
    chunk_starts = run_starts(
        lengths_to_offsets(sorted_batches["count"].to_numpy())[:-1] // RECORDS_PER_CHUNK
    )
    chunks = (
        sorted_batches[start:end]
        for start, end in pairwise([*chunk_starts, len(sorted_batches)])
    )
    record_batches = [
        pa.record_batch(list(_decode_columns(chunk, fields)), schema=schema)
        for chunk in chunks
    ]
    return pa.Table.from_batches(record_batches, schema)


def _decode_columns(batches: pa.Table, fields: pa.Schema) -> Iterator[pa.Array]:
    decompress = zstandard.ZstdDecompressor().decompress
    counts = batches["count"].to_numpy()
    buffers = (
        np.frombuffer(decompress(compressed), np.uint8)
        for compressed in batches["numbers"].to_pylist()
    )
    planes = iter(
        np.hstack([buffer.reshape(-1, count) for buffer, count in zip(buffers, counts)])
    )
    for field in fields:
        null_mask, dtype = next(planes).view(bool), np.dtype(
            _numeric_storage_type(field).to_pandas_dtype()
        )
        values = (
            np.column_stack([next(planes) for _ in range(dtype.itemsize)])
            .view(dtype)
            .ravel()
        )
        if field.metadata == SORTED_METADATA:
            prefix_sums = lengths_to_offsets(values)
            values = (
                prefix_sums[1:]
                - prefix_sums[lengths_to_offsets(counts)[:-1]].repeat(counts)
            ).astype(dtype)
        if field.type == pa.binary():
            content = np.frombuffer(
                b"".join(map(decompress, batches["texts"].to_pylist())), np.uint8
            )
            column = binary_slices(content, lengths_to_offsets(values))
        else:
            column = pa.array(values).cast(field.type)
        yield pc.if_else(null_mask, None, column) if null_mask.any() else column
    yield pa.array(batches["sender"].to_numpy().repeat(counts))


def _numeric_storage_type(field: pa.Field) -> pa.DataType:
    """Return the type used to store a field in the byte planes. Binary fields store only their length there."""
    return {pa.binary(): pa.int32(), pa.bool_(): pa.uint8()}.get(field.type, field.type)
