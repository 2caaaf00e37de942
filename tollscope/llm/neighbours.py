"""Approximate nearest neighbour search by Euclidean distance, using multi-probe LSH.

The index has one entry per vector per hash table, and is partitioned by bucket into *shards* of bounded
size. Oversized buckets are salted into pieces. Each query's probe keys are computed once and joined with the
bucket directory, so the query is only shuffled to shards that hold a matching bucket. Within a shard,
candidates are pruned using dot products and ranked by exact distance, and only the top ``k`` per query are
emitted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollscope.llm.arrays import concat_ranges, run_starts
from tollscope.llm.blocks import repartition_evenly
from tollscope.llm.corpus import distribute_package
from tollscope.llm.multiprobe import MultiProbeLSH
from tollscope.llm.skew import salted_lookup_join
from tollscope.operators.bloom import bloom_join, bloom_filter_rows
from tollscope.runtime import checkpoint

# Target number of values per shard, counting vector components, ids and bucket keys.
SHARD_VALUES = 2 << 20
# Minimum number of buckets or salted pieces per shard, which keeps shard sizes balanced.
SPLITS_PER_SHARD = 16
VECTOR_BATCH_SIZE = 512
# Bucket width multipliers, tried in order for queries that still have fewer than k results.
WIDTH_MULTIPLIERS = (1, 2, 16, math.inf)
CANDIDATE_SCHEMA = "query_id long, vec_id long, distance double"
SAMPLE_SCAN_SCHEMA = "sampled long, embedding array<double>, distance double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    tables: MultiProbeLSH = MultiProbeLSH(),
    recall: float = 0.97,
    sample_size: int = 200,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and exact ``distance`` for each query's approximate top ``k``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Every vector is indexed. Only the bucket width is
    fitted, so that a sample of ``sample_size`` vectors reaches the target ``recall`` against the full table.
    Queries with fewer than ``k`` results are retried with progressively wider buckets. A query never matches
    its own id, and ties are broken by the smaller id.

    Rows without an id are excluded, as are vectors that are null, empty, all zero or contain a null or
    non-finite value. Only vectors of the same dimension are compared. Duplicate ids count once, at their
    minimum distance. Other columns are ignored, and an empty table returns no rows.
    """
    distribute_package(vectors.sparkSession)
    vectors = checkpoint(_limit_duplicate_vectors(_filter_valid_vectors(vectors), k))
    queries = checkpoint(_filter_valid_vectors(queries))
    if tables.width is None:
        tables = tables.fitted(
            *_sample_neighbour_pairs(vectors, k, sample_size), recall
        )
    results = []
    for factor in WIDTH_MULTIPLIERS:
        results.append(
            checkpoint(
                _search(vectors, queries, k, tables.widened(factor), shard_values)
            )
        )
        completed_ids = (
            results[-1]
            .filter(F.col("rank") == k)
            .select(F.col("query_id").alias("vec_id"))
        )
        queries = checkpoint(queries.join(completed_ids, "vec_id", "left_anti"))
        if not queries.count():
            break
    return (
        _select_top_k(reduce(DataFrame.union, results), k)
        if len(results) > 1
        else results[0]
    )


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Brute-force version of :func:`nearest_neighbours`, used as the ground truth for recall."""
    distribute_package(vectors.sparkSession)
    return _search(
        _filter_valid_vectors(vectors),
        _filter_valid_vectors(queries),
        k,
        MultiProbeLSH().widened(math.inf),
        SHARD_VALUES,
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``approximate``, or 1 if ``exact`` is empty."""
    hits = approximate.select("query_id", "vec_id", F.lit(1).alias("hit"))
    hit_rate = F.avg(F.coalesce("hit", F.lit(0)))
    return (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.coalesce(hit_rate, F.lit(1.0)))
        .first()[0]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector. Duplicates tie, so no query can return the rest.

    Spark applies this limit in each task before the shuffle, however many duplicates there are. Its sorts copy
    both arrays on every comparison, so the first component is added as a key that resolves most comparisons.
    """
    rank = F.dense_rank().over(
        Window.partitionBy(F.get("embedding", 0), "embedding").orderBy("vec_id")
    )
    return (
        vectors.withColumn("place", rank)
        .filter(F.col("place") <= k + 1)
        .drop("place")
        .distinct()
    )


def _sample_neighbour_pairs(
    vectors: DataFrame, k: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row-aligned matrices of sampled vectors of the most common dimension and their true neighbours."""
    raw_sample = (
        vectors.orderBy(F.xxhash64("vec_id"), "embedding")
        .limit(size)
        .toArrow()
        .combine_chunks()
    )
    if not len(raw_sample):
        return np.zeros((0, 0)), np.zeros((0, 0))
    dims = raw_sample["embedding"].combine_chunks().value_lengths().to_numpy()
    dim = int(np.bincount(dims).argmax())
    sample = raw_sample.to_batches()[0].filter(dims == dim)
    candidates = vectors.filter(F.size("embedding") == dim).mapInArrow(
        partial(_scan, sample, k), SAMPLE_SCAN_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("sampled").orderBy("distance", "embedding")
    )
    nearest = candidates.withColumn("place", rank).filter(F.col("place") <= k).toArrow()
    neighbours = (
        nearest["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
    )
    return _to_matrix(sample["embedding"])[nearest["sampled"].to_numpy()], neighbours


def _scan(
    sample: pa.RecordBatch, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shard, full_range = _Shard(batch, order="vec_id"), np.array([[0, len(batch)]])
        queries = zip(sample["vec_id"].to_numpy(), _to_matrix(sample["embedding"]))
        ids, distances = zip(
            *(
                shard.nearest(full_range, query_id, vector, k)
                for query_id, vector in queries
            )
        )
        sample_indices = np.arange(len(sample)).repeat(list(map(len, ids)))
        vectors = shard.vectors[shard.ids.searchsorted(np.concatenate(ids))]
        embeddings = pa.array(list(vectors.astype(float)), pa.list_(pa.float64()))
        yield pa.record_batch(
            {
                "sampled": sample_indices,
                "embedding": embeddings,
                "distance": np.hstack(distances),
            }
        )


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    tables: MultiProbeLSH,
    shard_values: int,
) -> DataFrame:
    entries = vectors.withColumn("bucket", _explode_bucket_keys(tables.bucket_keys))
    bucket_sizes = entries.groupBy("bucket").agg(
        F.sum(F.size("embedding") + 2).alias("values")
    )
    values_per_piece = shard_values / SPLITS_PER_SHARD
    directory = checkpoint(
        bucket_sizes.withColumn("pieces", F.ceil(F.col("values") / values_per_piece))
    )
    min_shards = math.ceil(
        (directory.agg(F.sum("values")).first()[0] or 0) / shard_values
    )
    num_shards = max(min_shards, vectors.sparkSession.sparkContext.defaultParallelism)
    shard = (
        F.pmod(F.xxhash64("bucket", "piece"), F.lit(num_shards))
        .cast("int")
        .alias("shard")
    )

    probes = queries.select(
        "vec_id", _explode_bucket_keys(tables.probe_keys).alias("bucket")
    )
    probes = checkpoint(bloom_filter_rows(probes, directory, ["bucket"]))
    hits = checkpoint(
        salted_lookup_join(
            probes, directory.drop("values"), "bucket", spread_by="vec_id"
        )
    )
    salted_hits = hits.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )
    shard_probes = salted_hits.groupBy("vec_id", shard).agg(
        F.collect_set("bucket").alias("probes")
    )

    hot_buckets = directory.filter(F.col("pieces") > 1).select("bucket", "pieces")
    probed_entries = bloom_join(
        bloom_filter_rows(entries, hits, ["bucket"]), hot_buckets, ["bucket"], "left"
    )
    salt = F.pmod(F.xxhash64("vec_id", "embedding"), F.coalesce("pieces", F.lit(1)))
    index_rows = probed_entries.withColumn("piece", salt).select(
        "vec_id", "embedding", "bucket", shard
    )

    # Sort each shard so that the vectors of each dimension immediately precede the queries of that dimension.
    is_query = F.col("probes").isNotNull().cast("int")
    sort_key = (
        F.shiftleft(F.col("shard").cast("long"), 32)
        + 2 * F.size("embedding")
        + is_query
    )
    rows = index_rows.unionByName(
        shard_probes.join(queries, "vec_id"), allowMissingColumns=True
    )
    sorted_rows = (
        repartition_evenly(rows, "shard", num_shards)
        .withColumn("turn", sort_key)
        .sortWithinPartitions("turn")
    )
    # Replace null lists: Spark's Arrow writer rescans a whole run of them for each row it adds to a batch.
    sorted_rows = sorted_rows.withColumn("probes", F.coalesce("probes", F.array()))
    return _select_top_k(
        sorted_rows.mapInArrow(partial(_search_shards, k), CANDIDATE_SCHEMA), k
    )


def _explode_bucket_keys(key_func: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Explode the keys that ``key_func`` computes from ``embedding`` into one row each."""

    @F.arrow_udf("array<long>")
    def compute_bucket_keys(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        order = dims.argsort()
        blocks = np.split(order, _block_starts(dims[order])[1:])
        keys = np.concatenate(
            [key_func(_to_matrix(embeddings.take(rows))) for rows in blocks]
        )[order.argsort()]
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    return F.explode(compute_bucket_keys("embedding"))


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    grouped = candidates.repartition("query_id").groupBy("query_id", "vec_id")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    ranked = grouped.agg(F.min("distance").alias("distance")).withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "distance"
    )


def _to_matrix(embeddings: pa.ListArray, at_least: type = np.float64) -> np.ndarray:
    values = embeddings.flatten().to_numpy()
    return values.astype(np.result_type(values, at_least), copy=False).reshape(
        len(embeddings), -1
    )


def _block_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start offsets of blocks that have a single key and at most ``VECTOR_BATCH_SIZE`` rows."""
    return np.union1d(run_starts(keys), np.arange(0, len(keys), VECTOR_BATCH_SIZE))


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = _block_starts(batch["turn"].to_numpy())
        yield from map(batch.slice, starts, np.diff(starts, append=len(batch)))


def _search_shards(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load one shard into memory at a time and stream its queries, which need not fit in memory."""
    shard, shard_key = None, None
    for sort_key, blocks in groupby(
        _split_into_blocks(batches), lambda block: block["turn"][0].as_py()
    ):
        if sort_key % 2 == 0:
            shard = _Shard(pa.concat_batches(list(blocks)), order="bucket")
            shard_key = sort_key
        elif sort_key - 1 == shard_key:
            yield from shard.answer(blocks, k)


class _Shard:
    """In-memory vectors of one dimension, sorted by the ``order`` column. Float32 input is not upcast."""

    def __init__(self, entries: pa.RecordBatch, order: str):
        self.entries = entries.sort_by(order)
        self.ids = self.entries["vec_id"].to_numpy()
        self.vectors = _to_matrix(self.entries["embedding"], at_least=np.float32)
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.most_rows_per_id = np.unique_counts(self.ids).counts.max()

    def answer(
        self, blocks: Iterator[pa.RecordBatch], k: int
    ) -> Iterator[pa.RecordBatch]:
        buckets = self.entries["bucket"].to_numpy()

        def search(
            query_id: int, query: np.ndarray, probes: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            ranges = np.column_stack(
                [buckets.searchsorted(probes, side) for side in ("left", "right")]
            )
            ids, distances = self.nearest(ranges, query_id, query, k)
            return np.full(len(ids), query_id), ids, distances

        for block in blocks:
            query_columns = (
                block["vec_id"].to_numpy(),
                _to_matrix(block["embedding"]),
                block["probes"].to_numpy(False),
            )
            columns = list(map(np.concatenate, zip(*map(search, *query_columns))))
            yield pa.record_batch(columns, ["query_id", "vec_id", "distance"])

    def nearest(
        self, ranges: np.ndarray, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the ``k`` nearest ids and their distances within the given ``[start, end)`` row ``ranges``."""
        # This many rows are guaranteed to contain at least k distinct ids other than the query's own.
        rows = self._contenders(ranges, query, (k + 1) * self.most_rows_per_id)
        rows = rows[self.ids[rows] != query_id]
        rows = rows[self.ids[rows].argsort()]
        distances = np.sqrt(np.square(self.vectors[rows] - query).sum(axis=1))
        id_starts = run_starts(self.ids[rows])
        distances = np.minimum.reduceat(distances, id_starts)
        top_k = distances.argsort(kind="stable")[:k]
        return self.ids[rows[id_starts[top_k]]], distances[top_k]

    @np.errstate(over="ignore", invalid="ignore")
    def _contenders(
        self, ranges: np.ndarray, query: np.ndarray, count: int
    ) -> np.ndarray:
        """Return the row indices in ``ranges``, pruning rows that are provably farther than ``count`` others.

        Squared distances are estimated as ``v.v + q.q - 2 v.q`` to avoid copying vectors. Each estimate has a
        worst-case rounding error bound, and estimates that overflow prune nothing.
        """
        rows = concat_ranges(ranges[:, 0], ranges[:, 1] - ranges[:, 0])
        if len(rows) <= count:
            return rows
        query, float_info = query.astype(self.vectors.dtype), np.finfo(
            self.vectors.dtype
        )
        dot_products = np.concatenate(
            [self.vectors[start:end] @ query for start, end in ranges.tolist()]
        )
        squared_norms = self.squares[rows] + query @ query
        estimates = squared_norms - 2 * dot_products
        error_bounds = (
            4
            * (len(query) + 2)
            * (squared_norms + float_info.tiny / float_info.eps)
            * float_info.eps
        )
        threshold = np.partition(estimates + error_bounds, count - 1)[count - 1]
        return rows[~(estimates - error_bounds > threshold)]
