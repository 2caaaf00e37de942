"""Near-duplicate detection with MinHash LSH, without expanding any bucket into all of its pairs.

1. Rows with identical shingle sets are deduplicated, keeping the one with the smallest id.
2. LSH banding assigns the remaining rows to buckets. Each member is paired with its bucket's *pivot*: the
   member with the most bucket collisions, typically the original in a group of near-duplicates.
3. Candidate pairs with low signature agreement are dropped. Each row's top candidates are verified on the
   full shingle sets, and the resulting edges are grouped into connected components.
4. A bucket that still spans several components may contain an edge that does not involve its pivot. Such
   buckets are merged into cells where they overlap, and :mod:`cell_links` runs an exact similarity join on
   each cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollscope.llm.cell_links import STRIPE_LOAD, CellSimilarityJoin
from tollscope.llm.components import connected_components
from tollscope.llm.corpus import doc_id, make_text_udf, text_or_empty
from tollscope.llm.minhash import SKETCH_SCHEMA, MinHash
from tollscope.llm.skew import salted_lookup_join, with_group_aggregates
from tollscope.operators.bloom import bloom_join
from tollscope.runtime import checkpoint

# A row's remaining pivots are deferred to the cell join, to avoid shuffling its shingle set to each of them.
MAX_PIVOTS_TO_VERIFY = 2
# Composite key that identifies a text within a table.
TEXT_KEY_COLUMNS = ["id", "version"]


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), stripe_load: int = STRIPE_LOAD
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (smallest connected id) and ``kept`` for each row.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. Null or blank texts match nothing.
    Rows without an id also match nothing; they are kept and have a null component. Rows with the same id are
    treated as one document, which has the edges of all their texts and a single ``kept`` value.
    Long texts are not truncated, other columns are ignored, and an empty table returns no rows.
    """
    return _assign_duplicate_components(documents, minhash, stripe_load).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` keeps, with all their columns.

    Rows with the same id and text, including nulls, are deduplicated to a single row.
    """
    key_counts = (
        _assign_duplicate_components(documents, minhash, STRIPE_LOAD)
        .groupBy(*TEXT_KEY_COLUMNS, "component")
        .count()
    )
    duplicate_keys = checkpoint(
        key_counts.filter(F.col("component").isNotNull() | (F.col("count") > 1))
    )
    rows = documents.select(*_text_key(), F.struct("*").alias("row"))
    unique_rows = bloom_join(
        rows, duplicate_keys.select(TEXT_KEY_COLUMNS), TEXT_KEY_COLUMNS, "left_anti"
    )
    kept_duplicate_keys = duplicate_keys.filter(F.col("component").isNull()).select(
        TEXT_KEY_COLUMNS
    )
    duplicate_groups = bloom_join(
        rows, kept_duplicate_keys, TEXT_KEY_COLUMNS, "left_semi"
    ).groupBy(TEXT_KEY_COLUMNS)
    deduplicated = duplicate_groups.agg(
        F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    )
    return unique_rows.unionByName(deduplicated).select("row.*")


def _assign_duplicate_components(
    documents: DataFrame, minhash: MinHash, stripe_load: int
) -> DataFrame:
    """Return each row's key, ``n_shingles`` and ``component``, which is null unless connected to a smaller id."""
    texts = documents.select(*_text_key(), text_or_empty().alias("text"))
    sketch = make_text_udf(documents.sparkSession, minhash.sketch, SKETCH_SCHEMA)(
        F.col("text")
    ).alias("sketch")
    sketched = texts.select(*TEXT_KEY_COLUMNS, sketch).select(
        *TEXT_KEY_COLUMNS, "sketch.*"
    )
    rows = checkpoint(sketched.withColumn("row", F.monotonically_increasing_id()))
    valid_rows = rows.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    exact_duplicates = checkpoint(_link_exact_duplicates(valid_rows))
    members = checkpoint(
        _get_bucket_members(valid_rows.join(exact_duplicates, "row", "left_anti"))
    )
    candidates = bloom_join(
        rows, members.select("row").distinct(), ["row"], "left_semi"
    )
    candidates = checkpoint(
        candidates.select(
            "row", *TEXT_KEY_COLUMNS, F.col("n_shingles").alias("n"), "signature"
        )
    )
    shingle_sets = checkpoint(_build_shingle_sets(texts, candidates, minhash))
    pairs = checkpoint(
        _filter_by_signature_agreement(
            checkpoint(_generate_pivot_pairs(members)), candidates, minhash
        )
    )
    edges = _verify_pairs(
        pairs.filter("is_best").select("a", "b"), shingle_sets, minhash
    )
    components = connected_components(edges.union(exact_duplicates.drop("row")))
    unresolved = checkpoint(
        _find_unresolved_members(members, pairs, candidates, components)
    )
    if unresolved.count():
        cell_edges = CellSimilarityJoin(minhash.percent, stripe_load).links(
            checkpoint(_assign_cells(unresolved)), shingle_sets
        )
        components = checkpoint(
            _attach_to_components(
                components, connected_components(cell_edges)
            ).repartition("node")
        )
    return rows.select(*TEXT_KEY_COLUMNS, "n_shingles").join(
        components.toDF("id", "component"), "id", "left"
    )


def _text_key() -> tuple[Column, Column]:
    return doc_id().alias("id"), F.xxhash64(text_or_empty()).alias("version")


def _attach_to_components(parent_links: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node in ``parent_links`` to ``components``, in the component of the smaller node it points to."""
    parent_components = components.toDF("leader", "component")
    joined = salted_lookup_join(
        parent_links.toDF("node", "leader"),
        parent_components,
        "leader",
        spread_by="node",
        how="left",
    )
    return components.union(joined.select("node", F.coalesce("component", "leader")))


def _link_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Return each ``row`` with a duplicate shingle set, along with its ``id`` and the id of the original."""
    aggs = F.min(F.struct("id", "row")).alias("original"), F.count("*").alias("size")
    fingerprints = rows.select("row", "id", "fingerprint")
    matches = with_group_aggregates(
        fingerprints, "fingerprint", "row", *aggs, having=F.col("size") > 1
    )
    duplicates = matches.filter(F.col("row") != F.col("original.row"))
    return duplicates.select("row", "id", F.col("original.id").alias("original"))


def _get_bucket_members(rows: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets. ``centrality`` is the total size of a row's such buckets."""
    entries = rows.select("row", F.explode("buckets").alias("bucket"))
    size = F.count("*").alias("size")
    members = with_group_aggregates(
        entries, "bucket", "row", size, having=F.col("size") > 1
    )
    return members.withColumn(
        "centrality", F.sum("size").over(Window.partitionBy("row"))
    )


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    candidate_texts = bloom_join(
        texts, candidates.select(*TEXT_KEY_COLUMNS, "row"), TEXT_KEY_COLUMNS, "inner"
    )
    shingles_udf = make_text_udf(
        texts.sparkSession,
        lambda text: minhash.shingles(text).view("i8"),
        "array<long>",
    )
    return candidate_texts.dropDuplicates(["row"]).select(
        "row", "id", shingles_udf(F.col("text")).alias("set")
    )


def _generate_pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each row ``a`` with its pivots ``b``, with the ``size`` of the largest bucket that yields the pair."""
    pivot = F.min(F.struct(-F.col("centrality"), "row"))["row"].alias("b")
    pairs = with_group_aggregates(members, "bucket", "row", pivot).filter(
        F.col("row") != F.col("b")
    )
    return pairs.groupBy(F.col("row").alias("a"), "b").agg(F.max("size").alias("size"))


def _join_pair_sides(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join ``lookup`` to both sides of each pair. The join on ``b`` is salted because pivots can be hot keys."""

    def prefix_columns(side: str) -> DataFrame:
        return lookup.toDF(side, *(f"{side}_{column}" for column in lookup.columns[1:]))

    return salted_lookup_join(pairs, prefix_columns("b"), "b", spread_by="a").join(
        prefix_columns("a"), "a"
    )


def _filter_by_signature_agreement(
    pairs: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    matches = F.zip_with("a_signature", "b_signature", lambda a, b: a == b)
    match_count = F.size(F.array_remove(matches, False)).alias("equal_minima")
    size_filter = 100 * F.least("a_n", "b_n") >= minhash.percent * F.greatest(
        "a_n", "b_n"
    )
    with_signatures = _join_pair_sides(
        pairs, candidates.select("row", "n", "signature")
    ).filter(size_filter)
    rank_window = Window.partitionBy("a").orderBy(F.desc("equal_minima"), "b")
    is_best = F.row_number().over(rank_window) <= MAX_PIVOTS_TO_VERIFY
    ranked = with_signatures.select(*pairs.columns, match_count).withColumn(
        "is_best", is_best
    )
    return ranked.filter(F.col("equal_minima") >= minhash.least_agreement)


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ids of the pairs whose exact Jaccard similarity meets the threshold."""
    overlap = F.size(F.array_intersect("a_set", "b_set")).cast("long")
    total_size = F.size("a_set").cast("long") + F.size("b_set")
    verified = _join_pair_sides(pairs, shingle_sets).filter(
        (100 + minhash.percent) * overlap >= minhash.percent * total_size
    )
    return verified.select("a_id", "b_id").toDF("a", "b")


def _find_unresolved_members(
    members: DataFrame, pairs: DataFrame, candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of buckets that span components not yet compared with each other.

    ``meets`` is the smallest component id across all such buckets that contain the row.
    """
    unverified_pairs = pairs.filter(~F.col("is_best") & (F.col("size") == 2))
    pair_buckets = unverified_pairs.select(
        F.xxhash64("a", "b"), F.explode(F.array("a", "b"))
    )
    entries = (
        members.filter(F.col("size") > 2).select("bucket", "row").union(pair_buckets)
    )
    labelled = candidates.join(components.toDF("id", "component"), "id", "left")
    labelled = entries.join(
        labelled.select("row", "n", F.coalesce("component", "id").alias("component")),
        "row",
    )
    bounds = F.min("component").alias("least"), F.max("component").alias("greatest")
    unresolved = with_group_aggregates(
        labelled, "bucket", "row", *bounds, having=F.col("least") < F.col("greatest")
    )
    min_component = F.min("least").over(Window.partitionBy("row")).alias("meets")
    return unresolved.select("bucket", "row", "component", "n", min_component)


def _assign_cells(unresolved: DataFrame) -> DataFrame:
    """Assign each bucket to exactly one cell. Buckets with common members usually get the same cell."""
    labelled = with_group_aggregates(
        unresolved, "bucket", "row", F.min("meets").alias("cell")
    )
    return labelled.select("cell", "row", "component", "n").distinct()
