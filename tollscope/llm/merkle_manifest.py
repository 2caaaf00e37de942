"""Merkle manifest of a dataset: one root hash covering all rows, plus a short inclusion proof per row.

Every row is a leaf. The leaves of a group, such as a language, form a tree rooted at its *subroot*, and the
subroots form a tree rooted at the *root*. A parent is the SHA-256 of its children's hex-encoded hashes.

Levels are built bottom-up and stored as node rows that reference their parents. A recursive CTE then
traverses from each leaf to the root. Each step emits one row with that level's siblings and hashes them with
the running hash, which starts as the leaf's presented hash. Accumulating the whole proof across steps would
shuffle it once per level.

Near the root, all leaves join to the same few nodes. To avoid skew, the join is salted: leaves are bucketed
into *lanes* and each node is replicated to every lane below it, so no join key or task receives more than a
small fraction of the leaves.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollscope.llm.corpus import doc_id
from tollscope.llm.skew import salted_lookup_join, with_group_aggregates
from tollscope.operators.bloom import bloom_join
from tollscope.runtime import checkpoint, new_scratch_path

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 8
HASH_BYTES = 32
# The low bits of a node id encode its level. Levels above the subroots are numbered from TOP_LEVEL.
TOP_LEVEL = 64
LEVELS = 2 * TOP_LEVEL
CHILDREN_PER_TASK = 1 << 15
LANE_LEAVES = 64
LANES = 1 << 16

NODE_SCHEMA = """node long, parent long, slot int, hash binary, children binary, is_subroot boolean,
first_leaf long, last_leaf long, doc_id long, presented binary, kind string"""

# LIMIT ALL disables Spark's row limit for recursive CTEs.
PROOF_PATH_SQL = """
WITH RECURSIVE climb (first_leaf, step, parent, next_slot, folded, slot, siblings, subroot) AS (
    SELECT first_leaf, 0, parent, slot, presented, int(NULL), binary(NULL), if(is_subroot, hash, NULL)
    FROM {leaves}
    UNION ALL
    SELECT /*+ MERGE(above) */
        climb.first_leaf, step + 1, above.parent, above.slot,
        unhex(sha2(lower(hex(overlay(children PLACING folded FROM {size} * next_slot + 1))), 256)),
        next_slot,
        overlay(children PLACING X'' FROM {size} * next_slot + 1 FOR {size}),
        above.subroot
    FROM climb
    JOIN {branches} AS above
        ON above.node = climb.parent AND above.lane = climb.first_leaf DIV {lane_leaves} % {lanes}
)
SELECT * FROM climb LIMIT ALL
"""


def leaf_hash(*fields: Column | str) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    values = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(F.concat(*(F.coalesce(value, F.lit("-")) for value in prefixed)), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a :func:`leaf_hash` and its ``proof``.

    This lets consumers verify rows against a published root without access to the manifest.
    An empty proof returns the leaf itself. Returns null if the leaf, proof, a level or a sibling is null,
    if a sibling has the wrong length, or if a slot is out of range.
    """

    def hash_parent(child: Column, level: Column) -> Column:
        slot, siblings = level["slot"], level["siblings"]
        is_valid = (
            slot.between(0, F.size(siblings))
            & child.isNotNull()
            & F.forall(siblings, _is_digest)
        )
        return F.when(
            is_valid,
            F.sha2(F.array_join(F.array_insert(siblings, slot + 1, child), ""), 256),
        )

    return F.aggregate(proof, leaf, hash_parent)


class MerkleManifest:
    """A Merkle tree backed by the node rows that :meth:`build` wrote to ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.nodes = spark.read.schema(NODE_SCHEMA).parquet(path)
        self.leaves = self.nodes.filter(F.col("kind") == "leaf")

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        presented: Column | None = None,
        fields: Sequence[str] = FIELDS,
        group_by: str = "lang",
        arity: int = ARITY,
    ) -> MerkleManifest:
        """Write the manifest of ``documents`` to a new directory, by default in the shared scratch space.

        Groups are sorted by their UTF-8 bytes and leaves within a group by ``doc_id``, ascending with nulls
        first and ties broken by hash. Until a tree has a single root, every ``arity`` nodes get a parent, as
        does any remainder, even a single node. If a second version of each row is available, pass its
        :func:`leaf_hash` as ``presented`` to save a scan and a join in :meth:`verify`.

        Null and empty fields hash differently, and long texts are not truncated. Each duplicate row gets its
        own leaf. Other columns are ignored. An empty table has no nodes and no root.
        """
        if arity < 2:
            raise ValueError("arity must be at least 2")
        spark = documents.sparkSession
        path = path or new_scratch_path(spark)
        group = F.struct(F.col(group_by).cast("string").cast("binary")).alias("group")
        row_hash = F.unhex(leaf_hash(*fields))
        presented_hash = row_hash if presented is None else F.unhex(presented)
        hashed = checkpoint(
            documents.select(
                doc_id(),
                group,
                row_hash.alias("hash"),
                presented_hash.alias("presented"),
            )
        )
        group_trees = _build_trees(_build_leaves(hashed), arity)
        subroots = group_trees.filter(F.col("width") == 1)
        top_cols = {
            "level": F.lit(TOP_LEVEL),
            "base": F.lit(0).cast("long"),
            "width": F.lit(subroots.count()),
        }
        top_tree = _build_trees(
            _with_global_index(subroots, ["first_leaf"], "position").withColumns(
                top_cols
            ),
            arity,
        )
        nodes = group_trees.filter(F.col("width") > 1).unionByName(top_tree)
        _with_parent_links(nodes, arity).write.partitionBy("kind").parquet(path)
        return cls(spark, path)

    def root(self) -> str | None:
        root_rows = (
            self.nodes.filter(F.col("parent").isNull())
            .select(_to_hex("hash"))
            .collect()
        )
        return root_rows[0][0] if root_rows else None

    def verify(
        self, copy: DataFrame | None = None, fields: Sequence[str] = FIELDS
    ) -> DataFrame:
        """Build an inclusion proof for every leaf and verify it against the root.

        Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded_root`` and ``verified``.
        For each level from the leaf up, the proof lists the ``siblings`` from left to right and the leaf's
        ``slot`` among them; it is empty for a single-row dataset. ``folded_root`` is the root recomputed from
        the presented hash and these siblings, and ``verified`` is true if it equals ``root``.

        If a ``copy`` of the dataset is given, the presented hash is the leaf's own hash when a row of the copy
        matches it, otherwise the smallest hash among rows with the same id. If there is no such row,
        ``folded_root`` is null.
        """
        leaves = (
            self.leaves
            if copy is None
            else checkpoint(self._presented_by(copy, fields))
        )
        return self._proofs(leaves, self._branches())

    def prove(self, selected_docs: DataFrame) -> DataFrame:
        """Like :meth:`verify`, but only for leaves whose ``doc_id`` is in ``selected_docs``.

        Ids are deduplicated, a null id selects the leaves without an id, and unknown ids produce no rows.
        Only nodes in the lanes of the selected leaves are passed to the recursive query.
        """
        ids = selected_docs.select(doc_id()).distinct()
        leaves = checkpoint(bloom_join(self.leaves, ids, ["doc_id"], "left_semi"))
        lanes = leaves.select(
            (F.expr(f"first_leaf DIV {LANE_LEAVES}") % LANES).alias("lane")
        ).distinct()
        return self._proofs(
            leaves,
            checkpoint(bloom_join(self._branches(), lanes, ["lane"], "left_semi")),
        )

    def unlisted(self, copy: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
        """Return ``doc_id``, ``leaf`` and ``surplus`` count of rows that ``copy`` has in excess of the manifest."""
        actual = copy.select(
            doc_id(), leaf_hash(*fields).alias("leaf"), F.lit(1).alias("surplus")
        )
        expected = self.leaves.select("doc_id", _to_hex("hash"), F.lit(-1))
        count_diffs = (
            actual.union(expected)
            .groupBy("doc_id", "leaf")
            .agg(F.sum("surplus").alias("surplus"))
        )
        return count_diffs.filter(F.col("surplus") > 0)

    def _proofs(self, leaves: DataFrame, branches: DataFrame) -> DataFrame:
        final_hash = F.when(F.col("parent").isNull(), F.col("folded")).alias("folded")
        paths = _build_proof_paths(leaves, branches)
        steps = paths.select(
            "first_leaf", "step", "slot", "siblings", "subroot", final_hash
        )
        parts = steps.unionByName(
            leaves.select("first_leaf", "doc_id", "hash"), allowMissingColumns=True
        )
        parts = parts.withColumn("lane", F.expr(f"first_leaf DIV {LANE_LEAVES}"))
        # Adjacent leaves share most of their siblings, so sorting first improves shuffle compression.
        partitioned = parts.sortWithinPartitions("step", "first_leaf").repartition(
            "lane"
        )
        level = F.when(F.col("step") > 0, F.struct("step", "slot", "siblings"))
        proofs = partitioned.groupBy("lane", "first_leaf").agg(
            *(
                F.max(name).alias(name)
                for name in ("doc_id", "hash", "subroot", "folded")
            ),
            F.sort_array(F.collect_list(level)).alias("levels"),
        )
        root = F.lit(self.root()).cast("string")
        folded_root = _to_hex("folded")
        return proofs.select(
            "doc_id",
            _to_hex("hash").alias("leaf"),
            _to_hex("subroot").alias("subroot"),
            root.alias("root"),
            F.transform("levels", _proof_level).alias("proof"),
            folded_root.alias("folded_root"),
            folded_root.eqNullSafe(root).alias("verified"),
        )

    def _presented_by(self, copy: DataFrame, fields: Sequence[str]) -> DataFrame:
        hashed = copy.select(
            F.struct(doc_id()).alias("id"), F.unhex(leaf_hash(*fields)).alias("hash")
        )
        rows = checkpoint(hashed.distinct())
        distinct_hashes = rows.select("hash", F.col("hash").alias("intact")).distinct()
        min_hash_by_id = rows.groupBy("id").agg(F.min("hash").alias("namesake"))
        leaves = self.leaves.withColumn("id", F.struct("doc_id"))
        for lookup, join_key in ((distinct_hashes, "hash"), (min_hash_by_id, "id")):
            leaves = salted_lookup_join(
                leaves, lookup, join_key, spread_by="first_leaf", how="left"
            )
        return leaves.withColumn("presented", F.coalesce("intact", "namesake"))

    def _branches(self) -> DataFrame:
        """Return the internal nodes, each replicated once per lane below it."""
        first, last = (
            F.expr(f"{bound} DIV {LANE_LEAVES}")
            for bound in ("first_leaf", "last_leaf")
        )
        lanes = F.transform(
            F.sequence(first, F.least(last, first + LANES - 1)),
            lambda lane: lane % LANES,
        )
        subroot = F.when(F.col("is_subroot"), F.col("hash")).alias("subroot")
        branches = self.nodes.filter(F.col("kind") == "branch").withColumn(
            "lane", F.explode(lanes)
        )
        return branches.select("node", "parent", "slot", "children", subroot, "lane")


def _build_proof_paths(leaves: DataFrame, branches: DataFrame) -> DataFrame:
    return leaves.sparkSession.sql(
        PROOF_PATH_SQL,
        leaves=leaves,
        branches=branches,
        size=HASH_BYTES,
        lane_leaves=LANE_LEAVES,
        lanes=LANES,
    )


def _with_global_index(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a 0-based global row index by numbering each range partition and adding its cumulative offset."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    index_cols = {"part": F.spark_partition_id(), name: F.monotonically_increasing_id()}
    indexed = checkpoint(ordered.withColumns(index_cols))
    partition_stats = indexed.groupBy("part").agg(
        F.count("*").alias("rows"), F.min(name).alias("lowest")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    # One row per partition, so this is small enough to broadcast.
    offsets = F.broadcast(
        partition_stats.select(
            "part", (preceding_rows - F.col("lowest")).alias("shift")
        )
    )
    return (
        indexed.join(offsets, "part")
        .withColumn(name, F.col(name) + F.col("shift"))
        .drop("part", "shift")
    )


def _build_leaves(hashed: DataFrame) -> DataFrame:
    """Build the leaf nodes. ``base`` (first leaf index) identifies a tree; ``width`` is a level's node count."""
    indexed = _with_global_index(hashed, ["group", "doc_id", "hash"], "first_leaf")
    tree_aggs = F.min("first_leaf").alias("base"), F.count("*").alias("width")
    with_tree_stats = with_group_aggregates(
        indexed, "group", "first_leaf", *tree_aggs
    ).drop("group")
    position = F.col("first_leaf") - F.col("base")
    leaves = with_tree_stats.withColumns(
        {"last_leaf": F.col("first_leaf"), "position": position, "level": F.lit(0)}
    )
    return leaves.withColumns(
        {"node": _node_id(position, F.lit(0)), "children": F.lit(None).cast("binary")}
    )


def _build_trees(bottom_level: DataFrame, arity: int) -> DataFrame:
    """Return the nodes of ``bottom_level`` and all their ancestors, up to the root of each tree."""
    levels = [checkpoint(bottom_level)]
    max_width, num_nodes = (
        levels[0].agg(F.coalesce(F.max("width"), F.lit(0)), F.count("*")).first()
    )
    while max_width > 1:
        parents = _build_parent_level(levels[-1].filter(F.col("width") > 1), arity)
        levels.append(checkpoint(parents.coalesce(num_nodes // CHILDREN_PER_TASK + 1)))
        max_width = -(-max_width // arity)
        num_nodes = num_nodes // arity
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), levels)


def _build_parent_level(level: DataFrame, arity: int) -> DataFrame:
    parent_position = F.expr(f"position DIV {arity}").alias("position")
    child_hashes = F.sort_array(F.collect_list(F.struct("first_leaf", "hash")))["hash"]
    children = F.array_join(F.transform(child_hashes, _to_hex), "")
    parents = level.groupBy("base", parent_position).agg(
        F.unhex(F.sha2(children, 256)).alias("hash"),
        F.unhex(children).alias("children"),
        F.min("first_leaf").alias("first_leaf"),
        F.max("last_leaf").alias("last_leaf"),
        (F.max("level") + 1).alias("level"),
        F.expr(f"(max(width) + {arity - 1}) DIV {arity}").alias("width"),
    )
    return parents.withColumn("node", _node_id(F.col("position"), F.col("level")))


def _with_parent_links(nodes: DataFrame, arity: int) -> DataFrame:
    parent = _node_id(F.expr(f"position DIV {arity}"), F.col("level") + 1)
    link_cols = {
        "parent": F.when(F.col("width") > 1, parent),
        "slot": (F.col("position") % arity).cast("int"),
        "is_subroot": F.col("level") == TOP_LEVEL,
        "kind": F.when(F.col("children").isNull(), "leaf").otherwise("branch"),
    }
    return nodes.withColumns(link_cols).drop("base", "position", "level", "width")


def _node_id(position: Column, level: Column) -> Column:
    return (F.col("base") + position) * LEVELS + level


def _to_hex(digests: Column | str) -> Column:
    return F.lower(F.hex(digests))


def _is_digest(text: Column) -> Column:
    return F.length(text) == 2 * HASH_BYTES


def _proof_level(level: Column) -> Column:
    def get_sibling(_: Column, index: Column) -> Column:
        return _to_hex(
            F.substring(level["siblings"], index * HASH_BYTES + 1, HASH_BYTES)
        )

    placeholders = F.array_repeat(
        F.lit(0), (F.length(level["siblings"]) / HASH_BYTES).cast("int")
    )
    return F.struct(
        level["slot"].alias("slot"),
        F.transform(placeholders, get_sibling).alias("siblings"),
    )
