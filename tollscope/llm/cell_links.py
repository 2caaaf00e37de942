"""All links within cells of similar shingle sets, found exactly and without ever listing their pairs.

The members of a *cell* belong to several components. Those of the largest are *insiders* and need not meet
each other. Insiders and outsiders are each dealt into *stripes* of bounded size, and a *tile* is two stripes
in one task, which works out the overlaps by matrix products and returns only links that join components.
Most cells are a single tile, to which each set travels once.

A *crowded* cell, as of form letters, has so many outsiders that it is divided by the pigeonhole principle.
Shingles with the same holders form a *class*, and each set is sorted from rare classes to common ones. Alike
sets differ in little, so the first class that they share comes early in both (Xiao and others, "Efficient
Similarity Joins for Near Duplicate Detection", 2008). The cell thus gives way to one for each early class,
in which boilerplate pairs nobody. That is repeated with the next shared class for as long as it saves work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollscope.llm.arrays import lengths_to_offsets, concat_ranges
from tollscope.llm.skew import salted_lookup_join, with_group_aggregates
from tollscope.runtime import checkpoint

# In shingles or classes. A member weighs something beside them, so that a stripe also has few members.
STRIPE_LOAD = 1 << 20
MEMBER_LOAD = 256
# Finding the classes costs about as much as sending every set so many times.
SKEWED_CELL_STRIPES = 4
# A cell is divided only if its parts send at most this share of what it would send.
PRUNING_THRESHOLD = 0.9
MATRIX_CELLS = 1 << 22
PROBE_BATCH_SIZE = 256

MEMBER_COLUMNS = ("row", "component", "n", "load")
STRIPED_COLUMNS = ("cell", "row", "component", "n", "stripe", "partners")


@dataclass(frozen=True)
class CellSimilarityJoin:
    """Two sets are linked if their Jaccard similarity is ``percent`` or more."""

    percent: int
    stripe_load: int = STRIPE_LOAD

    def links(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Pairs of components, ``a`` and ``b``, that connect all which links within a cell connect.

        ``members`` has ``cell``, ``row``, ``component`` and the size ``n``; ``sets`` has ``row`` and ``set``.
        """
        cells = checkpoint(
            self._striped(members.withColumn("load", F.col("n") + MEMBER_LOAD))
        )
        shingles = sets.select(
            "row", F.col("set").alias("keys"), F.array_repeat(F.lit(1), F.size("set"))
        )
        loaded = (
            cells.filter(~F.col("crowded"))
            .select(*STRIPED_COLUMNS)
            .join(shingles, "row")
        )
        crowded = cells.filter("crowded")
        if crowded.count():
            classes = checkpoint(
                _explode_shared_classes(sets.join(crowded, "row", "left_semi"))
            )
            listed = classes.groupBy("row").agg(
                F.collect_list(F.struct("key", "weight")).alias("listed")
            )
            compact = checkpoint(
                listed.select("row", F.col("listed.key").alias("keys"), "listed.weight")
            )
            loads = compact.select("row", (F.size("keys") + MEMBER_LOAD).alias("load"))
            parts = self._divided(
                crowded.select("cell", "row", "component", "n").join(loads, "row"),
                classes,
            )
            loaded = loaded.union(reduce(DataFrame.union, parts).join(compact, "row"))
        return self._search_tiles(loaded.toDF(*loaded.columns[:-1], "weights"))

    def _striped(self, members: DataFrame) -> DataFrame:
        """The members of cells with several components. Each must meet the stripes below ``partners``."""
        parts = members.groupBy("cell", "component").agg(
            F.sum("load").alias("load"), F.min("n").alias("n")
        )
        outside = F.sum("load") - F.max("load")
        # Few outsiders are cheap to copy, so the insiders then spread over many small tiles.
        inner_load = F.least(
            F.greatest(outside, F.lit(self.stripe_load / 32)), F.lit(self.stripe_load)
        )
        cells = parts.groupBy("cell").agg(
            F.max(F.struct("load", "component"))["component"].alias("largest"),
            F.ceil(F.max("load") / inner_load).alias("inner"),
            F.ceil(outside / self.stripe_load).alias("outer"),
            F.min("n").alias("smallest"),
        )
        inner = F.col("inner")
        outer = F.col("outer")
        lot = F.xxhash64("cell", "row")
        is_inside = F.col("component") == F.col("largest")
        layout = {
            "stripe": F.when(is_inside, outer + F.pmod(lot, inner)).otherwise(
                F.pmod(lot, outer)
            ),
            "partners": F.when(is_inside, outer).otherwise(outer + inner),
            "cost": F.col("load")
            * F.when(is_inside, outer).otherwise(outer + inner - 1).cast("double"),
            "crowded": outer > SKEWED_CELL_STRIPES,
        }
        return salted_lookup_join(
            members, cells.filter(outer > 0), "cell", spread_by="row"
        ).withColumns(layout)

    def _divided(self, members: DataFrame, classes: DataFrame) -> Iterator[DataFrame]:
        """Every member has ``matched`` the classes that lead to its cell, with ``remaining`` after them."""
        progress = {"matched": F.lit(0).cast("long"), "remaining": F.col("n")}
        cells = checkpoint(self._striped(members.withColumns(progress)))
        while (crowded := cells.filter("crowded")).count():
            parts = checkpoint(self._striped(self._by_next_class(crowded, classes)))
            allowed = crowded.select(
                F.col("cell").alias("whole"), F.col("cost") * PRUNING_THRESHOLD
            )
            balance = allowed.union(parts.select("whole", -F.col("cost"))).toDF(
                "whole", "saved"
            )
            savings = checkpoint(
                balance.groupBy("whole").agg(F.sum("saved").alias("saved"))
            )
            undivided = savings.filter(F.col("saved") < 0).select(
                F.col("whole").alias("cell")
            )
            yield cells.filter(~F.col("crowded")).select(*STRIPED_COLUMNS)
            yield salted_lookup_join(
                crowded, undivided, "cell", spread_by="row"
            ).select(*STRIPED_COLUMNS)
            cells = checkpoint(
                salted_lookup_join(
                    parts, savings.filter(F.col("saved") >= 0), "whole", spread_by="row"
                )
            )
        yield cells.select(*STRIPED_COLUMNS)

    def _by_next_class(self, members: DataFrame, classes: DataFrame) -> DataFrame:
        """A cell for each class that alike sets can share next, and one for sets that share no more."""
        following = members.join(classes, "row").filter(
            F.col("left") <= F.col("remaining")
        )
        ended = members.withColumns(
            {"key": F.lit(None), "weight": F.lit(0), "left": F.lit(0)}
        )
        most = F.col("matched") + F.col("left")
        in_reach = self._suffices(most, F.col("n") + F.greatest("smallest", most))
        return (
            following.unionByName(ended)
            .filter(in_reach)
            .select(
                *MEMBER_COLUMNS,
                F.col("cell").alias("whole"),
                F.xxhash64("cell", "key").alias("cell"),
                (F.col("matched") + F.col("weight")).alias("matched"),
                (F.col("left") - F.col("weight")).alias("remaining"),
            )
        )

    def _suffices(self, overlap, summed_sizes):
        """Works on columns and on NumPy arrays alike."""
        return (100 + self.percent) * overlap >= self.percent * summed_sizes

    def _search_tiles(self, members: DataFrame) -> DataFrame:
        partners = F.array_remove(
            F.sequence(F.lit(0), F.col("partners") - 1), F.col("stripe")
        )
        tiles = members.withColumn("partner", F.explode(partners)).select(
            "cell",
            F.least("stripe", "partner").alias("lower"),
            F.greatest("stripe", "partner").alias("upper"),
            (F.col("stripe") < F.col("partner")).alias("seeks"),
            *("component", "n", "keys", "weights"),
        )

        def search(tile: pa.Table) -> pa.Table:
            return self._links_in(tile)

        return tiles.groupBy("cell", "lower", "upper").applyInArrow(
            search, "a long, b long"
        )

    def _links_in(self, tile: pa.Table) -> pa.Table:
        components = tile["component"].to_numpy()
        sizes = tile["n"].to_numpy()
        merged = components.copy()
        for seeker, overlaps in _compute_overlaps(tile):
            linked = merged[
                self._suffices(overlaps, sizes + sizes[seeker])
                & (merged != merged[seeker])
            ]
            if len(linked):
                merged[np.isin(merged, linked)] = merged[seeker]
        return pa.table({"a": components, "b": merged}).filter(components != merged)


def _explode_shared_classes(sets: DataFrame) -> DataFrame:
    """Per ``row``, the ``key`` and ``weight`` of each shared class, and the weight ``left`` from it on."""
    entries = sets.select("row", F.explode("set").alias("shingle"))
    totals = F.count("*").alias("holders"), F.bit_xor(F.xxhash64("row")).alias("key")
    shared = with_group_aggregates(
        entries, "shingle", "row", *totals, having=F.col("holders") > 1
    )
    classes = (
        shared.repartition("row")
        .groupBy("row", "holders", "key")
        .agg(F.count("*").alias("weight"))
    )
    left = F.sum("weight").over(
        Window.partitionBy("row").orderBy(F.desc("holders"), F.desc("key"))
    )
    return classes.select("row", "key", F.col("weight").cast("int"), left.alias("left"))


def _compute_overlaps(tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """For each member that seeks, its overlap with every member.

    The keys that most members hold are columns of a matrix. The others are counted through their holders.
    """
    firsts = lengths_to_offsets(pc.list_value_length(tile["keys"]).to_numpy())
    owners = np.repeat(np.arange(len(tile)), np.diff(firsts))
    codes, keys = pd.factorize(pc.list_flatten(tile["keys"]).to_numpy())
    counts = np.bincount(codes)
    weights = np.empty(len(keys))
    weights[codes] = pc.list_flatten(tile["weights"]).to_numpy()
    holders = owners[codes.argsort()]
    first_holders = lengths_to_offsets(counts)
    common = np.argsort(-counts)[
        : min(MATRIX_CELLS // len(tile), np.sum(counts > max(len(tile) / 64, 1)))
    ]
    matrix = np.zeros((len(tile), len(common)))
    columns = np.arange(len(common)).repeat(counts[common])
    matrix[holders[concat_ranges(first_holders[common], counts[common])], columns] = 1
    counts[common] = 0
    seekers = np.flatnonzero(tile["seeks"].to_numpy())
    for some in np.split(
        seekers, range(PROBE_BATCH_SIZE, len(seekers), PROBE_BATCH_SIZE)
    ):
        for seeker, in_matrix in zip(some, (matrix[some] * weights[common]) @ matrix.T):
            own = codes[firsts[seeker] : firsts[seeker + 1]]
            others = holders[concat_ranges(first_holders[own], counts[own])]
            yield seeker, in_matrix + np.bincount(
                others, weights[own].repeat(counts[own]), len(tile)
            )
