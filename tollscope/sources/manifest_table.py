"""Partitioned Parquet with a manifest, so that incremental jobs can be interrupted and rerun safely.

Overwriting partitions in place is not atomic, and leaves stale rows behind when the new version of
a partition is empty. Here every write (a load) goes to its own directory, and becomes visible only
once it is committed to a small manifest::

    load=1/year=2024/part-...parquet
    load=2/year=2024/part-...parquet
    _manifests/000000002.json     {"partitions": {"2024": [2]}, "notes": {...}}
    _manifests/latest             2, or an older version if a job stopped before updating this pointer

Each load is committed atomically. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollscope.runtime import checkpoint, collect_small, create_small_dataframe
from tollscope.schemas import to_ddl
from tollscope.sources.storage import StoragePath

LOAD_COLUMN = "load"
LATEST = "latest"
# Key in the manifest notes for the tier of each appended directory above tier 0, by partition and load.
TIERS = "tiers"
FOLDERS_PER_TIER = 4
# A directory of this size is at least tier 1; the threshold grows FOLDERS_PER_TIER times with each tier.
TIER_BYTES = 4 << 20


class Manifest(NamedTuple):
    """The latest load ID, the loads that make up each partition, and the writer's metadata (``notes``)."""

    load: int
    partitions: dict[str, list[int]]
    notes: dict[str, Any]


class _CompactionPlan(NamedTuple):
    """The tier of a partition's next directory, the loads to compact into it, and the retained loads' tiers."""

    tier: int
    absorbed: list[int]
    staying: dict[int, int]

    @classmethod
    def of(
        cls, sizes: Mapping[int, int], recorded_tiers: Mapping[str, int]
    ) -> _CompactionPlan:
        """Build a plan from load sizes in bytes. Large directories skip lower tiers and can fill a higher one."""
        tiers = {
            load: max(recorded_tiers.get(str(load), 0), _get_tier_for_size(size))
            for load, size in sizes.items()
        }
        tier_counts = Counter(tiers.values())
        max_full_tier = max(
            (
                tier
                for tier, num_dirs in tier_counts.items()
                if num_dirs >= FOLDERS_PER_TIER
            ),
            default=0,
        )
        tier = next(
            tier
            for tier in count(max_full_tier)
            if tier_counts[tier] + 1 < FOLDERS_PER_TIER
        )
        retained = {
            load: load_tier for load, load_tier in tiers.items() if load_tier >= tier
        }
        return cls(tier, [load for load in sizes if load not in retained], retained)


def _get_tier_for_size(size: int) -> int:
    return next(tier for tier in count() if size < TIER_BYTES * FOLDERS_PER_TIER**tier)


def format_partition_name(*values: object) -> str:
    return "/".join(map(str, values))


class ManifestTable:
    """A manifest-backed table. ``partition_by`` values must be non-null simple strings, integers or dates."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.path = StoragePath(spark, path)
        self.columns = dict(columns)
        self.partition_by = list(partition_by)
        self._manifests = self.path / "_manifests"

    def manifest(self) -> Manifest:
        return self._current()[1]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (default: all), without listing other directories."""
        active = self.manifest().partitions
        return self._read(
            {
                name: active[name]
                for name in active
                if partitions is None or name in partitions
            }
        )

    def stage(self, rows: DataFrame) -> int:
        """Write ``rows`` as an uncommitted load, invisible to readers, and return its load ID."""
        load = self.manifest().load + 1
        while self._folder(load).exists():
            load += 1
        writer = rows.select(*self.columns).write.partitionBy(*self.partition_by)
        writer.parquet(str(self._folder(load)), compression="snappy")
        return load

    def commit(
        self,
        load: int,
        replaces: Iterable[str] = (),
        extends: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit a staged load and ``notes``, overwriting ``replaces`` and appending to ``extends``."""
        active = self.manifest().partitions
        staged = {name for _, name in self._stored(load)}
        updates = {name: [load] if name in staged else [] for name in replaces}
        updates |= {
            name: [*active.get(name, []), load] for name in staged.intersection(extends)
        }
        self._record(load, updates, notes or {})

    def append(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        sort_by: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Append ``rows``, which must belong to ``partitions``, with size-tiered compaction of those partitions.

        A new directory starts at tier 0. If it would fill its tier, it is merged with that tier's directories
        and promoted, which can cascade. After n appends, a partition has at most ``FOLDERS_PER_TIER - 1``
        directories for each digit of n in base ``FOLDERS_PER_TIER``, and a row has been rewritten once per
        tier. The append and compaction share one write and one commit.

        A large directory, such as one from a backfill or :meth:`compact`, is tiered by its size, so small
        batches of late-arriving rows never rewrite it. If such directories fill a tier, the next append
        merges them.
        """
        _, active, current_notes = self.manifest()
        tiers = current_notes.get(TIERS, {})
        sizes = {
            name: {n: self._folder(n, name).size() for n in active.get(name, [])}
            for name in partitions
        }
        plans = {
            name: _CompactionPlan.of(sizes[name], tiers.get(name, {}))
            for name in partitions
        }
        to_compact_df = self._read(
            {name: plan.absorbed for name, plan in plans.items()}
        )
        merged_df = (
            rows.select(*self.columns)
            .union(to_compact_df)
            .hint("rebalance", *self.partition_by)
        )
        load = self.stage(merged_df.sortWithinPartitions(*self.partition_by, *sort_by))
        layouts = {
            name: plans[name].staying | {load: plans[name].tier}
            for _, name in self._stored(load)
        }
        tiers |= {
            name: {n: tier for n, tier in layout.items() if tier}
            for name, layout in layouts.items()
        }
        updates = {name: list(layout) for name, layout in layouts.items()}
        self._record(load, updates, {TIERS: tiers, **(notes or {})})

    def partitions_of(self, rows: DataFrame) -> set[str]:
        names_df = (
            rows.select(*self.partition_by)
            .distinct()
            .select(F.concat_ws("/", *self.partition_by))
        )
        return {name for (name,) in collect_small(names_df, "partitions")}

    def merge(
        self,
        changes_df: DataFrame,
        merge_func: Callable[[DataFrame], DataFrame],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Rewrite the partitions in ``changes_df`` by applying ``merge_func`` to their existing and new rows."""
        changes_df = checkpoint(changes_df.select(*self.columns))
        affected_partitions = self.partitions_of(changes_df)
        self._rewrite(
            affected_partitions,
            merge_func(self.read(affected_partitions).unionByName(changes_df)),
            notes,
        )

    def compact(self, max_loads: int = 1) -> None:
        """Compact the small files of partitions with more than ``max_loads`` loads. The rows are unchanged."""
        fragmented = {
            name
            for name, loads in self.manifest().partitions.items()
            if len(loads) > max_loads
        }
        if fragmented:
            self._rewrite(fragmented, self.read(fragmented))

    def superseded_folders(self) -> list[str]:
        """List the partition directories the current manifest no longer references, for a retention job to expire."""
        manifest = self.manifest()
        return [
            str(self._folder(load, name))
            for load, name in sorted(self._stored("*"))
            if load <= manifest.load and load not in manifest.partitions.get(name, ())
        ]

    def _read(self, loads: Mapping[str, list[int]]) -> DataFrame:
        paths = sorted(
            str(self._folder(load, name)) for name in loads for load in loads[name]
        )
        if not paths:
            return create_small_dataframe(self.spark, [], self.columns)
        reader = self.spark.read.schema(
            to_ddl(self.columns | {LOAD_COLUMN: "int"})
        ).option("basePath", str(self.path))
        return reader.parquet(*paths).select(*self.columns)

    def _record(
        self, load: int, updates: dict[str, list[int]], notes: Mapping[str, Any]
    ) -> None:
        version, current = self._current()
        if load <= current.load:
            raise RuntimeError(
                f"Another job wrote to {self.path} after load {load} was staged"
            )
        manifest = Manifest(
            load, current.partitions | updates, current.notes | dict(notes)
        )
        self._manifest_file(version + 1).create_atomically(
            json.dumps(manifest._asdict())
        )
        (self._manifests / LATEST).publish(str(version + 1))

    def _current(self) -> tuple[int, Manifest]:
        """Return the latest version and its manifest. Manifests are listed only if the pointer file is missing."""
        if (pointer_file := self._manifests / LATEST).exists():
            version = int(pointer_file.read_text())
        else:
            latest_file = self._manifests.last("*.json")
            version = int(latest_file.name.partition(".")[0]) if latest_file else 0
        while self._manifest_file(version + 1).exists():
            version += 1
        if not version:
            return 0, Manifest(0, {}, {})
        return version, Manifest(**json.loads(self._manifest_file(version).read_text()))

    def _manifest_file(self, version: int) -> StoragePath:
        return self._manifests / f"{version:09d}.json"

    def _stored(self, load: int | str) -> Iterator[tuple[int, str]]:
        """Yield the load ID and partition name of each data directory in ``load``, or in all loads for ``*``."""
        depth = 1 + len(self.partition_by)
        for partition_dir in self.path.glob(
            "/".join([f"{LOAD_COLUMN}={load}", *["*=*"] * (depth - 1)])
        ):
            load_id, *values = (
                segment.partition("=")[2]
                for segment in str(partition_dir).split("/")[-depth:]
            )
            yield int(load_id), format_partition_name(*values)

    def _rewrite(
        self,
        partitions: set[str],
        rows: DataFrame,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        self.commit(
            self.stage(rows.hint("rebalance", *self.partition_by)),
            replaces=partitions,
            notes=notes,
        )

    def _folder(self, load: int, partition: str | None = None) -> StoragePath:
        values = [load, *partition.split("/")] if partition else [load]
        return self.path / "/".join(
            map("{}={}".format, [LOAD_COLUMN, *self.partition_by], values)
        )
