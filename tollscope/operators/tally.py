"""Grouped aggregations that can share a single scan of the trips."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollscope.functions.numeric import coalesce_zero
from tollscope.runtime import checkpoint

Transform = Callable[[DataFrame], DataFrame]


class Total(NamedTuple):
    """A mergeable aggregate: ``aggregate`` computes partial results from ``value`` and ``merge`` combines them."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column], Column]


@dataclass(frozen=True, eq=False)
class AggregationSpec:
    """An aggregation that filters by ``where``, groups by ``keys`` and computes conditional ``counts`` and ``means``.

    ``finish`` transforms those aggregates, and any additional ``totals``, into the result table.
    """

    where: Column
    keys: Mapping[str, Column]
    counts: Mapping[str, Column] = field(default_factory=dict)
    means: Mapping[str, Column] = field(default_factory=dict)
    totals: Mapping[str, Total] = field(default_factory=dict)
    finish: Transform = lambda df: df

    def only(self, condition: Column) -> AggregationSpec:
        return replace(self, where=self.where & condition)

    def then(self, transform: Transform) -> AggregationSpec:
        return replace(self, finish=lambda df: transform(self.finish(df)))

    def of(self, trips: DataFrame) -> DataFrame:
        grouped = trips.filter(self.where).groupBy(*alias_columns(self.keys))
        counts = [
            F.count_if(condition).alias(name) for name, condition in self.counts.items()
        ]
        means = [F.avg(value).alias(name) for name, value in self.means.items()]
        totals = [
            total.aggregate(total.value).alias(name)
            for name, total in self.totals.items()
        ]
        return self.finish(grouped.agg(*counts, *means, *totals))


def aggregate_in_single_scan(
    trips: DataFrame, specs: Sequence[AggregationSpec]
) -> list[DataFrame]:
    """Compute the equivalent of ``spec.of(trips)`` for each spec in a single scan.

    Partial aggregates are grouped by the union of all keys, then rolled up for each spec. Only combine specs
    with correlated keys, such as month, date and hour; a key name must mean the same in every spec.
    """
    if len(specs) == 1:
        return [specs[0].of(trips)]
    keys = {name: key for spec in specs for name, key in spec.keys.items()}
    specs_by_alias = {f"tally_{index}": spec for index, spec in enumerate(specs)}
    partial_aggs = [
        _build_partial_aggregates(spec).alias(alias)
        for alias, spec in specs_by_alias.items()
    ]
    partials = checkpoint(trips.groupBy(*alias_columns(keys)).agg(*partial_aggs))
    return [
        _merge_partial_aggregates(spec, partials.select(*spec.keys, f"{alias}.*"))
        for alias, spec in specs_by_alias.items()
    ]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _build_partial_aggregates(spec: AggregationSpec) -> Column:
    aggs = {"tallied": F.count_if(spec.where)}
    aggs |= {
        name: F.count_if(spec.where & condition)
        for name, condition in spec.counts.items()
    }
    for name, value in spec.means.items():
        filtered_value = F.when(spec.where, value)
        aggs |= {
            f"{name}_sum": F.sum(filtered_value),
            f"{name}_count": F.count(filtered_value),
        }
    aggs |= {
        name: total.aggregate(F.when(spec.where, total.value))
        for name, total in spec.totals.items()
    }
    return F.struct(*alias_columns(aggs))


def _merge_partial_aggregates(spec: AggregationSpec, partials: DataFrame) -> DataFrame:
    counts = [coalesce_zero(F.sum(name)).alias(name) for name in spec.counts]
    means = [
        F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
        for name in spec.means
    ]
    totals = [
        total.merge(F.col(name)).alias(name) for name, total in spec.totals.items()
    ]
    return spec.finish(
        partials.filter("tallied > 0").groupBy(*spec.keys).agg(*counts, *means, *totals)
    )
