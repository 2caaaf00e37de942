"""Surcharge revenue aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollscope.functions import ColumnOrName
from tollscope.functions.numeric import coalesce_zero, sum_cents, sum_money, to_dollars
from tollscope.functions.trips import has, is_surcharge_paid, surcharge_collected
from tollscope.operators.tally import AggregationSpec, Total
from tollscope.schemas import SURCHARGE_COLUMN


def revenue_by(trips: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute the paid trip count and the surcharge revenue, gross and net of refunds, per group."""
    revenue_aggs = [
        sum_money(amount).alias(name)
        for name, amount in _build_revenue_columns().items()
    ]
    return trips.groupBy(*keys).agg(
        F.count_if(is_surcharge_paid()).alias("paid_trips"), *revenue_aggs
    )


def build_revenue_agg_spec() -> AggregationSpec:
    """Build the single-row aggregation equivalent to ``revenue_by`` with no grouping keys."""
    return AggregationSpec(
        where=F.lit(True),
        keys={},
        counts={"paid_trips": is_surcharge_paid()},
        totals={
            name: Total(amount, sum_cents, F.sum)
            for name, amount in _build_revenue_columns().items()
        },
        finish=lambda df: df.withColumns(
            {name: to_dollars(coalesce_zero(name)) for name in _build_revenue_columns()}
        ),
    )


def compute_yearly_revenue(trips: DataFrame) -> DataFrame:
    dated_trips = trips.filter(has("pickup_datetime"))
    return revenue_by(
        dated_trips, "taxi_type", F.year("pickup_datetime").alias("pickup_year")
    )


def _build_revenue_columns() -> dict[str, Column]:
    return {
        "gross_revenue": surcharge_collected(),
        "net_revenue": F.col(SURCHARGE_COLUMN),
    }
