"""Impute an unpublished December as a weighted blend of earlier Decembers. Actual data takes precedence."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollscope.functions.numeric import coalesce_zero, sum_money
from tollscope.functions.trips import is_in_source_month
from tollscope.operators.revenue import revenue_by
from tollscope.runtime import create_small_dataframe
from tollscope.schemas import FILE_KEY_SCHEMA, SURCHARGE_COLUMN
from tollscope.settings import DEFAULT_SETTINGS, FLEETS, Settings

DECEMBER = 12
DAYS_IN_DECEMBER = 31


def impute_december(
    trips: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return actual or imputed trips, fares and surcharges per fleet and day of the audit year's December.

    Only trips picked up in their file's month are counted, so out-of-month rows neither inflate a day nor
    make a month appear published. An imputed value is null if a source day has no trips;
    ``missing_sources`` lists the source months for which the fleet has no data at all.
    """
    months = [*settings.december_sources, settings.december]
    in_month_day = F.when(is_in_source_month(), F.day("pickup_datetime"))
    measures = {
        "trips": F.count("*").cast("double"),
        "fare_total": sum_money("fare_amount"),
        "surcharge_total": sum_money(SURCHARGE_COLUMN),
    }
    daily_totals = (
        trips.filter(F.col("source_month").isin(months))
        .groupBy(*FILE_KEY_SCHEMA, in_month_day.alias("day"))
        .agg(*(agg_expr.alias(name) for name, agg_expr in measures.items()))
    )
    padded_totals = _pad_missing_groups(
        daily_totals, "day", DAYS_IN_DECEMBER
    ).withColumn(
        "files", F.collect_set("source_month").over(Window.partitionBy("taxi_type"))
    )
    is_published = F.array_contains(F.first("files"), settings.december)
    missing_sources = F.array_except(
        F.lit(list(settings.december_sources)), F.first("files")
    )

    def actual_or_imputed(name: str) -> Column:
        return F.when(
            is_published, coalesce_zero(_value_for_month(name, settings.december))
        ).otherwise(_weighted_blend(name, settings))

    december_date = F.make_date(F.lit(settings.audit_year), F.lit(DECEMBER), "day")
    return (
        padded_totals.filter(F.col("day").isNotNull())
        .groupBy("taxi_type", december_date.alias("date"))
        .agg(
            *(actual_or_imputed(name).alias(name) for name in measures),
            (~is_published).alias("is_imputed"),
            F.when(is_published, F.array())
            .otherwise(missing_sources)
            .alias("missing_sources"),
        )
    )


def december_totals(
    trips: DataFrame, files: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each fleet's December trip count, imputed with its ``formula`` if ``files`` lacks that month.

    An empty file still counts as published. The imputed count is null if any source file is missing.
    """
    is_required_month = F.col("source_month").isin(
        [*settings.december_sources, settings.december]
    )
    counts = (
        trips.filter(is_required_month)
        .groupBy(*FILE_KEY_SCHEMA)
        .agg(F.count("*").cast("double").alias("trips"))
    )
    trips_per_file = (
        files.filter(is_required_month)
        .join(counts, list(FILE_KEY_SCHEMA), "left")
        .fillna(0, ["trips"])
    )
    actual = _value_for_month("trips", settings.december)
    return (
        _pad_missing_groups(trips_per_file, "row", 1)
        .groupBy("taxi_type")
        .agg(
            actual.isNull().alias("is_imputed"),
            F.coalesce(actual, _weighted_blend("trips", settings)).alias(
                "december_trips"
            ),
            F.when(actual.isNull(), blend_formula(settings)).alias("formula"),
        )
    )


def blend_formula(settings: Settings) -> str:
    return " + ".join(
        f"{weight} * {month:%Y-%m}"
        for month, weight in settings.december_sources.items()
    )


def monthly_revenue_estimate(
    trips: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each fleet's gross surcharge revenue per source month of the audit year, with a running total.

    ``basis`` is ``actual``, ``imputed`` (December only) or ``missing``.
    """
    audit_months = [
        date(settings.audit_year, month, 1) for month in range(1, DECEMBER + 1)
    ]
    relevant_trips = trips.filter(
        F.col("source_month").isin([*settings.december_sources, *audit_months])
    )
    revenue_per_file = revenue_by(relevant_trips, *FILE_KEY_SCHEMA).withColumn(
        "month", F.month("source_month")
    )
    actual = F.max(
        F.when(F.year("source_month") == settings.audit_year, F.col("gross_revenue"))
    )
    imputed = _weighted_blend("gross_revenue", settings)
    basis = (
        F.when(actual.isNotNull(), "actual")
        .when(imputed.isNotNull(), "imputed")
        .otherwise("missing")
    )
    monthly_revenue = (
        _pad_missing_groups(revenue_per_file, "month", DECEMBER)
        .groupBy("taxi_type", "month")
        .agg(basis.alias("basis"), F.coalesce(actual, imputed).alias("revenue"))
    )
    ytd_window = Window.partitionBy("taxi_type").orderBy("month")
    return monthly_revenue.withColumn(
        "revenue_to_date", F.sum(coalesce_zero("revenue")).over(ytd_window)
    )


def _pad_missing_groups(totals: DataFrame, column: str, max_value: int) -> DataFrame:
    """Append a placeholder row per fleet and ``column`` value from 1 to ``max_value``, so every group exists."""
    group_keys = [
        (fleet, value) for fleet in FLEETS for value in range(1, max_value + 1)
    ]
    placeholders = create_small_dataframe(
        totals.sparkSession, group_keys, {"taxi_type": "string", column: "int"}
    )
    return totals.unionByName(placeholders, allowMissingColumns=True)


def _value_for_month(measure: str, month: date) -> Column:
    return F.max(F.when(F.col("source_month") == month, F.col(measure)))


def _weighted_blend(measure: str, settings: Settings) -> Column:
    return sum(
        weight * _value_for_month(measure, month)
        for month, weight in settings.december_sources.items()
    )
