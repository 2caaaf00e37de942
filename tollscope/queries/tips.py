"""Queries for the effect of the toll on tips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollscope.functions.trips import is_in_source_month
from tollscope.models.regressions import tip_effects
from tollscope.operators.ghosts import split_ghosts
from tollscope.operators.tips import (
    SURCHARGE_DEFAULTS,
    summarize_tip_crowding_out,
    compute_monthly_tips,
    compute_tipping_change,
)
from tollscope.plans import published
from tollscope.plans.analysis import TripAnalysis
from tollscope.queries.shared_sql import WITH_TRIPS
from tollscope.settings import DEFAULT_SETTINGS, Settings
from tollscope.sources.data_folder import DataFolder


def tip_crowding_out(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the yellow fleet's mean tip percentage and mean surcharge by month."""
    return TripAnalysis(DataFolder(spark, data_dir), output_dir).run(
        published.TIPS_RESULT
    )


MONTHLY_TIPS_SQL = f"""{WITH_TRIPS}
SELECT year(source_month)::INT AS file_year, month(pickup_date)::INT AS month, avg(tip_pct) AS avg_tip_pct,
    avg(congestion_surcharge) AS avg_surcharge, avg(tip_amount) AS avg_tip_amount,
    avg(fare_amount) AS avg_fare, strftime(min(pickup_date), '%b') AS month_name
FROM yellow WHERE fare_amount > 0 AND pickup_date IS NOT NULL GROUP BY 1, 2"""


def tip_surcharge_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between monthly mean tip percentage and mean surcharge for each year."""
    trips_df = DataFolder(spark, data_dir).yellow_files.read(
        defaults=SURCHARGE_DEFAULTS
    )
    return summarize_tip_crowding_out(compute_monthly_tips(trips_df))


_VERDICT_COLUMNS = """file_year, count(avg_tip_pct + avg_surcharge) AS months,
    nullif(corr(avg_tip_pct, avg_surcharge), 'NaN') AS correlation,
    CASE WHEN correlation < -0.3 THEN 'NEGATIVE' WHEN correlation > 0.3 THEN 'POSITIVE'
        ELSE 'WEAK' END AS verdict,
    max(avg_tip_pct) FILTER (month = 1) AS january_tip_pct,
    max(avg_tip_pct) FILTER (month = 11) AS november_tip_pct"""
TIP_SURCHARGE_CORRELATION_SQL = (
    f"SELECT {_VERDICT_COLUMNS} FROM ({MONTHLY_TIPS_SQL}) GROUP BY file_year"
)


def tip_verdict_without_strays(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the yearly tip verdict, excluding ghost trips and trips dated outside their source file's month."""
    trips_df = DataFolder(spark, data_dir).yellow_files.read(
        defaults=SURCHARGE_DEFAULTS
    )
    clean_df, _ = split_ghosts(trips_df.filter(is_in_source_month()), settings)
    return summarize_tip_crowding_out(compute_monthly_tips(clean_df))


TIP_VERDICT_WITHOUT_STRAYS_SQL = f"""{WITH_TRIPS},
monthly AS (
    SELECT year(source_month)::INT AS file_year, month(source_month) AS month, avg(tip_pct) AS avg_tip_pct,
        avg(congestion_surcharge) AS avg_surcharge
    FROM yellow
    WHERE fare_amount > 0 AND NOT is_ghost_trip AND date_trunc('month', pickup_date) = source_month
    GROUP BY source_month
)
SELECT {_VERDICT_COLUMNS} FROM monthly GROUP BY file_year"""


def tips_before_after_toll(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare tipping before and after the toll started, separately for toll-zone trips and other trips."""
    data = DataFolder(spark, data_dir)
    return compute_tipping_change(data.trips, data.toll_zone, settings)


TIPS_BEFORE_AFTER_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, tolled AS touches_toll_zone,
    count(*) FILTER (NOT since_toll) AS before_trips, count(*) FILTER (since_toll) AS after_trips,
    avg(tip_pct) FILTER (NOT since_toll) AS before_tip_pct, avg(tip_pct) FILTER (since_toll) AS after_tip_pct,
    100 * avg((tip_amount <= 0)::INT) FILTER (NOT since_toll) AS before_untipped_pct,
    100 * avg((tip_amount <= 0)::INT) FILTER (since_toll) AS after_untipped_pct,
    after_tip_pct - before_tip_pct AS change_points
FROM trips WHERE tip_pct IS NOT NULL AND pickup_date IS NOT NULL GROUP BY 1, 2"""


def tip_crowding_regression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the effect of the surcharge and the toll on per-trip tips, using clean yellow taxi trips."""
    clean_df, _ = split_ghosts(DataFolder(spark, data_dir).yellow_trips, settings)
    return tip_effects(clean_df, settings)
