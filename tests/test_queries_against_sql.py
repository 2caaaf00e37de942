"""Check that every query with a SQL equivalent matches DuckDB's result on the same tables."""

import pytest

from tests.support import assert_matches_sql, data_dir
from tollscope.queries import (
    border,
    cleaning,
    compliance,
    data_quality,
    fleets,
    rain,
    reports,
    speed,
    tips,
    weather,
    zones,
)

SQL_BY_QUERY = {
    cleaning.unify_trip_schemas: cleaning.UNIFIED_TRIPS_SQL,
    cleaning.flag_ghost_trips: cleaning.FLAGGED_TRIPS_SQL,
    cleaning.ghost_rule_summary: cleaning.GHOST_RULE_SUMMARY_SQL,
    cleaning.top_ghost_vendors: cleaning.TOP_GHOST_VENDORS_SQL,
    cleaning.vendor_ghost_rates: cleaning.VENDOR_GHOST_RATES_SQL,
    cleaning.ghost_bias_on_findings: cleaning.GHOST_BIAS_SQL,
    cleaning.ingest_monthly_trips: cleaning.INGESTED_FILES_SQL,
    cleaning.replace_reissued_months: cleaning.CURRENT_FILE_VERSIONS_SQL,
    cleaning.clean_and_audit_deliveries: cleaning.DELIVERY_REPORTS_SQL,
    data_quality.trip_file_validation: data_quality.FILE_FAULTS_SQL,
    data_quality.late_trip_arrivals: data_quality.ARRIVAL_DELAYS_SQL,
    data_quality.repeated_trip_records: data_quality.REPEATED_RECORDS_SQL,
    data_quality.refund_matching: data_quality.MATCHED_REFUNDS_SQL,
    data_quality.reissue_changes: data_quality.REISSUE_CHANGES_SQL,
    compliance.leakage_audit: compliance.LEAKAGE_AUDIT_SQL,
    compliance.leakage_by_pickup: compliance.LEAKAGE_BY_PICKUP_SQL,
    compliance.entering_trip_compliance: compliance.ENTERING_COMPLIANCE_SQL,
    compliance.label_trips: compliance.LABELLED_TRIPS_SQL,
    compliance.vendor_compliance_trend: compliance.VENDOR_TREND_SQL,
    compliance.route_lost_revenue: compliance.ROUTE_LOST_REVENUE_SQL,
    compliance.frequent_unpaid_routes: compliance.FREQUENT_UNPAID_ROUTES_SQL,
    compliance.surcharge_overcharges: compliance.OVERCHARGES_SQL,
    compliance.vendor_surcharge_settlement: compliance.VENDOR_STATEMENTS_SQL,
    fleets.fleet_comparison: fleets.FLEET_COMPARISON_SQL,
    fleets.fleet_share_totals: fleets.FLEET_SHARE_TOTALS_SQL,
    fleets.fleet_yoy_change: fleets.FLEET_YOY_CHANGE_SQL,
    fleets.trip_direction_flows: fleets.DIRECTION_FLOWS_SQL,
    fleets.surcharge_revenue: fleets.SURCHARGE_REVENUE_SQL,
    fleets.impute_missing_december: fleets.IMPUTED_DECEMBER_SQL,
    fleets.revenue_with_imputed_december: fleets.ESTIMATED_REVENUE_SQL,
    zones.zone_directory: zones.ZONE_DIRECTORY_SQL,
    zones.zone_statistics: zones.ZONE_STATISTICS_SQL,
    zones.export_toll_zone_geojson: zones.TOLL_ZONE_FEATURES_SQL,
    border.border_effect_dropoffs: border.DROPOFFS_BY_ZONE_SQL,
    border.zone_type_summary: border.ZONE_TYPE_SUMMARY_SQL,
    border.top_dropoff_zones: border.TOP_DROPOFF_ZONES_SQL,
    border.top_zones_by_change: border.TOP_ZONES_BY_CHANGE_SQL,
    border.border_effect_map_layer: border.MAP_LAYER_SQL,
    speed.velocity_heatmap: speed.VELOCITY_HEATMAP_SQL,
    speed.speed_matrix: speed.SPEED_MATRIX_SQL,
    speed.speed_daypart_summary: speed.SPEED_BY_DAYPART_SQL,
    speed.speed_before_after: speed.SPEED_BEFORE_AFTER_SQL,
    speed.speed_change_vs_control: speed.SPEED_CHANGE_VS_CONTROL_SQL,
    speed.matched_route_time_change: speed.ROUTE_TIME_CHANGE_SQL,
    speed.toll_trips_under_way: speed.TRIPS_UNDER_WAY_SQL,
    tips.tip_crowding_out: tips.MONTHLY_TIPS_SQL,
    tips.tip_surcharge_correlation: tips.TIP_SURCHARGE_CORRELATION_SQL,
    tips.tip_verdict_without_strays: tips.TIP_VERDICT_WITHOUT_STRAYS_SQL,
    tips.tips_before_after_toll: tips.TIPS_BEFORE_AFTER_SQL,
    weather.weather_json_rows: weather.REPLY_ROWS_SQL,
    weather.weather_cache_build: weather.LATEST_WEATHER_SQL,
    weather.monthly_precipitation: weather.MONTHLY_PRECIPITATION_SQL,
    weather.weather_summary: weather.WEATHER_SUMMARY_SQL,
    rain.daily_trips_with_weather: rain.DAILY_DEMAND_SQL,
    rain.rain_elasticity_report: rain.RAIN_ELASTICITY_SQL,
    rain.rain_band_demand: rain.RAIN_BAND_DEMAND_SQL,
    rain.rain_correlation_by_fleet: rain.RAIN_CORRELATION_BY_FLEET_SQL,
    rain.demand_trendline: rain.DEMAND_TRENDLINE_SQL,
    rain.rain_sensitivity_by_zone: rain.RAIN_SENSITIVITY_SQL,
    rain.rain_surcharge_revenue: rain.RAIN_SURCHARGE_REVENUE_SQL,
    rain.rain_audit_from_replies: rain.RAIN_BY_SITE_SQL,
    reports.yearly_analysis_run: reports.CONTROL_TOTALS_SQL,
    reports.phased_audit_run: reports.EXECUTIVE_SUMMARY_SQL,
    reports.fleet_audit_briefing: reports.FLEET_BRIEFING_SQL,
    reports.report_from_saved_results: reports.REPORT_HEADLINES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query):
    folder = data_dir("sf0.001")
    assert_matches_sql(query(spark, folder), folder, SQL_BY_QUERY[query])
