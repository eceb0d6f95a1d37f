"""Each job with a reference SQL statement returns the same rows as DuckDB running it."""

import pytest

from stormwatch.plans import analysis, exposure, outages, registry, reports, weather
from tests.conftest import duckdb_rows, spark_rows

REGISTRY = ["station_registry"]
WEATHER = ["weather_lines"]
EVENTS = ["alarm_events"]

CASES = [
    (registry.registry_profile, registry.REGISTRY_PROFILE_SQL, REGISTRY),
    (registry.top_carriers, registry.TOP_CARRIERS_SQL, REGISTRY),
    (registry.top_states, registry.TOP_STATES_SQL, REGISTRY),
    (registry.registry_rows_by_carrier, registry.ROWS_BY_CARRIER_SQL, REGISTRY),
    (registry.registry_rows_by_state, registry.ROWS_BY_STATE_SQL, REGISTRY),
    (registry.stations_per_municipality, registry.STATIONS_PER_MUNICIPALITY_SQL, REGISTRY),
    (registry.stations_per_carrier, registry.STATIONS_PER_CARRIER_SQL, REGISTRY),
    (registry.one_row_per_station, registry.ONE_ROW_PER_STATION_SQL, REGISTRY),
    (weather.clean_rain, weather.CLEAN_RAIN_SQL, WEATHER),
    (weather.gauge_metadata, weather.GAUGE_METADATA_SQL, WEATHER),
    (registry.station_dimension, registry.STATION_DIMENSION_SQL, REGISTRY + WEATHER),
    (exposure.score_exposure, exposure.SCORE_EXPOSURE_SQL, REGISTRY + WEATHER),
    (exposure.stage_outage_records, exposure.STAGE_OUTAGE_RECORDS_SQL, REGISTRY + WEATHER),
    (weather.rain_tier_hours, weather.RAIN_TIER_HOURS_SQL, WEATHER),
    (weather.score_rain_readings, weather.SCORE_RAIN_READINGS_SQL, WEATHER),
    (reports.municipality_list, reports.MUNICIPALITY_LIST_SQL, EVENTS),
    (reports.municipality_kpis, reports.MUNICIPALITY_KPIS_SQL, EVENTS),
    (reports.municipality_report, reports.MUNICIPALITY_REPORT_SQL, EVENTS),
    (reports.state_kpis, reports.STATE_KPIS_SQL, EVENTS),
    (reports.peak_affected, reports.PEAK_AFFECTED_SQL, EVENTS),
    (reports.carrier_breakdown, reports.CARRIER_BREAKDOWN_SQL, EVENTS),
    (reports.carrier_breakdown_all, reports.CARRIER_BREAKDOWN_ALL_SQL, EVENTS),
    (reports.latest_events, reports.LATEST_EVENTS_SQL, EVENTS),
    (reports.affected_series, reports.AFFECTED_SERIES_SQL, EVENTS),
    (reports.rain_series, reports.RAIN_SERIES_SQL, EVENTS),
    (reports.municipality_events, reports.MUNICIPALITY_EVENTS_SQL, EVENTS),
    (reports.top_alarming_stations, reports.TOP_ALARMING_STATIONS_SQL, EVENTS),
    (reports.hourly_impact_exact, reports.HOURLY_IMPACT_EXACT_SQL, EVENTS),
    (reports.daily_impact, reports.DAILY_IMPACT_SQL, EVENTS),
    (analysis.station_outage_minutes, analysis.STATION_OUTAGE_MINUTES_SQL, EVENTS),
    (analysis.rain_vs_alarms, analysis.RAIN_VS_ALARMS_SQL, WEATHER + EVENTS),
    (exposure.score_exposure_all_regions, exposure.SCORE_EXPOSURE_ALL_REGIONS_SQL, REGISTRY + WEATHER),
    (analysis.expected_vs_observed, analysis.EXPECTED_VS_OBSERVED_SQL, REGISTRY + WEATHER + EVENTS),
    (analysis.tier_hit_rate, analysis.TIER_HIT_RATE_SQL, REGISTRY + WEATHER + EVENTS),
    (outages.continuous_outages, outages.CONTINUOUS_OUTAGES_SQL, EVENTS),
    (outages.network_outage_share, outages.NETWORK_OUTAGE_SHARE_SQL, EVENTS + REGISTRY),
    (outages.storm_risk_all_stations, outages.STORM_RISK_ALL_STATIONS_SQL, REGISTRY + WEATHER),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, job, sql, tables):
    data_dir = f"{data_root}/{scale}"
    got = job(spark, data_dir)
    assert spark_rows(got) == duckdb_rows(sql, data_dir, tables)
