"""Public entry points for all jobs, e.g. ``jobs.weather_clean(spark, source_dir)``."""

from milieu.learning.anomalies import sensor_anomaly_scores
from milieu.learning.classifiers import aqi_band_classifier, water_conclusion_classifier
from milieu.learning.forecast import aqi_forecast_model
from milieu.learning.imputation import pm25_imputation
from milieu.learning.regression import aqi_weather_regression
from milieu.learning.rhythms import station_profile_clusters
from milieu.plans.air.reports import air_daily, daily_worst_stations, forecast_accuracy
from milieu.plans.air.series import (
    particulate_rolling_24h,
    pollution_episodes,
    station_baselines,
    station_freshness,
    station_outages,
)
from milieu.plans.air.tables import (
    air_clean,
    air_detail,
    air_incremental,
    attributions_long,
    dim_station,
    forecast_long,
    pollutants_long,
    station_providers,
)
from milieu.plans.ingest.compaction import raw_compaction
from milieu.plans.ingest.fetching import fetch_feeds, request_plan
from milieu.plans.ingest.landing import air_ingest, response_rejects, weather_ingest
from milieu.plans.ingest.monitoring import (
    feed_reliability,
    ingest_metrics,
    last_loaded,
    load_reconciliation,
    poll_coverage,
)
from milieu.plans.ingest.refresh import scheduled_refresh
from milieu.plans.ingest.takeover import warehouse_takeover
from milieu.plans.places.identities import (
    city_crosswalk,
    city_environment_report,
    place_clusters,
)
from milieu.plans.places.map_grid import aqi_map_grid
from milieu.plans.places.neighbours import (
    air_weather_asof,
    nearest_station,
    pollution_zones,
)
from milieu.plans.quality.profiles import (
    air_value_ranges,
    clean_completeness,
    missing_report,
    weather_describe,
)
from milieu.plans.quality.raw_audits import (
    air_clock_collisions,
    air_error_envelopes,
    payload_schema_drift,
    reading_revisions,
    weather_type_violations,
)
from milieu.plans.quality.rules import plausibility_report
from milieu.plans.snapshots.reports import (
    aqi_histogram,
    aqi_vs_temperature,
    aqi_weather_correlation,
    cities_by_aqi,
    guideline_exceedances,
    pollution_rose,
    provider_agreement,
    scatter_sample,
    snapshot_preview,
)
from milieu.plans.snapshots.tables import (
    air_records,
    air_wide,
    pollution_bundles,
    snapshot_profile,
    weather_pollution_wide,
)
from milieu.plans.water.archives import (
    archive_audit,
    archive_rows,
    water_clean,
    water_release_changes,
    water_release_merge,
)
from milieu.plans.water.catalog import (
    catalog_reconciliation,
    catalog_resources,
    fetch_archives,
    fetch_catalog,
    fresh_resources,
)
from milieu.plans.water.loading import water_incremental_load, water_load
from milieu.plans.water.reports import (
    alias_suggestions,
    approx_water_coverage,
    commune_matches,
    frequent_communes,
    water_compliance,
    water_incidents,
    water_sampling_gaps,
)
from milieu.plans.weather.reports import (
    approx_weather_quartiles,
    weather_daily,
    weather_hourly_grid,
)
from milieu.plans.weather.tables import (
    dim_city,
    dim_city_history,
    weather_clean,
    weather_incremental,
    weather_upsert,
)
from milieu.sources.seed import seed_cities
from milieu.streaming.clean_tables import (
    stream_air_clean,
    stream_water_archives,
    stream_weather_clean,
)
from milieu.streaming.conditions import (
    stream_air_weather_join,
    stream_aqi_windows,
    stream_band_changes,
    stream_latest_conditions,
)
from milieu.streaming.responses import stream_failure_bursts, stream_response_triage

__all__ = [
    "air_clean",
    "air_clock_collisions",
    "air_daily",
    "air_detail",
    "air_error_envelopes",
    "air_incremental",
    "air_ingest",
    "air_records",
    "air_value_ranges",
    "air_weather_asof",
    "air_wide",
    "alias_suggestions",
    "approx_water_coverage",
    "approx_weather_quartiles",
    "aqi_band_classifier",
    "aqi_forecast_model",
    "aqi_histogram",
    "aqi_map_grid",
    "aqi_vs_temperature",
    "aqi_weather_correlation",
    "aqi_weather_regression",
    "archive_audit",
    "archive_rows",
    "attributions_long",
    "catalog_reconciliation",
    "catalog_resources",
    "cities_by_aqi",
    "city_crosswalk",
    "city_environment_report",
    "clean_completeness",
    "commune_matches",
    "daily_worst_stations",
    "dim_city",
    "dim_city_history",
    "dim_station",
    "feed_reliability",
    "fetch_archives",
    "fetch_catalog",
    "fetch_feeds",
    "forecast_accuracy",
    "forecast_long",
    "frequent_communes",
    "fresh_resources",
    "guideline_exceedances",
    "ingest_metrics",
    "last_loaded",
    "load_reconciliation",
    "missing_report",
    "nearest_station",
    "particulate_rolling_24h",
    "payload_schema_drift",
    "place_clusters",
    "plausibility_report",
    "pm25_imputation",
    "poll_coverage",
    "pollutants_long",
    "pollution_bundles",
    "pollution_episodes",
    "pollution_rose",
    "pollution_zones",
    "provider_agreement",
    "raw_compaction",
    "reading_revisions",
    "request_plan",
    "response_rejects",
    "scatter_sample",
    "scheduled_refresh",
    "seed_cities",
    "sensor_anomaly_scores",
    "snapshot_preview",
    "snapshot_profile",
    "station_baselines",
    "station_freshness",
    "station_outages",
    "station_profile_clusters",
    "station_providers",
    "stream_air_clean",
    "stream_air_weather_join",
    "stream_aqi_windows",
    "stream_band_changes",
    "stream_failure_bursts",
    "stream_latest_conditions",
    "stream_response_triage",
    "stream_water_archives",
    "stream_weather_clean",
    "warehouse_takeover",
    "water_clean",
    "water_compliance",
    "water_conclusion_classifier",
    "water_incidents",
    "water_incremental_load",
    "water_load",
    "water_release_changes",
    "water_release_merge",
    "water_sampling_gaps",
    "weather_clean",
    "weather_daily",
    "weather_describe",
    "weather_hourly_grid",
    "weather_incremental",
    "weather_ingest",
    "weather_pollution_wide",
    "weather_type_violations",
    "weather_upsert",
]
