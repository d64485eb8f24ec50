"""Rankings, previews and comparisons of the collected API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.functions.bands import UNHEALTHY_AQI_THRESHOLD, aqi_band, aqi_band_label
from milieu.functions.clock import format_iso_timestamp
from milieu.models import snapshots
from milieu.models.responses import FEEDS
from milieu.models.snapshots import POLL_KEYS
from milieu.operators.distribution import histogram
from milieu.operators.latest import top_n_per_key, keep_latest
from milieu.operators.ordered import with_row_number
from milieu.plans.snapshots.tables import AIR_FEEDS, read_poll_responses
from milieu.runtime import checkpoint
from milieu.sources.inputs import read_documents, read_input

# The World Health Organization's 2021 guideline levels for 24-hour means, in µg/m³.
DAILY_GUIDELINES = {"pm2_5": 15.0, "pm10": 45.0, "no2": 25.0, "so2": 40.0, "co": 4000.0}
# The compass sectors clockwise from north, and the speed in m/s below which wind counts as calm.
WIND_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
CALM_WIND_THRESHOLD = 0.5


def read_paired_responses(
    spark: SparkSession, source_dir: str, *fields: str
) -> DataFrame:
    """Read ``fields`` for each poll and city with a valid response from all three feeds."""
    return snapshots.get_paired_responses(
        read_documents(spark, source_dir, "api_responses"), fields
    )


def aqi_histogram(spark: SparkSession, source_dir: str, *, bins: int = 10) -> DataFrame:
    """Build a histogram of all collected AQI values using equal-width bins."""
    return histogram(
        read_poll_responses(spark, source_dir, AIR_FEEDS, "aqi"), "aqi", bins
    )


def cities_by_aqi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank cities by the AQI in their latest air record, lowest first.

    A city whose latest record has a null AQI is excluded, with no fallback to older records.
    """
    records = read_poll_responses(spark, source_dir, AIR_FEEDS, "aqi").filter(
        snapshots.IS_AIR_RECORD
    )
    latest = keep_latest(records, ["city"], ["batch_id"]).select("city", "aqi").dropna()
    return (
        with_row_number(latest, [], ["aqi", "city"], "rank_no")
        .select(
            "city",
            "aqi",
            aqi_band(F.col("aqi")).alias("band"),
            aqi_band_label(F.col("aqi")).alias("band_label"),
            "rank_no",
        )
        .orderBy("rank_no")
    )


def aqi_vs_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pair each city's air quality index with its temperature from the same poll."""
    return read_paired_responses(spark, source_dir, "aqi", "temperature")


def scatter_sample(
    spark: SparkSession, source_dir: str, *, per_band: int = 200, seed: int = 0
) -> DataFrame:
    """Take a stratified sample of up to ``per_band`` AQI and temperature pairs per AQI band.

    Rows are ordered by a seeded hash of their key, so the sample is deterministic regardless of
    storage layout. ``weight`` is the number of input rows that each sampled row represents.
    """
    pairs = checkpoint(
        aqi_vs_temperature(spark, source_dir)
        .dropna()
        .withColumn("band", aqi_band(F.col("aqi")))
    )
    weight = F.count("*") / F.least(F.count("*"), F.lit(per_band))
    hash_order = [F.xxhash64(F.lit(seed), *POLL_KEYS), *POLL_KEYS]
    return (
        top_n_per_key(pairs, ["band"], hash_order, per_band, "draw")
        .join(pairs.groupBy("band").agg(weight.alias("weight")), "band")
        .select(*pairs.columns, "weight")
    )


def snapshot_preview(
    spark: SparkSession, source_dir: str, *, rows: int = 5
) -> DataFrame:
    """Return the first rows of both wide tables in collection order, with total row counts."""
    source_structs = F.array(
        F.struct(
            F.lit(snapshots.AIR_SOURCE).alias("source"),
            F.expr(snapshots.IS_AIR_RECORD).alias("present"),
            F.col("air_started_at").alias("collected_at"),
            F.col("aqi").alias("measure"),
        ),
        F.struct(
            F.lit(snapshots.BUNDLE_SOURCE).alias("source"),
            F.expr(snapshots.IS_BUNDLE).alias("present"),
            snapshots.bundle_collected_at().alias("collected_at"),
            F.col("temperature").alias("measure"),
        ),
    )
    responses = read_poll_responses(spark, source_dir, FEEDS, "aqi", "temperature")
    records = checkpoint(
        responses.select(*POLL_KEYS, F.inline(source_structs)).filter("present")
    )
    row_counts = records.groupBy("source").agg(F.count("*").alias("total_rows"))
    # Only each city's first rows can qualify, so limit them first to avoid join skew on hot keys.
    candidates = top_n_per_key(
        records, ["source", "city"], ["batch_id"], rows, "row_no"
    ).join(read_input(spark, source_dir, "cities"), "city", "left")
    order_by = ["batch_id", F.asc_nulls_last("ord"), "city"]
    return (
        top_n_per_key(candidates, ["source"], order_by, rows, "row_no")
        .join(row_counts, "source")
        .select(
            "source",
            "row_no",
            *POLL_KEYS,
            format_iso_timestamp(F.col("collected_at")).alias("timestamp"),
            "measure",
            "total_rows",
        )
        .orderBy("source", "row_no")
    )


def _correlation(left: str, right: str) -> Column:
    """Compute Pearson's r over non-null pairs; null for under three pairs or a constant column."""
    x = f"nvl2({right}, double({left}), NULL)"
    y = f"nvl2({left}, double({right}), NULL)"
    return F.expr(
        f"""CASE WHEN count({x}) >= 3 AND min({x}) < max({x}) AND min({y}) < max({y})
                 THEN try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})) END"""
    )


def aqi_weather_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the correlation of each city's AQI with temperature, humidity and wind speed."""
    return (
        read_paired_responses(
            spark, source_dir, "aqi", "temperature", "humidity", "wind_speed"
        )
        .dropna(subset="aqi")
        .groupBy("city")
        .agg(
            F.count("*").alias("pairs"),
            _correlation("aqi", "temperature").alias("corr_temperature"),
            _correlation("aqi", "humidity").alias("corr_humidity"),
            _correlation("aqi", "wind_speed").alias("corr_wind"),
        )
    )


def pollution_rose(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate each city's air quality by wind direction to help locate pollution sources.

    Each sector spans 45 degrees centred on its compass point. Polls with a wind speed below
    ``CALM_WIND_THRESHOLD`` are classified as calm.
    """
    sector_index = F.expr("int((pmod(wind_deg, 360) + 22) div 45 % 8)")
    sector = F.when(F.col("wind_speed") < CALM_WIND_THRESHOLD, "calm").otherwise(
        F.get(F.lit(list(WIND_SECTORS)), sector_index)
    )
    return (
        read_paired_responses(spark, source_dir, "aqi", "wind_speed", "wind_deg")
        .withColumn("sector", sector)
        .dropna(subset=["aqi", "sector"])
        .groupBy("city", "sector")
        .agg(
            F.count("*").alias("polls"),
            F.avg("aqi").alias("aqi_mean"),
            F.count_if(F.col("aqi") > UNHEALTHY_AQI_THRESHOLD).alias("bad_air_polls"),
            F.avg("wind_speed").alias("wind_mean"),
        )
    )


def provider_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-tabulate the station AQI band with the modelled 1-to-5 rating from the same poll."""
    crosstab = checkpoint(
        read_paired_responses(spark, source_dir, "aqi", "aqi_openweather", "components")
        .dropna(subset=["aqi", "aqi_openweather"])
        .groupBy(aqi_band(F.col("aqi")).alias("band"), "aqi_openweather")
        .agg(
            F.count("*").alias("pairs"),
            F.count_distinct("city").alias("city_count"),
            F.avg(F.try_element_at("components", F.lit("pm2_5"))).alias("pm2_5_mean"),
        )
    )
    band_totals = crosstab.groupBy("band").agg(F.sum("pairs").alias("band_pairs"))
    return crosstab.join(band_totals, "band").selectExpr(
        "band",
        "aqi_openweather",
        "pairs",
        "city_count",
        "pairs / band_pairs AS share",
        "pm2_5_mean",
    )


def guideline_exceedances(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the UTC days on which a city's modelled pollution exceeded a health guideline.

    The daily mean averages the hourly means, so frequently polled hours get no extra weight.
    Negative values are the provider's sentinel for a failed measurement and are ignored.
    """
    guidelines = F.map_from_arrays(
        F.lit([*DAILY_GUIDELINES]), F.lit([*DAILY_GUIDELINES.values()])
    )
    return (
        read_poll_responses(spark, source_dir, ["pollution"], "components")
        .selectExpr(
            "city",
            "date(pollution_started_at) AS day",
            "hour(pollution_started_at) AS hour",
            "explode(components) AS (component, value)",
        )
        .filter(F.col("component").isin(*DAILY_GUIDELINES) & (F.col("value") >= 0))
        .groupBy("city", "day", "component", "hour")
        .agg(F.avg("value").alias("value"))
        .groupBy("city", "day", "component")
        .agg(F.count("*").alias("hours"), F.avg("value").alias("daily_mean"))
        .withColumn("guideline", F.try_element_at(guidelines, F.col("component")))
        .filter("daily_mean > guideline")
    )
