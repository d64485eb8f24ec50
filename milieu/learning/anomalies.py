"""Anomaly scoring for sensor fault detection.

Baselines are computed from one aggregated row per sensor and hour. This bounds each window
partition by the number of hours in the history, even for high-volume sensors, and lets the
readings be matched to their baselines in a single join.

Both sides of every join grow with the history. Spark greatly underestimates the size of decoded
payloads and would broadcast them, so the joins use a sort-merge hint.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.functions.clock import HOUR, period_index
from milieu.operators.joins import null_safe_join
from milieu.operators.unions import union_with_label
from milieu.plans.datasets import air_readings, weather_readings
from milieu.runtime import checkpoint, map_concurrently


class MeasureSpec(NamedTuple):
    """Valid range and anomaly detection settings for a monitored column.

    ``noise`` is the minimum standard deviation, on the log scale for a logarithmic measure.
    ``witness`` is a correlated measure from the same source, used to confirm real changes.
    ``converted`` is a SQL expression that corrects a value reported in the wrong unit.
    """

    name: str
    lowest: float
    highest: float
    noise: float
    logarithmic: bool = False
    witness: str | None = None
    converted: str = "NULL"


AIR_MEASURES = (
    MeasureSpec("aqi", 0, 1000, 0.2, logarithmic=True, witness="iaqi_pm10"),
    MeasureSpec("iaqi_pm25", 0, 1000, 0.2, logarithmic=True, witness="iaqi_pm10"),
    MeasureSpec("iaqi_pm10", 0, 1000, 0.2, logarithmic=True, witness="iaqi_pm25"),
    MeasureSpec("iaqi_no2", 0, 1000, 0.2, logarithmic=True, witness="iaqi_pm10"),
    MeasureSpec("iaqi_o3", 0, 1000, 0.2, logarithmic=True),
)
WEATHER_MEASURES = (
    MeasureSpec("temperature", -90, 60, 1.5, converted="temperature - 273.15"),
    MeasureSpec("humidity", 0, 100, 5),
    MeasureSpec(
        "pressure", 850, 1100, 3, converted="pressure * IF(pressure > 1100, 0.01D, 10D)"
    ),
    MeasureSpec("wind_speed", 0, 115, 0.2, logarithmic=True),
)

SENSOR_HOUR_KEYS = ("source_id", "hour")
# Grid cell sizes for grouping neighbours; the smallest cell with enough sensors is used.
GRID_CELL_DEGREES = (1, 8)
MIN_NEIGHBOURS = 3
# Spike detection requires both the previous and next observations to be within this many hours.
SPIKE_HOURS = 3
# Fixed score for values outside the measure's valid range.
OUT_OF_RANGE_SCORE = 100.0
# Scale factor from median absolute deviation (MAD) to standard deviation.
_MAD_TO_STD = 1.4826

# Per-sensor window specs, keyed by their placeholder names in the SQL templates below.
_WINDOW_SPECS = {
    "history": "OVER (PARTITION BY source_id)",
    "so_far": "OVER (PARTITION BY source_id ORDER BY hour)",
    "later": """OVER (PARTITION BY source_id ORDER BY hour DESC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""",
}


def _expand_measure_templates(
    measures: Sequence[MeasureSpec], **templates: str
) -> list[Column]:
    """Build a ``<measure>_<suffix>`` column per SQL template, with ``{m}`` as the measure name."""
    return [
        F.expr(
            template.format(m=measure.name, **_WINDOW_SPECS)
            + f" AS {measure.name}_{suffix}"
        )
        for suffix, template in templates.items()
        for measure in measures
    ]


def _scaled_value(measure: MeasureSpec) -> Column:
    """Return the value, log-transformed for logarithmic measures; null if out of range."""
    value = F.col(measure.name).cast("double")
    scaled = F.log1p(value) if measure.logarithmic else value
    return F.when(value.between(measure.lowest, measure.highest), scaled)


def _with_sensor_baselines(
    hourly_df: DataFrame, measures: Sequence[MeasureSpec]
) -> DataFrame:
    """Add the previous and next hourly means, and each sensor's median level and absolute step."""
    proximity_cols = [
        F.expr(
            f"abs({func}(hour) {_WINDOW_SPECS['so_far']} - hour) <= {SPIKE_HOURS} AS {func}_is_near"
        )
        for func in ("lag", "lead")
    ]
    adjacent_cols = _expand_measure_templates(
        measures,
        before="IF(lag_is_near, lag({m}_mean) {so_far}, NULL)",
        after="IF(lead_is_near, lead({m}_mean) {so_far}, NULL)",
    )
    baseline_cols = _expand_measure_templates(
        measures,
        usual="median({m}_mean) {history}",
        pace="median(abs({m}_mean - {m}_before)) {history}",
    )
    return (
        hourly_df.select("*", *proximity_cols)
        .select(*hourly_df.columns, *adjacent_cols)
        .select("*", *baseline_cols)
    )


def _with_stuck_scores(
    hourly_df: DataFrame, measures: Sequence[MeasureSpec]
) -> DataFrame:
    """Add ``stuck``: the z-score equivalent of the constant-value run containing each hour.

    ``chance`` estimates the probability that the sensor repeats a value right after changing to
    it, so even a long run barely affects it. The first repeat in a run is not penalized.
    """
    sequence_cols = _expand_measure_templates(
        measures,
        no="nvl2({m}_mean, count({m}_mean) {so_far}, NULL)",
        repeated="({m}_constant = lag({m}_constant) IGNORE NULLS {so_far}) IS TRUE",
    )
    run_boundary_cols = _expand_measure_templates(
        measures,
        start="max(IF({m}_repeated, NULL, {m}_no)) {so_far}",
        stop="coalesce(min(IF({m}_repeated, NULL, {m}_no)) {later}, max({m}_no) {history} + 1)",
    )
    repeat_probability_cols = _expand_measure_templates(
        measures,
        chance="""(count_if({m}_no = {m}_start + 1) {history} + 1)
                  / (count_if({m}_no = {m}_start) {history} + 2)""",
    )
    stuck_sql = "sqrt(2 * ln(1 / {m}_chance) * greatest({m}_stop - {m}_start - 2, 0))"
    return (
        hourly_df.select("*", *sequence_cols)
        .select("*", *run_boundary_cols)
        .select("*", *repeat_probability_cols)
        .select(
            *hourly_df.columns, *_expand_measure_templates(measures, stuck=stuck_sql)
        )
    )


def _with_neighbour_baselines(
    hourly_df: DataFrame, measures: Sequence[MeasureSpec]
) -> DataFrame:
    """Add ``normal``: the sensor's baseline plus its neighbours' median shift for that hour.

    ``still`` flags hours in which most neighbours are also constant, so the run is not a fault.
    """
    shift_sql = "{m}_mean - {m}_usual"
    has_neighbours_sql = f"count({{m}}_mean) >= {MIN_NEIGHBOURS}"
    cell_stats_sql = f"""IF({has_neighbours_sql}, struct(percentile_approx({shift_sql}, 0.5, 1000) AS shift,
                                   avg(int({{m}}_stuck > 0)) > 0.5 AS still), NULL)"""
    joined_df = hourly_df
    for degrees in GRID_CELL_DEGREES:
        grid_cell = F.expr(f"struct(round(lat / {degrees}), round(lon / {degrees}))")
        cell_stats_df = (
            hourly_df.dropna(subset=["lat", "lon"])
            .groupBy(grid_cell.alias("area"), "hour")
            .agg(
                *_expand_measure_templates(
                    measures, **{f"view{degrees}": cell_stats_sql}
                )
            )
            .hint("merge")
        )
        joined_df = null_safe_join(
            joined_df.withColumn("area", grid_cell),
            cell_stats_df,
            ["area", "hour"],
            "left",
        )
    finest_cell_sql = f"coalesce({', '.join('{m}_view' + str(degrees) for degrees in GRID_CELL_DEGREES)})"
    baseline_cols = _expand_measure_templates(
        measures,
        normal=f"{{m}}_usual + coalesce({finest_cell_sql}.shift, 0)",
        still=f"{finest_cell_sql}.still",
    )
    return joined_df.select(*hourly_df.columns, *baseline_cols)


def _anomaly_evidence_sql(measure: MeasureSpec) -> str:
    """Build SQL for a value's anomaly signals, discounting changes shared by ``measure.witness``."""
    name = measure.name
    correlated_name = measure.witness

    def discount_shared_change(template: str) -> str:
        change_sql = template.format(m=name)
        correlated_change_sql = (
            template.format(m=correlated_name) if correlated_name else "NULL"
        )
        return (
            f"least(abs({change_sql}), abs({change_sql} - ({correlated_change_sql})))"
        )

    residual_sql = discount_shared_change("{m}_level - {m}_normal")
    # How far the level lies above or below both adjacent hourly means; null if either is missing.
    spike_sql = discount_shared_change(
        """nvl2({m}_before + {m}_after, {m}_level - greatest(least({m}_before, {m}_after),
                least({m}_level, greatest({m}_before, {m}_after))), NULL)"""
    )
    in_range_sql = f"BETWEEN {measure.lowest} AND {measure.highest}"
    saturated_sql = f"{name} IN ({measure.lowest}, {measure.highest})"
    expected_sql = f"expm1({name}_normal)" if measure.logarithmic else f"{name}_normal"
    return f"""struct(
        '{name}' AS measure,
        double({name}) AS value,
        {expected_sql} AS expected,
        {name} NOT {in_range_sql} AS impossible,
        double({measure.converted}) {in_range_sql} AS convertible,
        {residual_sql} / greatest({_MAD_TO_STD} * {name}_spread, {measure.noise}) AS deviation,
        {spike_sql} / greatest({_MAD_TO_STD} * {name}_pace, {measure.noise}) AS spike,
        IF({saturated_sql} OR {name}_still, 0, {name}_stuck) AS stuck)"""


def score_sensors(
    readings_df: DataFrame, measures: Sequence[MeasureSpec], threshold: float
) -> DataFrame:
    """Score each value in ``readings_df``; requires ``source_id, dt, lat, lon`` and ``measures``."""
    level_cols = {
        f"{measure.name}_level": _scaled_value(measure) for measure in measures
    }
    readings_df = checkpoint(
        readings_df.withColumns({"hour": period_index("dt", HOUR), **level_cols})
    )
    constant_sql = "IF(min({m}_level) = max({m}_level), min({m}_level), NULL)"
    hourly_df = readings_df.groupBy(*SENSOR_HOUR_KEYS).agg(
        F.max_by("lat", "dt").alias("lat"),
        F.max_by("lon", "dt").alias("lon"),
        *_expand_measure_templates(
            measures, mean="avg({m}_level)", constant=constant_sql
        ),
    )
    hourly_df = checkpoint(
        _with_stuck_scores(_with_sensor_baselines(hourly_df, measures), measures)
    )
    baselines_df = _with_neighbour_baselines(hourly_df, measures)
    mad_cols = _expand_measure_templates(
        measures, spread="median(abs({m}_mean - {m}_normal)) {history}"
    )
    fault_sql = f"""CASE WHEN impossible THEN IF(convertible, 'wrong_unit', 'out_of_range')
                     WHEN stuck >= {threshold} THEN 'stuck'
                     WHEN spike >= {threshold} THEN 'spike'
                     WHEN deviation >= {threshold} THEN 'outlier' END"""
    return (
        null_safe_join(
            readings_df,
            baselines_df.select("*", *mad_cols).hint("merge"),
            SENSOR_HOUR_KEYS,
        )
        .selectExpr(
            "source_id",
            "dt",
            f"inline(array({', '.join(map(_anomaly_evidence_sql, measures))}))",
        )
        .dropna(subset="value")
        .selectExpr(
            "source_id",
            "dt",
            "measure",
            "value",
            "expected",
            f"IF(impossible, {OUT_OF_RANGE_SCORE}D, greatest(deviation, spike, stuck)) AS score",
            f"{fault_sql} AS fault",
        )
    )


def sensor_anomaly_scores(
    spark: SparkSession, source_dir: str, *, threshold: float = 4.0
) -> DataFrame:
    """Score every air and weather value against its sensor's history and its neighbours.

    Returns one row per reading and measure, with the ``expected`` value and a robust z-score in
    ``score``. At or above ``threshold``, ``fault`` is wrong_unit, out_of_range, stuck, spike or,
    for a sustained deviation, outlier. Baselines use medians so that faults do not bias them.
    Changes shared by neighbouring sensors or the station's other pollutants are treated as real.
    """
    feeds = {
        "weather": (
            weather_readings,
            "city_id",
            "latitude",
            "longitude",
            WEATHER_MEASURES,
        ),
        "air": (air_readings, "station_id", "lat", "lon", AIR_MEASURES),
    }

    def score_feed(feed: str) -> DataFrame:
        load_readings, id_col, lat_col, lon_col, measures = feeds[feed]
        measure_names = [measure.name for measure in measures]
        readings_df = load_readings(spark, source_dir, lat_col, lon_col, *measure_names)
        renamed_df = readings_df.withColumnsRenamed(
            {id_col: "source_id", lat_col: "lat", lon_col: "lon"}
        )
        return score_sensors(renamed_df, measures, threshold)

    return union_with_label(
        dict(zip(feeds, map_concurrently(spark, score_feed, feeds))), "feed"
    )
