"""Colour bands of the air quality index (AQI)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bands from best to worst, their French labels, and inclusive upper bounds (none for the last).
BANDS = ("green", "yellow", "orange", "red")
BAND_LABELS = ("Bon", "Modéré", "Mauvais", "Très mauvais")
BAND_UPPER_BOUNDS = (50, 100, 150)
# AQI values above this threshold are considered unhealthy.
UNHEALTHY_AQI_THRESHOLD = 100


def aqi_band_index(aqi: Column) -> Column:
    """Return the index in ``BANDS`` for an AQI value, or null for null input."""
    return sum((aqi > upper_bound).cast("int") for upper_bound in BAND_UPPER_BOUNDS)


def band_name_at(band_index: Column) -> Column:
    """Return the band name at the given index of ``BANDS``."""
    return F.get(F.lit(list(BANDS)), band_index)


def aqi_band(aqi: Column) -> Column:
    """Return the band name for an AQI value, or null for null input."""
    return band_name_at(aqi_band_index(aqi))


def aqi_band_label(aqi: Column) -> Column:
    """Return the French band label for an AQI value, or null for null input."""
    return F.get(F.lit(list(BAND_LABELS)), aqi_band_index(aqi))
