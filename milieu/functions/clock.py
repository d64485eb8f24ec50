"""Date and timestamp expressions.

Tables store ``TIMESTAMP_NTZ`` values, in UTC unless a column specifies otherwise.
Spark's ``date_trunc``, ``date_format`` and timestamp casts convert such values through the session
time zone, so these functions use interval arithmetic instead.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY
LOCAL_TIMEZONE = "Europe/Paris"

# Month names as they appear on French catalogue pages.
FRENCH_MONTHS = (
    "janvier",
    "février",
    "mars",
    "avril",
    "mai",
    "juin",
    "juillet",
    "août",
    "septembre",
    "octobre",
    "novembre",
    "décembre",
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"


def from_epoch(seconds: Column, zone: str | None = None) -> Column:
    """Convert epoch seconds to ``TIMESTAMP_NTZ`` in UTC or ``zone``; null outside years 1-9999."""
    ts = F.when(
        seconds.between(_FIRST_SECOND, _LAST_SECOND), F.timestamp_seconds(seconds)
    )
    return timestamp_to_ntz(F.from_utc_timestamp(ts, zone) if zone else ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two ``TIMESTAMP_NTZ`` values as an exact decimal."""
    return (end - start).cast("decimal(18, 6)")


def to_epoch_seconds(ts_ntz: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to epoch seconds as an exact decimal."""
    return seconds_between(F.expr(_EPOCH), ts_ntz)


def period_index(epoch_col: str, period_seconds: int) -> Column:
    """Floor-divide epoch seconds by ``period_seconds``; exact for any bigint."""
    return F.expr(
        f"{epoch_col} div {period_seconds} - CAST({epoch_col} % {period_seconds} < 0 AS INT)"
    )


def truncate_timestamp(ts_ntz: Column, seconds: int) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to a multiple of ``seconds``, e.g. to the hour."""
    periods = F.floor(to_epoch_seconds(ts_ntz) / seconds).cast("bigint")
    return F.expr(_EPOCH) + F.expr(f"INTERVAL '{seconds}' SECOND") * periods


def ntz_to_timestamp(ts_ntz: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to a ``TIMESTAMP``, as required by time windows."""
    return F.timestamp_seconds(to_epoch_seconds(ts_ntz))


def timestamp_to_ntz(ts: Column) -> Column:
    """Convert a ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(ts)


def timestamp_ntz_literal(value: datetime | str) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal from a naive ``datetime`` or an ISO string."""
    return F.lit(str(value)).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive ``datetime``."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def format_iso_timestamp(ts_ntz: Column) -> Column:
    """Format a ``TIMESTAMP_NTZ`` as ISO 8601, e.g. ``2025-01-15T12:00:00.000000``."""
    text = F.translate(ts_ntz.cast("string"), " ", "T")
    fraction = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 6, "0")
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string; null for other formats or invalid dates."""
    return F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string to a UTC ``TIMESTAMP_NTZ``; null if it has no offset."""
    pattern = rf"\A{_ISO_DATE}[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
    return timestamp_to_ntz(F.when(text.rlike(pattern), text.try_cast("timestamp")))


def parse_french_date(words: Column) -> Column:
    """Parse day, month and year tokens such as ``["2", "août", "2025"]``; null if invalid."""
    day, month, year = (F.get(words, index) for index in range(3))
    month_number = F.array_position(F.lit(list(FRENCH_MONTHS)), F.lower(month)).cast(
        "string"
    )
    text = F.concat_ws("-", year, F.lpad(month_number, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(
        F.length(day).between(1, 2) & (F.length(year) == 4), parse_iso_date(text)
    )
