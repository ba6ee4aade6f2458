"""The fixed season calendar of the late-delivery report and the true daylight-saving flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.times import DEFAULT_ZONE, zone_offset_minutes
from orderlens.functions.util import as_col

# Season calendar of the UTC report: closed intervals (bounds at midnight,
# inclusive) labelled as winter time; anything else, null included, is summer time.
SEASON_CALENDAR = (
    ("2016-02-21 00:00:00", "2016-10-16 00:00:00", "Winter_time"),
    ("2017-02-19 00:00:00", "2017-10-15 00:00:00", "Winter_time"),
    ("2018-02-18 00:00:00", "2018-11-04 00:00:00", "Winter_time"),
)
DEFAULT_SEASON = "Summer_time"

# Offset, in minutes, that America/Sao_Paulo has while daylight-saving time is in force.
DST_OFFSET_MINUTES = -120


def season_label(utc_ts, calendar=SEASON_CALENDAR, default: str = DEFAULT_SEASON) -> Column:
    """Label of the first closed interval that holds the timestamp, else ``default``.

    The calendar compares UTC values with bounds that were local transition
    times, so it is a reporting convention, not true daylight-saving status
    (see :func:`dst_in_force`).
    """
    ts = as_col(utc_ts)
    label = None
    for start, end, name in calendar:
        holds = ts.between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
        label = F.when(holds, F.lit(name)) if label is None else label.when(holds, F.lit(name))
    if label is None:
        return F.lit(default)
    return label.otherwise(F.lit(default))


def dst_in_force(utc_ts, zone=DEFAULT_ZONE, dst_offset_minutes: int = DST_OFFSET_MINUTES) -> Column:
    """True when the zone's offset at the UTC instant is its daylight-saving offset."""
    return zone_offset_minutes(utc_ts, zone) == F.lit(dst_offset_minutes)
