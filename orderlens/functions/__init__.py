"""Column expressions: date and zone rules, the season calendar, charsets and cipher tokens."""

from orderlens.functions.charsets import (
    ENCODING_CLASSES,
    encoding_class,
    reinterpret_latin1_as_utf8,
    repair_mojibake,
)
from orderlens.functions.cipher import (
    cbc_plaintext,
    cbc_token,
    gcm_plaintext,
    gcm_token,
)
from orderlens.functions.seasons import SEASON_CALENDAR, dst_in_force, season_label
from orderlens.functions.times import (
    DEFAULT_ZONE,
    day_delay,
    format_seconds,
    hours_between,
    instant_to_utc_ntz,
    local_date,
    local_timestamp,
    local_to_utc,
    utc_date_of_instant,
    year_month,
    zone_offset_minutes,
)

__all__ = [
    "DEFAULT_ZONE",
    "ENCODING_CLASSES",
    "SEASON_CALENDAR",
    "cbc_plaintext",
    "cbc_token",
    "day_delay",
    "dst_in_force",
    "encoding_class",
    "format_seconds",
    "gcm_plaintext",
    "gcm_token",
    "hours_between",
    "instant_to_utc_ntz",
    "local_date",
    "local_timestamp",
    "local_to_utc",
    "reinterpret_latin1_as_utf8",
    "repair_mojibake",
    "season_label",
    "utc_date_of_instant",
    "year_month",
    "zone_offset_minutes",
]
