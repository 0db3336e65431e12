"""Parsing of device ids of the form ROUTE-SITE-DIRECTION."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def device_id_parts(device_id="device_id") -> Column:
    """Array of the '-'-separated parts of a device id, empty parts kept."""
    c = F.col(device_id) if isinstance(device_id, str) else device_id
    return F.split(c, "-", -1)


def site_key(device_id="device_id") -> Column:
    """The site of a device: its first two '-'-separated parts joined by '-'.

    NULL when the id has fewer than two parts, so a malformed id never
    matches a location by accident.  `get` returns NULL past the end of the
    array instead of raising under ANSI mode.
    """
    parts = device_id_parts(device_id)
    return F.when(
        F.size(parts) >= 2, F.concat(F.get(parts, 0), F.lit("-"), F.get(parts, 1))
    )
