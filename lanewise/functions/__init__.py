"""Column expressions shared by the operators; all are built-in Spark functions."""

from lanewise.functions.time import clock_text, reading_date, reading_hour
from lanewise.functions.ids import site_key, device_id_parts

__all__ = [
    "clock_text",
    "reading_date",
    "reading_hour",
    "site_key",
    "device_id_parts",
]
