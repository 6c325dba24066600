"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from eventlens.functions.columns import (
    bitmap_offset,
    day_of_millis,
    day_of_seconds,
    floor_div,
    is_exactly,
    stripped,
    utc_text,
)

__all__ = [
    "bitmap_offset",
    "day_of_millis",
    "day_of_seconds",
    "floor_div",
    "is_exactly",
    "stripped",
    "utc_text",
]
