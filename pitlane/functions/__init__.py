"""Column expressions that normalize raw timing text, all native Spark functions."""

from pitlane.functions.text import clean_cell, name_key, file_name_key, title_case, whole_numeral, decimal_numeral
from pitlane.functions.times import clock_seconds, sector_seconds, weather_timestamp, point_decimal
from pitlane.functions.labels import fixed, signed_fixed

__all__ = [
    "clean_cell",
    "name_key",
    "file_name_key",
    "title_case",
    "whole_numeral",
    "decimal_numeral",
    "clock_seconds",
    "sector_seconds",
    "weather_timestamp",
    "point_decimal",
    "fixed",
    "signed_fixed",
]
