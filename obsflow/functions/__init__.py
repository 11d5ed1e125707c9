"""Column expressions used by every layer: parsing, formatting, names, JSON."""

from obsflow.functions.parse import (
    DAY_FIRST_FORMAT,
    day_first_date,
    format_day_first,
    is_finite,
    is_valid_observation,
    parse_value,
    utc_date,
)
from obsflow.functions.text import clean_name, normalize_periodicity, standard_name
from obsflow.functions.json_records import RECORD_TYPE, decode_records

__all__ = [
    "DAY_FIRST_FORMAT",
    "RECORD_TYPE",
    "clean_name",
    "day_first_date",
    "decode_records",
    "format_day_first",
    "is_finite",
    "is_valid_observation",
    "normalize_periodicity",
    "parse_value",
    "standard_name",
    "utc_date",
]
