"""Native column expressions: dates, text, coordinates and rounding."""

from .dates import (
    calendar_parts,
    compact_date,
    iso_date,
    sas_date,
    sas_date_keep_zero,
    whole,
)
from .geo import (
    haversine_km,
    signed_latitude,
    signed_longitude,
    split_fields,
    split_first_comma,
    unit_vector,
)
from .numbers import round_half_even
from .sql import register_sql_functions
from .text import capitalize, strip

__all__ = [
    "calendar_parts",
    "capitalize",
    "compact_date",
    "haversine_km",
    "iso_date",
    "register_sql_functions",
    "round_half_even",
    "sas_date",
    "sas_date_keep_zero",
    "signed_latitude",
    "signed_longitude",
    "split_fields",
    "split_first_comma",
    "strip",
    "unit_vector",
    "whole",
]
