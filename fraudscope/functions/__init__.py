"""Native Column expressions: parsing, calendar parts, distance, labels."""

from .calendar import (age_years, cyclical_encode, hour_of_day, month_of_year,
                       weekday_from_monday, weekday_from_sunday)
from .geo import haversine_km
from .labels import apply_threshold, fill_category, is_valid_label, model_threshold_rule
from .parsing import (parse_date, parse_lenient_date, parse_lenient_timestamp,
                      parse_timestamp, parse_with_formats)

__all__ = [
    "age_years", "cyclical_encode", "hour_of_day", "month_of_year",
    "weekday_from_monday", "weekday_from_sunday", "haversine_km",
    "apply_threshold", "fill_category", "is_valid_label", "model_threshold_rule",
    "parse_date", "parse_lenient_date", "parse_lenient_timestamp",
    "parse_timestamp", "parse_with_formats",
]
