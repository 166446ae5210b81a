"""Column expressions: file checks, time keys, the airport box, rain flags, the formula."""

from surgecast.functions.columns import (
    base_name,
    code_parts,
    count_in_box,
    date_of_hour,
    display_taxis,
    extension,
    flight_code_summary,
    hour_key,
    hour_key_to_timestamp,
    hour_of_key,
    in_box,
    int_div,
    is_json_name,
    is_selected_station,
    is_valid_json,
    is_wet,
    local_wall_clock,
    minute_key,
    point_in_box,
    sunny_stations,
    surcharge,
    surcharge_fractional,
    timestamp_to_hour_key,
    utf8_bytes,
)

__all__ = [
    "base_name", "code_parts", "count_in_box", "date_of_hour", "display_taxis", "extension",
    "flight_code_summary", "hour_key", "hour_key_to_timestamp", "hour_of_key", "in_box", "int_div",
    "is_json_name", "is_selected_station", "is_valid_json", "is_wet", "local_wall_clock", "minute_key",
    "point_in_box", "sunny_stations", "surcharge", "surcharge_fractional", "timestamp_to_hour_key",
    "utf8_bytes",
]
