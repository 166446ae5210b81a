"""Column expressions shared by every job.

All helpers return ``pyspark.sql.Column`` objects built from Spark's own
functions, so they run inside whole-stage code generation and never call
back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surgecast.settings import AIRPORT_BOX, RAIN_DIVISOR, RAIN_STATIONS, Box


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------
# Files and JSON


def is_json_name(file_name="file_name", suffix: str = ".json") -> Column:
    """True when the file name ends in ``suffix`` (case-sensitive)."""
    return _col(file_name).endswith(suffix)


def is_valid_json(content="content") -> Column:
    """True when the text is exactly one JSON value with only white space around it.

    The text is wrapped in brackets and must form an array of length one, so
    truncated documents, trailing garbage and two concatenated documents are
    all rejected.  A closing bracket too many could end that array early, so
    the text must also stand as one member of an object whose next member is
    still found.  Both checks tokenize the text in the JVM without building
    any value, which makes them cheap next to the parse that follows.
    """
    n = F.json_array_length(F.concat(F.lit("["), _col(content), F.lit("]")))
    member = F.from_json(F.concat(F.lit('{"v":'), _col(content), F.lit(',"w":0}')), "w int", {"allowSingleQuotes": "false"})
    return F.coalesce((n == 1) & (member["w"] == 0), F.lit(False))


def base_name(file_name="file_name") -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(file_name), "/", -1)


def extension(file_name="file_name") -> Column:
    """Text after the last '.' of the base name, '' when it has none."""
    b = base_name(file_name)
    return F.when(b.contains("."), F.substring_index(b, ".", -1)).otherwise(F.lit(""))


def utf8_bytes(text="content") -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(_col(text)).cast("long")


# ---------------------------------------------------------------------------
# Time keys


def hour_key(ts) -> Column:
    """Hour key of a local wall-clock timestamp text: everything before the first ':'.

    ``2023-03-06T08:15:00+08:00`` becomes ``2023-03-06T08``.  Any offset is
    ignored on purpose, so the key never depends on the session time zone.
    """
    return F.substring_index(_col(ts), ":", 1)


def minute_key(ts) -> Column:
    """Cut a ``yyyy-MM-ddTHH:mm:ss.SSS`` text to the minute: drop six characters, add '00'."""
    c = _col(ts)
    return F.concat(F.left(c, F.length(c) - F.lit(6)), F.lit("00"))


def date_of_hour(date_hour="date_hour") -> Column:
    """The yyyy-MM-dd part of an hour key."""
    return F.substring(_col(date_hour), 1, 10)


def hour_of_key(date_hour="date_hour") -> Column:
    """The hour of day of an hour key, as an integer."""
    return F.substring(_col(date_hour), 12, 2).cast("int")


def hour_key_to_timestamp(date_hour="date_hour") -> Column:
    """Read an hour key as a wall-clock ``timestamp_ntz``."""
    return F.concat(_col(date_hour), F.lit(":00:00")).try_cast("timestamp_ntz")


def clock_text(ts) -> Column:
    """A ``timestamp_ntz`` as ``yyyy-MM-ddTHH:mm:ss``.

    Date patterns would convert through the session time zone and skip the hour that summer time leaves out.
    """
    return F.replace(F.substring(_col(ts).cast("timestamp_ntz").cast("string"), 1, 19), F.lit(" "), F.lit("T"))


def timestamp_to_hour_key(ts) -> Column:
    """Format a ``timestamp_ntz`` as an hour key."""
    return F.substring(clock_text(ts), 1, 13)


def local_wall_clock(ts_text) -> Column:
    """Read the first 19 characters (yyyy-MM-ddTHH:mm:ss) of a feed timestamp.

    The result is a ``timestamp_ntz``: the offset is ignored, so the value is
    the local wall-clock time the feed printed; an unreadable one gives null.
    """
    text = F.substring(_col(ts_text), 1, 19)
    return F.when(F.length(text) == 19, text.try_cast("timestamp_ntz"))


# ---------------------------------------------------------------------------
# Geometry


def in_box(lon, lat, box: Box = AIRPORT_BOX) -> Column:
    """Strictly inside the box; null coordinates give null, which filters treat as false."""
    lo, la = _col(lon), _col(lat)
    return (lo > F.lit(box.min_lon)) & (lo < F.lit(box.max_lon)) & (la > F.lit(box.min_lat)) & (la < F.lit(box.max_lat))


def point_in_box(point: Column, box: Box = AIRPORT_BOX) -> Column:
    """``in_box`` for a ``[lon, lat]`` array element."""
    return in_box(F.get(point, 0), F.get(point, 1), box)


def count_in_box(coordinates: Column, box: Box = AIRPORT_BOX) -> Column:
    """Number of ``[lon, lat]`` points of an array inside the box; 0 for a null array."""
    return F.coalesce(F.size(F.filter(coordinates, lambda p: point_in_box(p, box))), F.lit(0))


# ---------------------------------------------------------------------------
# Rain


def is_selected_station(station_id, stations=RAIN_STATIONS) -> Column:
    """Exact, case- and space-sensitive station match."""
    return _col(station_id).isin(list(stations))


def is_wet(value) -> Column:
    """1 when a reading is non-null and not 0 (negative readings count as wet), else 0."""
    v = _col(value)
    return F.when(v.isNotNull() & (v != F.lit(0.0)), F.lit(1)).otherwise(F.lit(0))


# ---------------------------------------------------------------------------
# Pricing


def int_div(a, b) -> Column:
    """Integer division truncating toward zero; null when either side is null or b is 0."""
    return F.call_function("div", _col(a), F.nullif(_col(b), F.lit(0)))


def surcharge(nb_taxi="nb_taxi", nb_passenger="nb_passenger", rain="rain_effect",
              divisor: int = RAIN_DIVISOR) -> Column:
    """(passengers div taxis) * (1 + rain div divisor), both divisions truncating.

    Null when passengers are null or there is no taxi.
    """
    t, p, r = _col(nb_taxi).cast("long"), _col(nb_passenger).cast("long"), _col(rain).cast("long")
    return (int_div(p, t) * (F.lit(1) + int_div(r, F.lit(divisor)))).cast("long")


def surcharge_fractional(nb_taxi="nb_taxi", nb_passenger="nb_passenger", rain="wet_stations",
                         divisor: int = RAIN_DIVISOR) -> Column:
    """(passengers / taxis) * (1 + rain / divisor) in real arithmetic, rounded half up to 2 decimals."""
    t, p, r = _col(nb_taxi).cast("double"), _col(nb_passenger).cast("double"), _col(rain).cast("double")
    exact = F.try_divide(p, F.nullif(t, F.lit(0.0))) * (F.lit(1.0) + r / F.lit(float(divisor)))
    return F.round(exact, 2)


# ---------------------------------------------------------------------------
# Dashboard display


def display_taxis(nb_taxi="nb_taxi", per_icon: int = 4) -> Column:
    """Taxi icons shown: floor(nb_taxi / per_icon)."""
    return F.floor(_col(nb_taxi) / F.lit(per_icon)).cast("long")


def code_parts(flight_codes="flight_codes", sep: str = "|") -> Column:
    """Split on the literal separator; an empty text is one empty part."""
    return F.split(_col(flight_codes), _regex_literal(sep), -1)


def flight_code_summary(flight_codes="flight_codes", sep: str = "|", shown: int = 3, limit: int = 4) -> Column:
    """More than ``limit`` codes: the first ``shown`` joined by ',' plus ', ....'; otherwise all joined by ','."""
    parts = code_parts(flight_codes, sep)
    return F.when(F.size(parts) > F.lit(limit),
                  F.concat(F.array_join(F.slice(parts, 1, shown), ","), F.lit(", ...."))) \
        .otherwise(F.array_join(parts, ","))


def sunny_stations(wet_stations="wet_stations", stations: int = 4) -> Column:
    """Sunny icon count: stations minus wet stations, never below 0."""
    return F.greatest(F.lit(stations) - _col(wet_stations), F.lit(0)).cast("long")


def _regex_literal(text: str) -> str:
    special = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)
