"""Service constants.

These values define the service's results and are parameter defaults
throughout the library; every function that uses one also accepts an override.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Box:
    """An open longitude/latitude rectangle: points on an edge are outside."""

    min_lon: float
    max_lon: float
    min_lat: float
    max_lat: float


# The airport area in which a taxi counts as waiting supply (degrees, strict bounds).
AIRPORT_BOX = Box(min_lon=103.98, max_lon=103.9937, min_lat=1.345411, max_lat=1.36622)

# Rain gauge stations around the airport whose readings drive the rain effect.
RAIN_STATIONS = ("S33", "S79", "S29", "S84")

# The rain effect is divided by this before it scales the surcharge.
RAIN_DIVISOR = 4

# The dashboard shows one taxi icon per this many sightings.
TAXIS_PER_ICON = 4

# Feed name -> landing folder, as the collector names them.
FEED_FOLDERS = {"taxi": "taxi/", "rain": "rainfall/", "flight": "flights/"}

# Feed name -> landed-file table name.
FEED_TABLES = {"taxi": "taxi_snapshots", "rain": "rain_snapshots", "flight": "flight_snapshots"}

# Feed name -> poll interval in seconds (taxi every minute, rain every 5 minutes,
# flights every 6 hours).
POLL_SECONDS = {"taxi": 60, "rain": 300, "flight": 21600}

# Feed name -> the main array every usable document must carry.
MAIN_ARRAY = {"taxi": "features", "rain": "items", "flight": "flightStatuses"}

# Hour text that the result and the dashboard key on: yyyy-MM-ddTHH.
HOUR_FORMAT = "yyyy-MM-dd'T'HH"
