"""surgecast: an hourly airport taxi surcharge service on Apache Spark.

The service turns three landed JSON feeds (taxi positions, flight arrivals and
rainfall readings) plus an aircraft seat table into an hourly surcharge, and
derives the extracts, dashboard tables, data-quality reports and route-plan
reports that sit around it.  Every job is a composition of DataFrame
operations, so Catalyst plans it and the same code runs on a laptop or on a
cluster.

Sub-packages:

* ``functions``  column expressions (hour keys, the airport box, the formula)
* ``sources``    landed-file tables, JSON parsing, seat table, writers, polling
* ``operators``  flattening, joins and aggregates per feed, routes, places
* ``plans``      end-to-end jobs: surcharge, dashboard, reports, incremental runs
* ``streaming``  Structured Streaming versions of landing, extracts and pricing
"""

__version__ = "0.1.0"
