"""Per-feed operators: flattening, joins and aggregates for taxis, flights, rain, routes and places."""
