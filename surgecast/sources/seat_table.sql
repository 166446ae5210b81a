-- Typed seat table (DuckDB): trimmed fields, repeated header lines dropped, seats as an integer.
SELECT regexp_replace(iataCode, '^\s+|\s+$', '', 'g') AS iata_code,
       TRY_CAST(regexp_replace(nbPassenger, '^\s+|\s+$', '', 'g') AS INTEGER) AS seats,
       coalesce(regexp_replace(name, '^\s+|\s+$', '', 'g'), 'NA') AS name
FROM aircraft_seats
WHERE regexp_replace(iataCode, '^\s+|\s+$', '', 'g') IS DISTINCT FROM 'iataCode'
