-- Aircraft codes with two or more seat rows and their distinct seat texts (DuckDB).
WITH rows AS (
    SELECT regexp_replace(iataCode, '^\s+|\s+$', '', 'g') AS iata_code,
           regexp_replace(nbPassenger, '^\s+|\s+$', '', 'g') AS seat_text
    FROM aircraft_seats
    WHERE regexp_replace(iataCode, '^\s+|\s+$', '', 'g') IS DISTINCT FROM 'iataCode'
)
SELECT iata_code, CAST(count(*) AS BIGINT) AS rows,
       coalesce(string_agg(DISTINCT seat_text, '|' ORDER BY seat_text), '') AS seat_values
FROM rows
GROUP BY iata_code
HAVING count(*) >= 2
