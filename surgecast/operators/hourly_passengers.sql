-- Seats of arriving aircraft per arrival hour (DuckDB), over the landed flight table and the seat table.
WITH docs AS (
    SELECT CASE WHEN json_valid(content) THEN content END AS c
    FROM flight_snapshots
    WHERE suffix(file_name, '.json')
), statuses AS (
    SELECT unnest(from_json(json_extract(c, '$.flightStatuses'), '["JSON"]')) AS s
    FROM docs
    WHERE c IS NOT NULL
), flights AS (
    SELECT split_part(coalesce(json_extract_string(s, '$.operationalTimes.actualGateArrival.dateLocal'),
                               json_extract_string(s, '$.operationalTimes.actualRunwayArrival.dateLocal'),
                               json_extract_string(s, '$.operationalTimes.publishedArrival.dateLocal')), ':', 1) AS date_hour,
           json_extract_string(s, '$.flightEquipment.scheduledEquipmentIataCode') AS plane_type
    FROM statuses
), seats AS (
    SELECT regexp_replace(iataCode, '^\s+|\s+$', '', 'g') AS iata_code,
           TRY_CAST(regexp_replace(nbPassenger, '^\s+|\s+$', '', 'g') AS INTEGER) AS seats
    FROM aircraft_seats
    WHERE regexp_replace(iataCode, '^\s+|\s+$', '', 'g') <> 'iataCode'
)
SELECT f.date_hour, CAST(sum(s.seats) AS BIGINT) AS nb_passenger
FROM flights f LEFT JOIN seats s ON f.plane_type = s.iata_code
WHERE f.date_hour IS NOT NULL
GROUP BY f.date_hour
