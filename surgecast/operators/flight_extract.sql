-- Landed flights extract (DuckDB): one row per status 'L' element of usable flight snapshots.
WITH docs AS (
    SELECT CASE WHEN json_valid(content) THEN content END AS c
    FROM flight_snapshots
    WHERE suffix(file_name, '.json')
), statuses AS (
    SELECT unnest(from_json(json_extract(c, '$.flightStatuses'), '["JSON"]')) AS s
    FROM docs
    WHERE c IS NOT NULL
), fields AS (
    SELECT json_extract_string(s, '$.carrierFsCode') AS carrier_code,
           json_extract_string(s, '$.flightNumber') AS flight_number,
           json_extract_string(s, '$.departureAirportFsCode') AS departure_airport,
           json_extract_string(s, '$.status') AS status,
           coalesce(json_extract_string(s, '$.operationalTimes.estimatedGateDeparture.dateLocal'),
                    json_extract_string(s, '$.departureDate.dateLocal'),
                    json_extract_string(s, '$.operationalTimes.publishedDeparture.dateLocal')) AS dep,
           coalesce(json_extract_string(s, '$.operationalTimes.actualGateArrival.dateLocal'),
                    json_extract_string(s, '$.operationalTimes.actualRunwayArrival.dateLocal'),
                    json_extract_string(s, '$.operationalTimes.publishedArrival.dateLocal')) AS arr,
           TRY_CAST(json_extract_string(s, '$.flightDurations.scheduledBlockMinutes') AS INTEGER) AS block,
           TRY_CAST(json_extract_string(s, '$.flightDurations.scheduledAirMinutes') AS INTEGER) AS air,
           json_extract_string(s, '$.airportResources.arrivalTerminal') AS terminal,
           json_extract_string(s, '$.flightEquipment.actualEquipmentIataCode') AS actual,
           json_extract_string(s, '$.flightEquipment.scheduledEquipmentIataCode') AS scheduled
    FROM statuses
)
SELECT carrier_code, flight_number, departure_airport,
       CASE WHEN dep IS NULL THEN NULL ELSE left(dep, greatest(length(dep) - 6, 0)) || '00' END AS departure_time,
       CASE WHEN arr IS NULL THEN NULL ELSE left(arr, greatest(length(arr) - 6, 0)) || '00' END AS arrival_time,
       coalesce(nullif(block, 0), nullif(air, 0)) AS duration,
       nullif(terminal, '') AS arrival_terminal,
       coalesce(nullif(actual, ''), nullif(scheduled, '')) AS airplane
FROM fields
WHERE status = 'L'
