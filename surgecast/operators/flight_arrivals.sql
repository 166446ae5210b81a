-- One row per flight status of usable flight snapshots with arrival time and hour (DuckDB).
WITH docs AS (
    SELECT file_name, CASE WHEN json_valid(content) THEN content END AS c
    FROM flight_snapshots
    WHERE suffix(file_name, '.json')
), statuses AS (
    SELECT file_name, unnest(from_json(json_extract(c, '$.flightStatuses'), '["JSON"]')) AS s
    FROM docs
    WHERE c IS NOT NULL
), fields AS (
    SELECT file_name,
           json_extract_string(s, '$.carrierFsCode') AS carrier_code,
           json_extract_string(s, '$.flightNumber') AS flight_number,
           json_extract_string(s, '$.status') AS status,
           json_extract_string(s, '$.flightEquipment.scheduledEquipmentIataCode') AS plane_type,
           json_extract_string(s, '$.operationalTimes.actualGateArrival.dateLocal') AS gate_arrival,
           json_extract_string(s, '$.operationalTimes.actualRunwayArrival.dateLocal') AS runway_arrival,
           json_extract_string(s, '$.operationalTimes.publishedArrival.dateLocal') AS published_arrival
    FROM statuses
)
SELECT *, coalesce(gate_arrival, runway_arrival, published_arrival) AS arrival_time,
       split_part(coalesce(gate_arrival, runway_arrival, published_arrival), ':', 1) AS date_hour
FROM fields
