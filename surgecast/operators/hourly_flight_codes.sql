-- Codes of flights arriving per hour, sorted and joined with '|' (DuckDB).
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
           json_extract_string(s, '$.carrierFsCode') || json_extract_string(s, '$.flightNumber') AS code
    FROM statuses
)
SELECT date_hour, coalesce(string_agg(code, '|' ORDER BY code), '') AS flight_codes
FROM flights
WHERE date_hour IS NOT NULL
GROUP BY date_hour
