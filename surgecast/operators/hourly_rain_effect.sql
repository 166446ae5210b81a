-- Wet readings of stations S33, S79, S29 and S84 per hour (DuckDB), over the landed rain table.
WITH docs AS (
    SELECT CASE WHEN json_valid(content) THEN content END AS c
    FROM rain_snapshots
    WHERE suffix(file_name, '.json')
), heads AS (
    SELECT split_part(json_extract_string(c, '$.items[0].timestamp'), ':', 1) AS date_hour,
           from_json(json_extract(c, '$.items[0].readings'), '["JSON"]') AS readings
    FROM docs
    WHERE c IS NOT NULL
), readings AS (
    SELECT date_hour, unnest(readings) AS r FROM heads
), kept AS (
    SELECT date_hour,
           json_extract_string(r, '$.station_id') AS station_id,
           TRY_CAST(json_extract_string(r, '$.value') AS DOUBLE) AS value
    FROM readings
)
SELECT date_hour,
       CAST(sum(CASE WHEN value IS NOT NULL AND value <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS rain_effect
FROM kept
WHERE station_id IN ('S33', 'S79', 'S29', 'S84')
GROUP BY date_hour
