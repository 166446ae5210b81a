-- One row per reading of items[0] of usable rain snapshots (DuckDB).
WITH docs AS (
    SELECT file_name, CASE WHEN json_valid(content) THEN content END AS c
    FROM rain_snapshots
    WHERE suffix(file_name, '.json')
), heads AS (
    SELECT file_name, json_extract_string(c, '$.items[0].timestamp') AS ts,
           from_json(json_extract(c, '$.items[0].readings'), '["JSON"]') AS readings
    FROM docs
    WHERE c IS NOT NULL
), readings AS (
    SELECT file_name, ts, unnest(readings) AS r FROM heads
)
SELECT file_name, ts AS "timestamp", split_part(ts, ':', 1) AS date_hour,
       json_extract_string(r, '$.station_id') AS station_id,
       TRY_CAST(json_extract_string(r, '$.value') AS DOUBLE) AS value
FROM readings
