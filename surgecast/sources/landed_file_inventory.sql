-- Every landed file of the three feeds with name parts, validity and size (DuckDB).
WITH files AS (
    SELECT 'taxi' AS feed, file_name, landed_at, content FROM taxi_snapshots
    UNION ALL SELECT 'flight', file_name, landed_at, content FROM flight_snapshots
    UNION ALL SELECT 'rain', file_name, landed_at, content FROM rain_snapshots
), named AS (
    SELECT *, regexp_extract(file_name, '[^/]*$') AS base_name FROM files
)
SELECT feed, file_name, base_name,
       CASE WHEN contains(base_name, '.') THEN regexp_extract(base_name, '[^.]*$') ELSE '' END AS extension,
       suffix(base_name, '.json') AS matches_glob,
       coalesce(json_valid(content), false) AS valid_json,
       CAST(octet_length(encode(content)) AS BIGINT) AS bytes,
       landed_at
FROM named
