-- Feed timestamp and reported taxi count per usable taxi snapshot with a non-empty features array (DuckDB).
WITH docs AS (
    SELECT CASE WHEN json_valid(content) THEN content END AS c
    FROM taxi_snapshots
    WHERE suffix(file_name, '.json')
)
SELECT json_extract_string(c, '$.features[0].properties.timestamp') AS "timestamp",
       TRY_CAST(json_extract_string(c, '$.features[0].properties.taxi_count') AS BIGINT) AS "count"
FROM docs
WHERE c IS NOT NULL AND coalesce(json_array_length(json_extract(c, '$.features')), 0) > 0
