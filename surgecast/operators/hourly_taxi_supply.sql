-- In-box taxi sightings per hour (DuckDB), over the landed taxi table.
WITH docs AS (
    SELECT CASE WHEN json_valid(content) THEN content END AS c
    FROM taxi_snapshots
    WHERE suffix(file_name, '.json')
), heads AS (
    SELECT split_part(json_extract_string(c, '$.features[0].properties.timestamp'), ':', 1) AS date_hour,
           from_json(json_extract(c, '$.features[0].geometry.coordinates'), '[["DOUBLE"]]') AS coords
    FROM docs
    WHERE c IS NOT NULL
), points AS (
    SELECT date_hour, unnest(coords) AS p FROM heads
)
SELECT date_hour, CAST(count(*) AS BIGINT) AS nb_taxi
FROM points
WHERE p[1] > 103.98 AND p[1] < 103.9937 AND p[2] > 1.345411 AND p[2] < 1.36622
GROUP BY date_hour
