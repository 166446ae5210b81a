-- In-box taxi points of usable snapshots, strict bounds (DuckDB).
SELECT * FROM (
    WITH docs AS (
        SELECT file_name, CASE WHEN json_valid(content) THEN content END AS c
        FROM taxi_snapshots
        WHERE suffix(file_name, '.json')
    ), heads AS (
        SELECT file_name,
               split_part(json_extract_string(c, '$.features[0].properties.timestamp'), ':', 1) AS date_hour,
               from_json(json_extract(c, '$.features[0].geometry.coordinates'), '[["DOUBLE"]]') AS coords
        FROM docs
        WHERE c IS NOT NULL
    ), points AS (
        SELECT file_name, date_hour, unnest(coords) AS p, unnest(range(len(coords))) AS i FROM heads
    )
    SELECT file_name, date_hour, CAST(i AS INTEGER) AS point_index, p[1] AS lon, p[2] AS lat
    FROM points
) positions
WHERE lon > 103.98 AND lon < 103.9937 AND lat > 1.345411 AND lat < 1.36622
