-- Files that landed more than an hour after their poll (DuckDB).
WITH files AS (
    SELECT 'taxi' AS feed, file_name, polled_at, landed_at FROM taxi_snapshots
    UNION ALL SELECT 'flight', file_name, polled_at, landed_at FROM flight_snapshots
    UNION ALL SELECT 'rain', file_name, polled_at, landed_at FROM rain_snapshots
)
SELECT feed, file_name, polled_at, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(polled_at)) / 60000000.0) AS BIGINT) AS delay_minutes
FROM files
WHERE polled_at IS NOT NULL AND epoch_us(landed_at) - epoch_us(polled_at) > 3600000000
