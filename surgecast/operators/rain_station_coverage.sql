-- Per hour: usable rain snapshots and how many of them each selected station reported in (DuckDB).
WITH docs AS (
    SELECT CASE WHEN json_valid(content) THEN content END AS c
    FROM rain_snapshots
    WHERE suffix(file_name, '.json')
), heads AS (
    SELECT split_part(json_extract_string(c, '$.items[0].timestamp'), ':', 1) AS date_hour,
           coalesce(list_transform(from_json(json_extract(c, '$.items[0].readings'), '["JSON"]'),
                                   lambda r: json_extract_string(r, '$.station_id')), []) AS ids
    FROM docs
    WHERE c IS NOT NULL AND json_extract(c, '$.items[0]') IS NOT NULL
), agg AS (
    SELECT date_hour, CAST(count(*) AS BIGINT) AS snapshots,
           CAST(sum(CASE WHEN list_contains(ids, 'S33') THEN 1 ELSE 0 END) AS BIGINT) AS s33,
           CAST(sum(CASE WHEN list_contains(ids, 'S79') THEN 1 ELSE 0 END) AS BIGINT) AS s79,
           CAST(sum(CASE WHEN list_contains(ids, 'S29') THEN 1 ELSE 0 END) AS BIGINT) AS s29,
           CAST(sum(CASE WHEN list_contains(ids, 'S84') THEN 1 ELSE 0 END) AS BIGINT) AS s84
    FROM heads
    GROUP BY date_hour
)
SELECT *, (s33 = snapshots AND s79 = snapshots AND s29 = snapshots AND s84 = snapshots) AS complete
FROM agg
