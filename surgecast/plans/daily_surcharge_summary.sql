-- Per-date summary of the hourly surcharge (DuckDB).
WITH hourly AS (
    WITH taxis AS (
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
    ), passengers AS (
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
                   json_extract_string(s, '$.flightEquipment.scheduledEquipmentIataCode') AS plane_type
            FROM statuses
        ), seats AS (
            SELECT regexp_replace(iataCode, '^\s+|\s+$', '', 'g') AS iata_code,
                   TRY_CAST(regexp_replace(nbPassenger, '^\s+|\s+$', '', 'g') AS INTEGER) AS seats
            FROM aircraft_seats
            WHERE regexp_replace(iataCode, '^\s+|\s+$', '', 'g') <> 'iataCode'
        )
        SELECT f.date_hour, CAST(sum(s.seats) AS BIGINT) AS nb_passenger
        FROM flights f LEFT JOIN seats s ON f.plane_type = s.iata_code
        WHERE f.date_hour IS NOT NULL
        GROUP BY f.date_hour
    ), rain AS (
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
    )
    SELECT p.date_hour, t.nb_taxi, p.nb_passenger, r.rain_effect,
           CAST((p.nb_passenger // t.nb_taxi) * (1 + r.rain_effect // 4) AS BIGINT) AS surcharge
    FROM passengers p
    JOIN rain r ON r.date_hour = p.date_hour
    JOIN taxis t ON t.date_hour = p.date_hour
)
SELECT left(date_hour, 10) AS date,
       CAST(count(*) AS BIGINT) AS hours,
       CAST(count(surcharge) AS BIGINT) AS priced_hours,
       CAST(sum(nb_taxi) AS BIGINT) AS sightings,
       CAST(sum(nb_passenger) AS BIGINT) AS passengers,
       CAST(min(surcharge) AS BIGINT) AS min_surcharge,
       CAST(max(surcharge) AS BIGINT) AS max_surcharge,
       CAST(avg(surcharge) AS DOUBLE) AS avg_surcharge
FROM hourly
GROUP BY left(date_hour, 10)
