-- Per race and driver: number of stops, total and longest stop time; repeated rows count once.
WITH stops AS (
    SELECT DISTINCT raceId, driverId, stop, milliseconds FROM pit_stops
)
SELECT raceId AS race_id,
       driverId AS driver_id,
       COUNT(*) AS stops,
       CAST(SUM(milliseconds) AS BIGINT) AS total_stop_ms,
       MAX(milliseconds) AS longest_stop_ms
FROM stops
GROUP BY raceId, driverId
