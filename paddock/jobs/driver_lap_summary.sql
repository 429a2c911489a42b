-- Per race and driver: laps completed, best, mean and total lap time; repeated rows count once.
WITH laps AS (
    SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times
)
SELECT raceId AS race_id,
       driverId AS driver_id,
       COUNT(*) AS laps,
       MIN(milliseconds) AS best_lap_ms,
       AVG(milliseconds) AS mean_lap_ms,
       CAST(SUM(milliseconds) AS BIGINT) AS total_ms
FROM laps
GROUP BY raceId, driverId
