-- Each race's fastest lap(s) from lap_times: race, driver, lap and time; repeated rows count once.
WITH laps AS (
    SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times
),
best AS (
    SELECT raceId, MIN(milliseconds) AS milliseconds FROM laps GROUP BY raceId
)
SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, l.milliseconds
FROM laps l
JOIN best b ON l.raceId = b.raceId AND l.milliseconds = b.milliseconds
