-- Elapsed time of each car after each lap, with its gaps to the leader and to the next car in front.
WITH laps AS (
    SELECT DISTINCT raceId, driverId, lap, position, milliseconds FROM lap_times
),
trace AS (
    SELECT *, SUM(milliseconds) OVER (PARTITION BY raceId, driverId ORDER BY lap)::BIGINT AS elapsed FROM laps
),
times AS (
    SELECT raceId, lap, elapsed,
        elapsed - FIRST_VALUE(elapsed) OVER w AS to_leader, elapsed - LAG(elapsed) OVER w AS to_next
    FROM (SELECT DISTINCT raceId, lap, elapsed FROM trace)
    WINDOW w AS (PARTITION BY raceId, lap ORDER BY elapsed)
)
SELECT raceId AS race_id, driverId AS driver_id, lap, position, elapsed AS elapsed_ms, to_leader, to_next
FROM trace
JOIN times USING (raceId, lap, elapsed)
