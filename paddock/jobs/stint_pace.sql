-- Expected rows of stint_pace: each lap's stint by counting the driver's earlier stops.
WITH stops AS (
    SELECT DISTINCT raceId, driverId, lap FROM pit_stops
),
laps AS (
    SELECT raceId, driverId, lap, min(milliseconds) AS ms
    FROM lap_times
    WHERE raceId IN (SELECT raceId FROM pit_stops)
    GROUP BY raceId, driverId, lap
),
numbered AS (
    SELECT l.*,
           1 + (SELECT count(*) FROM stops s
                WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap < l.lap) AS stint,
           EXISTS (SELECT 1 FROM stops s
                   WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap = l.lap) AS stopped
    FROM laps l
),
fitted AS (
    SELECT raceId, driverId, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
           min(ms) FILTER (NOT stopped) AS best_ms,
           avg(ms) FILTER (NOT stopped) AS average_ms,
           count(*) FILTER (NOT stopped) AS n,
           sum(lap::DOUBLE) FILTER (NOT stopped) AS x,
           sum(ms::DOUBLE) FILTER (NOT stopped) AS y,
           sum(lap::DOUBLE * lap) FILTER (NOT stopped) AS xx,
           sum(lap::DOUBLE * ms) FILTER (NOT stopped) AS xy
    FROM numbered
    GROUP BY raceId, driverId, stint
),
sloped AS (
    -- Least squares from sums of whole numbers, which are exact in any order of the rows.
    SELECT *, CASE WHEN n > 1 THEN (n * xy - x * y) / (n * xx - x * x) END AS slope FROM fitted
)
SELECT raceId AS race_id, driverId AS driver_id, stint::INT AS stint, first_lap, last_lap, laps, best_ms, average_ms,
       (y + slope * (n * first_lap - x)) / n AS start_pace_ms,
       (y + slope * (n * last_lap - x)) / n AS end_pace_ms
FROM sloped
