-- Pairs of teammates per season and team: who finished and started ahead how often, and their points.
WITH cars AS (
    SELECT year AS race_year, raceId, constructorId AS constructor_id, driverId AS driver_id,
        MIN(position) AS position, MIN(grid) FILTER (grid > 0) AS grid, SUM(points)::DOUBLE AS points
    FROM results
    JOIN races USING (raceId)
    GROUP BY ALL
)
SELECT a.race_year, a.constructor_id, a.driver_id, b.driver_id AS teammate_id, COUNT(*) AS races,
    COUNT(*) FILTER (a.position < b.position), COUNT(*) FILTER (b.position < a.position),
    COUNT(*) FILTER (a.grid < b.grid), COUNT(*) FILTER (b.grid < a.grid),
    SUM(a.points), SUM(b.points)
FROM cars a
JOIN cars b ON a.raceId = b.raceId AND a.constructor_id = b.constructor_id AND a.driver_id < b.driver_id
GROUP BY ALL
