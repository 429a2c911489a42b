-- Points, wins and results by season, team and driver, with a subtotal for each level.
WITH race_results AS (
    SELECT ra.year AS race_year, c.name AS team, d.name.forename || ' ' || d.name.surname AS driver_name,
        r.points, CASE WHEN r.position = 1 THEN 1 ELSE 0 END AS won
    FROM results r
    JOIN races ra ON r.raceId = ra.raceId
    JOIN circuits ci ON ra.circuitId = ci.circuitId
    JOIN drivers d ON r.driverId = d.driverId
    JOIN constructors c ON r.constructorId = c.constructorId
)
SELECT 'driver' AS level, race_year, team, driver_name, SUM(points)::DOUBLE, SUM(won)::BIGINT, COUNT(*)
FROM race_results GROUP BY race_year, team, driver_name
UNION ALL
SELECT 'team', race_year, team, NULL, SUM(points)::DOUBLE, SUM(won)::BIGINT, COUNT(*)
FROM race_results GROUP BY race_year, team
UNION ALL
SELECT 'season', race_year, NULL, NULL, SUM(points)::DOUBLE, SUM(won)::BIGINT, COUNT(*)
FROM race_results GROUP BY race_year
UNION ALL
SELECT 'all', NULL, NULL, NULL, SUM(points)::DOUBLE, SUM(won)::BIGINT, COUNT(*)
FROM race_results
