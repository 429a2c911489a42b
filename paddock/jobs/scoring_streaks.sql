-- Each driver's longest unbroken run of races with points, the earliest of equally long ones.
WITH entered AS (
    SELECT s.driverId, r.raceId, r.year, r.round, SUM(s.points)::DOUBLE AS points
    FROM results s
    JOIN races r ON s.raceId = r.raceId
    GROUP BY ALL
),
numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY driverId ORDER BY year, round, raceId) AS n FROM entered
),
streaks AS (
    SELECT driverId, COUNT(*) AS races, SUM(points) AS points, MIN(n) AS first_n, MAX(n) AS last_n
    FROM (SELECT *, n - ROW_NUMBER() OVER (PARTITION BY driverId ORDER BY n) AS island FROM numbered WHERE points > 0)
    GROUP BY driverId, island
),
longest AS (
    SELECT * FROM streaks
    QUALIFY ROW_NUMBER() OVER (PARTITION BY driverId ORDER BY races DESC, first_n) = 1
)
SELECT e.driverId AS driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
    COALESCE(races, 0) AS races, COALESCE(l.points, 0)::DOUBLE AS points,
    f.raceId AS first_race_id, f.year AS first_year, t.raceId AS last_race_id, t.year AS last_year
FROM (SELECT DISTINCT driverId FROM entered) e
LEFT JOIN longest l ON l.driverId = e.driverId
LEFT JOIN numbered f ON f.driverId = e.driverId AND f.n = l.first_n
LEFT JOIN numbered t ON t.driverId = e.driverId AND t.n = l.last_n
LEFT JOIN drivers d ON d.driverId = e.driverId
