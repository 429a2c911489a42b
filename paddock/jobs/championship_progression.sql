-- Points, place and gap to the leader of each driver after each round they entered.
WITH scored AS (
    SELECT r.year AS race_year, r.round, s.driverId AS driver_id, SUM(s.points)::DOUBLE AS round_points
    FROM results s
    JOIN races r ON s.raceId = r.raceId
    GROUP BY ALL
),
totals AS (
    SELECT t.race_year, t.round, s.driver_id, SUM(s.round_points) AS total_points
    FROM (SELECT DISTINCT race_year, round FROM scored) t
    JOIN scored s ON s.race_year = t.race_year AND s.round <= t.round
    GROUP BY ALL
),
placed AS (
    SELECT *,
        RANK() OVER (PARTITION BY race_year, round ORDER BY total_points DESC) AS place,
        MAX(total_points) OVER (PARTITION BY race_year, round) - total_points AS points_behind
    FROM totals
)
SELECT race_year, round, driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
    round_points, total_points, place, points_behind
FROM scored
JOIN placed USING (race_year, round, driver_id)
LEFT JOIN drivers d ON d.driverId = driver_id
