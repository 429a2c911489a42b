-- Teams with at least 100 top-ten finishes in 2011-2020, by average score.
WITH calculated AS (
    SELECT ra.year AS race_year,
           c.name AS team_name,
           d.name.forename || ' ' || d.name.surname AS driver_name,
           r.position,
           r.points,
           CAST(11 - r.position AS INTEGER) AS calculated_points
    FROM results r
    JOIN drivers d ON r.driverId = d.driverId
    JOIN constructors c ON r.constructorId = c.constructorId
    JOIN races ra ON r.raceId = ra.raceId
    WHERE r.position <= 10
)
SELECT team_name,
       COUNT(*) AS total_races,
       CAST(SUM(calculated_points) AS BIGINT) AS total_points,
       AVG(calculated_points) AS average_points
FROM calculated
WHERE race_year BETWEEN 2011 AND 2020
GROUP BY team_name
HAVING COUNT(*) >= 100
ORDER BY average_points DESC
