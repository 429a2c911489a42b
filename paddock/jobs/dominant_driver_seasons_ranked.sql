-- Driver seasons with at least 50 top-ten finishes, ranked across all seasons; season not shown.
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
SELECT driver_name,
       COUNT(*) AS total_races,
       CAST(SUM(calculated_points) AS BIGINT) AS total_points,
       AVG(calculated_points) AS average_points,
       CAST(RANK() OVER (ORDER BY AVG(calculated_points) DESC) AS INTEGER) AS driver_rank
FROM calculated
GROUP BY race_year, driver_name
HAVING COUNT(*) >= 50
ORDER BY average_points DESC
