-- Season-by-season dominance of the career top-ten drivers.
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
),
ranked AS (
    SELECT driver_name,
           RANK() OVER (ORDER BY AVG(calculated_points) DESC) AS driver_rank
    FROM calculated
    GROUP BY driver_name
    HAVING COUNT(*) >= 50
)
SELECT race_year,
       driver_name,
       COUNT(*) AS total_races,
       CAST(SUM(calculated_points) AS BIGINT) AS total_points,
       AVG(calculated_points) AS average_points
FROM calculated
WHERE driver_name IN (SELECT driver_name FROM ranked WHERE driver_rank <= 10)
GROUP BY race_year, driver_name
ORDER BY average_points DESC
