-- Team standings: total points, wins and rank within the season, per season and team name.
WITH races_with_circuits AS (
    SELECT ra.raceId AS race_id, ra.year AS race_year, ra.name AS race_name,
           ci.location AS circuit_location
    FROM races ra
    JOIN circuits ci ON ra.circuitId = ci.circuitId
),
race_results AS (
    SELECT rc.race_year, rc.race_name, rc.circuit_location,
           d.name.forename || ' ' || d.name.surname AS driver_name,
           d.number AS driver_number,
           d.nationality AS driver_nationality,
           c.name AS team,
           r.grid, r.fastestLap AS fastest_lap, r.time AS race_time, r.points, r.position
    FROM results r
    JOIN races_with_circuits rc ON r.raceId = rc.race_id
    JOIN drivers d ON r.driverId = d.driverId
    JOIN constructors c ON r.constructorId = c.constructorId
)
SELECT race_year,
       team,
       CAST(SUM(points) AS DOUBLE) AS total_points,
       COUNT(CASE WHEN position = 1 THEN 1 END) AS wins,
       CAST(RANK() OVER (PARTITION BY race_year ORDER BY SUM(points) DESC) AS INTEGER) AS rank
FROM race_results
GROUP BY race_year, team
