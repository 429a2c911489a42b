-- Circuits with id below 70 and all races, keeping unmatched rows of both sides.
WITH c AS (
    SELECT circuitId AS circuit_id, name AS circuit_name, location, country
    FROM circuits
    WHERE circuitId < 70
),
r AS (
    SELECT circuitId AS circuit_id, name AS race_name, round, year AS race_year
    FROM races
)
SELECT c.circuit_name, c.location, c.country, r.race_name, r.round
FROM c FULL JOIN r ON c.circuit_id = r.circuit_id
