-- Every circuit with id below 70 paired with every race of 2019.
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
FROM c CROSS JOIN r
WHERE r.race_year = 2019
